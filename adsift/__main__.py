"""Entry point for ``python -m adsift`` and for ``spark-submit``."""

from adsift.cli import main

if __name__ == "__main__":
    main()
