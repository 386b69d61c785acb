"""Test the command-line interface."""

from datetime import UTC, datetime

import pytest

from adsift import cli


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    """Clear the CLI's session settings: it reuses the active SparkSession and must not change its time zone."""
    monkeypatch.setattr(cli, "SESSION_SETTINGS", {})


def test_options_use_job_parameter_types_and_defaults():
    argv = [
        "continue_crawl",
        "tables",
        "--output-dir",
        "out",
        "--run-no",
        "3",
        "--stored-before",
        "2025-04-15",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.run_no, options.stored_before, options.spider) == (
        3,
        datetime(2025, 4, 15, tzinfo=UTC),
        "main",
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_missing_column_is_reported_without_traceback(spark, tmp_path, capsys):
    spark.range(1).write.parquet(str(tmp_path / "page_fetches.parquet"))
    with pytest.raises(SystemExit, match="1"):
        cli.main(["page_scan", str(tmp_path)])
    assert "column url is missing" in capsys.readouterr().err
