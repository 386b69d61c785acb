"""Command-line entry point: ``python -m adsift.llm QUERY DATA_DIR [options]``."""

from adsift.cli import main
from adsift.llm import (
    bpe,
    conversations,
    digest_index,
    infilling,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    quality,
    quality_trees,
    token_files,
    toxicity,
)

JOBS = [
    quality.quality_report,
    bpe.bpe_round_trip,
    jaccard.near_duplicate_groups,
    digest_index.exact_duplicate_groups,
    pii.personal_data_report,
    licenses.license_report,
    language.language_report,
    token_files.export_token_ids,
    packing.packing_report,
    toxicity.toxicity_report,
    conversations.repaired_conversations,
    quality_trees.quality_scores,
    infilling.infilling_round_trip,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
