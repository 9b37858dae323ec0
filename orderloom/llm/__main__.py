"""Command-line entry point for the corpus jobs: `python -m orderloom.llm --help`."""

import sys

from orderloom.cli import main
from orderloom.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.pseudonymised_documents,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))
