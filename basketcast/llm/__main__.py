"""Command-line interface: ``python -m basketcast.llm JOB DATA_DIR [--save FOLDER]``."""

from basketcast.cli import main
from basketcast.llm import queries

JOBS = (
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.document_languages,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.deduplicated_substrings,
    queries.page_texts,
    queries.near_duplicate_groups,
    queries.resampled_documents,
    queries.hard_negatives,
    queries.token_counts,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
