"""CLI entry point for the corpus queries: ``python -m campusworks.llm --help``."""

from campusworks.cli import main
from campusworks.llm import queries

JOBS = (
    queries.benchmark_contamination,
    queries.document_manifest,
    queries.earlier_string_removal,
    queries.encoded_documents,
    queries.exact_copy_groups,
    queries.near_copy_components,
    queries.quality_scores,
    queries.repeated_passage_removal,
    queries.sharded_documents,
    queries.shared_openings,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.without_repeated_chunks,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
