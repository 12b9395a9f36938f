"""Command-line interface: ``python -m tablemates.llm <job> <input folder> [options]``."""

from tablemates.cli import main
from tablemates.llm import queries

JOBS = (
    queries.piece_encoding,
    queries.unigram_encoding,
    queries.token_counts,
    queries.unigram_token_counts,
    queries.line_dedup,
    queries.personal_data,
    queries.edit_fingerprints,
    queries.source_mix,
    queries.host_quality,
    queries.chat_formatting,
    queries.perplexity_quality,
    queries.jaccard_join,
    queries.benchmark_search,
    queries.token_files,
    queries.source_divergence,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
