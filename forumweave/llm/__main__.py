"""Run one operator on a corpus directory: ``python -m forumweave.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from forumweave.llm import queries
from forumweave.session import build_session

_JOBS = (
    queries.repetition_verdicts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.document_token_counts,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(prog="forumweave.llm", description=queries.__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data", help="a folder with documents.parquet and its companions"
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
