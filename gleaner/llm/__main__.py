"""Write one corpus report for a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from gleaner.llm import queries
from gleaner.session import build_session

REPORTS = (
    queries.embedding_duplicates,
    queries.repeated_word_runs,
    queries.repeated_byte_runs,
    queries.near_duplicate_documents,
    queries.secret_findings,
    queries.benchmark_overlap,
    queries.document_quality,
    queries.document_toxicity,
    queries.packed_documents,
    queries.document_token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gleaner.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        command = subparsers.add_parser(report.__name__, help=report.__doc__)
        command.add_argument("data_dir")
        command.add_argument("output", help="a new Parquet table")
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"gleaner {args.report.__name__}")
    args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
