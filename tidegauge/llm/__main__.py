"""Run a ready-made corpus query on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidegauge.llm import queries
from tidegauge.session import build_session

QUERIES = (
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.document_languages,
    queries.katz_scores,
    queries.license_matches,
    queries.bpe_round_trip,
    queries.packed_documents,
    queries.token_file_round_trip,
    queries.document_shards,
    queries.nearest_vectors,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser(prog="tidegauge.llm", description=__doc__)
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in QUERIES:
        subcommand = subcommands.add_parser(query.__name__, help=query.__doc__)
        subcommand.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subcommand.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subcommand.set_defaults(query=query)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and write its result as Parquet."""
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    run(build_session(f"tidegauge {arguments.name}"), arguments)
