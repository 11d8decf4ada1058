"""Run a predefined corpus query: ``python -m epitally.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from epitally.llm import queries
from epitally.session import get_session

QUERIES = (
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write the full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m epitally.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = get_session(f"epitally {arguments.query.__name__}")
    arguments.query(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
