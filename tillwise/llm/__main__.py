"""CLI for the corpus queries: ``python -m tillwise.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillwise.llm.queries import QUERIES
from tillwise.session import session_builder
from tillwise.sources.parquet import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query against a data directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "tillwise.llm", description="Corpus queries on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument("output", help="where to store the result")
        subparser.set_defaults(query=query)
    parser.epilog = "Queries: " + ", ".join(subparsers.choices)
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    write_parquet(args.query(spark, args.data_dir), args.output).show()


if __name__ == "__main__":
    main()
