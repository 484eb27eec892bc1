"""Command-line interface for the training-data operators, with one subcommand per full-table query."""

import argparse
import inspect
from collections.abc import Sequence

from hallscope.llm import queries
from hallscope.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="hallscope.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result here as Parquet instead of showing it",
        )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
