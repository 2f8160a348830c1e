"""Run one ready-made corpus query over an input folder and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from daybook.llm import queries
from daybook.session import build_session
from daybook.sources.parquet import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, which has one subcommand per query."""
    parser = argparse.ArgumentParser(prog="python -m daybook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("--data", required=True, metavar="FOLDER")
            subparser.add_argument(
                "--output", required=True, help="a new Parquet folder"
            )
    args = parser.parse_args(argv)
    write_parquet(args.query(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
