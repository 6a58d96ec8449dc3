"""Run one corpus operator over a data folder, and write its result per row as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starsift.llm import queries
from starsift.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(prog="python -m starsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="operator")
    for name, query in QUERIES.items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "data_dir", help="folder with documents.parquet and the other tables"
        )
        command.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
