"""Write the result of a corpus query: `python -m covisit.llm NAME --tables FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from covisit.llm import queries
from covisit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="covisit.llm", description="Write the result of a corpus query as Parquet."
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(f"covisit {args.name}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
