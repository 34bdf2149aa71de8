"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from pyspark.errors import PySparkException

from reeltally.commands import COMMANDS
from reeltally.queries import named_queries
from reeltally.session import build_session

# Help text, keyed by command parameter name.
_HELP = {
    "archived": "the saved report to compare against",
    "as_text": "write ordered tab-separated files; a null title prints as NULL, a tab as a space",
    "average_above": "a top-rated movie averages more than this (default: %(default)s)",
    "catalog": "the movies table, as Parquet; of the stream kinds, only top_rated needs it",
    "count_above": "a top-rated movie has more reviews than this (default: %(default)s)",
    "current": "the saved report to check",
    "data_dir": "the folder of Parquet tables: movies.parquet, ratings.parquet and so on",
    "database": "a database of the session's catalog",
    "edition": "its number, from 1; an edition that is published already is left alone",
    "folder": "where the job keeps its tables and progress from run to run",
    "inbox": "the folder where files land: rating CSV for counts, else feed Parquet",
    "interval": "keep watching, with a batch this often, such as '5 minutes'",
    "kind": "what the stream keeps current",
    "large": "use the large tables",
    "location": "the folder of a new database",
    "many_files": "write ordered files in parallel instead of one file",
    "min_files": "write at least this many files (default: %(default)s)",
    "movies": "movie CSV files: a file, folder or pattern",
    "movies_large": "the movie CSV files of the large data set",
    "name": "a name that `reeltally list` shows",
    "output": "a new folder for the result",
    "ratings": "rating CSV files: a file, folder or pattern",
    "ratings_large": "the rating CSV files of the large data set",
    "report": "which of the two reports",
    "requests": "a Parquet table with the user_id of everyone to erase",
    "rows_per_file": "put at most this many rows in a file (default: %(default)s)",
    "seed": "the same seed chooses the same raters (default: %(default)s)",
    "share": "the share of raters to keep (default: %(default)s)",
    "strict": "fail on an unusable line instead of setting it aside",
    "unsorted": "a new folder for the lines before sorting",
    "updates_inbox": "the folder where catalog updates land as Parquet files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in named_queries().items():
            print(f"{name:<31}{query.__doc__}")
        return 0

    handler = args.pop("run")
    try:
        handler(build_session(f"reeltally {command}"), **args)
    except (OSError, ValueError, RuntimeError, PySparkException) as error:
        print(f"{command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltally", description="Movie-rating reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler in COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    subparsers.add_parser("list", help="Show the named queries and what each returns.")
    return parser


def _add_argument(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add `parameter` as an option if it has a default, otherwise as a positional argument."""
    annotation = parameter.annotation
    kwargs = {"help": _HELP[parameter.name]}
    if get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    elif annotation is bool:
        kwargs["action"] = "store_true"
    elif annotation in (int, float):
        kwargs["type"] = annotation

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(option, default=parameter.default, **kwargs)
