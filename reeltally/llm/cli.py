"""CLI that runs one operator with Parquet input and output. Exits with status 1 on job failure."""

import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.language_id import identify_languages, learn_profiles
from reeltally.llm.license_scan import scan_licenses
from reeltally.llm.line_dedup import drop_repeated_lines
from reeltally.llm.near_duplicates import drop_near_duplicates
from reeltally.llm.neighbors import build_index, find_nearest_neighbors
from reeltally.llm.packing import pack_documents, build_padded_sequences
from reeltally.llm.quality import drop_low_quality
from reeltally.llm.repeated_passages import remove_repeated_passages
from reeltally.llm.secret_scan import find_secrets
from reeltally.session import build_session
from reeltally.sources.filesystem import fail_if_exists


class Command(NamedTuple):
    """A CLI subcommand. `run` takes one DataFrame per entry in `tables`."""

    run: Callable[..., DataFrame]
    purpose: str
    tables: tuple[str, ...] = ("documents",)


def _run_language_id(documents: DataFrame, examples: DataFrame) -> DataFrame:
    return identify_languages(documents, learn_profiles(examples))


def _run_packing(documents: DataFrame) -> DataFrame:
    return build_padded_sequences(pack_documents(documents))


def _run_neighbor_search(embeddings: DataFrame, queries: DataFrame) -> DataFrame:
    return find_nearest_neighbors(build_index(embeddings), queries)


COMMANDS = {
    "drop-junk": Command(drop_low_quality, "Keep the documents that read as prose."),
    "drop-lines": Command(
        drop_repeated_lines, "Leave a shared line only in its first document."
    ),
    "drop-copies": Command(
        drop_near_duplicates, "Keep one of each group of near copies."
    ),
    "drop-leaks": Command(
        drop_contaminated,
        "Keep the documents without a test item.",
        ("documents", "benchmark"),
    ),
    "cut-passages": Command(
        remove_repeated_passages, "Cut what an earlier document holds too."
    ),
    "secrets": Command(find_secrets, "List the spans of each document's credentials."),
    "licenses": Command(scan_licenses, "List the licenses that each document holds."),
    "languages": Command(
        _run_language_id, "Tell each document's language.", ("documents", "examples")
    ),
    "pack": Command(
        _run_packing, "Tokenize the documents into padded sequences of 1,024."
    ),
    "neighbors": Command(
        _run_neighbor_search, "Find each query's 20 nearest.", ("embeddings", "queries")
    ),
}

_TABLE_COLUMNS = {
    "documents": "doc_id and text",
    "benchmark": "item_id and text",
    "examples": "doc_id, text and its known lang",
    "embeddings": "vec_id and embedding",
    "queries": "vec_id and embedding",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    command = COMMANDS[args.command]
    try:
        spark = build_session(f"reeltally {args.command}")
        fail_if_exists(spark, args.output)
        input_dfs = [spark.read.parquet(getattr(args, name)) for name in command.tables]
        command.run(*input_dfs).write.parquet(args.output)
    except (OSError, ValueError, RuntimeError, PySparkException) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltally.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (_, purpose, tables) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        for table in tables:
            subparser.add_argument(
                table, help=f"a Parquet table with {_TABLE_COLUMNS[table]}"
            )
        subparser.add_argument("output", help="a new folder for the result")
    return parser
