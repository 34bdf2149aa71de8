"""Deduplicate lines across documents to remove boilerplate such as menus, banners and footers."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.corpus import (
    drop_null_doc_ids,
    repartition_if_small,
    select_texts,
    sanitize_text,
)
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace, materialize

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedupe_lines(
    documents: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each row.

    Text is split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and
    A-Z lowercased. If a key has at least `min_chars` characters and appears in at least
    `min_documents` documents, its lines are kept only in the document with the smallest id.

    A null or empty text counts as one empty line. Lines repeated only within a document, or across
    rows with the same id, are kept.
    """
    return _rebuild_documents(select_texts(documents), min_documents, min_chars).drop(
        "row"
    )


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Deduplicate `text` as in `dedupe_lines`, preserving all other columns."""
    rebuilt = _rebuild_documents(drop_null_doc_ids(documents), min_documents, min_chars)
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("text"))
    )
    return rebuilt.select(row.alias("row")).select("row.*")


def _rebuild_documents(
    documents: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    duplicate_positions = _find_duplicate_positions(
        select_texts(documents), min_documents, min_chars
    )
    keyed_rows = documents.select(
        "doc_id", _text_fingerprint(sanitize_text()), F.struct("*").alias("row")
    )
    # Both sides come straight from a scan, so AQE can split partitions skewed by identical rows.
    joined = keyed_rows.join(duplicate_positions, ["doc_id", "variant"], "left")

    text = sanitize_text("row.text")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    rebuilt = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    return joined.withColumn("lines", F.split(text, "\n")).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(rebuilt, text).alias("text"),
        "row",
    )


def _find_duplicate_positions(
    corpus: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the line `positions` to drop from each text. Only 128-bit hashes are shuffled."""
    # Fingerprint in a separate `select`, or the full text would be rehashed for each exploded line.
    fingerprinted = repartition_if_small(corpus).select(
        "*", _text_fingerprint(F.col("text"))
    )
    lines = fingerprinted.select(
        "doc_id", "variant", F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    keys = stripped.filter(F.length("line") >= min_chars).withColumn(
        "key", _lower_ascii("line")
    )
    hashes = dict(
        zip(
            _HASH_COLUMNS, (F.xxhash64("key"), F.xxhash64(F.lit(1), "key")), strict=True
        )
    )

    with Workspace(corpus.sparkSession) as workspace:
        hashed = workspace.save(keys.withColumns(hashes).drop("line", "key"))
        duplicate_hashes = (
            hashed.groupBy(*_HASH_COLUMNS)
            .agg(
                F.count_distinct("doc_id").alias("holders"),
                F.min("doc_id").alias("keeper"),
            )
            .filter(F.col("holders") >= max(min_documents, 2))
        )
        duplicates = balanced_join(
            hashed, workspace.save(duplicate_hashes), _HASH_COLUMNS
        )
        lines_to_drop = duplicates.filter(F.col("doc_id") != F.col("keeper")).groupBy(
            "doc_id", "variant"
        )
        return materialize(lines_to_drop.agg(F.collect_set("at").alias("positions")))


def _text_fingerprint(text: Column) -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return F.xxhash64(text).alias("variant")


def _lower_ascii(column_name: str) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but is only safe for pure ASCII strings."""
    translated = F.translate(
        column_name, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(
        F.octet_length(column_name) == F.length(column_name), F.lower(column_name)
    ).otherwise(translated)
