"""Detect licenses using the Dice coefficient over word bigrams, with DataFrame operations only.

A notice is a small part of its document, so the full text, its paragraphs, lines and sentences are
each compared with the templates. Two exact bounds prune nearly all comparisons. To reach a
coefficient of at least t, a passage must

- share t / (2 - t) of a template's bigrams, so it must overlap any subset larger than the remaining
  fraction (prefix filter). Texts and passages with none of these distinctive bigrams are skipped.
- have between t / (2 - t) and (2 - t) / t times as many bigrams (length filter). Templates are
  exploded to one row per allowed size, and passages are joined to them on size.

A notice may also be embedded in a longer sentence, so each template is also compared with sliding
windows of its own length. By the first bound, only windows with enough of its bigrams are scored.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.llm.corpus import tokenize_words, repartition_if_small, select_texts
from reeltally.llm.license_templates import standard_templates
from reeltally.operators.skew import balanced_join
from reeltally.sources.lines import compute_once
from reeltally.sources.scratch import Workspace, materialize

# The templates are broadcast, so their total size in characters is capped.
MAX_TEMPLATE_CHARS = 16 << 20

# Separator regex per passage type. In comments, a line with only comment markers counts as blank.
_SEPARATORS = {
    "paragraph": r"\n[ \t\r]*+\n",
    "paragraph of a comment": r"\n[^\p{L}\p{N}\n]*+\n",
    "line": r"\n",
    "sentence within a line": r"[.!?]\s|\n",
    "sentence over several lines": r"[.!?]\s|\n[^\p{L}\p{N}\n]*+\n",
}

# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-9


def find_license_passages(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each matching `passage` per `doc_id` with its most similar `license`, including ties.

    `dice` is the Dice coefficient and `shared` is the number of common bigrams. `templates` holds
    (license, text) pairs. Matching ignores case and punctuation, and treats "licence" as "license".
    A text or template with fewer than two words matches nothing.
    """
    templates_df = _build_template_table(documents.sparkSession, templates, min_dice)
    return _match_passages(
        _filter_candidate_texts(documents, templates_df), templates_df, min_dice
    ).drop("bigrams")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the primary `license`, its best `dice` and all `licenses` for each row.

    Licenses are matched by passage, as in `find_license_passages`, and by sliding window over the
    text. The primary license has the most matching bigrams, with ties broken by name. A document
    with no match, including a null or empty one, gets nulls and an empty list. Rows that share an
    id each get the licenses found across all of that id's texts.
    """
    templates_df = _build_template_table(documents.sparkSession, templates, min_dice)
    with Workspace(documents.sparkSession) as workspace:
        candidate_texts = repartition_if_small(
            workspace.save(_filter_candidate_texts(documents, templates_df))
        )
        passages = workspace.save(
            _match_passages(candidate_texts, templates_df, min_dice).drop("passage")
        )
        windows = _drop_covered_windows(
            _match_windows(candidate_texts, templates_df, min_dice), passages
        )
        licenses_by_doc = materialize(
            passages.unionByName(windows)
            .groupBy("doc_id", "license")
            .agg((-F.sum("shared")).alias("weakness"), F.max("dice").alias("dice"))
            .select("doc_id", F.struct("weakness", "license", "dice").alias("found"))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("found")).alias("found"))
        )
    rows = balanced_join(
        select_texts(documents).select("doc_id"), licenses_by_doc, "doc_id", "left"
    )
    primary_match = F.get("found", 0)
    return rows.select(
        "doc_id",
        primary_match["license"].alias("license"),
        primary_match["dice"].alias("dice"),
        F.coalesce("found.license", F.array()).alias("licenses"),
    )


def _filter_candidate_texts(documents: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep texts with a distinctive bigram. A plain filter would be pushed below the repartition."""
    text_if_candidate = F.when(
        _has_distinctive_bigram(_hash_bigrams(F.col("text")), templates_df),
        F.array("text"),
    )
    return repartition_if_small(select_texts(documents)).select(
        "doc_id", F.explode(text_if_candidate).alias("text")
    )


def _match_passages(
    candidate_texts: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Return the `find_license_passages` rows along with each passage's distinct `bigrams`."""
    allowed_sizes = templates_df.select(
        "template", F.explode(F.sequence("least", "most")).alias("size")
    )
    splits = [
        F.array("text"),
        *[F.split("text", separator) for separator in _SEPARATORS.values()],
    ]
    passages = (
        candidate_texts.select(
            "doc_id", F.explode(F.array_distinct(F.concat(*splits))).alias("passage")
        )
        .withColumn("bigrams", F.array_distinct(_hash_bigrams(F.col("passage"))))
        .filter(_has_distinctive_bigram(F.col("bigrams"), templates_df))
        .withColumn("size", F.size("bigrams"))
    )
    matches = (
        passages.join(F.broadcast(allowed_sizes), "size")
        .join(F.broadcast(templates_df), "template")
        .withColumn("shared", F.size(F.array_intersect("bigrams", "wording")))
        .withColumn("dice", 2 * F.col("shared") / (F.col("size") + F.size("wording")))
        .filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", "bigrams", "license")
        .agg(
            F.min("passage").alias("passage"),
            F.max(F.struct("dice", "shared")).alias("best"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("doc_id", "bigrams").orderBy(F.desc("best.dice"))
    )
    best_matches = matches.withColumn("place", rank).filter(F.col("place") == 1)
    return best_matches.select("doc_id", "passage", "license", "best.*", "bigrams")


def _match_windows(
    candidate_texts: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Return the best of any overlapping windows, with the `bigrams` each shares with its template.

    A window must contain a bigram that identifies the license. Otherwise "This work is licensed
    under the" would match regardless of what follows.
    """

    def window_bigrams(start: Column) -> Column:
        return F.array_distinct(F.slice("bigrams", start + 1, F.col("length")))

    def score_window(start: Column) -> Column:
        shared = F.size(F.array_intersect(window_bigrams(start), "wording"))
        dice = 2 * shared / (F.size(window_bigrams(start)) + F.size("wording"))
        return F.struct(dice.alias("dice"), shared.alias("shared"))

    def is_match(start: Column) -> Column:
        return F.arrays_overlap(window_bigrams(start), "naming") & (
            score_window(start)["dice"] >= min_dice
        )

    def build_match_struct(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            (start + F.col("length")).alias("end"),
            score_window(start).alias("fit"),
            F.array_except("wording", window_bigrams(start)).alias("missing"),
        )

    match_columns = F.inline(
        F.transform(F.filter(_window_starts(), is_match), build_match_struct)
    )
    matches = _find_template_hits(candidate_texts, templates_df).select(
        "doc_id", "text_hash", "template", match_columns
    )
    max_length = templates_df.agg(F.max("length")).first()[0] or 0
    # Resolve overlaps per template first, so a misaligned window cannot suppress an adjacent match.
    best_matches = _suppress_overlapping_windows(
        _suppress_overlapping_windows(matches, max_length, "template"), max_length
    )
    return best_matches.join(F.broadcast(templates_df), "template").select(
        "doc_id",
        "license",
        "fit.*",
        F.array_except("wording", "missing").alias("bigrams"),
    )


def _find_template_hits(
    candidate_texts: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Pair each text's `bigrams` with its candidate templates; `hits` holds the matching positions."""
    rows = compute_once(candidate_texts, {"bigrams": _hash_bigrams(F.col("text"))})
    known_bigrams = F.array_intersect(
        "bigrams", _collect_bigram_set(templates_df, "wording")
    )
    rows = compute_once(
        rows, {"known": known_bigrams, "text_hash": F.xxhash64("text")}
    ).drop("text")
    identifying_bigrams = templates_df.select(
        "template", F.explode("naming").alias("name")
    )
    hits = F.transform(
        "bigrams",
        lambda bigram, position: F.when(F.array_contains("wording", bigram), position),
    )
    candidates = (
        rows.withColumn("name", F.explode("known"))
        .join(F.broadcast(identifying_bigrams), "name")
        .join(F.broadcast(templates_df), "template")
        .filter(F.col("name") == F.array_min(F.array_intersect("naming", "known")))
        .filter(F.size(F.array_intersect("wording", "known")) >= F.col("least"))
    )
    return compute_once(candidates, {"hits": F.array_compact(hits)})


def _window_starts() -> Column:
    """Return the start offsets of windows with `least` or more hits, enumerated by first hit."""

    def starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = F.get("hits", index + F.col("least") - 1)
        min_start = F.greatest(
            F.get("hits", index - 1) + 1,
            last_required_hit - F.col("length") + 1,
            F.lit(0),
        )
        max_start = F.least(hit, F.size("bigrams") - F.col("length"))
        return F.when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            F.sequence(min_start, max_start),
        )

    return F.flatten(F.array_compact(F.transform("hits", starts_for_hit)))


def _suppress_overlapping_windows(
    windows: DataFrame, max_length: int, *keys: str
) -> DataFrame:
    """Drop windows that overlap a higher-scoring one with the same text and keys.

    Windows must be no longer than `max_length`.
    """

    def is_better_overlap(other: Column) -> Column:
        overlaps = (other["start"] < F.col("end")) & (F.col("start") < other["end"])
        return overlaps & (other["fit"] > F.col("fit"))

    window_spec = Window.partitionBy("doc_id", "text_hash", *keys).orderBy("start")
    range_frame = window_spec.rangeBetween(-max_length, max_length)
    nearby_windows = F.collect_set(F.struct("start", "end", "fit")).over(range_frame)
    return (
        windows.withColumn("rivals", nearby_windows)
        .filter(~F.exists("rivals", is_better_overlap))
        .drop("rivals")
    )


def _drop_covered_windows(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Deduplicate windows and drop those whose bigrams are all in a passage scoring no lower."""
    is_covered = (
        (F.col("window.doc_id") == F.col("passage.doc_id"))
        & (F.col("window.dice") <= F.col("passage.dice"))
        & (F.size(F.array_except("window.bigrams", "passage.bigrams")) == 0)
    )
    return (
        windows.distinct()
        .alias("window")
        .join(passages.alias("passage"), is_covered, "left_anti")
    )


def _has_distinctive_bigram(bigrams: Column, templates_df: DataFrame) -> Column:
    return (
        F.size(
            F.array_intersect(bigrams, _collect_bigram_set(templates_df, "telltales"))
        )
        > 0
    )


def _collect_bigram_set(templates_df: DataFrame, column_name: str) -> Column:
    return (
        templates_df.select(F.explode(column_name).alias("bigram"))
        .agg(F.collect_set("bigram"))
        .scalar()
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]] | None, min_dice: float
) -> DataFrame:
    """Extend `_build_template_bigrams` with the columns used to prune candidates.

    `telltales` holds the distinctive bigrams for the prefix filter, and `least` and `most` bound
    the bigram count of a match. `naming` holds the template's identifying bigrams: those that
    appear in the fewest licenses.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be in (0, 1]")
    templates_df = _build_template_bigrams(spark, templates)
    license_count = F.size(F.collect_set("license").over(Window.partitionBy("bigram")))
    identifying_bigrams = (
        templates_df.select("template", "license", F.explode("wording").alias("bigram"))
        .withColumn("licenses", license_count)
        .groupBy("template", "licenses")
        .agg(F.collect_list("bigram").alias("naming"))
        .groupBy("template")
        .agg(F.min_by("naming", "licenses").alias("naming"))
    )
    ratio = min_dice / (2 - min_dice)
    size = F.size("wording")
    min_size = F.ceil(size * ratio - _EPSILON).cast("int")
    max_size = F.floor(size / ratio + _EPSILON)
    bounds = {
        "least": min_size,
        "most": max_size,
        "telltales": F.slice("wording", 1, size - min_size + 1),
    }
    return materialize(
        templates_df.join(identifying_bigrams, "template").withColumns(bounds)
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]] | None
) -> DataFrame:
    """Return each `template` with its `license` and its distinct bigrams in `wording`.

    Bigrams are sorted by estimated rarity, rarest first. `length` counts them including duplicates.
    """
    templates = standard_templates() if templates is None else templates
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    parsed = F.from_json(
        F.lit(templates_json), "array<struct<license: string, text: string>>"
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("template", "row")
    )

    def hash_with_rarity(bigram: Column) -> Column:
        length_product = F.length(bigram["0"]) * F.length(bigram["1"])
        return F.struct(
            length_product.alias("rarity"), F.xxhash64(bigram).alias("bigram")
        )

    by_rarity = F.sort_array(
        F.transform(_word_bigrams(F.col("row.text")), hash_with_rarity), asc=False
    )
    distinct_bigrams = F.array_distinct(by_rarity["bigram"]).alias("wording")
    rows = rows.select(
        "template", "row.license", distinct_bigrams, F.size(by_rarity).alias("length")
    )
    return materialize(rows).filter(F.size("wording") > 0)


def _hash_bigrams(text: Column) -> Column:
    return F.transform(_word_bigrams(text), lambda bigram: F.xxhash64(bigram))


def _word_bigrams(text: Column) -> Column:
    """Return all pairs of adjacent words in the normalized text."""

    def to_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.arrays_zip(F.slice(words, 1, count), F.slice(words, 2, count))

    normalized = F.regexp_replace(text, r"(?i)licence", "license")
    # Bind the words to a lambda argument so the text is tokenized once, not once per reference.
    return F.transform(F.array(tokenize_words(normalized)), to_bigrams)[0]
