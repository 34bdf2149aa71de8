"""Detect benchmark contamination in documents using only DataFrame operations.

A short item has near-zero Jaccard similarity with a long document that contains it, so signatures
are not compared directly. Instead, each item's bottom-k MinHash sketch is matched against all of a
document's shingle hashes. A minimum hash matches with probability equal to the containment,
regardless of document length.

Items are bucketed by size. Each bucket derives k from its maximum item size: one more than the
number of shingles a matching document may lack. This keeps sketches small for short items, avoids
false negatives, and excludes documents too short to match a bucket. Candidates are then verified
by exact shingle containment.

Shingles shared by multiple items are ranked last. This keeps a common benchmark prompt out of the
sketches, where it would pair every item with every document that quotes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.bloom import bloom_semi_join, bloom_prefilter
from reeltally.llm.corpus import (
    tokenize_words,
    repartition_if_small,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace, materialize

# Half of an item is enough to leak it, and may be all that remains after line deduplication.
MIN_CONTAINMENT = 0.5

_PARTITIONS_PER_DOUBLING = 4


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return distinct (`doc_id`, `item_id`) pairs with `containment` of at least `min_containment`.

    Containment is the fraction of an item's distinct word shingles found in the document, ignoring
    case, punctuation and whitespace. `benchmark` must have `item_id` and `text` columns.

    Items with a null ID or too few words for one shingle never match, nor does null or empty text.
    When multiple rows share an ID, the maximum containment is used.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment in (0, 1]"
        )
    corpus_df = select_texts(documents)
    with Workspace(documents.sparkSession) as workspace:
        valid_items_df = benchmark.filter(F.col("item_id").isNotNull())
        items_df = workspace.save(
            _select_shingle_hashes(
                valid_items_df, "item_id", shingle_words, "wanted"
            ).distinct()
        )
        sketches_df = workspace.save(
            _build_sketches(
                _sort_hashes_by_frequency(workspace, items_df), min_containment
            )
        )

        hashes_df = _explode_shingle_hashes(
            repartition_if_small(corpus_df), shingle_words
        )
        prefiltered_df = workspace.save(bloom_prefilter(hashes_df, sketches_df, "hash"))
        hits_df = balanced_join(prefiltered_df, sketches_df, "hash").filter(
            F.col("size") >= F.col("least_size")
        )
        candidates_df = workspace.save(hits_df.select("doc_id", "item_id").distinct())

        candidate_docs_df = bloom_semi_join(corpus_df, candidates_df, "doc_id")
        doc_shingles_df = workspace.save(
            _select_shingle_hashes(candidate_docs_df, "doc_id", shingle_words, "held")
        )
        pairs_df = balanced_join(candidates_df, items_df, "item_id").join(
            doc_shingles_df, "doc_id"
        )
        containment = F.try_divide(
            F.size(F.array_intersect("held", "wanted")), F.size("wanted")
        )
        scores_df = pairs_df.groupBy("doc_id", "item_id").agg(
            F.max(containment).alias("containment")
        )
        return materialize(scores_df.filter(F.col("containment") >= min_containment))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop documents that match any benchmark item."""
    matches_df = find_benchmark_matches(
        documents, benchmark, shingle_words, min_containment
    )
    return exclude_documents(documents, matches_df)


def _sort_hashes_by_frequency(workspace: Workspace, items_df: DataFrame) -> DataFrame:
    """Sort each item's `wanted` hashes by ascending frequency across items, then by value."""
    item_keys = ["item_id", "variant"]
    hashes_df = items_df.withColumn("variant", F.xxhash64("wanted"))
    hashes_df = hashes_df.select(*item_keys, F.explode("wanted").alias("hash"))
    counts_df = hashes_df.groupBy("hash").agg(F.count("*").alias("holders"))
    with_counts_df = balanced_join(
        hashes_df,
        workspace.save(counts_df.filter(F.col("holders") > 1)),
        "hash",
        "left",
    )
    ranked_hashes = F.sort_array(
        F.collect_list(F.struct(F.zeroifnull("holders"), "hash"))
    )
    return with_counts_df.groupBy(*item_keys).agg(ranked_hashes["hash"].alias("wanted"))


def _build_sketches(items_df: DataFrame, min_containment: float) -> DataFrame:
    """Return each item's first k hashes and its bucket's minimum document size, `least_size`."""
    size = F.size("wanted")
    size_bucket = F.floor(F.log2(size) * _PARTITIONS_PER_DOUBLING)
    min_size = F.floor(F.pow(2.0, size_bucket / _PARTITIONS_PER_DOUBLING))
    max_size = F.ceil(F.pow(2.0, (size_bucket + 1) / _PARTITIONS_PER_DOUBLING))
    sketch_size = max_size - F.floor(max_size * min_containment) + 1
    return items_df.select(
        "item_id",
        F.floor(min_size * min_containment).alias("least_size"),
        F.explode(F.slice("wanted", 1, sketch_size)).alias("hash"),
    )


def _explode_shingle_hashes(corpus_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle with its `hash` and the document's shingle count, `size`."""
    tokenized_df = corpus_df.select(
        "doc_id", tokenize_words(F.col("text")).alias("words")
    )
    size = (F.size("words") - shingle_words + 1).alias("size")
    with_size_df = tokenized_df.select("doc_id", size, "words")
    shingles_df = with_size_df.select(
        "doc_id", "size", F.explode(_build_shingles(shingle_words)).alias("shingle")
    )
    return shingles_df.select("doc_id", "size", F.xxhash64("shingle").alias("hash"))


def _select_shingle_hashes(
    df: DataFrame, key: str, shingle_words: int, output_column: str
) -> DataFrame:
    """Select `key` and an array of the text's distinct shingle hashes as `output_column`."""
    tokenized_df = df.select(key, tokenize_words(sanitize_text()).alias("words"))
    hashes = F.transform(
        _build_shingles(shingle_words), lambda shingle: F.xxhash64(shingle)
    )
    return tokenized_df.select(key, F.array_distinct(hashes).alias(output_column))


def _build_shingles(shingle_words: int) -> Column:
    """Build an array of structs, one per window of `shingle_words` tokens in the `words` column."""
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    return F.arrays_zip(
        *[F.slice("words", offset + 1, num_shingles) for offset in range(shingle_words)]
    )
