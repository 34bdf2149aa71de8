"""Corpus loading and input normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.bloom import bloom_anti_join
from reeltally.session import estimated_bytes
from reeltally.sources.scratch import materialize

# Within this per-core size range, a table with few files is worth repartitioning to use all cores.
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 8 << 20

# The default Arrow batch size uses about 200 MB of off-heap buffers per task.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop null `doc_id` rows. Every operator calls this, so it also limits Arrow batch size."""
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return documents.filter(F.col("doc_id").isNotNull())


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, both guaranteed non-null."""
    return drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, discarding punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across cores. Larger ones have enough splits to skip a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if size_bytes > num_cores * _MAX_BYTES_PER_TASK:
        return df
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(len(df.inputFiles()), 1)
        else df
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join the documents against `excluded_df` on `doc_id`, preserving all columns."""
    doc_id = F.col("doc_id").cast("long")
    keyed_df = drop_null_doc_ids(documents).select(doc_id, F.struct("*").alias("row"))
    # Materialize the IDs for an accurate size estimate, which determines how much text is shuffled.
    excluded_ids_df = materialize(excluded_df.select(doc_id).distinct())
    return bloom_anti_join(keyed_df, excluded_ids_df, "doc_id").select("row.*")
