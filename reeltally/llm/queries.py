"""Run each operator on the full tables in a data directory, reducing large outputs to hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.corpus import read_corpus_table
from reeltally.llm.decontamination import find_benchmark_matches
from reeltally.llm.language_id import identify_languages, learn_profiles
from reeltally.llm.license_scan import scan_licenses
from reeltally.llm.line_dedup import dedupe_lines
from reeltally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from reeltally.llm.neighbors import build_index, find_nearest_neighbors
from reeltally.llm.packing import pack_documents
from reeltally.llm.quality import score_quality
from reeltally.llm.repeated_passages import remove_repeated_passages
from reeltally.llm.secret_scan import RULES, find_secrets


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 80% similarity of four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without ground-truth labels."""
    return score_quality(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with each benchmark item they contain."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(_read_documents(spark, data_dir), benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES],
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and a hash of the kept text."""
    deduped_df = dedupe_lines(_read_documents(spark, data_dir))
    return deduped_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from a two-thirds training split."""
    documents = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return byte counts and a hash of the kept text."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
