"""Load the small and large datasets into a database and compute control totals."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.session import run_concurrently
from reeltally.sources.warehouse import (
    LARGE_MOVIES_TABLE,
    LARGE_REVIEWS_TABLE,
    MOVIES_TABLE,
    REVIEWS_TABLE,
    CsvTable,
    Warehouse,
)

SMALL_DATASET_TABLES = (MOVIES_TABLE, REVIEWS_TABLE)
LARGE_DATASET_TABLES = (LARGE_MOVIES_TABLE, LARGE_REVIEWS_TABLE)


def load_tables(
    warehouse: Warehouse, tables: Sequence[CsvTable], paths: Sequence[str]
) -> None:
    """Overwrite each table with the data at its corresponding path."""
    load_tasks = [
        partial(warehouse.load, *source) for source in zip(tables, paths, strict=True)
    ]
    run_concurrently(warehouse.spark, *load_tasks)


def load_warehouse(
    spark: SparkSession,
    database: str,
    movies_path: str,
    reviews_path: str,
    large_movies_path: str,
    large_reviews_path: str,
    location: str | None = None,
) -> Warehouse:
    """Create the database if it does not exist and overwrite all four tables from their paths."""
    warehouse = Warehouse(spark, database)
    warehouse.create(location)
    load_tables(
        warehouse,
        (*SMALL_DATASET_TABLES, *LARGE_DATASET_TABLES),
        (movies_path, reviews_path, large_movies_path, large_reviews_path),
    )
    return warehouse


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-table control totals to reconcile a load with its source or another load."""
    table_totals = [
        _compute_table_totals(table, warehouse.read(table))
        for table in (*SMALL_DATASET_TABLES, *LARGE_DATASET_TABLES)
    ]
    return reduce(DataFrame.unionByName, table_totals)


def _compute_table_totals(table: CsvTable, df: DataFrame) -> DataFrame:
    # Empty fields are read as null, so this check also catches empty titles.
    is_incomplete = reduce(or_, map(F.isnull, table.columns))
    title_chars = F.length("title") if "title" in table.columns else F.lit(0)
    rating = F.col("rating") if "rating" in table.columns else F.lit(0.0)
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        F.zeroifnull(F.sum(title_chars)).alias("title_chars"),
        F.zeroifnull(F.sum(rating)).alias("rating_sum"),
    )
