"""Read the landed extract and the operational store from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ["store_region", "store_city", "store_customer", "store_order"]
MASTER_TABLES = ["category_master", "subcategory_master"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sales extract: row_pos, the eleven data columns, extract_file, loaded_at."""
    return read_table(spark, data_dir, "sales_extract")


def read_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The operational store and master files, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in STORE_TABLES + MASTER_TABLES}
