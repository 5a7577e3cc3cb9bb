"""Catalog tables over the written store and warehouse folders.

Parquet tables in Spark's catalog accept the declared schemas, but not their
keys: primary keys, references, NOT NULL and VARCHAR lengths are not
enforced, which is why loads run the check jobs before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import small_frame

# Column definitions of the operational store.
STORE_COLUMNS = {
    "store_region": "region_id BIGINT, region STRING",
    "store_city": "city_id BIGINT, city STRING, state STRING, region_id BIGINT",
    "store_customer": "customer_id BIGINT, customer_name STRING, city_id BIGINT",
    "store_order": ("order_id BIGINT, order_number STRING, sales DECIMAL(18,4), discount DECIMAL(18,4), "
                    "profit DECIMAL(18,4), order_date DATE, customer_id BIGINT, sub_category_id BIGINT"),
}

# Column definitions of the star schema.
WAREHOUSE_COLUMNS = {
    "dim_category": "sub_category_id BIGINT, sub_category STRING, category STRING",
    "dim_customer": "customer_id BIGINT, customer_name STRING, city STRING, state STRING, region STRING",
    "dim_date": ("date_id INT, full_date DATE, day_of_week BIGINT, day_of_month BIGINT, day_of_year BIGINT, "
                 "day_name STRING, day_abbrev STRING, weekday_flag TINYINT, week_of_year BIGINT, "
                 "week_overall BIGINT, week_begin DATE, month BIGINT, month_overall BIGINT, "
                 "month_name STRING, month_abbrev STRING, quarter BIGINT, year BIGINT"),
    "fact_order": ("order_id BIGINT, date_id INT, customer_id BIGINT, sub_category_id BIGINT, "
                   "order_number STRING, sales DECIMAL(18,4), discount DECIMAL(18,4), profit DECIMAL(18,4)"),
}


def create_tables(spark: SparkSession, database: str, locations: dict[str, str],
                  columns: dict[str, str]) -> DataFrame:
    """Create ``database`` and a parquet table per entry of ``locations`` if absent.

    Returns the catalog's column listing of the created tables:
    table_name, column_name, data_type.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, path in locations.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns[name]}) "
                  f"USING parquet LOCATION '{path}'")
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType))
    return small_frame(spark, rows, "table_name string, column_name string, data_type string")
