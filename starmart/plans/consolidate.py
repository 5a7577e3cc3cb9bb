"""Merge store members that differ only in spelling or id, level by level.

Merged regions decide which cities are the same, and merged cities decide which
customers are. Every group keeps its smallest id, so a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import fold_case_and_form
from starmart.sources.sinks import write_table


def surviving_ids(rows: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """``rows`` plus ``kept_<id_col>``: the smallest id with the same ``keys``, or the row's own when one is null."""
    groups = (rows.dropna(subset=keys).groupBy(*keys).agg(F.min(id_col).alias("_kept")))
    return rows.join(groups, keys, "left").select(
        *rows.columns, F.coalesce("_kept", id_col).alias(f"kept_{id_col}"))


def consolidate_members(spark: SparkSession, store: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write store_region, store_city, store_customer and store_order under ``target_dir``: surviving members
    only, with surviving parents, and every order under its surviving customer.

    Texts count as equal when only surrounding white space, Unicode form or case
    differ. A member with a missing text merges with no other. Returns, per stored
    customer, the ids that survive and its order lines.
    """
    regions = surviving_ids(store["store_region"].withColumn("_region", fold_case_and_form(F.col("region"))),
                            "region_id", ["_region"])
    parents = regions.select("region_id", "kept_region_id").distinct()
    cities = store["store_city"].join(parents, "region_id", "left").withColumns({
        "kept_region_id": F.coalesce("kept_region_id", "region_id"),
        "_city": fold_case_and_form(F.col("city")), "_state": fold_case_and_form(F.col("state"))})
    cities = surviving_ids(cities, "city_id", ["_city", "_state", "kept_region_id"])
    places = cities.select("city_id", "kept_city_id", "kept_region_id").distinct()
    customers = store["store_customer"].join(places, "city_id", "left").withColumns({
        "kept_city_id": F.coalesce("kept_city_id", "city_id"), "_name": fold_case_and_form(F.col("customer_name"))})
    customers = surviving_ids(customers, "customer_id", ["_name", "kept_city_id"])

    write_table(regions.where("region_id = kept_region_id").select("region_id", "region"), f"{target_dir}/store_region")
    write_table(cities.where("city_id = kept_city_id").select(
        "city_id", "city", "state", F.col("kept_region_id").alias("region_id")), f"{target_dir}/store_city")
    lines = store["store_order"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_lines"))
    members = customers.join(lines, "customer_id", "left").select(
        "customer_id", "customer_name", "kept_customer_id", "kept_city_id", "kept_region_id",
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"))
    write_table(members, f"{target_dir}/members")
    members = spark.read.parquet(f"{target_dir}/members")
    write_table(members.where("customer_id = kept_customer_id").select(
        "customer_id", "customer_name", F.col("kept_city_id").alias("city_id")), f"{target_dir}/store_customer")
    # Few customers merge, so the orders meet a short list.
    merged = members.where("customer_id <> kept_customer_id").select("customer_id", "kept_customer_id")
    orders = store["store_order"]
    write_table(orders.join(merged, "customer_id", "left")
                .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(*orders.columns),
                f"{target_dir}/store_order")
    return members.drop("customer_name")
