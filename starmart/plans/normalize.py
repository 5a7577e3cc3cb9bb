"""Split a flat sales extract into keyed entities.

Each entity is the set of distinct values of some extract columns (nulls
equal, text exact), numbered 1..N by the position of its first line. Parent
ids are fetched with null-safe lookups on the natural keys, which the
in-memory entity tables keep until the written copy drops them.

Region, city, category and subcategory stay small whatever the extract
size; customers and orders grow with it. Lines are shuffled with ids in
place of those members' texts, and the order rows meet the customers in one
skew-tolerant join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date
from starmart.operators.dedup import first_of_table_groups
from starmart.operators.joins import lookup
from starmart.operators.keys import first_seen, number_first_seen, number_rows
from starmart.schema import DATA_COLUMNS
from starmart.session import new_work_dir


def normalize_region(extract: DataFrame) -> DataFrame:
    """region_id, region: distinct regions numbered by first appearance."""
    return number_first_seen(extract, ["region"], "region_id").select("region_id", "region")


def normalize_city(extract: DataFrame, regions: DataFrame) -> DataFrame:
    """city_id, city, state, region (natural key kept), region_id."""
    cities = number_first_seen(extract, ["city", "state", "region"], "city_id")
    return lookup(cities, regions, ["region"], ["region_id"]).select(
        "city_id", "city", "state", "region", "region_id")


def normalize_customer(extract: DataFrame, cities: DataFrame) -> DataFrame:
    """customer_id, customer_name, city, region (natural key kept), city_id.

    The city is looked up by (city, region) only, so a (city, region) pair
    that exists under k states repeats the customer k times, once per city_id.
    """
    customers = number_first_seen(extract, ["customer_name", "city", "region"], "customer_id")
    return lookup(customers, cities, ["city", "region"], ["city_id"]).select(
        "customer_id", "customer_name", "city", "region", "city_id")


def normalize_category(extract: DataFrame) -> DataFrame:
    """category_id, category: distinct categories numbered by first appearance."""
    return number_first_seen(extract, ["category"], "category_id").select("category_id", "category")


def normalize_subcategory(extract: DataFrame, categories: DataFrame) -> DataFrame:
    """sub_category_id, sub_category, category (natural key kept), category_id."""
    pairs = number_first_seen(extract, ["category", "sub_category"], "sub_category_id")
    return lookup(pairs, categories, ["category"], ["category_id"]).select(
        "sub_category_id", "sub_category", "category", "category_id")


def distinct_lines(extract: DataFrame, shared_cols: list[str] | None = None) -> DataFrame:
    """Extract lines with repeats of an earlier line (all eleven data columns) removed.

    With ``shared_cols``, lines that share these columns with no other line may be left out.
    """
    return first_of_table_groups(extract, DATA_COLUMNS, "row_pos", shared_cols)


@dataclass
class SourceTables:
    """The six entities, each with the natural-key columns lookups need."""

    region: DataFrame
    city: DataFrame
    customer: DataFrame
    category: DataFrame
    sub_category: DataFrame
    order: DataFrame

    # Columns written for each entity (natural keys of parents dropped).
    WRITTEN = {
        "region": ["region_id", "region"],
        "city": ["city_id", "city", "state", "region_id"],
        "customer": ["customer_id", "customer_name", "city_id"],
        "category": ["category_id", "category"],
        "sub_category": ["sub_category_id", "sub_category", "category_id"],
        "order": ["order_id", "order_number", "sales", "discount", "profit", "order_date",
                  "customer_id", "sub_category_id"],
    }
    ID_COLUMN = {
        "region": "region_id", "city": "city_id", "customer": "customer_id",
        "category": "category_id", "sub_category": "sub_category_id", "order": "order_id",
    }

    def written(self, name: str) -> DataFrame:
        return getattr(self, name).select(*self.WRITTEN[name])

    def names(self) -> list[str]:
        return list(self.WRITTEN)


# The source identifies a customer by (name, city, region) and looks the city
# up by (city, region); a city name under two states of one region then
# repeats customer ids. Adding state to both removes that ambiguity.
SOURCE_CUSTOMER_KEYS = ["customer_name", "city", "region"]
STRICT_CUSTOMER_KEYS = ["customer_name", "city", "state", "region"]


# A line with the ids of its place and product instead of their texts; equal when all data columns are.
LINE_COLUMNS = ["order_number", "customer_name", "order_date", "sales", "discount", "profit", "city_id", "sub_category_id"]


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in the new folder ``path``, packed tightly since it is read only a few times, and read it back."""
    df.write.mode("error").option("compression", "zstd").parquet(path)
    # The schema is given, so an empty input (no files written) reads back as empty.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def normalize_all(extract: DataFrame, customer_keys: list[str] | None = None,
                  work_dir: str | None = None) -> SourceTables:
    """Build all six entities; each line is shuffled to be deduplicated, numbered and given its customer.

    Places and products are few, so they are numbered first and written under
    ``work_dir`` (default: a fresh folder under the checkpoint folder). Their
    ids then take the place of five texts in every line before lines move.
    The distinct lines, which become the orders, are written to ``lines``
    there with the position of the first copy and the number of ``copies``.
    """
    customer_keys = list(customer_keys or SOURCE_CUSTOMER_KEYS)
    place_keys = [c for c in customer_keys if c != "customer_name"]
    work_dir = work_dir or new_work_dir(extract.sparkSession, "lines")

    def staged(name: str, df: DataFrame) -> DataFrame:
        return stage_table(df, f"{work_dir}/{name}")

    def numbered(members: DataFrame, cols: list[str], id_col: str) -> DataFrame:
        return number_rows(first_seen(members, cols, "first_pos"), "first_pos", id_col)

    places = staged("places", first_seen(extract, ["city", "state", "region"]))
    region = staged("region", numbered(places, ["region"], "region_id").select("region_id", "region"))
    city = staged("city", lookup(number_rows(places, "first_pos", "city_id"), region, ["region"], ["region_id"]).select(
        "city_id", "city", "state", "region", "region_id"))
    products = staged("products", first_seen(extract, ["category", "sub_category"]))
    category = staged("category", numbered(products, ["category"], "category_id").select("category_id", "category"))
    sub_category = staged("sub_category", lookup(
        number_rows(products, "first_pos", "sub_category_id"), category, ["category"], ["category_id"]).select(
        "sub_category_id", "sub_category", "category", "category_id"))

    placed = lookup(extract, city, ["city", "state", "region"], ["city_id"])
    coded = lookup(placed, sub_category, ["sub_category", "category"], ["sub_category_id"])
    lines = staged("lines", coded.groupBy(*LINE_COLUMNS).agg(
        F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("copies")))

    people = lookup(first_seen(lines, ["customer_name", "city_id"], "first_pos"), city, ["city_id"],
                    ["city", "state", "region"])
    customer = staged("customer", lookup(numbered(people, customer_keys, "customer_id"), city, place_keys, ["city_id"]).select(
        "customer_id", *customer_keys, "city_id"))
    known = lookup(people, customer, customer_keys, ["customer_id"])
    order = lookup(
        number_rows(lines.withColumn("order_date", parse_order_date("order_date")), "first_pos", "order_id"),
        known, ["customer_name", "city_id"], ["customer_id"]).select(
        "order_id", "order_number", "sales", "discount", "profit", "order_date", "customer_id", "sub_category_id")
    return SourceTables(region, city, customer, category, sub_category, order)


def id_violations(tables: SourceTables) -> DataFrame:
    """Per entity: rows, and rows beyond one per id (plus orders without a customer id).

    Rows are first counted per id (map-side combined), so the check is two
    plain aggregations rather than a distinct count.
    """
    parts = []
    for name in tables.names():
        df = tables.written(name)
        id_col = SourceTables.ID_COLUMN[name]
        missing = F.count_if(F.col("customer_id").isNull()) if name == "order" else F.lit(0)
        per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"), missing.alias("_missing"))
        parts.append(per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(id_col)
             + F.coalesce(F.sum("_missing"), F.lit(0))).cast("bigint").alias("violations"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
