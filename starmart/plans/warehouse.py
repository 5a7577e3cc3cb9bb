"""Build the star schema from the operational store and master files.

Dimensions: category (subcategory flattened with its category), customer
(customer flattened with city, state and region) and date (calendar
attributes of every distinct order date). Fact: stored order lines whose
subcategory and customer exist in their dimensions, keyed by the reused
order id and the yyyyMMdd date key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, date_key
from starmart.operators.joins import keep_matched

DIMENSION_KEYS = {
    "dim_category": "sub_category_id",
    "dim_customer": "customer_id",
    "dim_date": "date_id",
}
FACT_KEYS = ["order_id", "date_id", "customer_id", "sub_category_id"]
FACT_COLUMNS = FACT_KEYS + ["order_number", "sales", "discount", "profit"]


def dim_category(category_master: DataFrame, subcategory_master: DataFrame) -> DataFrame:
    """sub_category_id, sub_category, category; subcategories of unknown categories drop."""
    return (subcategory_master.select("sub_category_id", "sub_category", "category_id")
            .join(category_master.select("category_id", "category"), "category_id", "inner")
            .select("sub_category_id", "sub_category", "category"))


def dim_customer(store_customer: DataFrame, store_city: DataFrame, store_region: DataFrame) -> DataFrame:
    """customer_id, customer_name, city, state, region; customers of unknown places drop."""
    places = (store_city.select("city_id", "city", "state", "region_id")
              .join(store_region.select("region_id", "region"), "region_id", "inner")
              .drop("region_id"))
    return (store_customer.select("customer_id", "customer_name", "city_id")
            .join(places, "city_id", "inner")
            .select("customer_id", "customer_name", "city", "state", "region"))


def dim_date(store_order: DataFrame) -> DataFrame:
    """Seventeen calendar attributes for every distinct non-null order date.

    Dates are made distinct before the attributes are computed; the distinct
    set is bounded by the calendar, so this shuffle is tiny at any scale.
    """
    days = store_order.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    cols = calendar_columns("order_date")
    return days.select(*[expr.alias(name) for name, expr in cols.items()])


def order_lines(store_order: DataFrame) -> DataFrame:
    """All stored order lines with the columns of the fact; date_id from the date itself."""
    return store_order.select(
        "order_id",
        date_key("order_date").alias("date_id"),
        "customer_id",
        "sub_category_id",
        "order_number", "sales", "discount", "profit",
    )


def fact_order(store_order: DataFrame, dim_cat: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Order lines with a known subcategory and customer."""
    known = keep_matched(order_lines(store_order), dim_cat, "sub_category_id")
    return keep_matched(known, dim_cust, "customer_id").select(*FACT_COLUMNS)


@dataclass
class Star:
    """The four star tables.

    ``order_lines`` holds the fact's rows before those of unknown customers and
    subcategories are dropped. Sums by key are taken from it, so a customer
    with very many lines is summed before any join moves them. A star read
    from a warehouse has none: its fact is stored.
    """

    dim_category: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    fact_order: DataFrame
    order_lines: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Parents first, so a load in this order never leaves a fact without its dimensions."""
        return {
            "dim_category": self.dim_category,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
            "fact_order": self.fact_order,
        }


def build_star(store: dict[str, DataFrame]) -> Star:
    """The star from store tables keyed store_region, store_city, store_customer, store_order,
    category_master and subcategory_master."""
    cat = dim_category(store["category_master"], store["subcategory_master"])
    cust = dim_customer(store["store_customer"], store["store_city"], store["store_region"])
    dates = dim_date(store["store_order"])
    fact = fact_order(store["store_order"], cat, cust)
    return Star(cat, cust, dates, fact, order_lines(store["store_order"]))


def orphan_orders(store: dict[str, DataFrame]) -> DataFrame:
    """order_id, reason for every stored order line the fact leaves out.

    Reasons, first that applies: null_sub_category, unknown_sub_category,
    unknown_customer. Two left-anti/semi style lookups against dimension
    keys; no row is multiplied because dimension keys are distinct sets.
    """
    cat_ids = dim_category(store["category_master"], store["subcategory_master"]) \
        .select(F.col("sub_category_id").alias("_known_sub")).distinct()
    cust_ids = dim_customer(store["store_customer"], store["store_city"], store["store_region"]) \
        .select(F.col("customer_id").alias("_known_cust")).distinct()
    orders = store["store_order"].select("order_id", "sub_category_id", "customer_id")
    marked = (orders
              .join(cat_ids, orders["sub_category_id"] == cat_ids["_known_sub"], "left")
              .join(cust_ids, orders["customer_id"] == cust_ids["_known_cust"], "left"))
    reason = (F.when(F.col("sub_category_id").isNull(), "null_sub_category")
              .when(F.col("_known_sub").isNull(), "unknown_sub_category")
              .when(F.col("_known_cust").isNull(), "unknown_customer"))
    return marked.select("order_id", reason.alias("reason")).where(F.col("reason").isNotNull())
