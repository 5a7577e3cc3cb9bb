"""Analyses over the star: baskets, cohorts of customers, and what discounts do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_of_key
from starmart.operators.frames import small_frame
from starmart.plans.warehouse import Star


def subcategory_affinity(star: Star) -> DataFrame:
    """Per pair of subcategories bought together: baskets, support, confidence and lift.

    A basket is the set of subcategories under one order number. Equal baskets are
    counted before their pairs are listed, and no basket holds more members than
    the dimension, so a very large order costs no more than others.
    """
    baskets = (star.fact_order.where("order_number IS NOT NULL").groupBy("order_number")
               .agg(F.sort_array(F.collect_set("sub_category_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    # A member paired with itself counts its baskets; a pair of nulls counts all.
    pairs = F.flatten(F.transform("items", lambda first, i: F.transform(
        F.slice("items", i + 1, F.size("items")), lambda second: F.struct(first.alias("first_id"), second.alias("second_id")))))
    everything = F.array(F.struct(F.lit(None).cast("bigint").alias("first_id"), F.lit(None).cast("bigint").alias("second_id")))
    counts = (baskets.select(F.explode(F.concat(pairs, everything)).alias("pair"), "n")
              .groupBy("pair.first_id", "pair.second_id").agg(F.sum("n").cast("bigint").alias("baskets")))

    def own(side: str):
        return F.max(F.when(F.col("first_id") == F.col("second_id"), F.col("baskets"))).over(Window.partitionBy(side))

    # One row per pair of subcategories by now, whatever the number of orders.
    total = F.max(F.when(F.col("first_id").isNull(), F.col("baskets"))).over(Window.partitionBy())
    rated = counts.select("*", own("first_id").alias("_first"), own("second_id").alias("_second"), total.alias("_all"))
    names = star.dim_category.select("sub_category_id", "sub_category")
    return (rated.where("first_id < second_id")
            .join(names.toDF("first_id", "first_name"), "first_id").join(names.toDF("second_id", "second_name"), "second_id")
            .select("first_id", "second_id", "first_name", "second_name", "baskets",
                    (F.col("baskets") / F.col("_all")).alias("support"),
                    (F.col("baskets") / F.col("_first")).alias("confidence"),
                    (F.col("baskets") / F.col("_first") / (F.col("_second") / F.col("_all"))).alias("lift")))


def customer_retention(star: Star) -> DataFrame:
    """How many of the customers won in a month (``cohort_month``) buy again ``months_since`` later, and for how much."""
    month = F.trunc(date_of_key("date_id"), "month")
    active = (star.fact_order.where("date_id IS NOT NULL").groupBy("customer_id", month.alias("month"))
              .agg(F.sum("sales").alias("sales")))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.months_between("month", "cohort_month")).cast("bigint")
    rows = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales"))
    # Every customer of a cohort buys in its first month.
    won = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_customers", won).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))


def discount_effect(star: Star) -> DataFrame:
    """How sales and profit of a line move with its discount, within the same subcategory and month.

    Slopes are per 1.00 of discount rate. Each group's products are centred exactly, in
    decimals, from sums that combine before the shuffle. One row per category and one over all.
    """
    names = ["discount", "sales", "profit"]
    lines = star.fact_order.dropna(subset=["date_id", *names]).withColumn("month", (F.col("date_id") / 100).cast("int"))
    # Whole steps of a ten-thousandth keep products exact.
    steps = {c: (F.col(c) * 10000).cast("decimal(18,0)") for c in names}
    products = [("discount", "discount"), ("discount", "sales"), ("discount", "profit"), ("sales", "sales")]
    groups = lines.select("sub_category_id", "month", *[e.alias(c) for c, e in steps.items()]).groupBy(
        "sub_category_id", "month").agg(
        F.count(F.lit(1)).cast("decimal(12,0)").alias("n"), *[F.sum(c).cast("decimal(24,0)").alias(c) for c in names],
        *[F.sum(F.col(a) * F.col(b)).cast("decimal(38,0)").alias(f"{a}_{b}") for a, b in products])

    def centred(a: str, b: str):
        # n * sum(ab) - sum(a) * sum(b) is whole, so it is zero exactly when nothing varies.
        return ((F.col("n") * F.col(f"{a}_{b}") - F.col(a) * F.col(b)).cast("double") / F.col("n").cast("double") / 1e8)

    moments = groups.join(star.dim_category.select("sub_category_id", "category"), "sub_category_id").select(
        "category", F.col("n").cast("bigint").alias("n"), *[centred(a, b).alias(f"{a}_{b}") for a, b in products])
    rolled = moments.rollup("category").agg(
        F.grouping_id().alias("level"), F.sum("n").alias("lines"), *[F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in products])
    # Without any line there is still a row over all.
    empty = small_frame(star.fact_order.sparkSession, [(True,)], "is_total boolean")
    spread = F.col("discount_discount") > 0
    rated = rolled.select(
        (F.col("level") == 1).alias("is_total"), "category", F.col("lines").cast("bigint"),
        F.when(spread, F.col("discount_sales") / F.col("discount_discount")).alias("sales_slope"),
        F.when(spread, F.col("discount_profit") / F.col("discount_discount")).alias("profit_slope"),
        F.when(spread & (F.col("sales_sales") > 0),
               F.col("discount_sales") / F.sqrt(F.col("discount_discount") * F.col("sales_sales"))).alias("sales_correlation"))
    total = empty.join(rated.where("is_total"), "is_total", "left").select(
        "is_total", "category", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "sales_slope", "profit_slope",
        "sales_correlation")
    return rated.where("NOT is_total").unionByName(total)
