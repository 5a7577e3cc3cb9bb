"""Business reports over the star.

Each report names the attributes it groups by; ``star_aggregate`` joins only
the dimensions that own them. Sums are exact decimals until the final
projection casts them to DOUBLE, so totals never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import fold_case_form_and_accents
from starmart.operators.joins import keep_matched
from starmart.operators.star import rollup_levels, star_aggregate, sums_per_customer
from starmart.plans.warehouse import Star


def _double(col: str, alias: str | None = None):
    return F.col(col).cast("double").alias(alias or col)


def sales_by_region(star: Star, exact: bool = False) -> DataFrame:
    """region, total_sales: largest first, ties by region, null totals last."""
    agg = star_aggregate(star, ["region"], ["sales"], lines=None)
    out = agg.select("region", F.col("sales").alias("total_sales"))
    if not exact:
        out = out.select("region", _double("total_sales"))
    return out.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"))


def sales_by_category(star: Star, exact: bool = False) -> DataFrame:
    """category, total_sales: every category with fact rows, largest first."""
    agg = star_aggregate(star, ["category"], ["sales"], lines=None)
    out = agg.select("category", F.col("sales").alias("total_sales"))
    if not exact:
        out = out.select("category", _double("total_sales"))
    return out.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category"))


def discount_by_month(star: Star, exact: bool = False) -> DataFrame:
    """month, total_discount: discount rates summed per month number, all years pooled."""
    agg = star_aggregate(star, ["month"], ["discount"], lines=None)
    out = agg.select("month", F.col("discount").alias("total_discount"))
    if not exact:
        out = out.select("month", _double("total_discount"))
    return out.orderBy("month")


def profit_by_subcategory(star: Star, exact: bool = False) -> DataFrame:
    """sub_category, total_profit: one row per subcategory name across categories."""
    agg = star_aggregate(star, ["sub_category"], ["profit"], lines=None)
    out = agg.select("sub_category", F.col("profit").alias("total_profit"))
    if not exact:
        out = out.select("sub_category", _double("total_profit"))
    return out.orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_last("sub_category"))


def yearly_summary(star: Star, exact: bool = False) -> DataFrame:
    """year, total_sales, total_discount, total_profit: three separate sums per year."""
    agg = star_aggregate(star, ["year"], ["sales", "discount", "profit"], lines=None)
    out = agg.select("year", F.col("sales").alias("total_sales"),
                     F.col("discount").alias("total_discount"),
                     F.col("profit").alias("total_profit"))
    if not exact:
        out = out.select("year", _double("total_sales"), _double("total_discount"),
                         _double("total_profit"))
    return out.orderBy("year")


# The five reports of the dashboard, with the column each one totals.
DASHBOARD_REPORTS = {
    "sales_by_region": (sales_by_region, "total_sales"),
    "sales_by_category": (sales_by_category, "total_sales"),
    "discount_by_month": (discount_by_month, "total_discount"),
    "profit_by_subcategory": (profit_by_subcategory, "total_profit"),
    "yearly_summary": (yearly_summary, "total_sales"),
}


def sales_by_region_category_year(star: Star) -> DataFrame:
    """region, category, year, sales, discount, profit, lines in one pass over the fact."""
    agg = star_aggregate(star, ["region", "category", "year"], ["sales", "discount", "profit"])
    return agg.select("region", "category", "year", _double("sales"), _double("discount"),
                      _double("profit"), "lines")


def sales_by_region_folded(star: Star) -> DataFrame:
    """region (smallest raw spelling), spellings, total_sales, with case, accents and
    surrounding spaces ignored. The fold runs on the few distinct raw regions only."""
    raw = star_aggregate(star, ["region"], ["sales"], lines=None)
    folded = raw.withColumn("_fold", fold_case_form_and_accents(F.col("region")))
    out = folded.groupBy("_fold").agg(
        F.min("region").alias("region"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("sales").cast("double").alias("total_sales"),
    ).drop("_fold")
    return out.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"))


def discount_by_year_month(star: Star) -> DataFrame:
    """year, month, total_discount, lines: not pooled across years."""
    agg = star_aggregate(star, ["year", "month"], ["discount"])
    return agg.select("year", "month", _double("discount", "total_discount"), "lines") \
        .orderBy("year", "month")


def monthly_sales_trend(star: Star) -> DataFrame:
    """year, month, sales, profit, ytd_sales (running sales within the year)."""
    agg = star_aggregate(star, ["year", "month"], ["sales", "profit"], lines=None)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select(
        "year", "month", _double("sales"), _double("profit"),
        F.sum(F.coalesce(F.col("sales"), F.lit(0))).over(ytd).cast("double").alias("ytd_sales"),
    ).orderBy("year", "month")


def weekday_weekend_sales(star: Star) -> DataFrame:
    """weekday_flag, days, lines, total_sales, sales_per_day."""
    per_day = star_aggregate(star, ["full_date", "weekday_flag"], ["sales"])
    out = per_day.groupBy("weekday_flag").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales").cast("double").alias("total_sales"),
    )
    return out.withColumn("sales_per_day", F.col("total_sales") / F.col("days")).orderBy("weekday_flag")


def top_customers_by_region(star: Star, top: int = 10) -> DataFrame:
    """region, sales_rank, customer_id, customer_name, total_sales: the top customers per region.

    The rank filter lets Spark keep only the top rows of each region inside
    every task before the shuffle, so a region holding most customers never
    lands whole in one task.
    """
    per_customer = sums_per_customer(star, [], [F.sum("sales").alias("total_sales")])
    named = per_customer.join(star.dim_customer.select("customer_id", "customer_name", "region"),
                              "customer_id", "inner")
    w = Window.partitionBy("region").orderBy(F.desc_nulls_last("total_sales"), F.asc("customer_id"))
    ranked = named.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= top)
    return ranked.select("region", F.col("sales_rank").cast("int"), "customer_id",
                         "customer_name", _double("total_sales"))


def category_share_by_region(star: Star) -> DataFrame:
    """region, category, sales, share of the region's sales."""
    agg = star_aggregate(star, ["region", "category"], ["sales"], lines=None)
    region_total = F.sum("sales").over(Window.partitionBy("region"))
    return agg.select(
        "region", "category", _double("sales"),
        F.when(region_total != 0, F.col("sales").cast("double") / region_total.cast("double")).alias("share"),
    )


def customer_order_summary(star: Star) -> DataFrame:
    """Per customer with fact rows: name, region, first and last order date, distinct
    orders, lines, sales and profit."""
    # The join below keeps known customers; here only the subcategory is checked.
    fact = star.fact_order if star.order_lines is None else \
        keep_matched(star.order_lines, star.dim_category, "sub_category_id")
    per_customer = fact.groupBy("customer_id").agg(
        F.min("date_id").alias("_first_id"),
        F.max("date_id").alias("_last_id"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    dates = star.dim_date.select("date_id", "full_date")
    first = dates.select(F.col("date_id").alias("_first_id"), F.col("full_date").alias("first_order"))
    last = dates.select(F.col("date_id").alias("_last_id"), F.col("full_date").alias("last_order"))
    out = (per_customer
           .join(star.dim_customer.select("customer_id", "customer_name", "region"), "customer_id")
           .join(first, "_first_id", "left")
           .join(last, "_last_id", "left"))
    return out.select("customer_id", "customer_name", "region", "first_order", "last_order",
                      F.col("orders").cast("bigint"), F.col("lines").cast("bigint"),
                      _double("sales"), _double("profit"))


def profit_margin_by_category(star: Star) -> DataFrame:
    """level, category, sub_category, sales, profit, margin with category subtotals."""
    both = F.col("sales").isNotNull() & F.col("profit").isNotNull()
    per_pair = star_aggregate(star, ["category", "sub_category"], ["sales", "profit"],
                              lines="_lines", where=both)
    rolled = rollup_levels(per_pair, ["category", "sub_category"], ["sales", "profit"],
                           ["total", "category", "sub_category"])
    rolled = rolled.where(F.col("level") != "total")
    return rolled.select(
        "level", "category", "sub_category", _double("sales"), _double("profit"),
        F.when(F.col("sales") != 0, F.col("profit").cast("double") / F.col("sales").cast("double"))
        .alias("margin"),
    )


def geo_drilldown(star: Star) -> DataFrame:
    """level ('city', 'state', 'total'), state, city, total_sales, lines along state then city."""
    per_place = star_aggregate(star, ["state", "city"], ["sales"], lines="_lines")
    rolled = rollup_levels(per_place, ["state", "city"], ["sales"], ["total", "state", "city"],
                           lines="lines")
    return rolled.select("level", "state", "city", _double("sales", "total_sales"), "lines")


def rollup_by_category_year(star: Star) -> DataFrame:
    """level ('year', 'category', 'total'), category, year, total_sales, lines; dated orders only."""
    per_year = star_aggregate(star, ["category", "year"], ["sales"], lines="_lines")
    rolled = rollup_levels(per_year, ["category", "year"], ["sales"], ["total", "category", "year"], lines="lines")
    return rolled.select("level", "category", F.col("year").cast("bigint"), _double("sales", "total_sales"), "lines")


def default_aggregates_by_year(star: Star) -> DataFrame:
    """Per order year: counts of text fields (order_number, customer_name) and sums of measures."""
    pre = sums_per_customer(star, ["year"], [
        F.count("order_number").alias("_order_numbers"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales").alias("sales"), F.sum("discount").alias("discount"),
        F.sum("profit").alias("profit"),
    ])
    joined = pre.join(star.dim_customer.select("customer_id", "customer_name"), "customer_id")
    out = joined.groupBy("year").agg(
        F.sum("_order_numbers").alias("order_numbers"),
        F.sum(F.when(F.col("customer_name").isNotNull(), F.col("_lines")).otherwise(0))
        .alias("customer_names"),
        F.sum("sales").cast("double").alias("sales"),
        F.sum("discount").cast("double").alias("discount"),
        F.sum("profit").cast("double").alias("profit"),
    )
    # Every calendar year of the date dimension appears, with zero counts when it has no fact rows.
    years = star.dim_date.select("year").distinct()
    return years.join(out, "year", "left").select(
        "year",
        F.coalesce("order_numbers", F.lit(0)).cast("bigint").alias("order_numbers"),
        F.coalesce("customer_names", F.lit(0)).cast("bigint").alias("customer_names"),
        "sales", "discount", "profit",
    ).orderBy("year")


def star_table_measures(star: Star) -> DataFrame:
    """Row counts of each star table at its own grain, and weekdays in the date dimension."""
    parts = [
        star.dim_category.agg(F.lit("category_rows").alias("measure"), F.count(F.lit(1)).alias("value")),
        star.dim_customer.agg(F.lit("customer_rows").alias("measure"), F.count(F.lit(1)).alias("value")),
        star.dim_date.agg(F.lit("date_rows").alias("measure"), F.count(F.lit(1)).alias("value")),
        star.fact_order.agg(F.lit("order_rows").alias("measure"), F.count(F.lit(1)).alias("value")),
        star.dim_date.agg(F.lit("weekday_days").alias("measure"),
                          F.coalesce(F.sum("weekday_flag"), F.lit(0)).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", F.col("value").cast("bigint"))


def reconcile_report_totals(star: Star) -> DataFrame:
    """report, measure, report_total, fact_total, equal (exact decimal comparison)."""
    fact = star.fact_order
    dated = fact.where(F.col("date_id").isNotNull())
    checks = [
        ("sales_by_region", "sales", sales_by_region(star, exact=True), "total_sales", fact),
        ("sales_by_category", "sales", sales_by_category(star, exact=True), "total_sales", fact),
        ("profit_by_subcategory", "profit", profit_by_subcategory(star, exact=True), "total_profit", fact),
        ("discount_by_month", "discount", discount_by_month(star, exact=True), "total_discount", dated),
        ("yearly_summary", "sales", yearly_summary(star, exact=True), "total_sales", dated),
        ("yearly_summary", "discount", yearly_summary(star, exact=True), "total_discount", dated),
        ("yearly_summary", "profit", yearly_summary(star, exact=True), "total_profit", dated),
    ]
    parts = []
    for report, measure, df, col, base in checks:
        tag = [F.lit(report).alias("report"), F.lit(measure).alias("measure")]
        parts.append(df.agg(*tag, F.lit("report").alias("_side"),
                            F.sum(col).cast("decimal(38,4)").alias("_total")))
        parts.append(base.agg(*tag, F.lit("fact").alias("_side"),
                              F.sum(measure).cast("decimal(38,4)").alias("_total")))
    sides = parts[0]
    for p in parts[1:]:
        sides = sides.unionByName(p)
    totals = sides.groupBy("report", "measure").agg(
        F.max(F.when(F.col("_side") == "report", F.col("_total"))).alias("_r"),
        F.max(F.when(F.col("_side") == "fact", F.col("_total"))).alias("_f"),
    )
    return totals.select(
        "report", "measure",
        F.col("_r").cast("double").alias("report_total"),
        F.col("_f").cast("double").alias("fact_total"),
        F.coalesce(F.col("_r") == F.col("_f"),
                   F.col("_r").isNull() & F.col("_f").isNull()).alias("equal"),
    )
