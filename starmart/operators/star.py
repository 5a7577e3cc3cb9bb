"""Aggregate fact measures by dimension attributes over a star.

The owner of every requested attribute is looked up; only those dimensions
are joined. Product and date attributes take the place of their keys in the scan,
then the fact is summed per customer (a map-side combined aggregation). The
join with the customers sees these sums, so a customer holding a third of all
lines is a few rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, date_of_key
from starmart.operators.joins import keep_matched
from starmart.plans.warehouse import Star

DIMENSION_ATTRIBUTES = {
    "dim_customer": ["customer_name", "city", "state", "region"],
    "dim_category": ["sub_category", "category"],
    "dim_date": ["full_date", "day_of_week", "day_of_month", "day_of_year", "day_name",
                 "day_abbrev", "weekday_flag", "week_of_year", "week_overall", "week_begin",
                 "month", "month_overall", "month_name", "month_abbrev", "quarter", "year"],
}


def owner_of(attribute: str) -> str:
    for dim, attrs in DIMENSION_ATTRIBUTES.items():
        if attribute in attrs:
            return dim
    raise KeyError(f"no dimension owns attribute {attribute!r}")


def sums_per_customer(star: Star, by: list[str], aggs: list[Column], where: Column | None = None) -> DataFrame:
    """``aggs`` of the fact rows per customer and combination of ``by``, product and date attributes.

    Products are joined first: they are few, so Spark sends them to every task,
    and lines of unknown ones fall out before anything is summed. Dates need no join,
    since the key says all about them. The customer is the only large key left;
    known customers are for the caller to keep.
    """
    lines = star.fact_order if star.order_lines is None else star.order_lines
    if where is not None:
        lines = lines.where(where)
    product = [a for a in by if owner_of(a) == "dim_category"]
    dates = [a for a in by if owner_of(a) == "dim_date"]
    if product or star.order_lines is not None:
        lines = lines.join(star.dim_category.select("sub_category_id", *product), "sub_category_id",
                           "inner" if product else "left_semi")
    if dates:
        calendar = calendar_columns(date_of_key("date_id"))
        lines = lines.where(F.col("date_id").isNotNull()).withColumns({a: calendar[a] for a in dates})
    return lines.groupBy("customer_id", *product, *dates).agg(*aggs)


def star_aggregate(star: Star, by: list[str], sums: list[str], lines: str | None = "lines",
                   where: Column | None = None) -> DataFrame:
    """Exact decimal sums of ``sums`` (and a line count) per combination of ``by``.

    Fact rows whose key is null or absent from a needed dimension fall out
    (a report by year never sees orders without a date). Sums ignore nulls
    and are null when a group has no value. ``where`` picks fact rows.
    """
    aggs: list[Column] = [F.sum(m).alias(m) for m in sums]
    aggs.append(F.count(F.lit(1)).alias("_lines"))
    places = [a for a in by if owner_of(a) == "dim_customer"]
    pre = sums_per_customer(star, [a for a in by if a not in places], aggs, where)
    if places:
        pre = pre.join(star.dim_customer.select("customer_id", *places), "customer_id", "inner")
    elif star.order_lines is not None:
        pre = keep_matched(pre, star.dim_customer, "customer_id")
    out = [F.sum(m).alias(m) for m in sums]
    if lines:
        out.append(F.sum("_lines").cast("bigint").alias(lines))
    return pre.groupBy(*by).agg(*out)


def rollup_levels(df: DataFrame, levels: list[str], sums: list[str], names: list[str],
                  lines: str | None = None) -> DataFrame:
    """Sums along a drill path: one row per full path, per prefix, and a grand total.

    ``names[i]`` labels rows aggregated down to ``levels[:i]``; ``grouping_id``
    tells a subtotal from a member whose value is null.
    """
    aggs = [F.sum(m).alias(m) for m in sums]
    if lines:
        aggs.append(F.sum("_lines").cast("bigint").alias(lines))
    rolled = df.rollup(*levels).agg(*aggs, F.grouping_id().alias("_gid"))
    depth = len(levels)
    label = None
    for kept in range(depth, -1, -1):
        gid = (1 << (depth - kept)) - 1
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(names[kept])) if label is None else label.when(cond, F.lit(names[kept]))
    return rolled.withColumn("level", label).drop("_gid")
