"""Monthly sales of each subcategory, a year ahead.

A forecast is the subcategory's usual month times the season, which all
subcategories share, times the latest year's level against the earlier ones.
One subcategory's months are few and noisy; the season of all together is not.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_of_key
from starmart.plans.warehouse import Star

YEAR = 12


def monthly_sales(star: Star) -> DataFrame:
    """sub_category_id, month (its first day), sales; months without fact rows have no row."""
    month = F.trunc(date_of_key("date_id"), "month").alias("month")
    return (star.fact_order.where("date_id IS NOT NULL").groupBy("sub_category_id", month)
            .agg(F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("sales")))


def add_months(month: dt.date, count: int) -> dt.date:
    years, rest = divmod(month.month - 1 + count, YEAR)
    return dt.date(month.year + years, rest + 1, 1)


def _seasons(past: DataFrame, start: dt.date) -> list[float]:
    """Factor for each calendar month from January, the latest year's level included."""
    # One row per month of history.
    totals = dict(past.groupBy("month").agg(F.sum("sales")).collect())
    months = [min(totals, default=start)]
    while months[-1] < start:
        months.append(add_months(months[-1], 1))
    by_calendar = defaultdict(list)
    for month in months[:-1]:
        by_calendar[month.month].append(totals.get(month, 0.0))
    usual = fmean(totals.get(m, 0.0) for m in months[:-1]) if totals else 0.0
    if usual <= 0:
        return [1.0] * YEAR
    level = fmean(totals.get(m, 0.0) for m in months[:-1][-YEAR:]) / usual
    return [level * fmean(by_calendar.get(m, [usual])) / usual for m in range(1, YEAR + 1)]


def forecast_year(monthly: DataFrame, start: dt.date) -> DataFrame:
    """sub_category_id, month, forecast_sales for the twelve months from ``start``, learned from earlier months only.

    Subcategories without earlier sales have no forecast; none is negative.
    """
    past = monthly.where(F.col("month") < F.lit(start))
    seasons = F.array(*map(F.lit, _seasons(past, start)))
    usual = past.groupBy("sub_category_id").agg(
        (F.sum("sales") / F.months_between(F.lit(start), F.min("month"))).alias("usual"))
    ahead = F.array(*[F.lit(add_months(start, i)) for i in range(YEAR)])
    return usual.select("sub_category_id", "usual", F.explode(ahead).alias("month")).select(
        "sub_category_id", "month",
        F.greatest(F.col("usual") * F.get(seasons, F.month("month") - 1), F.lit(0.0)).alias("forecast_sales"))


def compare_latest_year(monthly: DataFrame, start: dt.date, dim_category: DataFrame) -> DataFrame:
    """The forecast for the year from ``start`` beside what was sold then and a year before."""
    def sold(name: str, months_later: int) -> DataFrame:
        return monthly.select("sub_category_id", F.add_months("month", months_later).alias("month"), F.col("sales").alias(name))

    names = dim_category.groupBy("sub_category_id").agg(F.min("sub_category").alias("sub_category"))
    keys = ["sub_category_id", "month"]
    return (forecast_year(monthly, start).join(sold("actual_sales", 0), keys, "left")
            .join(sold("last_year_sales", YEAR), keys, "left").join(names, "sub_category_id", "left")
            .fillna(0.0, ["actual_sales", "last_year_sales"])
            .select("sub_category_id", "month", "sub_category", "actual_sales", "last_year_sales", "forecast_sales"))
