"""Column profiles of a table, computed with distributed aggregations.

Wide statistics come from one aggregation pass and are turned into rows with
``unpivot``. Exact quartiles never gather a column into one task: repeated
values are first collapsed to (value, count), the distinct values are cut
into range buckets, and a running count per bucket plus bucket offsets gives
every value's rank, from which the interpolated quantile is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from starmart.operators.keys import RANGE_WIDTH
from starmart.schema import data_type_name
from starmart.operators.frames import small_frame


def _rows(df: DataFrame, id_cols: list[str], value_name: str, var_name: str = "column_name") -> DataFrame:
    values = [c for c in df.columns if c not in id_cols]
    return df.unpivot(id_cols, values, var_name, value_name)


def schema_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """position, column_name, data_type, non_null, total_rows for each of ``cols``."""
    stats = df.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count(F.col(c)).alias(c) for c in cols])
    long = _rows(stats, ["_total"], "non_null")
    positions = {c: i + 1 for i, c in enumerate(cols)}
    types = {c: data_type_name(df.schema[c].dataType) for c in cols}
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(positions[c]))])
    typ = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return long.select(
        pos[F.col("column_name")].cast("int").alias("position"),
        "column_name",
        typ[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("bigint"),
        F.col("_total").cast("bigint").alias("total_rows"),
    )


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, nulls for each of ``cols``; empty text is a value, not a null."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _rows(stats, [], "nulls").select("column_name", F.col("nulls").cast("bigint"))


def quantile_rows(df: DataFrame, cols: list[str], probs: dict[str, float],
                  range_width: int = RANGE_WIDTH) -> DataFrame:
    """column_name, statistic, value: exact interpolated quantiles of several decimal or integer columns.

    Values are collapsed to (column, value, count) map-side. A range spans
    ``range_width`` steps of the last decimal place, so a task never counts
    more values than that, however large the column.
    """
    kind, *others = {df.schema[c].dataType for c in cols}
    if others or not isinstance(kind, (DecimalType, IntegralType)):
        raise ValueError("the columns must be decimals or integers of one type")
    step = range_width / 10 ** getattr(kind, "scale", 0)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in cols])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    freq = (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_cnt"))
            .withColumn("_range", F.floor(F.col("value").cast("double") / step)))
    earlier = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = freq.groupBy("column_name", "_range").agg(F.sum("_cnt").alias("_held")).select(
        "column_name", "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy("column_name")).alias("_n"))
    within = Window.partitionBy("column_name", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = freq.join(ranges, ["column_name", "_range"]).select(
        "column_name", "value", (F.col("_before") + F.sum("_cnt").over(within)).alias("_cum"), "_n")
    aggs = []
    for name, q in probs.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.min(F.when(F.col("_cum") > rank, F.col("value"))).cast("double").alias(f"{name}|{side}"))
        aggs.append(F.first(pos - F.floor(pos)).cast("double").alias(f"{name}|frac"))
    picked = ranked.groupBy("column_name").agg(*aggs)
    # Columns without any value still get their rows, with null values.
    names = small_frame(df.sparkSession, [(c,) for c in cols], "column_name string")
    return names.join(picked, "column_name", "left").select("column_name", F.explode(F.array(*[
        F.struct(F.lit(name).alias("statistic"),
                 (F.col(f"{name}|lo") + (F.col(f"{name}|hi") - F.col(f"{name}|lo")) * F.col(f"{name}|frac"))
                 .alias("value"))
        for name in probs])).alias("s")).select("column_name", "s.statistic", "s.value")


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, statistic, value: count, mean, std (n-1), min, p25, p50, p75, max.

    Statistics other than count are null for a column without values; std
    is null below two values (``stddev_samp`` already is).
    """
    stats = df.agg(*[
        e for c in cols for e in (
            F.count(c).cast("double").alias(f"{c}|count"),
            F.avg(F.col(c).cast("double")).alias(f"{c}|mean"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}|std"),
            F.min(c).cast("double").alias(f"{c}|min"),
            F.max(c).cast("double").alias(f"{c}|max"),
        )
    ])
    basic = stats.unpivot([], stats.columns, "_key", "value").select(
        F.split("_key", r"\|")[0].alias("column_name"), F.split("_key", r"\|")[1].alias("statistic"),
        "value")
    return basic.unionByName(quantile_rows(df, cols, QUARTILES))


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """column_name, statistic (p25, p50, p75), value, non_null with rank error at most 1/accuracy."""
    probs = list(QUARTILES.values())
    stats = df.agg(*[F.struct(
        F.percentile_approx(c, probs, accuracy).alias("q"),
        F.count(c).alias("n"),
    ).alias(c) for c in cols])
    long = _rows(stats, [], "s")
    return long.select(
        "column_name",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("statistic"),
                     F.element_at(F.col("s.q"), i + 1).cast("double").alias("value"))
            for i, name in enumerate(QUARTILES)])).alias("z"),
        F.col("s.n").cast("bigint").alias("non_null"),
    ).select("column_name", "z.statistic", "z.value", "non_null")


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """column_name, distinct_estimate (HyperLogLog++), non_null for each of ``cols``.

    Values are turned into (column, text) rows so every column gets its own
    sketch in its own group; a wide row of sketches would make one very
    large aggregation buffer. Text forms are one-to-one with the values of
    each column's type.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("x")).select("x.*")
    stats = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
        F.count("value").cast("bigint").alias("non_null"))
    names = small_frame(df.sparkSession, [(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"))


def group_counts(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per non-null ``key``: the non-null count of each other column, ordered by key."""
    others = [c for c in cols if c != key]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(*[F.count(c).cast("bigint").alias(c) for c in others])
            .orderBy(key))


def text_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, non_null, distinct_values, top (most frequent; ties to the smallest), freq.

    Values are counted per (column, value) with a map-side combined
    aggregation, so a dominant value costs one row per task in the shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    best = freq.groupBy("column_name").agg(
        F.sum("freq").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    names = small_frame(df.sparkSession, [(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("top.value").alias("top"),
        (-F.col("top.neg")).cast("bigint").alias("freq"),
    )
