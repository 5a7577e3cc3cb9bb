"""What landed, when, and where its amounts went: restatements, profiles from stored summaries, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date
from starmart.operators.joins import lookup
from starmart.plans import loads
from starmart.plans.normalize import STRICT_CUSTOMER_KEYS
from starmart.plans.warehouse import build_star
from starmart.schema import DATA_COLUMNS, MEASURES
from starmart.session import new_work_dir
from starmart.sources.sinks import read_table_if_present, write_table

# Sizes of the stored sketches: distinct counts within 5% and ranks within 1%, both with a wide margin.
DISTINCT_LG_K = 14
QUANTILE_K = 1200
STEPS = 10_000  # of a measure's last decimal place in 1


def _landed_month(col: str):
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int")), "month")


def sales_restatements(extract: DataFrame) -> DataFrame:
    """Per order month and month of landing: the sales that landed, and what was known of the month by then.

    A repeated line is one sale, which landed with its first copy.
    """
    sales = extract.groupBy(*DATA_COLUMNS).agg(F.min("loaded_at").alias("landed"))
    months = (sales.withColumn("order_month", F.trunc(parse_order_date("order_date"), "month"))
              .where("order_month IS NOT NULL")
              .groupBy("order_month", _landed_month("landed").alias("landed_month"))
              .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("added")))
    all_months = Window.partitionBy("order_month")
    known = F.sum("added").over(all_months.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("added").over(all_months)
    return months.select("order_month", "landed_month", "lines", F.col("added").cast("double").alias("added_sales"),
                         known.cast("double").alias("known_sales"),
                         F.when(total != 0, known.cast("double") / total.cast("double")).alias("known_share"))


def summarize_files(extract: DataFrame) -> DataFrame:
    """One small row per landed file and data column: counts, and sketches that can be merged."""
    long = extract.select("extract_file", "loaded_at", F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"),
        ((F.col(c) * STEPS).cast("bigint") if c in MEASURES else F.lit(None).cast("bigint")).alias("steps"))
        for c in DATA_COLUMNS])).alias("x")).select("extract_file", "loaded_at", "x.*")
    return long.groupBy("extract_file", "column_name").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("lines"), F.count("text").alias("filled"),
        F.hll_sketch_agg("text", DISTINCT_LG_K).alias("distinct_values"),
        F.kll_sketch_agg_bigint("steps", QUANTILE_K).alias("quantiles"))


def add_summaries(spark: SparkSession, extract: DataFrame, summaries_path: str) -> DataFrame:
    """Append the summaries of files that the table at ``summaries_path`` does not have yet; returns the whole table."""
    stored = read_table_if_present(spark, summaries_path)
    if stored is not None:
        extract = extract.join(stored.select("extract_file").distinct(), "extract_file", "left_anti")
    write_table(summarize_files(extract), summaries_path, mode="append")
    return spark.read.parquet(summaries_path)


def profile_periods(summaries: DataFrame) -> DataFrame:
    """Profile of each data column per landing month, and for all months together (``landed_month`` null)."""
    merged = (summaries.withColumn("landed_month", _landed_month("loaded_at")).rollup("column_name", "landed_month")
              .agg(F.grouping_id().alias("level"), F.sum("lines").alias("lines"), F.sum("filled").alias("filled"),
                   F.hll_union_agg("distinct_values").alias("distinct_values"),
                   F.kll_merge_agg_bigint("quantiles").alias("quantiles"))
              .where("level < 3"))
    measured = F.col("column_name").isin(MEASURES) & (F.col("filled") > 0)
    quartiles = [F.when(measured, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(q)) / STEPS).alias(name)
                 for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))]
    return merged.select("landed_month", "column_name", "lines", (F.col("lines") - F.col("filled")).alias("nulls"),
                         F.hll_sketch_estimate("distinct_values").cast("double").alias("distinct_estimate"), *quartiles)


def reconcile_extract_to_star(spark: SparkSession, extract: DataFrame, store_dir: str) -> DataFrame:
    """Follow every amount from the landed lines to the star: reported, repeated or undated, per region and measure.

    The store is written under ``store_dir`` and the star built from it. ``balanced`` compares exact decimals.
    """
    work_dir = new_work_dir(spark, "lines")
    loads.normalize_sources(spark, extract, store_dir, STRICT_CUSTOMER_KEYS, work_dir=work_dir)
    store = loads.read_written_store(spark, store_dir)
    star = build_star(store)
    landed = extract.groupBy("region").agg(*[F.sum(m).alias(f"extract_{m}") for m in MEASURES])
    regions = store["store_city"].join(store["store_region"], "region_id").select("city_id", "region")
    repeated = (loads.repeated_lines(spark, work_dir).groupBy("city_id")
                .agg(*[F.sum(F.col(m) * F.col("n")).alias(f"repeated_{m}") for m in MEASURES])
                .join(regions, "city_id").groupBy("region").agg(*[F.sum(f"repeated_{m}").alias(f"repeated_{m}") for m in MEASURES]))
    landed = lookup(landed, repeated, ["region"], [f"repeated_{m}" for m in MEASURES])
    dated = F.col("date_id").isNotNull()
    per_customer = star.fact_order.groupBy("customer_id").agg(
        *[F.sum(F.when(~dated, F.col(m))).alias(f"undated_{m}") for m in MEASURES],
        *[F.sum(F.when(dated, F.col(m))).alias(f"reported_{m}") for m in MEASURES])
    sums = [f"{part}_{m}" for part in ("undated", "reported") for m in MEASURES]
    reported = (per_customer.join(star.dim_customer.select("customer_id", "region"), "customer_id")
                .groupBy("region").agg(*[F.sum(c).alias(c) for c in sums]))

    def amount(part: str, measure: str):
        return F.coalesce(F.col(f"{part}_{measure}").cast("decimal(36,4)"), F.lit(0).cast("decimal(36,4)")).alias(part)

    parts = ["extract", "repeated", "undated", "reported"]
    rows = lookup(landed, reported, ["region"], sums).select("region", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[amount(p, m) for p in parts]) for m in MEASURES])).alias("x")).select("region", "x.*")
    return rows.select("region", "measure", *[F.col(p).cast("double").alias(f"{p}_total") for p in parts],
                       (F.col("extract") == F.col("repeated") + F.col("undated") + F.col("reported")).alias("balanced"))
