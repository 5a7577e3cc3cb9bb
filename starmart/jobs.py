"""Runnable jobs: each takes a SparkSession and the folder holding the parquet
tables (sales_extract, store_*, category_master, subcategory_master) and
returns the job's result as a DataFrame.

Jobs that write (loads, publishing, CSV and JDBC sinks) put their targets
under a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date
from starmart.operators import profile as P
from starmart.plans import analysis as A
from starmart.plans import forecast as S
from starmart.plans import incremental as I
from starmart.plans import landing as G
from starmart.plans import loads as L
from starmart.plans import normalize as N
from starmart.plans import quality as Q
from starmart.plans import report_totals as T
from starmart.plans import reports as R
from starmart.plans import warehouse as W
from starmart.plans.clean import clean_lines
from starmart.plans.consolidate import consolidate_members
from starmart.schema import DATA_COLUMNS, MEASURES, TEXT_COLUMNS
from starmart.session import new_work_dir, target_dir
from starmart.sources.delimited import master_rows, read_master_files, write_master_files
from starmart.sources.sinks import write_table
from starmart.sources.tables import read_extract, read_store, read_table
from starmart.sources.versions import publish_version
from starmart.operators.frames import small_frame


def _star(spark: SparkSession, data_dir: str) -> W.Star:
    return W.build_star(read_store(spark, data_dir))


# Normalization of the extract into the operational entities.

def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions numbered by first appearance."""
    return N.normalize_region(read_extract(spark, data_dir))


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, state, region) numbered by first appearance, with region ids."""
    extract = read_extract(spark, data_dir)
    cities = N.normalize_city(extract, N.normalize_region(extract))
    return cities.select("city_id", "city", "state", "region_id")


def normalize_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, city, region) numbered by first appearance, with city ids."""
    extract = read_extract(spark, data_dir)
    cities = N.normalize_city(extract, N.normalize_region(extract))
    return N.normalize_customer(extract, cities).select("customer_id", "customer_name", "city_id")


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories numbered by first appearance."""
    return N.normalize_category(read_extract(spark, data_dir))


def normalize_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, subcategory) pairs numbered by first appearance, with category ids."""
    extract = read_extract(spark, data_dir)
    subs = N.normalize_subcategory(extract, N.normalize_category(extract))
    return subs.select("sub_category_id", "sub_category", "category_id")


def normalize_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract lines numbered as orders, with customer and subcategory ids."""
    return N.normalize_all(read_extract(spark, data_dir)).written("order")


def dedup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines without repeats of an earlier line, all fourteen columns."""
    return N.distinct_lines(read_extract(spark, data_dir))


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract as one clean sales table, written and read back."""
    folder = new_work_dir(spark, "clean")
    write_table(clean_lines(spark, read_extract(spark, data_dir), folder), f"{folder}/lines")
    return spark.read.parquet(f"{folder}/lines")


# The star schema.

def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subcategories flattened with their category."""
    return _star(spark, data_dir).dim_category


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers flattened with city, state and region."""
    return _star(spark, data_dir).dim_customer


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct stored order date."""
    return _star(spark, data_dir).dim_date


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines with a known subcategory and customer."""
    return _star(spark, data_dir).fact_order


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines the fact leaves out, with the reason."""
    return W.orphan_orders(read_store(spark, data_dir))


# Reports.

def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per region, largest first."""
    return R.sales_by_region(_star(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per category, largest first."""
    return R.sales_by_category(_star(spark, data_dir))


def discount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount rates summed per calendar month, all years pooled."""
    return R.discount_by_month(_star(spark, data_dir))


def profit_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit per subcategory name, largest first."""
    return R.profit_by_subcategory(_star(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, discount and profit per calendar year."""
    return R.yearly_summary(_star(spark, data_dir))


def sales_by_region_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three measures by region, category and year."""
    return R.sales_by_region_category_year(_star(spark, data_dir))


def sales_by_region_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by region with case, accents and surrounding spaces ignored."""
    return R.sales_by_region_folded(_star(spark, data_dir))


def discount_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount rates per year and month."""
    return R.discount_by_year_month(_star(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and profit with a year-to-date running total."""
    return R.monthly_sales_trend(_star(spark, data_dir))


def weekday_weekend_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on weekdays against weekend days."""
    return R.weekday_weekend_sales(_star(spark, data_dir))


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling customers of each region."""
    return R.top_customers_by_region(_star(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its region's sales."""
    return R.category_share_by_region(_star(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order, orders, lines, sales and profit."""
    return R.customer_order_summary(_star(spark, data_dir))


def profit_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin per category and subcategory with category subtotals."""
    return R.profit_margin_by_category(_star(spark, data_dir))


def geo_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales along state then city, with subtotals and a grand total."""
    return R.geo_drilldown(_star(spark, data_dir))


def default_aggregates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default aggregations of the model per order year."""
    return R.default_aggregates_by_year(_star(spark, data_dir))


def star_table_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each star table and weekdays in the date dimension."""
    return R.star_table_measures(_star(spark, data_dir))


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals against fact totals, compared exactly."""
    return R.reconcile_report_totals(_star(spark, data_dir))


def subcategory_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of subcategories that customers buy in one order, with support, confidence and lift."""
    return A.subcategory_affinity(_star(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customers won in a month who buy again in later months, and their sales."""
    return A.customer_retention(_star(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sales and profit of order lines move with the discount, per category and over all."""
    return A.discount_effect(_star(spark, data_dir))


def forecast_subcategory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each subcategory's sales forecast for the coming year; returns how the
    same forecast would have done in the latest year."""
    star = _star(spark, data_dir)
    folder = new_work_dir(spark, "monthly-sales")
    write_table(S.monthly_sales(star), folder)
    monthly = spark.read.parquet(folder)
    # Without dated sales any month will do: both results are empty.
    latest = monthly.agg(F.max("month")).first()[0] or dt.date(1970, 1, 1)
    coming = S.forecast_year(monthly, S.add_months(latest, 1))
    publish_version(spark, target_dir(spark, "sales-forecast"), lambda path: write_table(coming, path))
    return S.compare_latest_year(monthly, S.add_months(latest, 1 - S.YEAR), star.dim_category)


def refresh_report_totals(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Totals of the five reports over the store, then with the files that the store lacks, added in
    the order they landed over several ``runs``."""
    extract, files = read_extract(spark, data_dir), read_table(spark, data_dir, "loaded_file")
    target = new_work_dir(spark, "totals")
    T.start_totals(spark, _star(spark, data_dir), files, target)
    steps = I.new_files(extract, files).groupBy("loaded_at").count().agg(
        F.percentile_approx("loaded_at", [i / runs for i in range(1, runs + 1)])).first()[0]
    for landed_by in sorted(set(steps or [])):
        T.refresh_totals(spark, extract.where(F.col("loaded_at") <= F.lit(landed_by)), target)
    return T.read_totals(spark, target)


# Integrity and data quality.

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated in the entities normalization builds from the extract."""
    return Q.check_primary_key(N.normalize_all(read_extract(spark, data_dir)))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and master child keys without a parent row."""
    return Q.check_foreign_key(read_store(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a required store or fact value."""
    store = read_store(spark, data_dir)
    return Q.check_not_null(store, W.build_star(store))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values that do not fit the store's declared types."""
    return Q.check_column_types(read_extract(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per integrity rule of the store and master files; the warehouse build
    behind the gate (into a fresh folder) runs only when every rule passes."""
    return L.gated_build(spark, read_store(spark, data_dir), new_work_dir(spark, "warehouse"))


def city_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, region) pairs seen with several states."""
    return Q.city_key_collisions(read_extract(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names spelled several ways that differ only in case, form or spaces."""
    return Q.customer_name_variants(read_extract(spark, data_dir))


def date_spelling_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines equal but for how the order date is spelled."""
    return Q.date_spelling_duplicates(read_extract(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed order date of every extract line."""
    return Q.parse_order_dates(read_extract(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines with a missing or unreadable order date, written to a quarantine
    table (under the checkpoint folder) and read back from it."""
    target = f"{new_work_dir(spark, 'quarantine')}/bad_dates"
    write_table(Q.date_parse_failures(read_extract(spark, data_dir)), target)
    return spark.read.parquet(target)


def extract_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-quality counts per landed extract file."""
    return Q.extract_file_quality(read_extract(spark, data_dir))


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landed file that came more than 30 days after their order date."""
    return Q.late_lines_by_file(read_extract(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales grew as late lines landed."""
    return G.sales_restatements(read_extract(spark, data_dir))


def reconcile_extract_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed amount, per region and measure, as reported, repeated or undated."""
    return G.reconcile_extract_to_star(spark, read_extract(spark, data_dir), new_work_dir(spark, "store"))


def check_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the star that break its keys, required columns or references."""
    return Q.check_star_keys(_star(spark, data_dir))


def rollup_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by category and year with category subtotals and a grand total."""
    return R.rollup_by_category_year(_star(spark, data_dir))


# Profiles of the raw extract.

def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each data column."""
    return P.schema_profile(read_extract(spark, data_dir), DATA_COLUMNS)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each data column."""
    return P.null_counts(read_extract(spark, data_dir), DATA_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the measures."""
    return P.numeric_summary(read_extract(spark, data_dir), MEASURES)


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-null and null counts of every data column, and measure statistics."""
    extract = read_extract(spark, data_dir).select(*DATA_COLUMNS)
    rows = extract.agg(F.lit("*").alias("column_name"), F.lit("rows").alias("statistic"),
                       F.count(F.lit(1)).cast("double").alias("value"))
    nulls = P.null_counts(extract, DATA_COLUMNS)
    present = P.schema_profile(extract, DATA_COLUMNS).select(
        "column_name", F.lit("non_null").alias("statistic"), F.col("non_null").cast("double").alias("value"))
    missing = nulls.select("column_name", F.lit("nulls").alias("statistic"),
                           F.col("nulls").cast("double").alias("value"))
    numeric = P.numeric_summary(extract, MEASURES)
    return rows.unionByName(present).unionByName(missing).unionByName(numeric)


def counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of every other data column per customer name."""
    return P.group_counts(read_extract(spark, data_dir), "customer_name", DATA_COLUMNS)


def counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of every other data column per category."""
    return P.group_counts(read_extract(spark, data_dir), "category", DATA_COLUMNS)


def counts_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of every other data column per subcategory name."""
    return P.group_counts(read_extract(spark, data_dir), "sub_category", DATA_COLUMNS)


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, distinct, most frequent value and its frequency per text column."""
    return P.text_profile(read_extract(spark, data_dir), TEXT_COLUMNS)


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the measures within a 1% rank error."""
    return P.approx_quartiles(read_extract(spark, data_dir), MEASURES)


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every data column."""
    return P.approx_distinct(read_extract(spark, data_dir), DATA_COLUMNS)


def profile_landing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the extract per landing month and as a whole, made from one stored summary per file."""
    return G.profile_periods(G.add_summaries(spark, read_extract(spark, data_dir), new_work_dir(spark, "summaries")))


def approx_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (name, city) customers and exact lines per region."""
    extract = read_extract(spark, data_dir)
    customer = F.when(F.col("customer_name").isNotNull(), F.struct("customer_name", "city"))
    return extract.groupBy("region").agg(
        F.approx_count_distinct(customer, 0.01).cast("double").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


# Master files.

def master_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized category and subcategory master files as CSV (twice, to show
    that a rewrite replaces) and return the rows read back."""
    extract = read_extract(spark, data_dir)
    categories = N.normalize_category(extract)
    sub_categories = N.normalize_subcategory(extract, categories)
    root = new_work_dir(spark, "masters")
    for _ in range(2):
        write_master_files(categories, sub_categories, f"{root}/categories", f"{root}/sub_categories")
    cats, subs = read_master_files(spark, f"{root}/categories", f"{root}/sub_categories")
    return master_rows(cats, subs)


# Loads.

def normalize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the extract into the store and master files, writing only when every id
    check passes (into a fresh store folder under the checkpoint folder)."""
    return L.normalize_sources(spark, read_extract(spark, data_dir), new_work_dir(spark, "store"))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and load the star from the stored tables (into a fresh warehouse folder)."""
    return L.build_warehouse(spark, read_store(spark, data_dir), new_work_dir(spark, "warehouse"))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star into empty targets, then try appending the same rows again: the append
    is refused and the targets keep one copy."""
    star = _star(spark, data_dir)
    target = new_work_dir(spark, "warehouse")
    L.load_warehouse(spark, star, target, "overwrite")
    try:
        L.load_warehouse(spark, star, target, "append")
        refused = False
    except L.DuplicateKeyError:
        refused = True
    paths = L.warehouse_paths(target)
    rows = [(name, spark.read.parquet(path).count(), refused) for name, path in paths.items()]
    return small_frame(spark, rows, "table_name string, row_count bigint, second_load_refused boolean")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard reports in place of their earlier version and summarize what was written."""
    return L.publish_reports(spark, _star(spark, data_dir), target_dir(spark, "reports"))


def end_to_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain: quarantine unreadable dates, normalize the rest into a store (customers
    keyed with their state so every id is unique), build and load the warehouse from that
    store, and publish the five reports.

    One row per step and table with its row count. ``sales`` follows the money: the extract's equals
    that of the quarantine, the repeated lines and each sales report together.
    """
    root = new_work_dir(spark, "chain")
    extract = read_extract(spark, data_dir)
    write_table(Q.date_parse_failures(extract), f"{root}/quarantine")
    bad = spark.read.parquet(f"{root}/quarantine").select("row_pos")
    readable = extract.where(parse_order_date("order_date").isNotNull()).select("row_pos", *DATA_COLUMNS)
    write_table(readable, f"{root}/readable")
    clean = spark.read.schema(readable.schema).parquet(f"{root}/readable")

    def step(name: str, table: str, rows: DataFrame) -> tuple:
        return (name, table, *rows.agg(F.count(F.lit(1)), F.lit(True), F.coalesce(F.sum("sales").cast("double"), F.lit(0.0))).first())

    stored = L.normalize_sources(spark, clean, f"{root}/store", N.STRICT_CUSTOMER_KEYS, work_dir=f"{root}/lines")
    repeated = L.repeated_lines(spark, f"{root}/lines").agg(
        F.coalesce(F.sum("n").cast("bigint"), F.lit(0)), F.lit(True),
        F.coalesce(F.sum(F.col("sales") * F.col("n")).cast("double"), F.lit(0.0))).first()
    steps = [step("landed", "sales_extract", extract),
             step("quarantine", "bad_dates", extract.join(bad, "row_pos", "left_semi")), ("dedup", "repeated_lines", *repeated)]
    steps += [("normalize", r["table_name"], r["row_count"], r["written"], None) for r in stored.collect()]
    if all(s[3] for s in steps):
        store = L.read_written_store(spark, f"{root}/store")
        built = L.build_warehouse(spark, store, f"{root}/warehouse")
        steps += [("warehouse", r["table_name"], r["row_count"], r["loaded"], None) for r in built.collect()]
        if all(s[3] for s in steps):
            star = W.Star(*[spark.read.parquet(p) for p in L.warehouse_paths(f"{root}/warehouse").values()])
            published = L.publish_reports(spark, star, f"{root}/reports")
            steps += [("report", r["report"], r["row_count"], True,
                       r["total"] if R.DASHBOARD_REPORTS[r["report"]][1] == "total_sales" else None) for r in published.collect()]
    return small_frame(spark, steps, "step string, table_name string, row_count bigint, done boolean, sales double")


def consolidate_store_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id under which each stored customer, its city and its region survive a merge of equal members."""
    return consolidate_members(spark, read_store(spark, data_dir), new_work_dir(spark, "store"))


# Incremental loads: the store holds earlier loads, whose files the table loaded_file lists.

def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers plus the extract's new ones (ids after the largest stored id),
    published in place of the earlier customer table and read back."""
    store = read_store(spark, data_dir)
    merged = I.upsert_customers(read_extract(spark, data_dir), store["store_customer"],
                                store["store_city"], store["store_region"])
    return spark.read.parquet(publish_version(spark, target_dir(spark, "customers"), lambda folder: write_table(merged, folder)))


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master files merged with the extract's new categories and pairs; both files are
    published together, with their headers, in place of the earlier ones."""
    store = read_store(spark, data_dir)
    cats, subs = I.upsert_categories(read_extract(spark, data_dir), store["category_master"],
                                     store["subcategory_master"])
    rows = I.master_upsert_rows(cats, subs)

    def write(folder: str) -> None:
        write_table(rows, f"{folder}/merged")
        merged = spark.read.parquet(f"{folder}/merged")
        names = {kind: merged.where(F.col("kind") == kind) for kind in ("category", "sub_category")}
        write_master_files(names["category"].select("category_id", F.col("name").alias("category")),
                           names["sub_category"].select(F.col("id").alias("sub_category_id"), F.col("name").alias("sub_category"),
                                                        "category_id"), f"{folder}/categories", f"{folder}/sub_categories")

    return spark.read.parquet(f"{publish_version(spark, target_dir(spark, 'masters'), write)}/merged")


def _load_new_files(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], str]:
    """The store, and the folder of a load that adds the files it lacks."""
    store, load_dir = read_store(spark, data_dir), new_work_dir(spark, "load")
    I.load_window(spark, read_extract(spark, data_dir), store, read_table(spark, data_dir, "loaded_file"), load_dir)
    return store, load_dir


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored orders followed by the distinct lines of files not loaded yet as new orders. Only the new ones are written."""
    store, load_dir = _load_new_files(spark, data_dir)
    added = spark.read.parquet(f"{load_dir}/store_order")
    return (store["store_order"].select(*[F.lit(None).cast("bigint").alias(c) if c == "row_pos" else c for c in added.columns],
                                        F.lit(False).alias("is_new"))
            .unionByName(added.withColumn("is_new", F.lit(True))))


def incremental_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that the store lacks (every entity extended, order lines appended) and report rows
    before, added and after per table."""
    return I.load_summary(spark, *_load_new_files(spark, data_dir))


def incremental_extract_load_window(spark: SparkSession, data_dir: str,
                                    landed_after: str = "2018-01-01T00:00:00Z") -> DataFrame:
    """Load the extract files that landed after a cutoff and that no earlier load took. Returns the
    new orders, each with the position of its extract line; what every store table gains and the
    list of loaded files are written to a fresh folder."""
    orders = I.load_window(spark, read_extract(spark, data_dir), read_store(spark, data_dir),
                           read_table(spark, data_dir, "loaded_file"), new_work_dir(spark, "load"), landed_after)
    return orders.select("order_id", "row_pos", "order_number", "sales", "discount", "profit", "order_date",
                         "customer_id", "sub_category_id")


def merge_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a warehouse built from the store up to date with the lines of files that the store lacks: extend the
    dimensions and upsert fact rows by order id, rewriting only the touched order months."""
    store = read_store(spark, data_dir)
    root = new_work_dir(spark, "warehouse")
    star = W.build_star(store)
    for name in ["dim_category", "dim_customer", "dim_date"]:
        write_table(star.tables()[name], f"{root}/{name}")
    I.write_partitioned_fact(star.fact_order, f"{root}/fact_order")
    before = {n: spark.read.parquet(f"{root}/{n}").count()
              for n in ["dim_category", "dim_customer", "dim_date", "fact_order"]}
    _, load_dir = _load_new_files(spark, data_dir)
    new_star = W.build_star(I.with_load(spark, store, load_dir))
    added = I.extend_dimensions(spark, new_star, root)
    changes = I.fact_rows(spark.read.parquet(f"{load_dir}/store_order"), new_star)
    counts = I.merge_fact(spark, changes, f"{root}/fact_order")
    rows = [(n, before[n], added[n], 0, spark.read.parquet(f"{root}/{n}").count())
            for n in ["dim_category", "dim_customer", "dim_date"]]
    rows.append(("fact_order", before["fact_order"], counts["inserted"], counts["updated"],
                 spark.read.parquet(f"{root}/fact_order").count()))
    return small_frame(
        spark, rows, "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint")
