"""Loads: validated writes of the operational store, the warehouse and the reports.

Every load checks everything it is about to write first and writes nothing
when a check fails. Targets are replaced by default, so rerunning a load (or
restarting one that stopped) leaves exactly what one clean run leaves; an
append first proves that no key would repeat across old and new rows.
Parents are written before children.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import small_frame
from starmart.plans.normalize import SourceTables, id_violations, normalize_all, stage_table
from starmart.plans.quality import quality_gate
from starmart.plans.reports import DASHBOARD_REPORTS
from starmart.plans.warehouse import DIMENSION_KEYS, FACT_KEYS, Star, build_star
from starmart.schema import MEASURES
from starmart.session import new_work_dir
from starmart.sources.delimited import read_master_files, write_master_files
from starmart.sources.sinks import DuplicateKeyError, key_conflicts, read_table_if_present, write_table
from starmart.sources.versions import publish_version

STORE_TARGETS = ["region", "city", "customer", "order"]
MASTER_TARGETS = ["category", "sub_category"]


def store_paths(store_dir: str) -> dict[str, str]:
    """Where each normalized entity lives under a store folder."""
    paths = {name: f"{store_dir}/{name}" for name in STORE_TARGETS}
    paths["category"] = f"{store_dir}/masters/categories"
    paths["sub_category"] = f"{store_dir}/masters/sub_categories"
    return paths


def _make_checked_tables(spark: SparkSession, extract: DataFrame, customer_keys: list[str] | None,
                         work_dir: str) -> tuple[SourceTables, dict[str, tuple[int, int]]]:
    """All entities, stored under ``work_dir``, with the rows and id violations of each."""
    tables = normalize_all(extract, customer_keys, work_dir)
    # The checks and the target both read the orders: they are made once.
    tables.order = stage_table(tables.order, f"{work_dir}/order")
    checks = {r["table_name"]: (r["row_count"], r["violations"]) for r in id_violations(tables).collect()}
    # Stored last and as one file, so whoever finds it finds every table complete.
    (small_frame(spark, [(name, *found) for name, found in checks.items()], "table_name string, row_count bigint, violations bigint")
     .coalesce(1).write.mode("error").parquet(f"{work_dir}/checks"))
    return tables, checks


def _checked_tables(spark: SparkSession, work_dir: str) -> tuple[SourceTables, dict[str, tuple[int, int]]] | None:
    """What ``_make_checked_tables`` left under ``work_dir``; None unless it came to its end."""
    checks = read_table_if_present(spark, f"{work_dir}/checks")
    tables = {} if checks is None else {name: read_table_if_present(spark, f"{work_dir}/{name}") for name in SourceTables.WRITTEN}
    if not tables or None in tables.values():
        return None
    return SourceTables(**tables), {r["table_name"]: (r["row_count"], r["violations"]) for r in checks.collect()}


def normalize_sources(spark: SparkSession, extract: DataFrame, store_dir: str,
                      customer_keys: list[str] | None = None,
                      on_written: Callable[[str], None] | None = None, work_dir: str | None = None,
                      resume_from: str | None = None) -> DataFrame:
    """Normalize the extract, check every id, and write all six targets only if all pass.

    Returns table_name, row_count, violations, written. ``on_written`` is
    called with each target's name once that target is committed. The distinct
    lines stay under ``work_dir``, as ``normalize_all`` leaves them.

    ``resume_from`` is the ``work_dir`` of a run over the same extract and keys that
    stopped. If it had made and checked all tables, only the targets are
    written again; otherwise everything is made anew.
    """
    made = _checked_tables(spark, resume_from) if resume_from else None
    if made is None:
        made = _make_checked_tables(spark, extract, customer_keys, work_dir or new_work_dir(spark, "lines"))
    tables, checks = made
    ok = all(v == 0 for _, v in checks.values())
    if ok:
        paths = store_paths(store_dir)
        for name in STORE_TARGETS[:3]:
            write_table(tables.written(name), paths[name])
            if on_written:
                on_written(name)
        write_master_files(tables.category, tables.sub_category, paths["category"], paths["sub_category"])
        for name in MASTER_TARGETS:
            if on_written:
                on_written(name)
        write_table(tables.written("order"), paths["order"])
        if on_written:
            on_written("order")
    rows = [(name, int(checks[name][0]), int(checks[name][1]), ok) for name in tables.names()]
    return small_frame(spark, rows, "table_name string, row_count bigint, violations bigint, written boolean")


def repeated_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The lines that a normalization into ``work_dir`` found more than once: city_id, the measures and ``n`` further copies."""
    return spark.read.parquet(f"{work_dir}/lines").where("copies > 1").select(
        "city_id", *MEASURES, (F.col("copies") - 1).cast("decimal(10,0)").alias("n"))


def read_written_store(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The store a normalization wrote, under the operational table names."""
    paths = store_paths(store_dir)
    cats, subs = read_master_files(spark, paths["category"], paths["sub_category"])
    return {
        "store_region": spark.read.parquet(paths["region"]),
        "store_city": spark.read.parquet(paths["city"]),
        "store_customer": spark.read.parquet(paths["customer"]),
        "store_order": spark.read.parquet(paths["order"]),
        "category_master": cats,
        "subcategory_master": subs,
    }


def star_violations(star: Star) -> DataFrame:
    """table_name, row_count, violations: rows failing a key, not-null or reference check.

    Checks are evaluated per key group (rows sharing a key share the verdict),
    so each row counts once and a repeated id counts every row carrying it.
    """
    parts = []
    for name, key in DIMENSION_KEYS.items():
        per_key = star.tables()[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations")))
    per_key = star.fact_order.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    for name, key in DIMENSION_KEYS.items():
        known = star.tables()[name].select(F.col(key).alias(f"_known_{key}")).distinct()
        per_key = per_key.join(known, per_key[key] == known[f"_known_{key}"], "left")
    bad = (F.col("_n") > 1) | reduce(lambda a, b: a | b, [
        F.col(k).isNull() | F.col(f"_known_{k}").isNull() for k in DIMENSION_KEYS.values()])
    parts.append(per_key.agg(
        F.lit("fact_order").alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("violations")))
    return reduce(lambda a, b: a.unionByName(b), parts).select(
        "table_name", F.col("row_count").cast("bigint"), F.col("violations").cast("bigint"))


def warehouse_paths(warehouse_dir: str) -> dict[str, str]:
    return {name: f"{warehouse_dir}/{name}" for name in ["dim_category", "dim_customer", "dim_date",
                                                        "fact_order"]}


def gated_build(spark: SparkSession, store: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Run every integrity rule of the store first; build the warehouse only if all pass.

    Returns the rule table (rule, table_name, column_name, violations, passed).
    """
    rules = quality_gate(store).persist()
    if rules.where(~F.col("passed")).limit(1).count() == 0:
        build_warehouse(spark, store, warehouse_dir)
    return rules


def build_warehouse(spark: SparkSession, store: dict[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Build the star, check it, and load it parents first only when every check passes.

    Returns table_name, row_count, violations, loaded.
    """
    star = build_star(store)
    checks = star_violations(star).collect()
    ok = all(r["violations"] == 0 for r in checks)
    if ok:
        paths = warehouse_paths(warehouse_dir)
        for name, df in star.tables().items():
            write_table(df, paths[name])
    rows = [(r["table_name"], r["row_count"], r["violations"], ok) for r in checks]
    return small_frame(spark, rows, "table_name string, row_count bigint, violations bigint, loaded boolean")


TABLE_KEYS = {"dim_category": ["sub_category_id"], "dim_customer": ["customer_id"],
              "dim_date": ["date_id"], "fact_order": FACT_KEYS}


def load_warehouse(spark: SparkSession, star: Star, warehouse_dir: str, mode: str = "overwrite") -> None:
    """Write the star, dimensions before the fact.

    'overwrite' replaces every target. 'append' first checks, for all four
    tables, that the new keys are unique and absent from the target, and
    raises DuplicateKeyError without writing anything otherwise.
    """
    paths = warehouse_paths(warehouse_dir)
    if mode == "append":
        for name, df in star.tables().items():
            conflicts = key_conflicts(df, read_table_if_present(spark, paths[name]), TABLE_KEYS[name])
            if conflicts:
                raise DuplicateKeyError(f"{conflicts} rows of {name} would repeat keys")
    elif mode != "overwrite":
        raise ValueError(f"unknown load mode {mode!r}")
    for name, df in star.tables().items():
        write_table(df, paths[name], mode=mode)


def publish_reports(spark: SparkSession, star: Star, reports_dir: str) -> DataFrame:
    """Write the five dashboard reports as the next version under ``reports_dir``, current once all are written.

    Returns report, row_count and total (sum of the report's first measure),
    both read back from the written tables.
    """
    def write(folder: str) -> None:
        for name, (build, _) in DASHBOARD_REPORTS.items():
            write_table(build(star), f"{folder}/{name}")

    version = publish_version(spark, reports_dir, write)
    parts = []
    for name, (_, measure) in DASHBOARD_REPORTS.items():
        back = spark.read.parquet(f"{version}/{name}")
        parts.append(back.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
                              F.sum(measure).cast("double").alias("total")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def stored_target_counts(spark: SparkSession, store_dir: str) -> dict[str, DataFrame | None]:
    """Each normalization target as committed under ``store_dir`` (None when absent)."""
    paths = store_paths(store_dir)
    out: dict[str, DataFrame | None] = {}
    for name in STORE_TARGETS:
        out[name] = read_table_if_present(spark, paths[name])
    cats = read_table_if_present(spark, paths["category"], "csv")
    subs = read_table_if_present(spark, paths["sub_category"], "csv")
    if cats is not None and subs is not None:
        c, s = read_master_files(spark, paths["category"], paths["sub_category"])
        out["category"], out["sub_category"] = c, s
    else:
        out["category"] = out["sub_category"] = None
    return out
