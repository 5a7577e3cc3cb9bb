"""Data-quality jobs over the extract and the operational store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import MICROS_PER_DAY, later_than_days_after, parse_order_date
from starmart.functions.text import fold_case_and_form
from starmart.operators.checks import (duplicate_keys, missing_values, orphan_keys,
                                       too_long_values, unreadable_dates)
from starmart.plans.normalize import SourceTables, distinct_lines
from starmart.plans.warehouse import DIMENSION_KEYS, FACT_KEYS, Star
from starmart.schema import DATA_COLUMNS, MAX_TEXT_LENGTH, MEASURES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# Store references: (child table, child column, parent table, parent column).
STORE_LINKS = [
    ("store_city", "region_id", "store_region", "region_id"),
    ("store_customer", "city_id", "store_city", "city_id"),
    ("store_order", "customer_id", "store_customer", "customer_id"),
    ("store_order", "sub_category_id", "subcategory_master", "sub_category_id"),
    ("subcategory_master", "category_id", "category_master", "category_id"),
]
# Required store columns: (table, column, the table's id column).
STORE_REQUIRED = [
    ("store_city", "region_id", "city_id"),
    ("store_customer", "city_id", "customer_id"),
    ("store_order", "customer_id", "order_id"),
]
FACT_REQUIRED = ["date_id", "customer_id", "sub_category_id"]


def check_primary_key(tables: SourceTables) -> DataFrame:
    """table_name, id, occurrences for ids repeated in the normalized entities."""
    return _union([
        duplicate_keys(tables.written(name), SourceTables.ID_COLUMN[name])
        .select(F.lit(name).alias("table_name"), "id", "occurrences")
        for name in tables.names()
    ])


def check_foreign_key(store: dict[str, DataFrame]) -> DataFrame:
    """child_table, child_column, child_key, child_rows for keys without a parent."""
    return _union([
        orphan_keys(store[child], col, store[parent], pcol)
        .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                "child_key", "child_rows")
        for child, col, parent, pcol in STORE_LINKS
    ])


def check_not_null(store: dict[str, DataFrame], star: Star) -> DataFrame:
    """table_name, column_name, row_id for required store and fact columns that are null."""
    parts = [
        missing_values(store[t], c, rid).select(F.lit(t).alias("table_name"),
                                               F.lit(c).alias("column_name"), "row_id")
        for t, c, rid in STORE_REQUIRED
    ]
    parts += [
        missing_values(star.fact_order, c, "order_id").select(
            F.lit("fact_order").alias("table_name"), F.lit(c).alias("column_name"), "row_id")
        for c in FACT_REQUIRED
    ]
    return _union(parts)


TEXT_CHECKED = ["order_number", "customer_name", "category", "sub_category", "city", "region", "state"]


def check_column_types(extract: DataFrame) -> DataFrame:
    """column_name, value, problem ('too_long' or 'bad_date'), lines."""
    long = too_long_values(extract, TEXT_CHECKED, MAX_TEXT_LENGTH).withColumn(
        "problem", F.lit("too_long"))
    bad = unreadable_dates(extract, "order_date").select(
        F.lit("order_date").alias("column_name"), F.col("order_date").alias("value"),
        F.lit("bad_date").alias("problem"))
    return (long.unionByName(bad).groupBy("column_name", "value", "problem")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def quality_gate(store: dict[str, DataFrame]) -> DataFrame:
    """rule, table_name, column_name, violations, passed for every store rule."""
    parts = []
    for name, df in store.items():
        first = df.columns[0]
        counted = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counted.agg(
            F.lit("unique").alias("rule"), F.lit(name).alias("table_name"),
            F.lit(first).alias("column_name"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("violations")))
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        required = [c for t, c, _ in STORE_REQUIRED if t == name]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in required]
        aggs += [F.count_if(F.length(c) > MAX_TEXT_LENGTH).alias(f"max_length_45|{c}") for c in strings]
        if aggs:
            wide = df.agg(*aggs)
            long = wide.unpivot([], wide.columns, "_rule_col", "violations")
            parts.append(long.select(
                F.split("_rule_col", r"\|")[0].alias("rule"), F.lit(name).alias("table_name"),
                F.split("_rule_col", r"\|")[1].alias("column_name"),
                F.col("violations").cast("bigint")))
    for child, col, parent, pcol in STORE_LINKS:
        orphans = orphan_keys(store[child], col, store[parent], pcol)
        parts.append(orphans.agg(
            F.lit("references").alias("rule"), F.lit(child).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("violations")))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def city_key_collisions(extract: DataFrame) -> DataFrame:
    """city, region, states, lines for (city, region) pairs seen with several states."""
    per_state = extract.groupBy("city", "region", "state").agg(F.count(F.lit(1)).alias("_n"))
    return (per_state.groupBy("city", "region")
            .agg(F.count(F.lit(1)).cast("bigint").alias("states"),
                 F.sum("_n").cast("bigint").alias("lines"))
            .where(F.col("states") > 1))


def customer_name_variants(extract: DataFrame) -> DataFrame:
    """folded_name, spellings, lines for names spelled several ways (case, Unicode form, spaces)."""
    names = (extract.where(F.col("customer_name").isNotNull())
             .groupBy("customer_name").agg(F.count(F.lit(1)).alias("_n")))
    folded = names.withColumn("folded_name", fold_case_and_form(F.col("customer_name")))
    return (folded.groupBy("folded_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"),
                 F.sum("_n").cast("bigint").alias("lines"))
            .where(F.col("spellings") >= 2))


def parse_order_dates(extract: DataFrame) -> DataFrame:
    """row_pos, order_date (raw), order_day (parsed or null)."""
    return extract.select("row_pos", "order_date", parse_order_date("order_date").alias("order_day"))


def date_parse_failures(extract: DataFrame) -> DataFrame:
    """row_pos, extract_file, order_date, reason ('null' or 'unparseable') for unusable dates."""
    return (extract.where(parse_order_date("order_date").isNull())
            .select("row_pos", "extract_file", "order_date",
                    F.when(F.col("order_date").isNull(), "null").otherwise("unparseable")
                    .alias("reason")))


def date_spelling_duplicates(extract: DataFrame) -> DataFrame:
    """first_row_pos, order_day, lines for distinct lines equal but for the date spelling.

    Most lines share their other columns with no line. They are left out before dates are
    read and lines are grouped. Counting ``order_day`` leaves out unreadable dates; a filter
    on it would be pushed down and parse each date many times.
    """
    others = [c for c in DATA_COLUMNS if c != "order_date"]
    kept = distinct_lines(extract.select("row_pos", *DATA_COLUMNS), shared_cols=others).withColumn(
        "order_day", parse_order_date("order_date"))
    return (kept.groupBy(*others, "order_day")
            .agg(F.min("row_pos").alias("first_row_pos"), F.count("order_day").alias("lines"))
            .where(F.col("lines") >= 2)
            .select("first_row_pos", "order_day", "lines"))


def extract_file_quality(extract: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per landed file: loaded_at, lines, repeated_lines, bad_dates, null_measures, late_lines.

    A repeated line is any line that is not the first of its group of equal
    lines; counting the group firsts per file avoids joining every line back
    to its group.
    """
    day = parse_order_date("order_date")
    late = day.isNotNull() & later_than_days_after(F.col("loaded_at"), day, late_after_days)
    per_file = extract.groupBy("extract_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(day.isNull()).alias("bad_dates"),
        F.count_if(reduce(lambda a, b: a | b, [F.col(m).isNull() for m in MEASURES])).alias("null_measures"),
        F.count_if(late).alias("late_lines"),
    )
    firsts = (distinct_lines(extract.select("row_pos", *DATA_COLUMNS, "extract_file"))
              .groupBy("extract_file").agg(F.count(F.lit(1)).alias("_firsts")))
    return per_file.join(firsts, "extract_file", "left").select(
        "extract_file", "loaded_at", F.col("lines").cast("bigint"),
        (F.col("lines") - F.coalesce("_firsts", F.lit(0))).cast("bigint").alias("repeated_lines"),
        F.col("bad_dates").cast("bigint"), F.col("null_measures").cast("bigint"),
        F.col("late_lines").cast("bigint"),
    )


def late_lines_by_file(extract: DataFrame, late_after_days: int = 30) -> DataFrame:
    """extract_file, lines, late_lines, worst_delay_days (whole days, null if no line is late).

    A line is late when it landed more than ``late_after_days`` times 24 hours
    after midnight UTC of its order date; lines without a readable date never are.
    """
    day = parse_order_date("order_date")
    delay = F.unix_micros("loaded_at") - F.unix_date(day).cast("bigint") * MICROS_PER_DAY
    late = F.when(later_than_days_after(F.col("loaded_at"), day, late_after_days), delay)
    return extract.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(late).alias("late_lines"),
        F.floor(F.max(late) / MICROS_PER_DAY).cast("bigint").alias("worst_delay_days"))


def check_star_keys(star: Star) -> DataFrame:
    """table_name, rule, column_name, row_id, violating_rows of star rows that a warehouse would refuse.

    Rules: 'unique' over a table's key (nulls equal), 'not_null' for each key
    column, 'references' for fact keys that their dimension lacks.
    """
    def broken(rows: DataFrame, table: str, rule: str, column: str, row_id: str) -> DataFrame:
        return rows.groupBy(F.col(row_id).cast("bigint").alias("row_id")).agg(F.sum("_n").alias("violating_rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            "row_id", "violating_rows")

    parts = []
    for name, key in DIMENSION_KEYS.items():
        counts = star.tables()[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts += [broken(counts.where("_n > 1"), name, "unique", key, key),
                  broken(counts.where(F.col(key).isNull()), name, "not_null", key, key)]
    fact = star.fact_order.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    parts.append(broken(fact.where("_n > 1"), "fact_order", "unique", "order_id", "order_id"))
    parts += [broken(fact.where(F.col(c).isNull()), "fact_order", "not_null", c, "order_id") for c in FACT_KEYS]
    for name, key in DIMENSION_KEYS.items():
        missing = fact.where(F.col(key).isNotNull()).join(star.tables()[name].select(key), key, "left_anti")
        parts.append(broken(missing, "fact_order", "references", key, "order_id"))
    return _union(parts)
