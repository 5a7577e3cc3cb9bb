"""Integrity rules as jobs that return the violating keys or rows.

Parquet tables do not enforce primary keys, foreign keys, NOT NULL or
VARCHAR lengths, so loads run these before writing. Child keys are counted
per key before meeting the parent (a hot key is one row), and parents
contribute only their distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """id, occurrences for every value of ``key`` held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.col(key).alias("id"), F.col("occurrences").cast("bigint")))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """child_key, child_rows for every non-null child key that no parent row carries."""
    counted = (child.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return counted.join(parents, key, "left_anti").select(
        F.col(key).cast("bigint").alias("child_key"), F.col("child_rows").cast("bigint"))


def missing_values(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """row_id of every row whose ``column`` is null."""
    return df.where(F.col(column).isNull()).select(F.col(row_id).cast("bigint").alias("row_id"))


def too_long_values(df: DataFrame, cols: list[str], limit: int) -> DataFrame:
    """column_name, value for every non-null value longer than ``limit`` code points (one row per occurrence)."""
    flagged = F.array(*[
        F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in cols
    ])
    return (df.select(F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("x"))
            .select("x.column_name", "x.value"))


def unreadable_dates(df: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``col`` names no date."""
    return df.where(F.col(col).isNotNull() & parse_order_date(col).isNull())
