"""Distinct members in first-seen order and gap-free surrogate keys.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead, rows are cut into ranges of fixed width of the ordering
column. Its values are unique, so no range holds more rows than its width.
Each range is counted, a running sum over these counts gives its offset, and
rows are numbered inside their range. The result equals a global row number,
and a lost executor's rows are numbered the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values of the ordering column that one numbering task covers.
RANGE_WIDTH = 1_000_000


def first_seen(df: DataFrame, cols: list[str], order_col: str = "row_pos",
               first_col: str = "first_pos") -> DataFrame:
    """Distinct combinations of ``cols`` (nulls equal) with their smallest ``order_col``.

    A grouped ``min`` combines map-side, so a value carried by a third of all
    rows costs one row per input partition in the shuffle.
    """
    return df.groupBy(*cols).agg(F.min(order_col).alias(first_col))


def number_rows(df: DataFrame, order_col: str, id_col: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``id_col`` = 1..N in ascending order of the unique, non-null integer ``order_col``."""
    keyed = df.withColumn("_range", F.floor(F.col(order_col) / range_width))
    # One row per range that holds rows.
    offsets = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("_range"),
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (keyed.join(offsets, "_range")
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_range", "_offset"))


def number_first_seen(df: DataFrame, cols: list[str], id_col: str,
                      order_col: str = "row_pos") -> DataFrame:
    """Distinct ``cols`` numbered 1..N by first appearance; columns ``id_col``, ``*cols``, first_pos."""
    members = first_seen(df, cols, order_col)
    numbered = number_rows(members, "first_pos", id_col)
    return numbered.select(id_col, *cols, "first_pos")


def number_after(df: DataFrame, order_col: str, id_col: str, start_after) -> DataFrame:
    """Number rows ``start_after + 1 ..`` in ascending ``order_col`` (new members after stored ids)."""
    numbered = number_rows(df, order_col, "_rank")
    return numbered.withColumn(id_col, (F.lit(start_after) + F.col("_rank")).cast("bigint")).drop("_rank")
