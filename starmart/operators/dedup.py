"""Keep the first of a group of equal rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** CELL_BITS bits are 16 MB, sent to every task whatever the size of the table.
CELL_BITS = 27


def first_of_groups(df: DataFrame, key_cols: list[str], order_col: str = "row_pos") -> DataFrame:
    """One row per distinct ``key_cols`` (nulls equal): the one with the smallest ``order_col``.

    ``min`` over a struct led by the unique ``order_col`` picks the whole first
    row and aggregates map-side, so a heavily repeated line never gathers its
    copies into one task. Rows are sorted for this by a hash of their keys first,
    which tells nearly all of them apart without comparing texts. Column order is kept.
    """
    carried = [c for c in df.columns if c not in key_cols]
    if carried == [order_col]:
        # Only the position is carried: a plain hash-aggregated minimum.
        grouped = df.groupBy(*key_cols).agg(F.min(order_col).alias(order_col))
        return grouped.select(*df.columns)
    ordered = [order_col] + [c for c in carried if c != order_col]
    grouped = df.groupBy(F.xxhash64(*key_cols).alias("_hash"), *key_cols).agg(F.min(F.struct(*ordered)).alias("_first"))
    return grouped.select(*[
        F.col(f"_first.{c}").alias(c) if c in carried else F.col(c) for c in df.columns
    ])


def first_of_table_groups(table: DataFrame, key_cols: list[str], order_col: str = "row_pos",
                          shared_cols: list[str] | None = None) -> DataFrame:
    """``first_of_groups`` for a large table in which most rows have no equal.

    Hashes of the keys are counted first, and those that occur again are marked in a
    bitmap. A row that isn't marked is the only one of its group and is neither moved
    nor sorted; the others are compared in full. The table is read three times for this.

    With ``shared_cols``, some of the keys, only rows that share these with another row are
    of interest. The others are left out, but for a few whose bit is taken by another hash,
    and the table is read twice.
    """
    key_hash = F.xxhash64(*(shared_cols or key_cols))
    repeated = table.groupBy(key_hash.alias("_hash")).count().where("count > 1")
    bitmap = repeated.groupBy(F.bitmap_bucket_number(_cell(F.col("_hash"))).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_cell(F.col("_hash")))).alias("_bits"))
    at = F.bitmap_bit_position(_cell(key_hash))
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = table.join(F.broadcast(bitmap), F.bitmap_bucket_number(_cell(key_hash)) == F.col("_block"), "left").select(
        *table.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("_marked"))
    firsts = first_of_groups(marked.where("_marked").drop("_marked"), key_cols, order_col)
    return firsts if shared_cols else marked.where(~F.col("_marked")).drop("_marked").unionByName(firsts)


def _cell(key_hash: Column) -> Column:
    """Number of the bit, from 1, that stands for a hash."""
    return F.shiftrightunsigned(key_hash, 64 - CELL_BITS) + 1
