"""Deal documents into shards of nearly equal bytes, in the order of a text hash.

A size-weighted sample of hashes sets the boundaries of many ranges; ranges
that hold more than their share (one text that repeats very often, say) are
subdivided by document. Running sizes inside the pieces then place every
document exactly, so shards differ by less than two documents' sizes. Equal
texts stand next to each other and mostly share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_work_dir

RANGES = 64
# Hashes drawn for the boundaries, about; all of them go to the driver.
SAMPLE_DRAWS = 8192
# Rows that one task orders at most.
PIECE_ROWS = 500_000


def _draw_boundaries(sizes: DataFrame, total: int) -> list[int]:
    """Quantiles of the hash by bytes. A row is drawn as often as its size is due; the
    fraction left over is settled by a hash of the row, so a repeated task draws the same."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "place", F.lit("draw")), 11) / F.lit(float(1 << 53))
    draws = F.floor(F.col("size") * F.lit(SAMPLE_DRAWS / total) + chance)
    drawn = sorted(sizes.select("place", draws.alias("draws")).where("draws > 0").collect())
    count, passed, cuts = sum(r["draws"] for r in drawn), 0, []
    for row in drawn:
        passed += row["draws"]
        while len(cuts) < RANGES - 1 and passed * RANGES >= (len(cuts) + 1) * count:
            cuts.append(row["place"])
    return sorted(set(cuts))


def _range_of(place: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of cuts below ``place``, by binary search."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(place <= F.lit(cuts[middle]), _range_of(place, cuts[:middle], first)).otherwise(
        _range_of(place, cuts[middle + 1:], first + middle + 1))


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` from 0 and ``slot``, its gapless position in the shard from 0.

    A null text counts as empty. Rows that repeat an id are dealt like any other.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
                           F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("place"))
    measured.write.parquet(f"{work_dir}/sizes")
    sizes = spark.read.schema(measured.schema).parquet(f"{work_dir}/sizes")
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()

    ranged = sizes.withColumn("range", _range_of(F.col("place"), _draw_boundaries(sizes, total)))
    held = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}
    share = min(PIECE_ROWS, -(-rows // RANGES) or 1)
    pieces = F.array(*[F.lit(-(-held.get(i, 0) // share) or 1) for i in range(RANGES)])
    dealt = ranged.withColumn("piece", F.pmod(F.xxhash64("doc_id", "place"), F.get(pieces, F.col("range"))))

    # One row per piece: what stands before it.
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("range", "piece").agg(F.sum("size").alias("b"), F.count("*").alias("n")).select(
        "range", "piece", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    order = Window.partitionBy("range", "piece").orderBy("place", "doc_id", "size")
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))) - F.col("size")
    placed = dealt.join(offsets, ["range", "piece"]).select(
        "doc_id", "size", "text_crc32",
        F.least(F.lit(shards - 1), F.floor(middle * F.lit(shards) / F.lit(2 * total))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("position"))
    placed.write.parquet(f"{work_dir}/placed")
    placed = spark.read.schema(placed.schema).parquet(f"{work_dir}/placed")
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("position").alias("first")).collect()}
    starts = F.array(*[F.lit(first.get(i, 0)).cast("bigint") for i in range(shards)])
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("position") - F.get(starts, F.col("shard"))).alias("slot"))
