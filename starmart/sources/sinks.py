"""Writing result tables and reading them back.

Writes go through Spark's file commit protocol: task output stays in hidden
``_temporary`` folders until the job commits, so a job stopped part-way
leaves no half-written data visible to readers, and ``overwrite`` makes a
rerun replace rather than duplicate. Appends that must not repeat keys are
checked against the existing rows first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """An append would repeat keys that the target already holds or that repeat among new rows."""


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` (replace by default)."""
    df.write.mode(mode).format(fmt).save(path)


def read_table_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing committed is there."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def count_or_zero(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    df = read_table_if_present(spark, path, fmt)
    return 0 if df is None else df.count()


def key_conflicts(new: DataFrame, existing: DataFrame | None, keys: list[str]) -> int:
    """Number of new rows whose key (nulls equal) repeats among the new rows or already exists."""
    per_key = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_key.withColumn("_clash", F.lit(False))
    if existing is not None:
        old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys]).distinct() \
            .withColumn("_present", F.lit(True))
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
        flagged = per_key.join(old, cond, "left").withColumn("_clash", F.col("_present").isNotNull())
    bad = flagged.where((F.col("_n") > 1) | F.col("_clash"))
    return int(bad.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0])


def append_checked(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                   fmt: str = "parquet") -> None:
    """Append ``df`` only if none of its keys repeats or already exists at ``path``."""
    conflicts = key_conflicts(df, read_table_if_present(spark, path, fmt), keys)
    if conflicts:
        raise DuplicateKeyError(f"{conflicts} rows would repeat keys {keys} in {path}")
    write_table(df, path, mode="append", fmt=fmt)
