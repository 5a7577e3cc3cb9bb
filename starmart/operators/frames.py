"""Small result tables built from a handful of driver-side values.

Job summaries (a row per table or rule) are made from literals inside one
projection, so no Python worker is started to deserialize them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fields(schema: str) -> list[tuple[str, str]]:
    """Split a DDL schema such as 'a string, b decimal(18,4)' into (name, type) pairs."""
    fields, depth, current = [], 0, ""
    for ch in schema:
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            fields.append(current)
            current = ""
        else:
            current += ch
    fields.append(current)
    return [tuple(f.strip().split(None, 1)) for f in fields if f.strip()]


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` (a few values known on the driver) with the DDL ``schema``."""
    fields = _fields(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
