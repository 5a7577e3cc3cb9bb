"""Equi-joins used to build the store and the star.

Natural keys may be null, and a null key names a real member (a customer
without a name still has orders), so lookups compare with ``<=>``. Catalyst
still plans these as hash or sort-merge equi-joins; adaptive execution picks
a broadcast when a side's measured size allows and splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, on: list[tuple[str, str]] | list[str],
           fetch: list[str], how: str = "left") -> DataFrame:
    """Attach ``fetch`` columns of ``right`` to ``left`` where the keys match, nulls equal.

    ``on`` lists key names shared by both sides, or (left, right) name pairs.
    Every match yields a row, so a key repeated in ``right`` repeats the left row.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    wanted = list(dict.fromkeys([r for _, r in pairs] + fetch))
    renamed = right.select(*[right[c].alias(f"_r_{c}") for c in wanted])
    cond = reduce(lambda a, b: a & b,
                  [left[lk].eqNullSafe(renamed[f"_r_{rk}"]) for lk, rk in pairs])
    joined = left.join(renamed, cond, how)
    keep = left.columns + [renamed[f"_r_{c}"].alias(c) for c in fetch]
    return joined.select(*[left[c] if isinstance(c, str) else c for c in keep])


def flatten(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Inner join child to parent on ``key`` and drop the key (null keys match nothing)."""
    return child.join(parent, key, "inner").drop(key)


def keep_matched(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``parent``; never multiplies rows."""
    parent_key = parent_key or key
    keys = parent.select(parent[parent_key].alias(key))
    return df.join(keys, key, "left_semi")


def missing_from(left: DataFrame, right: DataFrame, on: list[str] | list[tuple[str, str]]) -> DataFrame:
    """Rows of ``left`` whose key (nulls equal) no row of ``right`` carries."""
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    keys = right.select(*[right[r].alias(f"_r_{r}") for _, r in pairs]).distinct()
    cond = reduce(lambda a, b: a & b, [left[lk].eqNullSafe(keys[f"_r_{rk}"]) for lk, rk in pairs])
    return left.join(keys, cond, "left_anti")


def smallest_id_per_key(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per distinct key (nulls equal) with the smallest ``id_col`` carrying it."""
    return df.groupBy(*keys).agg(F.min(id_col).alias(id_col))
