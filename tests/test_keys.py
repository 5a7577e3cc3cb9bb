"""Gap-free keys and running totals equal a global sort, however the ranges are cut."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import dedup
from starmart.operators.dedup import first_of_groups, first_of_table_groups
from starmart.operators.keys import number_rows
from starmart.operators.profile import quantile_rows
from starmart.plans.normalize import distinct_lines
from starmart.schema import DATA_COLUMNS


@pytest.mark.parametrize("partitions,range_width", [(1, 1000), (7, 9), (3, 1)])
def test_numbering_equals_global_order(spark, partitions, range_width):
    rng = random.Random(partitions)
    positions = rng.sample(range(1, 10_000), 200)
    df = spark.createDataFrame([(p, f"v{p}") for p in positions], "pos long, v string").repartition(partitions)
    got = {r.pos: r.id for r in number_rows(df, "pos", "id", range_width=range_width).collect()}
    assert got == {p: i + 1 for i, p in enumerate(sorted(positions))}


def test_quantiles_do_not_depend_on_the_range_width(spark):
    values = [Decimal(v) / 100 for v in (-250, -3, 0, 0, 0, 7, 90, 1200, 1200, 99999)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v decimal(18,4)").repartition(3)
    for width in (1, 70_000, 10**9):
        got = {r.statistic: r.value for r in quantile_rows(df, ["v"], {"p25": 0.25, "p50": 0.5}, width).collect()}
        assert got == pytest.approx({"p25": 0.0, "p50": 0.035})


def test_first_of_groups_tells_rows_apart_by_a_hash_before_their_texts(spark):
    lines = spark.createDataFrame([(3, "a", None, "x"), (1, "a", None, "y"), (2, "a", "", "z")],
                                  "row_pos long, name string, city string, file string")
    firsts = first_of_groups(lines, ["name", "city"])
    assert sorted(r.file for r in firsts.collect()) == ["y", "z"]
    sorts = [line for line in firsts._jdf.queryExecution().executedPlan().toString().splitlines() if "- Sort [" in line]
    assert sorts and not any("Sort [name#" in line for line in sorts)


def test_lines_without_an_equal_are_not_moved(spark):
    # Lines 0, 100 and 200 are equal, every other line occurs once; each third lies in a partition of its own.
    value = F.when(F.col("row_pos") % 100 == 0, "same").otherwise(F.col("row_pos").cast("string"))
    lines = spark.range(0, 300, 1, 3).toDF("row_pos").select(
        "row_pos", *[value.alias(c) for c in DATA_COLUMNS], F.lit("a.csv").alias("extract_file"))
    kept = {r[0]: r[1] for r in distinct_lines(lines).select("row_pos", F.spark_partition_id()).collect()}
    assert sorted(kept) == [i for i in range(300) if i not in (100, 200)]
    assert all(partition == at // 100 for at, partition in kept.items() if at)


@pytest.mark.parametrize("bits", [1, 15, 27])
def test_first_of_table_groups_does_not_depend_on_the_bitmap(spark, monkeypatch, bits):
    monkeypatch.setattr(dedup, "CELL_BITS", bits)
    rng = random.Random(bits)
    rows = [(i, rng.choice(["a", "b", None, ""]), rng.choice([None, *range(60)]), f"f{i}") for i in range(300)]
    firsts: dict[tuple, tuple] = {}
    for row in rows:
        firsts.setdefault(row[1:3], row)
    table = spark.createDataFrame(rows, "row_pos long, name string, size int, file string").repartition(5)
    got = first_of_table_groups(table, ["name", "size"])
    assert got.columns == table.columns
    assert sorted(tuple(r) for r in got.collect()) == sorted(firsts.values())
