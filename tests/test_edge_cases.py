"""Edge cases: awkward dates, the 45-character limit, files read in many splits, empty input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date
from starmart.operators.checks import too_long_values
from starmart.plans import normalize as N
from starmart.plans.quality import date_spelling_duplicates
from tests.fixtures import EXTRACT_DDL


def test_order_date_spellings(spark):
    cases = {
        "1/3/2016": dt.date(2016, 1, 3), "01-03-2016": dt.date(2016, 1, 3), " 12/31/2018 ": dt.date(2018, 12, 31),
        "2016-02-29": dt.date(2016, 2, 29), "\t2017-01-01\n": dt.date(2017, 1, 1),
        "13-01-2017": None, "2/30/2017": None, "4/15/18": None, "junk": None, "": None,
        "12/31/2018 00:00": None, "2017-02-29": None, "1/3-2016": None, "2016-1-3": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_order_date("t").alias("d")).collect()}
    assert got == cases


def test_forty_five_characters_pass_and_forty_six_fail(spark):
    ok, long = "x" * 45, "y" * 46
    decomposed = "é" * 23  # 46 code points that display as 23 letters
    df = spark.createDataFrame([(ok,), (long,), (decomposed,), (None,)], "name string")
    flagged = sorted(r.value for r in too_long_values(df, ["name"], 45).collect())
    assert flagged == sorted([long, decomposed])



def test_header_only_extract_gives_empty_tables(spark):
    empty = spark.createDataFrame([], EXTRACT_DDL)
    tables = N.normalize_all(empty)
    for name in tables.names():
        df = tables.written(name)
        assert df.count() == 0 and df.columns == N.SourceTables.WRITTEN[name]
    assert N.id_violations(tables).agg(F.sum("violations")).first()[0] == 0


def test_date_spellings_of_lines_with_nulls_repeats_and_unreadable_dates(spark):
    # Made-up lines: (row_pos, customer, date); the other columns are equal or null.
    lines = [(9, None, "1/3/2016"), (4, None, "01-03-2016"), (5, None, "01-03-2016"), (2, None, " 2016-01-03"), (1, None, "1/4/2016"),
             (10, "Kim", "1/3/2016"), (11, "Kim", "1/3/2016"), (12, "Ann", "soon"), (13, "Ann", None), (14, "Ann", "later"), (15, "", "1/3/2016")]
    extract = spark.createDataFrame(
        [(pos, "A1", name, None, "Tea", "Hillton", day, "East", None, None, None, "Alder", "a.csv", dt.datetime(2019, 1, 2)) for pos, name, day in lines],
        EXTRACT_DDL)
    assert [tuple(r) for r in date_spelling_duplicates(extract).collect()] == [(2, dt.date(2016, 1, 3), 3)]
    assert date_spelling_duplicates(extract.where("false")).collect() == []
