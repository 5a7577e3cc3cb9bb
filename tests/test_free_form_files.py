"""CSV files written by hand: blank lines, missing-value words and dates in many spellings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_free_form_date, parse_order_date
from starmart.sources.tables import read_extract

HEADER = "Order ID,Customer Name,Category,Sub Category,City,Order Date,Region,Sales,Discount,Profit,State"


def test_free_form_dates(spark):
    # Spellings made up for the test.
    want = {"6/5/2016": (2016, 6, 5), " 06-05-16 9:30 ": (2016, 6, 5), "2016-06-05 23:59:59": (2016, 6, 5), "25/12/2016": (2016, 12, 25),
            "25-12-16": (2016, 12, 25), "june 5, 2016": (2016, 6, 5), "MAY 31, 2017 0:00": (2017, 5, 31), "2/30/2016": None,
            "6/5-2016": None, "Jun 5, 2016": None, "June 31, 2016": None, "6/5/2016 24:00": None, "2016-6-5": None, "": None,
            "1/1/0000": None, "soon": None, None: None}
    found = spark.createDataFrame([(k,) for k in want], "t string").select("t", parse_free_form_date("t").alias("d")).collect()
    assert {r.t: r.d for r in found} == {k: v and dt.date(*v) for k, v in want.items()}


def test_strict_dates_read_the_same_in_free_form(spark, sf001):
    days = read_extract(spark, sf001).select(parse_order_date("order_date").alias("a"), parse_free_form_date("order_date").alias("b"))
    assert days.where("a IS NOT NULL AND NOT a <=> b").count() == 0
    assert days.where("a IS NULL AND b IS NOT NULL").count() > 0
