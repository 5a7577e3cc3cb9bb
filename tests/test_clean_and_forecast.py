"""Laws of the clean sales table and of the sales forecast."""

import datetime as dt

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.clean import clean_lines
from starmart.plans.forecast import compare_latest_year, forecast_year
from tests.fixtures import EXTRACT_DDL, extract_rows

# Made up for the test: spellings, gaps and repeats.
UNTIDY = """header
B1, robin ,Drinks,Tea,Lakeside,01-03-2016,West,100,0.1,20,Alder
B1,Robin,drinks,Tea,Lakeside,1/3/2016,,100,0.1,20,Alder
B2,Robin,,Tea,LAKESIDE,soon,West,1,0.1,2,
B3,Ana,Oils,Blends,Lakeside,later,East,1,0.1,2,Birch
B4,Ana,Drinks,Blends,Lakeside,later,,1,0.1,2,
B5,Ana,,Blends,Lakeside,2/30/2016,East,1,0.1,2,Birch
B5,Ana,,Blends,Lakeside,2/31/2016,East,1,0.1,2,Birch
"""


def test_members_are_spelled_one_way_and_gaps_filled_where_lines_agree(spark, work_dir):
    extract = spark.createDataFrame(extract_rows(UNTIDY), EXTRACT_DDL)
    clean = clean_lines(spark, extract, f"{work_dir}/a")
    rows = {r.row_pos: r for r in clean.collect()}
    # Line 2 repeats line 1; lines 6 and 7 have different unreadable dates.
    assert sorted(rows) == [1, 3, 4, 5, 6, 7]
    assert (rows[1].customer_name, rows[1].region, rows[1].order_day) == ("Robin", "West", dt.date(2016, 1, 3))
    assert (rows[3].category, rows[3].city, rows[3].state) == ("Drinks", "Lakeside", "Alder")
    assert (rows[5].region, rows[5].state, rows[6].category) == (None, None, None)
    again = clean_lines(spark, clean, f"{work_dir}/b").select(clean.columns)
    assert sorted(again.collect(), key=str) == sorted(rows.values(), key=str)
    assert clean_lines(spark, extract.limit(0), f"{work_dir}/c").count() == 0


def test_cleaning_the_extract_again_changes_nothing(spark, sf0001, work_dir):
    clean = jobs.clean_extract(spark, sf0001)
    again = clean_lines(spark, clean, work_dir)
    assert clean.exceptAll(again).count() == again.exceptAll(clean).count() == 0


def test_forecast_follows_season_and_level_and_ignores_later_months(spark):
    # Sales double every year and are threefold in December; item 2 begins in the second year.
    rows = [(item, dt.date(year, month, 1), item * 10.0 * 2 ** (year - 2014) * (3 if month == 12 else 1))
            for item in (1, 2) for year in (2014, 2015, 2016) for month in range(1, 13) if year > 2014 or item == 1]
    monthly = spark.createDataFrame(rows, "sub_category_id bigint, month date, sales double")
    start = dt.date(2016, 1, 1)
    ahead = {(r.sub_category_id, r.month.month): r.forecast_sales for r in forecast_year(monthly, start).collect()}
    assert len(ahead) == 24 and abs(ahead[1, 12] / ahead[1, 1] - 3) < 1e-9
    changed = monthly.withColumn("sales", F.when(F.col("month") < start, F.col("sales")).otherwise(7.0))
    assert {(r.sub_category_id, r.month.month): r.forecast_sales for r in forecast_year(changed, start).collect()} == ahead
    names = spark.createDataFrame([(1, "Tea"), (2, "Tea")], "sub_category_id bigint, sub_category string")
    rows = {(r.sub_category_id, r.month.month): r for r in compare_latest_year(monthly, start, names).collect()}
    assert (rows[2, 1].actual_sales, rows[2, 1].last_year_sales) == (80.0, 40.0)
    assert forecast_year(monthly.limit(0), start).count() == 0
