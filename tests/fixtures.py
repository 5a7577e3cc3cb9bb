"""A small hand-made extract with every awkward case the jobs must handle.

The rows are invented for the tests: an exact repeat (line 3), a line that
differs only in how the date is spelled (line 7), a quoted comma, one city
name in two regions, one subcategory name in two categories, a null
customer name, a null measure and a loss.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

GOLDEN_CSV = """Order ID,Customer Name,Category,Sub Category,City,Order Date,Region,Sales,Discount,Profit,State
A1,Robin,Drinks,Tea,Lakeside,01-03-2016,West,100,0.10,20.50,Alder
A2,Kim,"Oils, Spices",Blends,Hillton,2/29/2016,East,200,0.20,40.25,Alder
A1,Robin,Drinks,Tea,Lakeside,01-03-2016,West,100,0.10,20.50,Alder
A3,Robin,Drinks,Blends,Lakeside,12/31/2016,East,300,0.15,-10.00,Alder
A4,Kim,"Oils, Spices",Blends,Hillton,01-01-2017,East,50,0.30,5.00,Alder
A5,,Drinks,Tea,Bayport,12/31/2018,West,600,0.25,,Birch
A1,Robin,Drinks,Tea,Lakeside,1/3/2016,West,100,0.10,20.50,Alder
"""

EXTRACT_DDL = ("row_pos bigint, order_number string, customer_name string, category string, "
               "sub_category string, city string, order_date string, region string, "
               "sales decimal(18,4), discount decimal(18,4), profit decimal(18,4), state string, "
               "extract_file string, loaded_at timestamp")


def extract_rows(text: str, file_name: str = "golden.csv", first_pos: int = 1) -> list[tuple]:
    rows = []
    loaded = dt.datetime(2019, 1, 2, 3, 4, 5)
    for i, rec in enumerate(csv.reader(io.StringIO(text))):
        if i == 0:
            continue
        vals = [v if v != "" else None for v in rec]
        money = [Decimal(v) if v is not None else None for v in vals[7:10]]
        rows.append((first_pos + i - 1, *vals[:7], *money, vals[10], file_name, loaded))
    return rows


def golden_extract(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(extract_rows(GOLDEN_CSV), EXTRACT_DDL)
