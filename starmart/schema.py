"""Column names, types and source headers shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# The eleven data columns of a sales extract line, in file order.
DATA_COLUMNS = [
    "order_number",
    "customer_name",
    "category",
    "sub_category",
    "city",
    "order_date",
    "region",
    "sales",
    "discount",
    "profit",
    "state",
]
MEASURES = ["sales", "discount", "profit"]
TEXT_COLUMNS = [c for c in DATA_COLUMNS if c not in MEASURES]

# Header of an extract CSV file, one name per data column above, same order.
EXTRACT_CSV_HEADER = [
    "Order ID",
    "Customer Name",
    "Category",
    "Sub Category",
    "City",
    "Order Date",
    "Region",
    "Sales",
    "Discount",
    "Profit",
    "State",
]

# Headers of the two master files.
CATEGORY_CSV_HEADER = ["Category", "Category Id"]
SUB_CATEGORY_CSV_HEADER = ["Sub Category", "Sub Category Id", "Category Id"]

# Longest text a store column accepts (VARCHAR(45)).
MAX_TEXT_LENGTH = 45

EXTRACT_DATA_SCHEMA = T.StructType(
    [T.StructField(c, MONEY if c in MEASURES else T.StringType(), True) for c in DATA_COLUMNS]
)

# A landed extract line: its position, the eleven data columns, and the file it came in.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("row_pos", T.LongType(), False)]
    + list(EXTRACT_DATA_SCHEMA.fields)
    + [T.StructField("extract_file", T.StringType(), False),
       T.StructField("loaded_at", T.TimestampType(), False)]
)


def data_type_name(dt: T.DataType) -> str:
    """SQL spelling of a column type, e.g. 'STRING' or 'DECIMAL(18,4)'."""
    return dt.simpleString().upper()
