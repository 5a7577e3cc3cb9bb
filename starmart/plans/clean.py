"""Clean the landed extract: one spelling per member, gaps filled, dates read, repeated lines dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_order_date, trim_space
from starmart.functions.text import compose_form
from starmart.operators.dedup import first_of_groups
from starmart.schema import MEASURES

MEMBER_COLUMNS = ["customer_name", "category", "sub_category", "city", "state", "region"]
# Column to fill and the columns whose values settle it.
FILLS = [("region", ["city", "state"]), ("state", ["city", "region"]), ("category", ["sub_category"])]
_SPELLINGS = "value string, spelling string, member_column string"


def member_spellings(extract: DataFrame) -> DataFrame:
    """member_column, value, spelling: the text that stands for each value of the member columns.

    Surrounding white space goes and Unicode is composed. Of values that then differ
    only in case the most frequent one counts, of equally frequent ones the smallest.
    """
    values = F.array(*[F.struct(F.lit(c).alias("member_column"), F.col(c).alias("value")) for c in MEMBER_COLUMNS])
    counted = (extract.select(F.inline(values)).where("value IS NOT NULL")
               .groupBy("member_column", "value").agg(F.count(F.lit(1)).alias("lines"))
               .withColumn("tidy", compose_form(trim_space(F.col("value")))).withColumn("folded", F.lower("tidy")))
    chosen = (counted.groupBy("member_column", "folded", "tidy").agg(F.sum("lines").alias("lines"))
              .groupBy("member_column", "folded").agg(F.min(F.struct(-F.col("lines"), "tidy")).alias("first"))
              .select("member_column", "folded", F.col("first.tidy").alias("spelling")))
    return counted.join(chosen, ["member_column", "folded"]).select("value", "spelling", "member_column")


def _respell(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    for name in [c for c in MEMBER_COLUMNS if c in lines.columns]:
        own = spellings.where(F.col("member_column") == name).select(
            F.col("value").alias(name), F.col("spelling").alias("_spelling"))
        lines = lines.join(own, name, "left").withColumn(name, F.col("_spelling")).drop("_spelling")
    return lines


def _settled(members: DataFrame, name: str, by: list[str]) -> DataFrame:
    """``by`` and the one value of ``name`` that goes with it; none where there are several."""
    return (members.dropna(subset=[name, *by]).groupBy(*by)
            .agg(F.min(name).alias(f"_{name}"), F.max(name).alias("_last"))
            .where(F.col(f"_{name}") == F.col("_last")).drop("_last"))


def clean_lines(spark: SparkSession, extract: DataFrame, work_dir: str) -> DataFrame:
    """One row per distinct clean line, with the position and date text of its first line.

    Missing regions, states and categories are filled where all other lines of the
    same place or subcategory agree; filled values settle no others. The spellings are
    written under ``work_dir``, one folder per column, so that each join knows its size.
    Cleaning the result again changes nothing.
    """
    member_spellings(extract).write.partitionBy("member_column").parquet(f"{work_dir}/spellings")
    spellings = spark.read.schema(_SPELLINGS).parquet(f"{work_dir}/spellings")
    columns = ["row_pos", "order_number", *MEMBER_COLUMNS, "order_date", *MEASURES]
    lines = _respell(extract.select(*columns), spellings)
    # All fills look at the lines as they were, so they are joined before any takes effect.
    for name, by in FILLS:
        members = _respell(extract.select(name, *by).distinct(), spellings)
        lines = lines.join(_settled(members, name, by), by, "left")
    filled = lines.withColumns({name: F.coalesce(name, f"_{name}") for name, _ in FILLS})
    dated = filled.withColumn("order_day", parse_order_date("order_date")).withColumn(
        "unread", F.when(F.col("order_day").isNull(), F.col("order_date")))
    keys = ["order_number", *MEMBER_COLUMNS, "order_day", "unread", *MEASURES]
    return first_of_groups(dated.select("row_pos", "order_date", *keys), keys).select(
        "row_pos", "order_number", "customer_name", "category", "sub_category", "city", "order_date", "order_day", "region",
        *MEASURES, "state")
