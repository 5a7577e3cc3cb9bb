"""Extract lines as a stream of landed files.

Files are picked up oldest first (the order they land) in micro-batches.
Progress lives in the checkpoint folder, so a stopped stream resumes where it
stopped: no file is read twice and none is skipped. Sinks are written per
micro-batch with the batch id as a partition and replaced, never appended
blindly, so a micro-batch replayed after a failure rewrites exactly its own
output.

Repeated lines (equal in all eleven data columns) count once whichever file
brings them. Of a repeated line the copy that lands first (smallest
loaded_at, then row_pos) or the first in file order (smallest row_pos) is
kept: every micro-batch appends the best copy of each of its lines to the
line table, and reading the table takes the best of these. The running totals
keep the distinct lines counted so far as a table beside the stream's progress
and compare each micro-batch with it, so no stream needs operator state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import later_than_days_after, parse_order_date
from starmart.operators.dedup import first_of_groups, first_of_table_groups
from starmart.schema import DATA_COLUMNS, EXTRACT_SCHEMA
from starmart.session import new_work_dir

# Every micro-batch costs a fixed amount, however little it holds, so batches are cut by size.
BATCH_BYTES = 1_000_000_000

FIRST_IN_FILE_ORDER = ["row_pos", "extract_file", "loaded_at"]
FIRST_TO_LAND = ["loaded_at", "row_pos", "extract_file"]


def read_landed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """The landed extract files as a stream, oldest first; micro-batches hold ``files_per_batch`` files if given,
    else about ``batch_bytes``, or with neither all that has landed."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": batch_bytes}
    return (spark.readStream.schema(EXTRACT_SCHEMA)
            .options(**{name: most for name, most in limit.items() if most})
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write what a micro-batch adds to the table at ``path``; a replay replaces just that."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def ingest_lines(spark: SparkSession, landing_dir: str, lines_dir: str, checkpoint: str,
                 keep: list[str] = FIRST_IN_FILE_ORDER, files_per_batch: int | None = None) -> StreamingQuery:
    """Process every landed file not yet seen and append its distinct lines to ``lines_dir``.

    ``keep`` orders a line's copies; the first is kept. Runs until the files
    present at start are consumed, then returns (call again as files land).
    """
    def append_lines(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(_best_copies(batch, keep), batch_id, lines_dir)

    stream = read_landed(spark, landing_dir, files_per_batch)
    return _run(stream.writeStream.outputMode("append").foreachBatch(append_lines), checkpoint)


def _best_copies(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per distinct line with the first of its copies in the order of ``keep``."""
    return first_of_groups(lines.select(*DATA_COLUMNS, *keep), DATA_COLUMNS, keep[0])


def current_lines(spark: SparkSession, lines_dir: str, keep: list[str] = FIRST_IN_FILE_ORDER) -> DataFrame:
    """One row per distinct line over all micro-batches, with its kept copy."""
    lines = spark.read.option("mergeSchema", "false").parquet(lines_dir)
    return first_of_table_groups(lines.select(*DATA_COLUMNS, *keep), DATA_COLUMNS, keep[0])


def ingested_line_table(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The deduplicated line table: row_pos, data columns, extract_file, loaded_at, order_day."""
    lines = current_lines(spark, lines_dir, FIRST_IN_FILE_ORDER)
    return lines.select("row_pos", *DATA_COLUMNS, "extract_file", "loaded_at",
                        parse_order_date("order_date").alias("order_day"))


def region_totals(spark: SparkSession, landing_dir: str, totals_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Running lines and sales per region over distinct lines, rewritten after every micro-batch.

    The distinct lines counted so far and their sums lie in the checkpoint folder, a partition for each
    micro-batch. A micro-batch counts those of its lines that no earlier one has. Each comparison reads the
    earlier lines, so a run takes all landed files as one micro-batch unless ``files_per_batch`` is given.
    """
    lines_dir, sums_dir = f"{checkpoint}/counted_lines", f"{checkpoint}/region_sums"
    data = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_SCHEMA if f.name in DATA_COLUMNS)

    def count_new_lines(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counted = session.read.schema(f"{data}, batch_id bigint")
        lines = batch.select(*DATA_COLUMNS, F.lit(False).alias("_counted"))
        if batch_id:
            earlier = counted.parquet(lines_dir).where(F.col("batch_id") < batch_id)
            lines = lines.unionByName(earlier.select(*DATA_COLUMNS, F.lit(True).alias("_counted")))
        new = lines.groupBy(*DATA_COLUMNS).agg(F.max("_counted").alias("_counted")).where(~F.col("_counted"))
        _replace_batch(new.drop("_counted"), batch_id, lines_dir)
        sums = (counted.parquet(lines_dir).where(F.col("batch_id") == batch_id).groupBy("region")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales")))
        _replace_batch(sums, batch_id, sums_dir)
        totals = (session.read.schema("region string, lines bigint, total_sales decimal(28,4), batch_id bigint")
                  .parquet(sums_dir).where(F.col("batch_id") <= batch_id).groupBy("region")
                  .agg(F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")))
        totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(totals_dir)

    stream = read_landed(spark, landing_dir, files_per_batch, batch_bytes=None)
    return _run(stream.writeStream.outputMode("append").foreachBatch(count_new_lines), checkpoint)


def read_region_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    return spark.read.parquet(totals_dir).select(
        "region", F.col("lines").cast("bigint"), F.col("total_sales").cast("double"))


def daily_sales(spark: SparkSession, lines_dir: str, side_dir: str, late_after_days: int = 30) -> DataFrame:
    """Daily lines and sales of distinct, on-time lines with a readable date.

    Each distinct line is judged by the copy that landed first. Late lines
    and lines without a readable date are written to ``side_dir`` with
    row_pos and reason ('late' or 'bad_date') instead. The judged lines are
    stored with the few columns that both results need, so the line table is
    compared and its dates are read only once.
    """
    lines = current_lines(spark, lines_dir, FIRST_TO_LAND).withColumn(
        "order_day", parse_order_date("order_date"))
    late = later_than_days_after(F.col("loaded_at"), F.col("order_day"), late_after_days)
    judging = lines.select("row_pos", "order_day", "sales", F.when(
        F.col("order_day").isNull(), "bad_date").when(late, "late").alias("reason"))
    judged_dir = new_work_dir(spark, "judged-lines")
    judging.write.parquet(judged_dir)
    judged = spark.read.schema(judging.schema).parquet(judged_dir)
    judged.where(F.col("reason").isNotNull()).select("row_pos", "reason") \
        .write.mode("overwrite").parquet(side_dir)
    return (judged.where(F.col("reason").isNull()).groupBy("order_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.sum("sales").cast("double").alias("total_sales")))
