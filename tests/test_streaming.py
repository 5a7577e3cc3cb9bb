"""Streams over landed files: exact deduplication across files, restarts and replayed batches."""

import datetime as dt
import os

from starmart.streaming import extract_stream as S
from tests.fixtures import EXTRACT_DDL, GOLDEN_CSV, extract_rows


def _land(spark, landing, rows):
    spark.createDataFrame(rows, EXTRACT_DDL).coalesce(1).write.mode("append").parquet(landing)


def _forget_last_commit(checkpoint):
    """As after a crash between a micro-batch's output and its commit."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_restart_and_replayed_batch_count_each_line_once(spark, work_dir):
    landing, lines, ckpt = f"{work_dir}/landing", f"{work_dir}/lines", f"{work_dir}/ckpt"
    rows = extract_rows(GOLDEN_CSV)
    # The exact repeat (third line) lands in a later file than its original.
    _land(spark, landing, rows[:2])
    S.ingest_lines(spark, landing, lines, ckpt, files_per_batch=1)
    _land(spark, landing, rows[2:])
    S.ingest_lines(spark, landing, lines, ckpt, files_per_batch=1)
    first = sorted(tuple(r) for r in S.ingested_line_table(spark, lines).collect())
    assert len(first) == 6
    _forget_last_commit(ckpt)
    S.ingest_lines(spark, landing, lines, ckpt, files_per_batch=1)
    again = sorted(tuple(r) for r in S.ingested_line_table(spark, lines).collect())
    assert again == first
    kept = {r.order_number: r.row_pos for r in S.ingested_line_table(spark, lines).collect()
            if r.order_number == "A1" and r.order_date == "01-03-2016"}
    assert kept == {"A1": 1}


def test_region_totals_and_daily_split(spark, work_dir):
    landing = f"{work_dir}/landing"
    rows = extract_rows(GOLDEN_CSV)
    _land(spark, landing, rows[:3])
    _land(spark, landing, rows[3:])
    S.region_totals(spark, landing, f"{work_dir}/totals", f"{work_dir}/ckpt1", files_per_batch=1)
    totals = sorted(tuple(r) for r in S.read_region_totals(spark, f"{work_dir}/totals").collect())
    assert totals == [("East", 3, 550.0), ("West", 3, 800.0)]
    S.ingest_lines(spark, landing, f"{work_dir}/lines", f"{work_dir}/ckpt2", keep=S.FIRST_TO_LAND,
                   files_per_batch=1)
    daily = [tuple(r) for r in S.daily_sales(spark, f"{work_dir}/lines", f"{work_dir}/side").collect()]
    # The lines landed on 2019-01-02: only the order of 2018-12-31 is on time.
    assert daily == [(dt.date(2018, 12, 31), 1, 600.0)]
    side = sorted(tuple(r) for r in spark.read.parquet(f"{work_dir}/side").collect())
    assert [reason for _, reason in side] == ["late"] * 5


def test_daily_sales_compare_the_line_table_once(spark, work_dir):
    # Made-up lines: landed twice, late, without a date, with an unreadable one, and without sales.
    text = "\n".join([GOLDEN_CSV.splitlines()[0], *(f"A{i},Kim,,Tea,Hillton,{day},East,{sales},0.1,1,Alder" for i, (day, sales) in enumerate(
        [("1/2/2019", 5), ("1/2/2019", 5), ("2019-01-02", ""), ("01-01-2019", ""), ("1/1/2018", 7), ("", 8), ("soon", 9)]))])
    _land(spark, f"{work_dir}/landing", extract_rows(text))
    _land(spark, f"{work_dir}/landing", extract_rows(text, "again.csv", 11))
    S.ingest_lines(spark, f"{work_dir}/landing", f"{work_dir}/lines", f"{work_dir}/ckpt", keep=S.FIRST_TO_LAND, files_per_batch=1)
    daily = S.daily_sales(spark, f"{work_dir}/lines", f"{work_dir}/side")
    assert not any(f"{work_dir}/lines" in file for file in daily.inputFiles())
    assert sorted(tuple(r) for r in daily.collect()) == [(dt.date(2019, 1, 1), 1, None), (dt.date(2019, 1, 2), 3, 10.0)]
    side = spark.read.parquet(f"{work_dir}/side")
    assert side.columns == ["row_pos", "reason"]
    assert sorted(tuple(r) for r in side.collect()) == [(5, "late"), (6, "bad_date"), (7, "bad_date")]


def test_lines_need_no_operator_state(spark, work_dir):
    _land(spark, f"{work_dir}/landing", extract_rows(GOLDEN_CSV))
    S.ingest_lines(spark, f"{work_dir}/landing", f"{work_dir}/lines", f"{work_dir}/ckpt")
    assert S.ingested_line_table(spark, f"{work_dir}/lines").count() == 6
    assert not os.path.exists(f"{work_dir}/ckpt/state")


def test_region_totals_survive_restart_and_replay_without_operator_state(spark, work_dir):
    landing, totals, ckpt = f"{work_dir}/landing", f"{work_dir}/totals", f"{work_dir}/ckpt"
    rows = extract_rows(GOLDEN_CSV)
    # The second landing repeats every line of the first.
    for landed in (rows[:3], rows):
        _land(spark, landing, landed)
        S.region_totals(spark, landing, totals, ckpt)
    want = [("East", 3, 550.0), ("West", 3, 800.0)]
    assert sorted(tuple(r) for r in S.read_region_totals(spark, totals).collect()) == want
    _forget_last_commit(ckpt)
    S.region_totals(spark, landing, totals, ckpt)
    assert sorted(tuple(r) for r in S.read_region_totals(spark, totals).collect()) == want
    assert not os.path.exists(f"{ckpt}/state")


def test_many_small_files_make_one_batch(spark, work_dir):
    row = spark.createDataFrame(extract_rows(GOLDEN_CSV)[:1], EXTRACT_DDL)
    columns = [row[c] for c in row.columns]
    spark.range(0, 101, 1, 101).join(row).select(*columns).write.parquet(f"{work_dir}/landing")
    query = S.region_totals(spark, f"{work_dir}/landing", f"{work_dir}/totals", f"{work_dir}/ckpt")
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [101]
    assert [tuple(r) for r in S.read_region_totals(spark, f"{work_dir}/totals").collect()] == [("West", 1, 100.0)]
