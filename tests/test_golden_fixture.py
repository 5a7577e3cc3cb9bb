"""The hand-made extract through normalization, the star, the reports and the loads."""

import datetime as dt

import pytest

from starmart.plans import loads as L
from starmart.plans import normalize as N
from starmart.plans import reports as R
from starmart.plans.warehouse import build_star
from tests.fixtures import golden_extract


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_entities(spark):
    t = N.normalize_all(golden_extract(spark))
    assert sorted(rows(t.written("region"))) == [(1, "West"), (2, "East")]
    assert sorted(rows(t.written("city"))) == [
        (1, "Lakeside", "Alder", 1), (2, "Hillton", "Alder", 2), (3, "Lakeside", "Alder", 2),
        (4, "Bayport", "Birch", 1)]
    assert sorted(rows(t.written("customer")), key=str) == sorted(
        [(1, "Robin", 1), (2, "Kim", 2), (3, "Robin", 3), (4, None, 4)], key=str)
    assert sorted(rows(t.written("category"))) == [(1, "Drinks"), (2, "Oils, Spices")]
    assert sorted(rows(t.written("sub_category"))) == [(1, "Tea", 1), (2, "Blends", 2), (3, "Blends", 1)]
    orders = sorted((r.order_id, r.order_date, r.customer_id, r.sub_category_id)
                    for r in t.written("order").collect())
    assert orders == [
        (1, dt.date(2016, 1, 3), 1, 1), (2, dt.date(2016, 2, 29), 2, 2), (3, dt.date(2016, 12, 31), 3, 3),
        (4, dt.date(2017, 1, 1), 2, 2), (5, dt.date(2018, 12, 31), 4, 1), (6, dt.date(2016, 1, 3), 1, 1)]


def _written_star(spark, work_dir):
    out = L.normalize_sources(spark, golden_extract(spark), f"{work_dir}/store")
    assert all(r.written and r.violations == 0 for r in out.collect())
    return build_star(L.read_written_store(spark, f"{work_dir}/store"))


def test_reports_in_order(spark, work_dir):
    star = _written_star(spark, work_dir)
    assert rows(R.sales_by_region(star)) == [("West", 800.0), ("East", 550.0)]
    assert rows(R.sales_by_category(star)) == [("Drinks", 1100.0), ("Oils, Spices", 250.0)]
    assert rows(R.discount_by_month(star)) == [(1, 0.5), (2, 0.2), (12, 0.4)]
    assert rows(R.profit_by_subcategory(star)) == [("Tea", 41.0), ("Blends", 35.25)]
    assert rows(R.yearly_summary(star)) == [
        (2016, 700.0, 0.55, 71.25), (2017, 50.0, 0.3, 5.0), (2018, 600.0, 0.25, None)]
    fact_keys = sorted((r.order_id, r.date_id, r.customer_id, r.sub_category_id)
                       for r in star.fact_order.collect())
    assert fact_keys == [(1, 20160103, 1, 1), (2, 20160229, 2, 2), (3, 20161231, 3, 3),
                         (4, 20170101, 2, 2), (5, 20181231, 4, 1), (6, 20160103, 1, 1)]


def test_calendar_rows(spark, work_dir):
    star = _written_star(spark, work_dir)
    by_id = {r.date_id: r for r in star.dim_date.collect()}
    assert (by_id[20160103].week_of_year, by_id[20160103].year, by_id[20160103].day_name) == (53, 2016, "Sunday")
    assert by_id[20161231].day_of_year == 366
    assert by_id[20170101].week_begin == dt.date(2016, 12, 26)
    assert (by_id[20181231].week_of_year, by_id[20181231].weekday_flag) == (1, 1)
    assert by_id[20160229].month_abbrev == "Feb"


def test_warehouse_load_and_rerun(spark, work_dir):
    store = L.read_written_store(spark, f"{_written_store(spark, work_dir)}")
    first = rows(L.build_warehouse(spark, store, f"{work_dir}/wh"))
    second = rows(L.build_warehouse(spark, store, f"{work_dir}/wh"))
    assert first == second and all(r[3] for r in first)
    assert spark.read.parquet(f"{work_dir}/wh/fact_order").count() == 6
    star = build_star(store)
    try:
        L.load_warehouse(spark, star, f"{work_dir}/wh", "append")
        raise AssertionError("append of existing keys was accepted")
    except L.DuplicateKeyError:
        pass
    assert spark.read.parquet(f"{work_dir}/wh/dim_date").count() == 5


def _written_store(spark, work_dir):
    L.normalize_sources(spark, golden_extract(spark), f"{work_dir}/store")
    return f"{work_dir}/store"


def test_collisions_block_the_whole_load(spark, work_dir):
    from tests.fixtures import EXTRACT_DDL, extract_rows
    extra = "Order ID,Customer Name,Category,Sub Category,City,Order Date,Region,Sales,Discount,Profit,State\n" \
            "B1,Ana,Drinks,Tea,Lakeside,3/3/2016,West,10,0.1,1,Cedar\n"
    df = golden_extract(spark).unionByName(spark.createDataFrame(extract_rows(extra, first_pos=100), EXTRACT_DDL))
    out = {r.table_name: r for r in L.normalize_sources(spark, df, f"{work_dir}/blocked").collect()}
    assert out["customer"].violations > 0 and not any(r.written for r in out.values())
    assert L.stored_target_counts(spark, f"{work_dir}/blocked")["region"] is None


def test_profiles_of_a_column_without_values(spark):
    from starmart.operators import profile as P
    # Made-up rows: the profit column holds no value at all.
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal(1), None), (Decimal(2), None)], "sales decimal(18,4), profit decimal(18,4)")
    exact = {(r.column_name, r.statistic): r.value for r in P.numeric_summary(df, ["sales", "profit"]).collect()}
    assert exact[("profit", "count")] == 0.0 and exact[("profit", "p50")] is None
    assert exact[("sales", "p25")] == 1.25 and exact[("sales", "std")] is not None
    approx = {(r.column_name, r.statistic): (r.value, r.non_null)
              for r in P.approx_quartiles(df, ["sales", "profit"]).collect()}
    assert approx[("profit", "p75")] == (None, 0) and approx[("sales", "p50")][1] == 2


def test_quartiles_interpolate_between_ranks(spark):
    from starmart.operators import profile as P
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 10, None]], "v int")
    got = {r.statistic: r.value for r in P.numeric_summary(df, ["v"]).collect()}
    assert (got["p25"], got["p50"], got["p75"]) == (1.75, 2.5, 4.75)
    assert got["count"] == 4.0 and got["min"] == 1.0 and got["max"] == 10.0


def test_catalog_tables_over_a_written_warehouse(spark, work_dir):
    from starmart.sources.catalog import WAREHOUSE_COLUMNS, create_tables
    store = L.read_written_store(spark, _written_store(spark, work_dir))
    L.build_warehouse(spark, store, f"{work_dir}/wh")
    listing = create_tables(spark, "golden_wh", L.warehouse_paths(f"{work_dir}/wh"), WAREHOUSE_COLUMNS)
    assert listing.where("table_name = 'dim_date'").count() == 17
    total = spark.sql("SELECT sum(sales) FROM golden_wh.fact_order").first()[0]
    assert float(total) == 1350.0


def test_profiles_of_the_raw_lines(spark):
    from starmart.operators import profile as P
    from starmart.schema import DATA_COLUMNS
    extract = golden_extract(spark)
    stats = {(r.column_name, r.statistic): r.value for r in P.numeric_summary(extract, ["sales"]).collect()}
    assert (stats[("sales", "p25")], stats[("sales", "p50")], stats[("sales", "p75")]) == (100.0, 100.0, 250.0)
    counts = [(r.customer_name, r.order_number) for r in
              P.group_counts(extract, "customer_name", DATA_COLUMNS).collect()]
    assert counts == [("Kim", 2), ("Robin", 4)]
    nulls = {r.column_name: r.nulls for r in P.null_counts(extract, DATA_COLUMNS).collect()}
    assert nulls["customer_name"] == 1 and nulls["profit"] == 1 and nulls["sales"] == 0


def test_quality_gate_stops_the_build(spark, work_dir):
    store = L.read_written_store(spark, _written_store(spark, work_dir))
    rules = L.gated_build(spark, store, f"{work_dir}/open")
    assert all(r.passed for r in rules.collect())
    assert spark.read.parquet(f"{work_dir}/open/fact_order").count() == 6
    broken = dict(store)
    # A made-up city row pointing at a region that does not exist.
    broken["store_city"] = store["store_city"].unionByName(
        spark.createDataFrame([(99, "Nowhere", "Void", 42)], store["store_city"].schema))
    rules = {(r.rule, r.table_name): r.passed for r in L.gated_build(spark, broken, f"{work_dir}/shut").collect()}
    assert rules[("references", "store_city")] is False
    assert L.read_table_if_present(spark, f"{work_dir}/shut/fact_order") is None


def test_normalization_keeps_coded_lines_with_their_copies(spark, work_dir):
    L.normalize_sources(spark, golden_extract(spark), f"{work_dir}/store", N.STRICT_CUSTOMER_KEYS, work_dir=f"{work_dir}/work")
    lines = spark.read.parquet(f"{work_dir}/work/lines")
    # Texts of places and products are not carried with every line.
    assert not {"city", "state", "region", "category", "sub_category"} & set(lines.columns)
    assert lines.count() == 6
    assert [(float(r.sales), int(r.n)) for r in L.repeated_lines(spark, f"{work_dir}/work").collect()] == [(100.0, 1)]


def test_stopped_normalization_goes_on_from_its_checked_tables(spark, work_dir, monkeypatch):
    extract, store = golden_extract(spark), f"{work_dir}/store"

    def stop(name):
        raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        L.normalize_sources(spark, extract, store, work_dir=f"{work_dir}/stopped", on_written=stop)
    with monkeypatch.context() as patch:
        patch.setattr(L, "normalize_all", lambda *_: pytest.fail("the tables were made again"))
        resumed = rows(L.normalize_sources(spark, extract, store, resume_from=f"{work_dir}/stopped"))
    # A folder without checked tables is no help: everything is made anew.
    assert resumed == rows(L.normalize_sources(spark, extract, f"{work_dir}/clean", resume_from=f"{work_dir}/none"))
    left, clean = (L.stored_target_counts(spark, folder) for folder in (store, f"{work_dir}/clean"))
    assert {name: sorted(rows(df), key=str) for name, df in left.items()} == {
        name: sorted(rows(df), key=str) for name, df in clean.items()}
