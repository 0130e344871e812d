"""Hand-written tables with known answers, run through the same plans as real data folders.

All rows are made up for the tests. Besides clean rows they hold the awkward
cases: unknown codes, NULL and NaN measures, an integer-typed code column,
re-sent copies, item ids in other case or with spaces, unknown items, lines
without a header, NULL prices and an empty table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.order import head_tail, with_row_index
from quarry.operators.prepare import prepare_bike_share, rename_columns
from quarry.operators.profile import profile_columns, value_counts
from quarry.plans import bikes, findings, sales, sales_quality, sales_reports
from quarry.sources.tables import BIKE_HOURS_SCHEMA, PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA

T = dt.datetime
NAN = float("nan")

BIKE_ROWS = [
    (T(2024, 1, 1, 8), 120, 3.0, 1.5, 93.0, 6.0, 1.0, 1.0, 0.0, 3.0, 1),
    (T(2024, 1, 6, 17), 40, -1.5, -4.0, 100.0, 22.5, 26.0, 0.0, 1.0, 3.0, 1),
    (T(2024, 4, 2, 8), 900, 11.0, 10.0, 76.5, 9.0, 2.0, 0.0, 0.0, 0.0, 1),
    (T(2024, 4, 3, 17), 700, 12.0, 12.0, 50.0, 14.0, 3.0, 0.0, 0.0, 0.0, 1),
    (T(2024, 7, 1, 8), 1500, 24.0, 25.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0, 1),
    (T(2024, 7, 2, 17), 300, 21.0, 21.0, 88.0, 30.0, 10.0, 0.0, 0.0, 1.0, 1),
    (T(2024, 10, 1, 8), 650, 13.0, 12.5, 81.0, 11.0, 4.0, 0.0, 0.0, 2.0, 1),
    (T(2024, 10, 2, 17), 0, 9.0, 7.0, None, 18.0, 7.0, 0.0, 0.0, 2.0, 1),
    (T(2024, 10, 3, 8), 10, 8.0, 6.0, 70.0, 5.0, 99.0, 0.0, 0.0, 4.0, 1),
    (T(2024, 10, 4, 17), 20, 8.0, 6.0, NAN, 5.0, None, 0.0, 0.0, None, 1),
]


@pytest.fixture()
def bike_folder(spark, tmp_path):
    spark.createDataFrame(BIKE_ROWS, BIKE_HOURS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "bike_hours.parquet"))
    return str(tmp_path)


def test_prepare_decodes_every_label_and_keeps_rows(spark, bike_folder):
    rows = bikes.bike_prepare(spark, bike_folder).orderBy("time").collect()
    assert len(rows) == 10
    assert {r["weather"] for r in rows[:8]} == {"Clear", "Scattered clouds", "Broken clouds", "Cloudy", "Rain",
                                                "Rain with thunderstorm", "Snowfall"}
    assert {r["season"] for r in rows[:8]} == {"spring", "summer", "autumn", "winter"}
    assert [(r["weather"], r["season"]) for r in rows[8:]] == [(None, None), (None, None)]
    assert rows[0]["humidity_percent"] == pytest.approx(0.93)
    assert rows[7]["humidity_percent"] is None and rows[9]["humidity_percent"] != rows[9]["humidity_percent"]


def test_prepare_twice_fails_instead_of_rescaling(spark, bike_folder):
    once = bikes.bike_prepare(spark, bike_folder)
    with pytest.raises(ValueError):
        prepare_bike_share(once)


def test_integer_codes_decode_like_floats(spark):
    df = spark.createDataFrame([(T(2024, 1, 1), 1, 0.0, 0.0, 50.0, 1.0, 26, 0.0, 0.0, 3, 9)],
                               "timestamp timestamp_ntz, cnt bigint, t1 double, t2 double, hum double, "
                               "wind_speed double, weather_code int, is_holiday double, is_weekend double, "
                               "season int, area_id bigint")
    r = prepare_bike_share(df).collect()[0]
    assert (r["weather"], r["season"], r["area_id"]) == ("Snowfall", "winter", 9)


def test_audit_counts_and_peaks(spark, bike_folder):
    audit = {(r["column_name"], r["code"]): r["n"] for r in bikes.unmapped_codes(spark, bike_folder).collect()}
    assert audit == {("weather_code", 99.0): 1, ("season", 4.0): 1}
    counts = bikes.weather_code_counts(spark, bike_folder).orderBy("rank").collect()
    assert (counts[0]["value"], counts[0]["n"], counts[0]["rank"]) == (1.0, 2, 1)
    assert sum(r["n"] for r in counts) == 9
    peaks = {r["hour"]: r["total_rides"] for r in bikes.peak_usage_times(spark, bike_folder).collect()}
    assert peaks == {8: 3180, 17: 1060}


def test_profile_treats_nan_as_missing(spark, bike_folder):
    prof = {r["column_name"]: r for r in bikes.profile_columns(spark, bike_folder).collect()}
    assert (prof["hum"]["non_null"], prof["weather_code"]["non_null"], prof["season"]["non_null"]) == (8, 9, 9)
    assert prof["timestamp"]["dtype"] == "timestamp_ntz" and prof["cnt"]["n_rows"] == 10


def test_swapping_rename_and_absent_keys(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a bigint, b bigint, c bigint")
    out = rename_columns(df, {"a": "b", "b": "a", "zz": "q"})
    assert out.columns == ["b", "a", "c"] and out.collect()[0] == (1, 2, 3)


def test_short_and_empty_tables(spark):
    small = spark.createDataFrame([(i, f"r{i}") for i in range(7)], "k bigint, v string")
    ht = head_tail(small, ["k"]).orderBy("row_index").collect()
    assert [r["row_index"] for r in ht] == list(range(7)) and [r["k"] for r in ht] == list(range(7))
    empty = small.where("k < 0")
    assert head_tail(empty, ["k"]).count() == 0
    assert with_row_index(empty, ["k"]).count() == 0
    assert value_counts(empty, "k").count() == 0
    assert profile_columns(empty).where("n_rows = 0").count() == 2


def test_row_index_does_not_depend_on_partitioning(spark):
    rows = [(i % 97, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g bigint, k bigint")
    a = [tuple(r) for r in with_row_index(df.repartition(1), ["g", "k"], partitions=3).orderBy("row_index").collect()]
    b = [tuple(r) for r in with_row_index(df.repartition(13), ["g", "k"], partitions=11).orderBy("row_index").collect()]
    assert a == b
    assert [r[0] for r in a] == list(range(5000))
    assert [r[1:] for r in a] == sorted(rows)


# ---------------------------------------------------------------- sales

MENU_SCHEMA = ("item_id string, pizza_name string, category string, item_size string, unit_price decimal(9,2), "
               "ingredients array<string>, retired_on date")


@pytest.fixture()
def shop_folder(spark, tmp_path):
    menu = [("al_l", "alpha", "Classic", "Large", Decimal("20.00"), ["tomato", "basil"], None),
            ("al_s", "alpha", "Classic", "Small", Decimal("10.00"), ["tomato", "basil", "basil"], None),
            ("be_l", "beta", "Chicken", "Large", Decimal("30.00"), ["chicken"], None),
            ("ga_s", "gamma", "Classic", "Small", Decimal("8.00"), ["tomato"], None),
            ("de_s", "delta", "Veggie", "Small", Decimal("8.00"), ["pepper"], None)]
    orders = [(1, T(2024, 1, 5, 18, 30), 101, 7, "web", T(2024, 1, 5, 18, 31)),
              (2, T(2024, 7, 6, 19), 101, 8, "app", T(2024, 7, 6, 19, 1)),
              (2, T(2024, 7, 6, 19), 101, 8, "app", T(2024, 7, 6, 19, 1)),
              (3, T(2024, 7, 8, 12), 102, None, "phone", T(2024, 7, 8, 12, 1)),
              (4, T(2025, 1, 1), 102, 7, None, T(2025, 1, 1, 0, 1))]
    added = T(2024, 1, 1)
    lines = [(11, 1, 1, "al_l", 2, Decimal("20.00"), Decimal("40.00"), added),
             (12, 1, 2, " AL_S ", 1, Decimal("10.00"), Decimal("10.00"), added),
             (13, 1, 3, "be_l", 1, Decimal("30.00"), Decimal("30.00"), added),
             (21, 2, 1, "be_l", 1, Decimal("30.00"), Decimal("30.00"), added),
             (21, 2, 1, "be_l", 1, Decimal("30.00"), Decimal("30.00"), added),
             (31, 3, 1, "ga_s", 1, Decimal("8.00"), Decimal("8.00"), added),
             (41, 4, 1, "de_s", 1, Decimal("8.00"), Decimal("8.00"), added),
             (51, 5, 1, "al_l", 3, Decimal("20.00"), Decimal("60.00"), added),
             (61, 1, 4, "zz_x", 1, Decimal("5.00"), Decimal("5.00"), added),
             (71, 3, 2, "ga_s", 0, Decimal("8.00"), Decimal("0.00"), added),
             (81, 3, 3, "ga_s", 1, Decimal("8.00"), None, added)]
    spark.createDataFrame(menu, MENU_SCHEMA).write.parquet(str(tmp_path / "pizza_menu.parquet"))
    spark.createDataFrame(orders, PIZZA_ORDERS_SCHEMA).write.parquet(str(tmp_path / "pizza_orders.parquet"))
    spark.createDataFrame(lines, PIZZA_ORDER_LINES_SCHEMA).write.parquet(str(tmp_path / "pizza_order_lines.parquet"))
    return str(tmp_path)


def test_kpis_of_the_hand_shop(spark, shop_folder):
    r = sales.kpi_summary(spark, shop_folder).collect()[0]
    # Lines 71 (quantity 0) and 81 (no price) are sales lines too; revenue skips the NULL price.
    assert r["total_revenue"] == Decimal("126.00")
    assert r["total_units"] == 8 and r["total_orders"] == 4
    assert r["avg_order_value"] == pytest.approx(31.5) and r["avg_units_per_order"] == pytest.approx(2.0)


def test_rankings_and_ties(spark, shop_folder):
    assert sales.top_items_by_revenue(spark, shop_folder).collect()[0]["pizza_name"] == "beta"
    assert sales.top_items_by_orders(spark, shop_folder).collect()[0][1:] == ("beta", 2)
    assert sales.top_items_by_quantity(spark, shop_folder).collect()[0][1:] == ("alpha", 3)
    assert sales.bottom_items_by_revenue(spark, shop_folder).collect()[0][1:] == ("delta", Decimal("8.00"))
    cats = {r["category"]: r for r in sales.sales_by_category(spark, shop_folder).collect()}
    assert sum(r["total_orders"] for r in cats.values()) == 5
    assert sum(r["revenue_share"] for r in cats.values()) == pytest.approx(1.0)
    assert sum(r["total_revenue"] for r in cats.values()) == Decimal("126.00")


def test_period_and_quality(spark, shop_folder):
    period = sales.reporting_period_2024(spark, shop_folder)
    assert sorted({r["order_id"] for r in period.collect()}) == [1, 2, 3]
    reasons = {r["reason"]: r["n_lines"] for r in sales_quality.order_line_validation(spark, shop_folder).collect()}
    assert reasons == {"no_order": 1, "unknown_item": 1, "bad_quantity": 1, "no_price": 1}
    clean = sales_quality.sales_clean_extract(spark, shop_folder)
    assert sorted(r["line_id"] for r in clean.collect()) == [11, 12, 13, 21, 31, 41]
    assert {r["item_id"] for r in clean.collect()} >= {"al_s"}
    tables = sales.sales_tables(spark, shop_folder)
    for _ in range(2):  # a rerun replaces both sides
        clean, rejected = sales_quality.write_clean_sales(*tables, path=f"{shop_folder}/cleaned", mode="overwrite")
    assert clean.count() == 6
    assert {r["line_id"]: (r["item_id"], r["reason"]) for r in rejected.collect()} == {
        51: ("al_l", "no_order"), 61: ("zz_x", "unknown_item"), 71: ("ga_s", "bad_quantity"), 81: ("ga_s", "no_price")}
    orphans = sales_quality.orphan_order_lines(spark, shop_folder).collect()
    assert [(r["order_id"], r["n_lines"], r["line_revenue"]) for r in orphans] == [(5, 1, Decimal("60.00"))]


def test_findings_of_the_hand_shop(spark, shop_folder):
    rows = findings.sales_findings(*sales.sales_tables(spark, shop_folder)).collect()
    got = {r["finding"]: (r["value_text"], r["value_number"]) for r in rows}
    assert len(rows) == 15
    assert got == {
        "total_revenue": (None, 118.0), "avg_order_value": (None, pytest.approx(118 / 3)), "total_units": (None, 7.0),
        "total_orders": (None, 3.0), "avg_units_per_order": (None, pytest.approx(7 / 3)),
        # alpha sells 3 units for 50 in one order, beta 2 for 60 in two, gamma 2 for 8 in one.
        "top_pizza_by_revenue": ("beta", 60.0), "bottom_pizza_by_revenue": ("gamma", 8.0),
        "top_pizza_by_units": ("alpha", 3.0), "bottom_pizza_by_units": ("beta", 2.0),
        "top_pizza_by_orders": ("beta", 2.0), "bottom_pizza_by_orders": ("alpha", 1.0),
        "peak_weekday": ("Friday", 1.0), "peak_month": ("July", 2.0),
        "top_category": ("Chicken", 60.0), "top_size": ("Large", 100.0)}


def test_ingredients_count_once_per_line(spark, shop_folder):
    got = {(r["ingredient"], r["month"]): (r["units"], r["n_lines"])
           for r in sales_reports.ingredient_demand(spark, shop_folder).collect()}
    assert got[("basil", dt.date(2024, 1, 1))] == (3, 2)
    assert got[("tomato", dt.date(2024, 7, 1))] == (2, 3)


def test_rolling_revenue_fills_gaps(spark, shop_folder):
    rows = sales_reports.daily_revenue_rolling(spark, shop_folder).orderBy("order_date").collect()
    assert rows[0]["order_date"] == dt.date(2024, 1, 5) and rows[-1]["order_date"] == dt.date(2025, 1, 1)
    assert len(rows) == (dt.date(2025, 1, 1) - dt.date(2024, 1, 5)).days + 1
    by_day = {r["order_date"]: r for r in rows}
    assert by_day[dt.date(2024, 1, 6)]["revenue"] == Decimal("0.00")
    assert by_day[dt.date(2024, 1, 11)]["revenue_7d"] == Decimal("80.00")
    assert by_day[dt.date(2024, 1, 12)]["revenue_7d"] == Decimal("0.00")
    assert by_day[dt.date(2024, 7, 8)]["revenue_7d"] == Decimal("38.00")


def test_empty_shop(spark, shop_folder, tmp_path):
    empty = tmp_path / "empty"
    for t in ("pizza_menu", "pizza_orders", "pizza_order_lines"):
        spark.read.parquet(f"{shop_folder}/{t}.parquet").where(F.lit(False)).write.parquet(str(empty / f"{t}.parquet"))
    r = sales.kpi_summary(spark, str(empty)).collect()[0]
    assert (r["total_revenue"], r["total_orders"], r["avg_order_value"]) == (None, 0, None)
    assert sales.top_items_by_revenue(spark, str(empty)).count() == 0
    total = sales.sales_rollup_category_size(spark, str(empty)).collect()
    assert [(r["level"], r["total_revenue"], r["total_orders"]) for r in total] == [("total", None, 0)]
    report = findings.sales_findings(*sales.sales_tables(spark, str(empty))).collect()
    report = {r["finding"]: r["value_number"] for r in report}
    assert report == {"total_revenue": None, "avg_order_value": None, "total_units": None, "total_orders": 0.0,
                      "avg_units_per_order": None}


def test_value_counts_can_keep_missing(spark, bike_folder):
    raw = spark.read.parquet(f"{bike_folder}/bike_hours.parquet")
    counts = {r["value"]: (r["n"], r["rank"]) for r in value_counts(raw, "hum", dropna=False).collect()}
    assert counts[None] == (2, 1)
    assert sorted(r for _, r in counts.values()) == list(range(1, len(counts) + 1))


def test_decode_through_a_code_table(spark, bike_folder):
    from quarry.functions.codes import WEATHER
    from quarry.operators.prepare import decode, decode_with_table
    raw = spark.read.parquet(f"{bike_folder}/bike_hours.parquet")
    table = spark.createDataFrame([(int(k), v) for k, v in WEATHER.items()], "code int, label string")
    by_table = decode_with_table(raw, "weather_code", table).orderBy("timestamp")
    by_map = decode(raw, "weather_code", WEATHER).orderBy("timestamp")
    assert by_table.columns == by_map.columns
    pairs = [(r["timestamp"], r["weather_code"]) for r in by_table.collect()]
    assert pairs == [(r["timestamp"], r["weather_code"]) for r in by_map.collect()] and len(pairs) == 10


def test_rank_with_ties_keeps_every_tied_item(spark):
    from quarry.operators.kpi import rank_items
    metrics = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", None)], "item_name string, total_units bigint")
    assert [tuple(r) for r in rank_items(metrics, "total_units", False, k=1).collect()] == [(1, "b", 9)]
    tied = sorted(tuple(r) for r in rank_items(metrics, "total_units", False, k=1, with_ties=True).collect())
    assert tied == [(1, "b", 9), (1, "c", 9)]
    assert [tuple(r) for r in rank_items(metrics, "total_units", True, k=1).collect()] == [(1, "a", 5)]


def test_export_table_formats(spark, bike_folder, tmp_path):
    from quarry.sources.csv import read_csv
    from quarry.sources.export import export_table
    from quarry.sources.workbook import read_workbooks
    prepared = bikes.bike_prepare(spark, bike_folder)
    export_table(prepared, str(tmp_path / "wb"), index_by=["time", "area_id"], max_rows=4)
    export_table(prepared, str(tmp_path / "csv"), format="csv")
    schema = spark.createDataFrame([], "row_index bigint").schema.add(prepared.schema.fields[0])
    back = read_workbooks(spark, str(tmp_path / "wb"), schema).orderBy("row_index").collect()
    assert [r["row_index"] for r in back] == list(range(10))
    assert read_csv(spark, str(tmp_path / "csv"), prepared.schema).count() == 10
    with pytest.raises(ValueError):
        export_table(prepared, str(tmp_path / "x"), format="xls")


def test_row_index_splits_a_hot_group_of_copies(spark):
    from pyspark.sql import functions as F
    # Made-up table where one key's exact copies are a third of all rows.
    rows = [(7, "copy")] * 3000 + [(i, f"r{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(6)
    indexed = with_row_index(df, ["k"], partitions=8)
    sizes = [r["n"] for r in indexed.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 0.25 * len(rows)
    got = indexed.orderBy("row_index").collect()
    assert [r["row_index"] for r in got] == list(range(len(rows)))
    assert [r["k"] for r in got] == sorted(k for k, _ in rows)



def test_bike_findings_ties_nulls_and_repeats(spark):
    from quarry.functions.codes import WEATHER
    from quarry.plans.findings import bike_findings

    # Made-up readings: one exact repeat, equal rides on two hours, weekdays and seasons, NULL and unknown codes.
    hours = spark.createDataFrame(
        [(1, "2024-01-01 08:00:00", 5, 3.0, 1.0), (1, "2024-01-01 08:00:00", 5, 3.0, 1.0),
         (1, "2024-01-02 09:00:00", 5, 0.0, None), (1, "2024-01-03 10:00:00", None, None, 99.0)],
        "area_id long, ts string, cnt long, season double, weather_code double",
    ).select("area_id", F.to_timestamp("ts").alias("timestamp"), "cnt", "season", "weather_code")
    # Made-up hires: a re-sent copy, hires with no end station, and equal counts on two stations and two routes.
    trips = spark.createDataFrame(
        [(1, 20, 21), (1, 20, 21), (2, 10, None), (3, 10, 21), (4, 20, None)],
        "rental_id long, start_station_id long, end_station_id long")
    stations = spark.createDataFrame([(10, "Alpha"), (10, "Alpha"), (20, "Beta"), (21, "Gamma")],
                                     "station_id long, station_name string")
    rows = bike_findings(hours, trips, stations).collect()
    assert len(rows) == 6
    got = {r.finding: (r.value_text, r.value_number) for r in rows}
    assert got == {
        "peak_hour": ("8", 5.0),
        "peak_weekday": ("Monday", 5.0),
        "busiest_season": ("spring", 5.0),
        "busiest_weather": (WEATHER[1.0], 5.0),
        "top_start_station": ("Alpha", 2.0),
        "top_route": ("Alpha → Gamma", 1.0),
    }


def test_numbers_print_without_an_exponent(spark):
    from quarry.functions.codes import double_text

    want = {12345678.5: "12345678.5", 0.0005: "0.0005", 1e16: "10000000000000000.0", 1e7: "10000000.0", -1.5e-7: "-0.00000015",
            94.0: "94.0", 0.0: "0.0", -120.0: "-120.0", -2.5e9: "-2500000000.0"}
    rows = spark.createDataFrame([(v,) for v in want] + [(None,)], "value double")
    assert {r.value: r.text for r in rows.select("value", double_text("value").alias("text")).collect()} == want | {None: None}
