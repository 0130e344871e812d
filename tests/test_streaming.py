"""Streaming jobs on small made-up feeds written by the tests: late rows, re-sent copies and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from quarry.sources.tables import BIKE_TRIPS_SCHEMA, PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA
from quarry.streaming import hires, orders, sinks

T = dt.datetime


def _hire(rental_id, start, station, bike_type="classic", loaded=None):
    return (rental_id, 1, start, start + dt.timedelta(minutes=20), 1200, station, "A", station, "A", "member",
            bike_type, loaded or start + dt.timedelta(minutes=30))


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_late_hires_and_late_copies_count_once(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    h1 = _hire(1, T(2024, 1, 1, 8, 10), 5, "electric")
    _append(spark, [h1, _hire(2, T(2024, 1, 1, 8, 40), 5), _hire(3, T(2025, 2, 1, 9, 0), 6)], BIKE_TRIPS_SCHEMA, feed)
    hires.start_hourly_rides(spark, feed, out, ck).awaitTermination()
    # A copy of hire 1 and a hire from the same hour arrive more than a year later, after a restart.
    _append(spark, [h1, _hire(4, T(2024, 1, 1, 8, 55), 5, loaded=T(2025, 3, 1))], BIKE_TRIPS_SCHEMA, feed)
    hires.start_hourly_rides(spark, feed, out, ck).awaitTermination()
    got = {(r["start_station_id"], r["window_start"]): (r["n_trips"], r["n_electric"])
           for r in hires.hourly_rides_table(spark, out).collect()}
    assert got == {(5, T(2024, 1, 1, 8)): (3, 1), (6, T(2025, 2, 1, 9)): (1, 0)}


def test_bounded_lateness_drops_rows_behind_the_watermark(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _append(spark, [_hire(1, T(2024, 1, 1, 8, 10), 5), _hire(3, T(2025, 2, 1, 9, 0), 6)], BIKE_TRIPS_SCHEMA, feed)
    hires.start_hourly_rides(spark, feed, out, ck, lateness="30 days").awaitTermination()
    _append(spark, [_hire(4, T(2024, 1, 1, 8, 55), 5)], BIKE_TRIPS_SCHEMA, feed)
    hires.start_hourly_rides(spark, feed, out, ck, lateness="30 days").awaitTermination()
    got = {(r["start_station_id"], r["window_start"]): r["n_trips"]
           for r in hires.hourly_rides_table(spark, out).collect()}
    assert got == {(5, T(2024, 1, 1, 8)): 1, (6, T(2025, 2, 1, 9)): 1}


def test_sliding_windows_hold_each_hire_four_times(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _append(spark, [_hire(1, T(2024, 1, 1, 8, 10), 5), _hire(1, T(2024, 1, 1, 8, 10), 5)], BIKE_TRIPS_SCHEMA, feed)
    hires.start_station_departures(spark, feed, out, ck).awaitTermination()
    got = sorted((r["window_start"], r["departures"]) for r in hires.station_departures_table(spark, out).collect())
    assert got == [(T(2024, 1, 1, 7, 15), 1), (T(2024, 1, 1, 7, 30), 1), (T(2024, 1, 1, 7, 45), 1),
                   (T(2024, 1, 1, 8, 0), 1)]


def test_daily_kpis_join_lines_to_headers_in_any_order(spark, tmp_path):
    base = str(tmp_path)
    menu = spark.createDataFrame([("a_s", "alpha", "Classic", "S", Decimal("5.00"), ["x"], None)],
                                 "item_id string, pizza_name string, category string, item_size string, "
                                 "unit_price decimal(9,2), ingredients array<string>, retired_on date")
    day = T(2024, 3, 1, 12)

    def line(line_id, order_id, qty, price):
        return (line_id, order_id, 1, "A_S ", qty, Decimal("5.00"), Decimal(price), day)

    def header(order_id, when):
        return (order_id, when, 101, 9, "web", when)

    def run():
        orders.start_daily_order_kpis(spark, f"{base}/o", f"{base}/l", menu, f"{base}/store", f"{base}/out",
                                      f"{base}/ck").awaitTermination()

    # Lines of order 1 arrive first; its header only in the second run, a year later.
    _append(spark, [line(1, 1, 2, "10.00"), line(2, 2, 1, "5.00")], PIZZA_ORDER_LINES_SCHEMA, f"{base}/l")
    _append(spark, [header(2, day)], PIZZA_ORDERS_SCHEMA, f"{base}/o")
    run()
    _append(spark, [line(1, 1, 2, "10.00"), line(3, 3, 1, "5.00")], PIZZA_ORDER_LINES_SCHEMA, f"{base}/l")
    _append(spark, [header(1, day), header(2, day), header(3, None)], PIZZA_ORDERS_SCHEMA, f"{base}/o")
    run()
    got = {r["order_date"]: r for r in orders.daily_kpi_table(spark, f"{base}/out").collect()}
    assert set(got) == {dt.date(2024, 3, 1), None}
    march = got[dt.date(2024, 3, 1)]
    assert (march["total_revenue"], march["total_units"], march["total_orders"]) == (Decimal("15.00"), 3, 2)
    assert got[None]["total_orders"] == 1


def test_daily_kpis_start_with_a_batch_that_matches_nothing(spark, tmp_path):
    base = str(tmp_path)
    menu = spark.createDataFrame([("a_s",)], "item_id string")

    def run():
        orders.start_daily_order_kpis(spark, f"{base}/o", f"{base}/l", menu, f"{base}/store", f"{base}/out",
                                      f"{base}/ck").awaitTermination()

    day = T(2024, 3, 1, 12)
    _append(spark, [(1, 1, 1, "a_s", 2, Decimal("5.00"), Decimal("10.00"), day)], PIZZA_ORDER_LINES_SCHEMA, f"{base}/l")
    _append(spark, [(2, day, 101, 9, "web", day)], PIZZA_ORDERS_SCHEMA, f"{base}/o")
    run()
    assert orders.daily_kpi_table(spark, f"{base}/out").count() == 0
    _append(spark, [(1, day, 101, 9, "web", day)], PIZZA_ORDERS_SCHEMA, f"{base}/o")
    run()
    assert [row["total_revenue"] for row in orders.daily_kpi_table(spark, f"{base}/out").collect()] == [Decimal("10.00")]


def test_readings_ingest_writes_each_reading_once_across_restarts(spark, tmp_path):
    from quarry.sources.tables import BIKE_HOURS_SCHEMA
    from quarry.streaming import readings
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    r1 = (T(2024, 1, 1, 8), 120, 3.0, 1.5, 93.0, 6.0, 1.0, 1.0, 0.0, 3.0, 1)
    r2 = (T(2024, 1, 1, 9), 80, 3.5, 2.0, float("nan"), 6.0, 99.0, 1.0, 0.0, 3.0, 1)
    _append(spark, [r1, r2, r1], BIKE_HOURS_SCHEMA, feed)
    readings.start_bike_hours_ingest(spark, feed, out, ck).awaitTermination()
    # The same reading re-sent after a restart, and a new reading of another area.
    _append(spark, [r1, (T(2024, 1, 1, 8), 7, 3.0, 1.5, 50.0, 6.0, 26.0, 1.0, 0.0, 0.0, 2)], BIKE_HOURS_SCHEMA, feed)
    readings.start_bike_hours_ingest(spark, feed, out, ck).awaitTermination()
    got = sorted((r["time"], r["area_id"], r["weather"], r["season"]) for r in readings.prepared_table(spark, out).collect())
    assert got == [(T(2024, 1, 1, 8), 1, "Clear", "winter"), (T(2024, 1, 1, 8), 2, "Snowfall", "spring"),
                   (T(2024, 1, 1, 9), 1, None, "winter")]


def _departures(spark, out):
    return {(r["start_station_id"], r["window_start"].hour): r["n_trips"]
            for r in hires.hourly_rides_table(spark, out).collect()}


def test_a_batch_that_fails_midway_loses_no_earlier_count(spark, tmp_path, monkeypatch):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _append(spark, [_hire(i, T(2024, 1, 1, i, 10), 5) for i in range(1, 6)], BIKE_TRIPS_SCHEMA, feed)
    hires.start_hourly_rides(spark, feed, out, ck).awaitTermination()
    _append(spark, [_hire(i + 10, T(2024, 1, 1, i, 20), 5) for i in range(4, 8)], BIKE_TRIPS_SCHEMA, feed)

    def half(output):
        def fail(batch, batch_id):
            sinks.append_changes(output)(batch.where("hour(window_start) < 6"), batch_id)
            raise OSError("storage went away")
        return fail

    with monkeypatch.context() as broken:
        broken.setattr(hires, "append_changes", half)
        with pytest.raises(StreamingQueryException):
            hires.start_hourly_rides(spark, feed, out, ck).awaitTermination()
    assert set(_departures(spark, out)) >= {(5, h) for h in range(1, 6)}
    hires.start_hourly_rides(spark, feed, out, ck).awaitTermination()
    want = {(5, 1): 1, (5, 2): 1, (5, 3): 1, (5, 4): 2, (5, 5): 2, (5, 6): 1, (5, 7): 1}
    assert _departures(spark, out) == want


def _micro_batches(checkpoint):
    return len([path for path in (checkpoint / "commits").iterdir() if path.name.isdigit()])


def test_a_backlog_of_order_files_takes_one_micro_batch(spark, tmp_path):
    base, day = str(tmp_path), T(2024, 3, 1, 12)
    for n in range(3):
        _append(spark, [(n, n, 1, "a_s", 2, Decimal("5.00"), Decimal("10.00"), day)], PIZZA_ORDER_LINES_SCHEMA, f"{base}/l")
        _append(spark, [(n, day, 101, 9, "web", day)], PIZZA_ORDERS_SCHEMA, f"{base}/o")
    orders.start_daily_order_kpis(spark, f"{base}/o", f"{base}/l", spark.createDataFrame([("a_s",)], "item_id string"),
                                  f"{base}/store", f"{base}/out", f"{base}/ck").awaitTermination()
    assert [row["total_orders"] for row in orders.daily_kpi_table(spark, f"{base}/out").collect()] == [3]
    assert _micro_batches(tmp_path / "ck") == 1


def _hire_files(spark, feed):
    for n in range(3):
        _append(spark, [_hire(n, T(2024, 1, 1, 8, 5), 5)], BIKE_TRIPS_SCHEMA, feed)


def test_a_backlog_of_hire_files_takes_one_micro_batch_of_departures(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _hire_files(spark, feed)
    hires.start_station_departures(spark, feed, out, ck).awaitTermination()
    assert [r["departures"] for r in hires.station_departures_table(spark, out).collect()] == [3] * 4
    assert _micro_batches(tmp_path / "ck") == 1


def test_hourly_rides_take_a_backlog_at_once_or_in_batches_of_the_given_bytes(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _hire_files(spark, feed)
    for name, size, batches in (("whole", {}, 1), ("small", {"max_bytes_per_trigger": 1}, 3)):
        out, ck = str(tmp_path / name), str(tmp_path / f"{name}_ck")
        hires.start_hourly_rides(spark, feed, out, ck, **size).awaitTermination()
        assert _departures(spark, out) == {(5, 8): 3}
        assert _micro_batches(tmp_path / f"{name}_ck") == batches


def test_state_is_kept_on_disk_in_a_session_that_names_no_state_store(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _hire_files(spark, feed)
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.unset(store)
    try:
        query = hires.start_hourly_rides(spark, feed, out, ck)
        assert spark.conf.get(store, None) is None
        query.awaitTermination()
    finally:
        spark.conf.set(store, before)
    operators = query.lastProgress["stateOperators"]
    assert len(operators) == 2 and all("rocksdbPutCount" in operator["customMetrics"] for operator in operators)


def test_compaction_keeps_the_newest_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    append = sinks.append_changes(out)
    for batch, rows in enumerate([[(1, "a"), (2, "a"), (None, "a")], [(1, "b")], [(2, None)]]):
        append(spark.createDataFrame(rows, "k long, v string"), batch)
    newest = {1: "b", 2: None, None: "a"}
    assert sinks.compact(spark, out, ["k"]) == 1
    assert dict(sinks.newest_rows(spark, out, ["k"]).collect()) == newest
    append(spark.createDataFrame([(3, "c")], "k long, v string"), 3)
    assert sinks.compact(spark, out, ["k"]) == 2
    assert dict(sinks.newest_rows(spark, out, ["k"]).collect()) == newest | {3: "c"}
