"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from quarry.plans import customers, trips
from tests.compare import run_sql
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_distinct_customers_within_five_percent(spark, mid):
    got = {r["month"]: r["customers_est"] for r in customers.approx_distinct_customers_by_month(spark, mid).collect()}
    _, exact = run_sql(mid, """
        SELECT date_trunc('month', order_ts)::DATE, count(DISTINCT customer_id) FROM pizza_orders
        WHERE order_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def _rank_ok(values: list[float], value: float, q: float, tol: float = 0.01) -> bool:
    """``value`` is one of ``values`` whose ascending rank is within ``tol * n`` of ``q * n``."""
    n = len(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_order_value_quantiles_are_close_ranks(spark, mid):
    got = customers.approx_order_value_quantiles(spark, mid).collect()
    _, vals = run_sql(mid, """
        WITH l AS (SELECT DISTINCT * FROM pizza_order_lines),
        o AS (SELECT DISTINCT order_id, store_id FROM pizza_orders),
        s AS (SELECT o.store_id, l.order_id, l.total_price FROM l JOIN o USING (order_id)
              JOIN pizza_menu m ON lower(trim(l.item_id)) = lower(trim(m.item_id)))
        SELECT store_id, order_id, sum(total_price)::DOUBLE FROM s GROUP BY 1, 2 HAVING sum(total_price) IS NOT NULL""")
    per_store: dict[int, list[float]] = {}
    for store, _, v in vals:
        per_store.setdefault(store, []).append(v)
    assert {r["store_id"] for r in got} == set(per_store)
    for r in got:
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert _rank_ok(per_store[r["store_id"]], r[col], q), (r["store_id"], col)


def test_duration_quantiles_are_close_ranks(spark, mid):
    got = trips.approx_trip_duration_quantiles(spark, mid).collect()
    _, vals = run_sql(mid, """SELECT start_station_id, duration_s FROM (SELECT DISTINCT * FROM bike_trips)
                              WHERE duration_s >= 0""")
    per: dict[int, list[int]] = {}
    for s, d in vals:
        per.setdefault(s, []).append(d)
    assert {r["start_station_id"] for r in got} == set(per)
    for r in got:
        assert r["n_valid"] == len(per[r["start_station_id"]])
        assert _rank_ok(per[r["start_station_id"]], r["p50_s"], 0.5)
        assert _rank_ok(per[r["start_station_id"]], r["p90_s"], 0.9)


def test_top_routes_estimates_and_presence(spark, mid):
    got = trips.approx_top_routes(spark, mid).collect()
    _, exact = run_sql(mid, """SELECT start_station_id, end_station_id, count(*) FROM (SELECT DISTINCT * FROM bike_trips)
                               WHERE end_station_id IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC""")
    counts = {(a, b): n for a, b, n in exact}
    total = sum(counts.values())
    assert len(got) == 10
    for r in got:
        assert abs(r["n_trips_est"] - counts[(r["origin_id"], r["destination_id"])]) <= 0.001 * total
    tenth = exact[9][2]
    must = {(a, b) for a, b, n in exact if n > tenth + 0.002 * total}
    assert must <= {(r["origin_id"], r["destination_id"]) for r in got}


def test_top_routes_are_exact_for_few_routes(spark, tmp_path):
    # Made-up hires: one without a start station, one not returned, one delivered twice.
    hires = [(1, 10, 20), (2, 10, 20), (2, 10, 20), (3, None, 20), (4, 10, None), (5, 10, 20), (6, None, 20)]
    spark.createDataFrame(hires, "rental_id long, start_station_id long, end_station_id long").write.parquet(
        str(tmp_path / "bike_trips.parquet"))
    got = [tuple(r) for r in trips.approx_top_routes(spark, str(tmp_path)).collect()]
    assert got == [(10, 20, 3), (None, 20, 2)]
