"""Meal deals, fleet peaks, gap-free series, cohorts, campaigns and forecasts on made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from quarry.plans import baskets, fleet, forecast, retention, series
from quarry.sources.tables import (BIKE_HOURS_SCHEMA, PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA)

T = dt.datetime
HIRES = "rental_id long, start_ts timestamp_ntz, end_ts timestamp_ntz"


def save(spark, folder, name, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def order(order_id: int, customer: int | None, at: dt.datetime | None) -> tuple:
    values = {"order_id": order_id, "order_ts": at, "store_id": 1, "customer_id": customer, "channel": "web", "synced_at": T(2025, 2, 1)}
    return tuple(values[name] for name in PIZZA_ORDERS_SCHEMA.names)


def line(line_id: int, order_id: int, item: str, price: str = "9.00") -> tuple:
    values = {"line_id": line_id, "order_id": order_id, "line_no": 1, "item_id": item, "quantity": 0, "unit_price": Decimal("9.00"),
              "total_price": Decimal(price), "added_at": T(2025, 2, 1)}
    return tuple(values[name] for name in PIZZA_ORDER_LINES_SCHEMA.names)


# ---------------------------------------------------------------- meal deals

def test_pairs_pool_sizes_and_need_a_header_and_a_known_item(spark, scratch):
    menu = "item_id string, pizza_name string, category string, item_size string, ingredients array<string>"
    save(spark, scratch, "pizza_menu", [(f"{name}_{size}", name.title(), "c", size, []) for name in ("ham", "olive", "tuna") for size in "sl"], menu)
    save(spark, scratch, "pizza_orders", [order(n, None, None) for n in (1, 1, 2, 3, 4)], PIZZA_ORDERS_SCHEMA)
    lines = [(1, "ham_s"), (1, "HAM_L "), (1, "olive_s"), (2, "olive_l"), (2, "ham_l"), (2, "unknown"), (3, "tuna_s"), (4, "ham_s"),
             (9, "tuna_l"), (9, "ham_s")]
    rows = [line(n, *item) for n, item in enumerate(lines)]
    save(spark, scratch, "pizza_order_lines", rows + rows[:3], PIZZA_ORDER_LINES_SCHEMA)
    found = [tuple(row) for row in baskets.meal_deal_pairs(spark, scratch).collect()]
    assert found == [("Ham", "Olive", 2, 0.5, pytest.approx(0.5 / (0.75 * 0.5)))]


def test_a_huge_basket_is_dealt_out(spark):
    draw = random.Random(3)
    names = [f"item {n:03}" for n in range(300)]
    rows = [(names, 2)] + [(sorted(draw.sample(names, 3)), draw.randint(1, 5)) for _ in range(50)] + [(["alone"], 4)]
    pairs = baskets.item_pairs(spark.createDataFrame(rows, "items array<string>, n long"))
    want = Counter()
    for items, n in rows:
        want.update({pair: n for pair in itertools.combinations(items, 2)})
    assert {(row["item_a"], row["item_b"]): row["n_orders"] for row in pairs.collect()} == want


# ---------------------------------------------------------------- bikes out at once

def test_peaks_match_a_count_of_every_moment(spark, scratch):
    draw = random.Random(4)
    rows = [(1, T(2024, 5, 1, 23, 0), T(2024, 5, 4, 1, 0)), (2, T(2024, 5, 1, 8), T(2024, 5, 1, 8)), (3, T(2024, 5, 9), T(2024, 5, 8)),
            (4, T(2024, 5, 1, 9), None), (5, T(2024, 5, 6, 10), T(2024, 5, 6, 11)), (6, T(2024, 5, 6, 11), T(2024, 5, 6, 12))]
    for n in range(7, 60):
        start = T(2024, 5, 20, 12) + dt.timedelta(hours=draw.randint(0, 60))
        rows.append((n, start, start + dt.timedelta(hours=draw.randint(-1, 30))))
    save(spark, scratch, "bike_trips", rows + rows[:9], HIRES)
    want, moment = {}, T(2024, 5, 1)
    while moment < T(2024, 5, 25):
        out = sum(start <= moment < end for _, start, end in rows if end)
        if out > want.get(moment.date(), (0,))[0]:
            want[moment.date()] = (out, moment)
        moment += dt.timedelta(hours=1)
    found = {row["ride_date"]: (row["peak_out"], row["peak_at"]) for row in fleet.bikes_out_at_once(spark, scratch).collect()}
    assert found == want
    assert found[dt.date(2024, 5, 3)] == (1, T(2024, 5, 3)) and dt.date(2024, 5, 5) not in found
    assert found[dt.date(2024, 5, 6)] == (1, T(2024, 5, 6, 10))


def test_no_hires_have_no_peaks(spark, scratch):
    save(spark, scratch, "bike_trips", [(1, T(2024, 5, 1), None)], HIRES)
    assert fleet.bikes_out_at_once(spark, scratch).count() == 0


# ---------------------------------------------------------------- gap-free series

def reading(at: dt.datetime, cnt: int | None, t1: float | None = 1.0, area: int = 1, weekend: float = 0.0) -> tuple:
    return (at, cnt, t1, 2.0, 50.0, 3.0, 1.0, 0.0, weekend, 0.0, area)


def test_gaps_lie_on_the_line_between_the_nearest_known_values(spark):
    rows = [reading(T(2024, 1, 31, 22), 10, None), reading(T(2024, 1, 31, 22, 30), None, math.inf), reading(T(2024, 2, 1, 2), 50, 4.0),
            reading(T(2024, 2, 1, 3), None, math.nan), reading(T(2024, 4, 1, 2), 7, None), reading(T(2024, 1, 31, 22), 10, None),
            reading(T(2024, 2, 1), 1, 1.0, area=2)]
    found = {(row["area_id"], row["timestamp"]): row for row in series.fill_gaps(spark.createDataFrame(rows, BIKE_HOURS_SCHEMA)).collect()}
    assert len(found) == (T(2024, 4, 1, 2) - T(2024, 1, 31, 22)).days * 24 + 4 + 1 + 1 + 1
    first = [found[1, T(2024, 1, 31, 22) + dt.timedelta(minutes=m)] for m in (0, 30, 60, 120, 180, 240)]
    assert [row["cnt"] for row in first] == pytest.approx([10, 15, 20, 30, 40, 50])
    assert [row["t1"] for row in first] == [None] * 5 + [4.0]
    assert [row["n_filled"] for row in first] == [0, 1, 4, 4, 4, 0]
    halfway = found[1, T(2024, 3, 2, 2)]
    assert halfway["cnt"] == pytest.approx(50 - 43 * 30 / 60) and halfway["t1"] is None and halfway["hum"] == 50.0
    assert found[2, T(2024, 2, 1)]["n_filled"] == 0


# ---------------------------------------------------------------- cohorts

def test_cohorts_keep_months_in_which_nobody_returned(spark):
    rows = [(1, T(2024, 1, 31)), (1, T(2024, 1, 2)), (2, T(2024, 1, 5)), (2, T(2024, 4, 1)), (3, T(2024, 3, 1)), (None, T(2024, 6, 1)), (4, None)]
    found = sorted(tuple(row) for row in retention.retention_cohorts(
        spark.createDataFrame(rows, "customer_id long, order_ts timestamp_ntz")).collect())
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert found == [(january, dt.date(2024, month, 1), month - 1, 2, n, n / 2) for month, n in ((1, 2), (2, 0), (3, 0), (4, 1))] + [
        (march, march, 0, 1, 1, 1.0), (march, dt.date(2024, 4, 1), 1, 1, 0, 0.0)]


# ---------------------------------------------------------------- retention campaign

def shop(spark, folder, later: bool) -> None:
    """Made-up customers: every third orders monthly, the others stop in spring."""
    draw, rows = random.Random(5), []
    for customer in range(90):
        months = range(1, 10) if customer % 3 == 0 else range(1, draw.randint(2, 6))
        rows += [order(1000 * customer + month, customer, T(2024, month, draw.randint(1, 28))) for month in months]
    if later:
        rows += [order(500_000 + n, n, T(2024, 10, 1) + dt.timedelta(days=n)) for n in range(120)]
    save(spark, folder, "pizza_orders", rows, PIZZA_ORDERS_SCHEMA)
    save(spark, folder, "pizza_order_lines", [line(n, row[PIZZA_ORDERS_SCHEMA.names.index("order_id")], "any") for n, row in enumerate(rows)],
         PIZZA_ORDER_LINES_SCHEMA)
    save(spark, folder, "pizza_menu", [("any", "Any", "c", "s", [])],
         "item_id string, pizza_name string, category string, item_size string, ingredients array<string>")
    save(spark, folder, "diners", [(n, None if n == 1 else "a@b.example", n % 2 == 1 if n else None) for n in range(80)],
         "customer_id long, email string, marketing_opt_in boolean")


def test_campaign_looks_at_nothing_later(spark, scratch):
    results = []
    for later in (False, True):
        folder = f"{scratch}/{later}"
        shop(spark, folder, later)
        results.append({row["customer_id"]: (round(row["leave_probability"], 9), row["can_write"])
                        for row in retention.retention_campaign(spark, folder).collect()})
    before, after = results
    assert before == after and set(before) == set(range(90))
    assert {customer for customer, (_, write) in before.items() if write} == set(range(3, 80, 2))
    loyal, gone = ([p for customer, (p, _) in before.items() if (customer % 3 == 0) == kind] for kind in (True, False))
    assert max(loyal) < min(gone)


def test_campaign_without_past_customers(spark, scratch):
    shop(spark, scratch, False)
    save(spark, scratch, "pizza_orders", [order(1, 7, T(2024, 9, 1))], PIZZA_ORDERS_SCHEMA)
    assert [tuple(row) for row in retention.retention_campaign(spark, scratch).collect()] == [(7, 0.5, True)]


# ---------------------------------------------------------------- demand forecast

def hours(later: int | None) -> list[tuple]:
    """Eight made-up weeks with a daily peak; counts after the cut can be replaced."""
    rows = []
    for hour in range(24 * 56):
        at = T(2024, 3, 4) + dt.timedelta(hours=hour)
        busy = 20 + 300 * math.exp(-((at.hour - (14 if at.weekday() > 4 else 8)) / 3) ** 2)
        after = hour >= 0.75 * (24 * 56 - 1)
        rows.append(reading(at, later if after and later is not None else round(busy), None if hour % 50 == 0 else 10.0,
                            weekend=float(at.weekday() > 4)))
    return rows + [reading(T(2024, 4, 28, 8), None, math.nan, area=2)]


def test_forecasts_do_not_see_later_counts(spark, scratch):
    forecasts = []
    for later in (None, 9_999):
        save(spark, f"{scratch}/{later}", "bike_hours", hours(later), BIKE_HOURS_SCHEMA)
        rows = forecast.bike_demand_forecast(spark, f"{scratch}/{later}").collect()
        forecasts.append({(row["area_id"], row["timestamp"]): row["predicted_cnt"] for row in rows})
    assert forecasts[0].keys() == forecasts[1].keys() and len(forecasts[0]) == 24 * 14 + 1
    assert all(forecasts[1][key] == pytest.approx(value, rel=1e-6) for key, value in forecasts[0].items())
    truth = {(row[-1], row[0]): row[1] for row in hours(None) if row[1] is not None}
    error = sum(abs(forecasts[0][key] - truth[key]) for key in forecasts[0] if key in truth) / len(forecasts[0])
    assert error < 10
    assert 0 <= forecasts[0][2, T(2024, 4, 28, 8)] < 1_000


def test_forecast_without_known_counts(spark, scratch):
    save(spark, scratch, "bike_hours", [reading(T(2024, 1, day), None if day < 8 else 5) for day in range(1, 10)], BIKE_HOURS_SCHEMA)
    rows = forecast.bike_demand_forecast(spark, scratch).collect()
    assert [(row["cnt"], row["predicted_cnt"]) for row in sorted(rows)] == [(None, None), (5, None), (5, None)]
