"""Restated sales, morning stock, customer segments and suggestions on made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import audiences, findings, fleet, restatements, suggestions
from quarry.sources.tables import PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA
from tests.test_customer_and_fleet_plans import line, order, save

T = dt.datetime
MENU = "item_id string, pizza_name string, category string, item_size string, ingredients array<string>"
HIRES = "rental_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, start_station_id long, end_station_id long"
FEATURES = "customer_id long, n_orders long, recency_days double, spend decimal(28,2)"


# ---------------------------------------------------------------- restated sales

def test_sales_are_known_when_line_and_header_have_arrived(spark):
    def header(order_id, at, synced):
        return (*order(order_id, 1, at)[:5], synced)

    def item(line_id, order_id, price, quantity, added, name="ham_s"):
        return (line_id, order_id, 1, name, quantity, Decimal("9.00"), None if price is None else Decimal(price), added)

    orders = [header(1, T(2024, 3, 1, 12), T(2024, 3, 1, 13)), header(2, T(2024, 3, 1, 23, 59), T(2024, 3, 5, 1)),
              header(3, None, T(2024, 3, 1)), header(4, T(2024, 3, 2), T(2024, 3, 2))]
    lines = [item(1, 1, "10.00", 1, T(2024, 3, 1, 12)), item(2, 1, "20.00", 2, T(2024, 3, 3, 0)), item(3, 2, "30.00", None, T(2024, 3, 2)),
             item(4, 3, "99.00", 1, T(2024, 3, 1)), item(5, 4, None, None, T(2024, 3, 2)), item(6, 1, "50.00", 1, T(2024, 3, 4), "unknown")]
    found = restatements.restatements(spark.createDataFrame(lines + lines[:2], PIZZA_ORDER_LINES_SCHEMA),
                                      spark.createDataFrame(orders + orders[:2], PIZZA_ORDERS_SCHEMA),
                                      spark.createDataFrame([("ham_s", "Ham", "c", "S", [])], MENU))
    day, next_day = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert sorted(tuple(row) for row in found.collect()) == [
        (day, day, Decimal("10.00"), 1, 1, pytest.approx(1 / 6)), (day, dt.date(2024, 3, 3), Decimal("30.00"), 3, 1, 0.5),
        (day, dt.date(2024, 3, 5), Decimal("60.00"), 3, 2, 1.0), (next_day, next_day, None, None, 1, None)]


# ---------------------------------------------------------------- morning stock

def test_morning_stock_matches_a_replay_of_every_day(spark):
    draw = random.Random(6)
    rows = [(1, T(2024, 5, 1, 8), T(2024, 5, 1, 8), 7, 7), (2, T(2024, 5, 1, 9), None, 7, 8), (3, T(2024, 5, 1, 9), T(2024, 5, 1, 10), 7, None),
            (4, T(2024, 5, 1, 9), T(2024, 5, 1, 8), 9, 9)]
    for n in range(5, 400):
        start = T(2024, 5, 2, 12) + dt.timedelta(seconds=draw.choice([30, 3600]) * draw.randint(0, 60))
        rows.append((n, start, start + dt.timedelta(seconds=30 * draw.randint(0, 3000)), draw.randint(1, 3), draw.randint(1, 3)))
    changes = defaultdict(lambda: defaultdict(list))
    for _, start, end, origin, target in rows:
        if end is None or end >= start:
            changes[origin, start.date()][start].append(1)
            if end is not None and target is not None:
                changes[target, end.date()][end].append(-1)
    want = set()
    for (station, day), moments in changes.items():
        level, levels, moves = 0, [0], sum(moments.values(), [])
        for moment in sorted(moments):
            level += sum(moments[moment])
            levels.append(level)
        want.add((station, day, moves.count(1), moves.count(-1), max(levels), -min(levels)))
    assert {tuple(row) for row in fleet.morning_stock(spark.createDataFrame(rows, HIRES)).collect()} == want


# ---------------------------------------------------------------- segments

def test_planted_segments_are_found(spark):
    draw, rows = random.Random(7), []
    for n in range(400):
        orders, recency, spend = [(2, 200, 30), (20, 10, 900), (3, 5, 40), (25, 180, 500)][n % 4]
        rows.append((n, orders + draw.randint(0, 1), recency + draw.uniform(-3, 3), Decimal(spend + draw.randint(-9, 9))))
    table, segments = audiences.segment_customers(spark.createDataFrame(rows, FEATURES))
    assert {row["customer_id"] % 4: row["segment"] for row in table.collect()} == {1: 1, 3: 2, 2: 3, 0: 4}
    assert len({(row["customer_id"] % 4, row["segment"]) for row in table.collect()}) == 4
    assert [row["n_customers"] for row in segments.collect()] == [100] * 4


@pytest.mark.parametrize("different", [0, 1, 2, 4])
def test_few_different_customers_are_segments_of_their_own(spark, different):
    rows = [(n, 3, float(n % different), Decimal(n % different * 10)) for n in range(different * 5)]
    table, _ = audiences.segment_customers(spark.createDataFrame(rows, FEATURES))
    assert {(row["recency_days"], row["segment"]) for row in table.collect()} == {(float(n), different - n) for n in range(different)}


# ---------------------------------------------------------------- suggestions

def test_suggestions_stay_within_a_taste(spark, scratch):
    draw = random.Random(5)
    names = [f"{taste}{n}" for taste in "ab" for n in range(8)]
    save(spark, scratch, "pizza_menu", [(f"{name}_s", name, "c", "S", []) for name in [*names, "never sold"]], MENU)
    orders, lines, had = [], [], defaultdict(set)
    for customer in range(400):
        orders.append(order(customer, customer, T(2024, 5, 1)))
        had[customer] = set(draw.sample(names[:8] if customer % 2 else names[8:], draw.randint(1, 5)))
        lines += [line(len(lines) + n, customer, f"{name.upper()}_S ") for n, name in enumerate(sorted(had[customer]))]
    orders += [order(1000, 1000, T(2024, 5, 1)), order(1001, 1, T(2024, 10, 1)), order(1002, None, T(2024, 5, 1)), order(1003, 1003, T(2024, 11, 1))]
    lines += [line(9000 + n, 1000, f"{name}_s") for n, name in enumerate(names[:-2])]
    lines += [line(9101, 1001, "never sold_s"), line(9102, 1002, "a1_s"), line(9103, 1003, "a1_s")]
    save(spark, scratch, "pizza_orders", orders + orders[:50], PIZZA_ORDERS_SCHEMA)
    save(spark, scratch, "pizza_order_lines", lines + lines[:50], PIZZA_ORDER_LINES_SCHEMA)
    found = defaultdict(dict)
    for customer, rank, name in suggestions.pizza_suggestions(spark, scratch).collect():
        found[customer][rank] = name
    assert set(found[1000].values()) == set(names[-2:]) and set(found[1000]) == {1, 2}
    assert set(found) == {*range(400), 1000}
    for customer in range(400):
        assert set(found[customer]) == {1, 2, 3} and not had[customer] & set(found[customer].values())
        assert {name[0] for name in found[customer].values()} == {"a" if customer % 2 else "b"}
    assert len(set(found[0].values())) == 3


def test_a_day_of_a_station_is_followed_by_the_hour(spark):
    hires = spark.createDataFrame([(T(2024, 1, 1, 8, n), T(2024, 1, 1, 9, n), 1, 2) for n in range(60)],
                                  "start_ts timestamp_ntz, end_ts timestamp_ntz, start_station_id long, end_station_id long")
    stock = fleet.morning_stock(hires)
    assert sorted(tuple(row)[2:] for row in stock.collect()) == [(0, 60, 0, 60), (60, 0, 60, 0)]
    plan = stock._jdf.queryExecution().optimizedPlan().toString()
    assert "date_trunc(hour" in plan and "date_trunc(minute" not in plan


def test_sales_findings_hold_no_row_per_order_and_group(spark):
    day = T(2024, 3, 1, 12)
    menu = spark.createDataFrame([("a_s", "alpha", "Classic", "S", ["x"]), ("a_l", "alpha", "Classic", "L", ["x"]), ("b_s", "beta", "Veggie", "S", ["x"])],
                                 "item_id string, pizza_name string, category string, item_size string, ingredients array<string>")
    lines = spark.createDataFrame([(1, 1, "a_s", 1, 5), (2, 1, "a_l", 1, 9), (3, 1, "b_s", 1, 6), (4, 2, "b_s", 4, 24), (4, 2, "b_s", 4, 24)],
                                  "line_id long, order_id long, item_id string, quantity long, total_price long").withColumn(
                                      "total_price", F.col("total_price").cast("decimal(18,2)"))
    orders = spark.createDataFrame([(1, day), (2, day), (2, day)], "order_id long, order_ts timestamp_ntz")
    report = findings.sales_findings(lines, orders, menu)
    found = {row["finding"]: (row["value_text"], row["value_number"]) for row in report.collect()}
    assert found["total_orders"] == (None, 2.0) and found["peak_weekday"] == ("Friday", 2.0)
    assert found["top_pizza_by_orders"] == ("beta", 2.0) and found["bottom_pizza_by_orders"] == ("alpha", 1.0)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [order_id" in line and "label" in line]
