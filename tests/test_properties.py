"""Properties on generated tables, checked against plain-Python brute force.

All generated rows are made up: small shops and bike readings with re-sent
copies, unknown items, NULL and NaN values, drawn by hypothesis.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.order import with_row_index
from quarry.operators.prepare import prepare_bike_share
from quarry.operators.profile import profile_columns, value_counts
from quarry.plans import sales
from quarry.sources.tables import BIKE_HOURS_SCHEMA, PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
MENU = [("a_s", "alpha", "Classic", "S"), ("a_l", "alpha", "Classic", "L"), ("b_m", "beta", "Veggie", "M"),
        ("c_s", "gamma", "Meat", "S")]
MENU_SCHEMA = ("item_id string, pizza_name string, category string, item_size string, unit_price decimal(9,2), "
               "ingredients array<string>, retired_on date")
ITEM_IDS = ["a_s", " A_S", "a_l", "B_M ", "c_s", "zz"]

line_st = st.tuples(st.integers(1, 8), st.sampled_from(ITEM_IDS), st.one_of(st.none(), st.integers(0, 4)),
                    st.one_of(st.none(), st.integers(0, 3000)))
shop_st = st.tuples(st.lists(line_st, min_size=0, max_size=25), st.sets(st.integers(1, 8), max_size=8),
                    st.integers(1, 4))


def write_shop(spark, folder, lines, header_ids, files):
    day = dt.datetime(2024, 5, 1)
    rows = [(i + 1, o, 1, item, q, Decimal("1.00"), None if p is None else Decimal(p) / 100, day)
            for i, (o, item, q, p) in enumerate(lines)]
    rows += rows[: len(rows) // 3]
    heads = [(o, day + dt.timedelta(hours=o), 100 + o % 2, None, "web", day) for o in sorted(header_ids)]
    menu = [(i, n, c, z, Decimal("1.00"), ["x"], None) for i, n, c, z in MENU]
    spark.createDataFrame(rows, PIZZA_ORDER_LINES_SCHEMA).repartition(files).write.parquet(
        f"{folder}/pizza_order_lines.parquet")
    spark.createDataFrame(heads + heads[:1], PIZZA_ORDERS_SCHEMA).repartition(files).write.parquet(
        f"{folder}/pizza_orders.parquet")
    spark.createDataFrame(menu, MENU_SCHEMA).write.parquet(f"{folder}/pizza_menu.parquet")
    return rows


def brute_kpis(rows, header_ids):
    known = {i for i, *_ in MENU}
    seen, kept = set(), []
    for line_id, order_id, _, item, q, _, price, _ in rows:
        if line_id in seen:
            continue
        seen.add(line_id)
        if order_id in header_ids and item.strip().lower() in known:
            kept.append((order_id, item.strip().lower(), q, price))
    revenue = sum(p for *_, p in kept if p is not None) if any(p is not None for *_, p in kept) else None
    units = sum(q for _, _, q, _ in kept if q is not None) if any(q is not None for _, _, q, _ in kept) else None
    orders = len({o for o, *_ in kept})
    return kept, revenue, units, orders


@SETTINGS
@given(shop_st)
def test_kpis_match_brute_force_and_categories_add_up(spark, shop):
    lines, header_ids, files = shop
    folder = tempfile.mkdtemp(prefix="quarry-prop-")
    rows = write_shop(spark, folder, lines, header_ids, files)
    kept, revenue, units, orders = brute_kpis(rows, header_ids)
    got = sales.kpi_summary(spark, folder).collect()[0]
    assert got["total_orders"] == orders
    assert got["total_units"] == units
    assert (got["total_revenue"] is None and revenue is None) or got["total_revenue"] == revenue
    if orders and revenue is not None:
        assert math.isclose(got["avg_order_value"], float(revenue) / orders)
    cats = sales.sales_by_category(spark, folder).collect()
    with_price = [r["total_revenue"] for r in cats if r["total_revenue"] is not None]
    assert (sum(with_price) if with_price else None) == got["total_revenue"]
    assert sum(r["total_orders"] for r in cats) >= orders


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 5)), min_size=0, max_size=60), st.integers(1, 7))
def test_row_index_is_the_sorted_position(spark, keys, parts):
    df = spark.createDataFrame(keys, "a bigint, b bigint").repartition(parts)
    got = [tuple(r) for r in with_row_index(df, ["a", "b"], partitions=parts).orderBy("row_index").collect()]
    assert [g[0] for g in got] == list(range(len(keys)))
    assert [g[1:] for g in got] == sorted(keys)


reading_st = st.tuples(st.integers(0, 200), st.one_of(st.none(), st.just(math.nan), st.floats(20, 100)),
                       st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, 7.0, 26.0, 99.0, math.nan])))


@SETTINGS
@given(st.lists(reading_st, min_size=0, max_size=40))
def test_preparation_keeps_rows_and_counts_add_up(spark, readings):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), c, 1.0, 1.0, h, 1.0, w, 0.0, 0.0, w, 1)
            for i, (c, h, w) in enumerate(readings)]
    raw = spark.createDataFrame(rows, BIKE_HOURS_SCHEMA)
    prepared = prepare_bike_share(raw)
    assert prepared.count() == len(rows)
    non_null = {r["column_name"]: r["non_null"] for r in profile_columns(raw).collect()}
    counted = value_counts(raw, "weather_code").collect()
    assert sum(r["n"] for r in counted) == non_null["weather_code"]
    assert [r["rank"] for r in sorted(counted, key=lambda r: r["rank"])] == list(range(1, len(counted) + 1))
