"""Physical plan shape: shuffles, scans and pushdown where the design depends on them."""

from __future__ import annotations

import contextlib
import io

from quarry.plans import bikes, findings, reviews, sales, sales_reports, trips


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bike_preparation_is_one_projection(spark, tiny):
    text = plan(bikes.bike_prepare(spark, tiny))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def shuffle_keys(text: str) -> list[str]:
    return [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]


def scans(text: str) -> int:
    return text.split("\n\n")[0].count("Scan parquet")


def test_kpis_scan_each_table_once_and_reduce_lines_to_orders(spark, tiny):
    text = plan(sales.kpi_summary(spark, tiny))
    assert scans(text) == 3
    shuffles = shuffle_keys(text)
    assert len(shuffles) == 3 and any("line_id" in line for line in shuffles)
    assert "SortAggregate" not in text
    assert "count(distinct" not in text.lower()


def test_reports_of_many_parts_read_each_table_once(spark, tiny):
    tables = sales.sales_tables(spark, tiny)
    assert scans(plan(findings.sales_findings(*tables))) == 4  # the menu's ids, and later its names
    assert scans(plan(sales_reports.daily_revenue_rolling(spark, tiny))) == 3
    assert scans(plan(reviews.review_sentiment(spark, tiny))) == 2


def test_item_reports_leave_order_times_unread(spark, tiny):
    assert "order_ts" not in plan(sales.top_items_by_revenue(spark, tiny))


def test_projection_reaches_the_scan(spark, tiny):
    text = plan(sales.orders_by_hour(spark, tiny))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    lines_scan = next(s for s in schemas if "item_id:string" in s and "order_id" in s)
    assert not any(c in lines_scan for c in ("added_at", "unit_price", "line_no"))
    assert "ReadSchema: struct<order_id:bigint,order_ts:timestamp_ntz>" in text
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_row_index_keeps_one_partition_per_range(spark, tiny):
    from quarry.operators.order import with_row_index
    raw = spark.read.parquet(f"{tiny}/bike_hours.parquet")
    indexed = with_row_index(raw, ["timestamp", "area_id"], partitions=5)
    assert indexed.rdd.getNumPartitions() == 5
    assert "SinglePartition" not in plan(indexed).split("BroadcastExchange")[0]


def test_route_counts_aggregate_before_the_shuffle(spark, tiny):
    text = plan(trips.popular_routes(spark, tiny))
    assert "partial_count" in text
    assert "TakeOrderedAndProject" in text
