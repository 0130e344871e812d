"""Daily sales KPIs kept current from streams of order headers and order lines.

Headers and lines arrive as two append-only feeds. A stream-stream inner join
matches each line to its header whichever arrives first, however far apart
they arrive: by default the join keeps every row in the state store (RocksDB,
on executor disk, partitioned by ``order_id``). With ``lateness`` both sides are
watermarked on arrival time and only rows arriving within ``lateness`` of each
other are paired, which bounds the state. The menu is a static table
(stream-static join); lines of unknown items never enter the state.

Distinct order counts cannot be kept by a streaming aggregate, so each
micro-batch (``foreachBatch``):

1. appends its joined sales lines to a line store partitioned by order month;
2. recomputes the five KPIs for exactly the dates it touched from the store (a
   literal filter on the month partitions prunes the scan, one on the dates
   the rows), dropping re-sent lines and headers as duplicate rows;
3. adds those dates' rows to the KPI table, which keeps the newest row of each date
   (:mod:`quarry.streaming.sinks`).

A replayed micro-batch appends lines that the recount drops as copies and
rewrites the same KPI values, so restarts neither lose nor double-count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.calendar import month_start, ntz_to_instant
from quarry.operators.kpi import kpis, per_order
from quarry.plans.sales import item_key
from quarry.sources.tables import PIZZA_ORDER_LINES_SCHEMA, PIZZA_ORDERS_SCHEMA
from quarry.streaming.feeds import BATCH_BYTES, parquet_feed, start
from quarry.streaming.sinks import append_changes, newest_rows, partition_filter, touched_partitions

LATENESS: str | None = None
KPI_TABLE_COLUMNS = ("order_date", "total_revenue", "avg_order_value", "total_units", "total_orders",
                     "avg_units_per_order")


def order_feeds(spark: SparkSession, orders_source: str, lines_source: str,
                max_bytes_per_trigger: int = BATCH_BYTES) -> tuple[DataFrame, DataFrame]:
    return (parquet_feed(spark, PIZZA_ORDERS_SCHEMA, orders_source, max_bytes_per_trigger),
            parquet_feed(spark, PIZZA_ORDER_LINES_SCHEMA, lines_source, max_bytes_per_trigger))


def streamed_sales_lines(orders: DataFrame, lines: DataFrame, menu: DataFrame,
                         lateness: str | None = LATENESS) -> DataFrame:
    """Lines joined to their header and to a known menu item, as a stream."""
    o = orders.select(F.col("order_id").alias("h_order_id"), "order_ts",
                      ntz_to_instant("synced_at").alias("h_arrival"))
    m = menu.select(item_key("item_id").alias("_k"))
    ln = lines.join(m, item_key(lines["item_id"]) == m["_k"]).select("line_id", "order_id", "quantity", "total_price",
                      ntz_to_instant("added_at").alias("l_arrival"))
    if lateness is None:
        matched = ln.join(o, ln["order_id"] == o["h_order_id"])
    else:
        matched = ln.withWatermark("l_arrival", lateness).join(o.withWatermark("h_arrival", lateness), F.expr(
            f"order_id = h_order_id AND l_arrival BETWEEN h_arrival - INTERVAL {lateness} "
            f"AND h_arrival + INTERVAL {lateness}"))
    return matched.select("line_id", "order_id", "order_ts", "quantity", "total_price",
                        F.to_date("order_ts").alias("order_date"), month_start("order_ts").alias("order_month"))


def daily_kpis(lines: DataFrame) -> DataFrame:
    """The five KPIs per order date from stored sales lines (re-sent copies dropped as whole-row duplicates)."""
    once = lines.dropDuplicates()
    return kpis(per_order(once, ["order_date"]), ["order_date"])


def refresh_daily_kpis(store: str, output: str):
    """A ``foreachBatch`` function: store the batch's lines, recount the dates they touch, add those dates."""
    append = append_changes(output)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            batch.hint("rebalance", "order_month").write.mode("append").partitionBy("order_month").parquet(store)
            # The store may still be empty: a schema can only be taken from the batch.
            stored = spark.read.schema(batch.schema).parquet(store)
            months = touched_partitions(batch, "order_month")
            dates = touched_partitions(batch, "order_date")
            affected = (stored.where(partition_filter(stored["order_month"], months))
                        .where(partition_filter(stored["order_date"], dates)))
            append(daily_kpis(affected), batch_id)
        finally:
            batch.unpersist()
    return refresh


def start_daily_order_kpis(spark: SparkSession, orders_source: str, lines_source: str, menu: DataFrame, store: str,
                           output: str, checkpoint: str, lateness: str | None = LATENESS,
                           max_bytes_per_trigger: int = BATCH_BYTES,
                           until_caught_up: bool = True) -> StreamingQuery:
    """Keep the daily KPI table at ``output`` current from the two feeds."""
    orders, lines = order_feeds(spark, orders_source, lines_source, max_bytes_per_trigger)
    joined = streamed_sales_lines(orders, lines, menu, lateness)
    writer = (joined.writeStream.outputMode("append").foreachBatch(refresh_daily_kpis(store, output))
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, until_caught_up)


def daily_kpi_table(spark: SparkSession, output: str) -> DataFrame:
    return newest_rows(spark, output, ["order_date"]).select(*KPI_TABLE_COLUMNS)
