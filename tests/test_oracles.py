"""Every report with reference SQL returns the same rows as DuckDB, on small and on odd tables.

The odd tables carry NULLs, NaN, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quarry.plans import (baskets, bikes, bikes_sql, churn, customers, customers_sql, findings, fleet, restatements, retention,
                          reviews, sales, sales_quality, sales_reports, sales_sql, segments, segments_sql, series, trips, trips_sql)
from tests.compare import assert_matches_sql

CASES = {
    "sales_extract": (sales.sales_extract, sales_sql.SALES_EXTRACT_SQL),
    "reporting_period": (sales.reporting_period_2024, sales_sql.REPORTING_PERIOD_SQL),
    "total_revenue": (sales.total_revenue, sales_sql.TOTAL_REVENUE_SQL),
    "avg_order_value": (sales.avg_order_value, sales_sql.AVG_ORDER_VALUE_SQL),
    "total_units": (sales.total_units, sales_sql.TOTAL_UNITS_SQL),
    "total_orders": (sales.total_orders, sales_sql.TOTAL_ORDERS_SQL),
    "avg_units_per_order": (sales.avg_units_per_order, sales_sql.AVG_UNITS_PER_ORDER_SQL),
    "kpi_summary": (sales.kpi_summary, sales_sql.KPI_SUMMARY_SQL),
    "kpi_by_month": (sales.kpi_by_month, sales_sql.KPI_BY_MONTH_SQL),
    "kpi_by_day": (sales.kpi_by_day, sales_sql.KPI_BY_DAY_SQL),
    "kpi_by_store": (sales.kpi_by_store, sales_sql.KPI_BY_STORE_SQL),
    "orders_by_weekday": (sales.orders_by_weekday, sales_sql.ORDERS_BY_WEEKDAY_SQL),
    "orders_by_weekday_daypart": (sales.orders_by_weekday_daypart, sales_sql.ORDERS_BY_WEEKDAY_DAYPART_SQL),
    "orders_by_month": (sales.orders_by_month, sales_sql.ORDERS_BY_MONTH_SQL),
    "orders_by_hour": (sales.orders_by_hour, sales_sql.ORDERS_BY_HOUR_SQL),
    "sales_by_category": (sales.sales_by_category, sales_sql.SALES_BY_CATEGORY_SQL),
    "sales_by_size": (sales.sales_by_size, sales_sql.SALES_BY_SIZE_SQL),
    "sales_rollup_category_size": (sales.sales_rollup_category_size, sales_sql.SALES_ROLLUP_CATEGORY_SIZE_SQL),
    "top_items_by_revenue": (sales.top_items_by_revenue, sales_sql.TOP_ITEMS_BY_REVENUE_SQL),
    "bottom_items_by_revenue": (sales.bottom_items_by_revenue, sales_sql.BOTTOM_ITEMS_BY_REVENUE_SQL),
    "top_items_by_quantity": (sales.top_items_by_quantity, sales_sql.TOP_ITEMS_BY_QUANTITY_SQL),
    "bottom_items_by_quantity": (sales.bottom_items_by_quantity, sales_sql.BOTTOM_ITEMS_BY_QUANTITY_SQL),
    "top_items_by_orders": (sales.top_items_by_orders, sales_sql.TOP_ITEMS_BY_ORDERS_SQL),
    "bottom_items_by_orders": (sales.bottom_items_by_orders, sales_sql.BOTTOM_ITEMS_BY_ORDERS_SQL),
    "item_scorecard": (sales_reports.item_scorecard, sales_sql.ITEM_SCORECARD_SQL),
    "category_top_items": (sales_reports.category_top_items, sales_sql.CATEGORY_TOP_ITEMS_SQL),
    "size_mix_by_pizza": (sales_reports.size_mix_by_pizza, sales_sql.SIZE_MIX_BY_PIZZA_SQL),
    "ingredient_demand": (sales_reports.ingredient_demand, sales_sql.INGREDIENT_DEMAND_SQL),
    "month_over_month_revenue": (sales_reports.month_over_month_revenue, sales_sql.MONTH_OVER_MONTH_REVENUE_SQL),
    "daily_revenue_rolling": (sales_reports.daily_revenue_rolling, sales_sql.DAILY_REVENUE_ROLLING_SQL),
    "period_coverage": (sales_reports.period_coverage, sales_sql.PERIOD_COVERAGE_SQL),
    "order_line_validation": (sales_quality.order_line_validation, sales_sql.ORDER_LINE_VALIDATION_SQL),
    "orphan_order_lines": (sales_quality.orphan_order_lines, sales_sql.ORPHAN_ORDER_LINES_SQL),
    "sales_clean_extract": (sales_quality.sales_clean_extract, sales_sql.SALES_CLEAN_EXTRACT_SQL),
    "sales_report_findings": (findings.sales_report_findings, sales_sql.SALES_REPORT_FINDINGS_SQL),
    "churn_features": (churn.churn_features, customers_sql.CHURN_FEATURES_SQL),
    "duplicate_diner_accounts": (customers.duplicate_diner_accounts, customers_sql.DUPLICATE_DINER_ACCOUNTS_SQL),
    "review_sentiment": (reviews.review_sentiment, customers_sql.REVIEW_SENTIMENT_SQL),
    "review_sentiment_report": (reviews.review_sentiment_report, customers_sql.REVIEW_SENTIMENT_REPORT_SQL),
    "bike_prepare": (bikes.bike_prepare, bikes_sql.BIKE_PREPARE_SQL),
    "rename_columns": (bikes.rename_columns, bikes_sql.RENAME_COLUMNS_SQL),
    "scale_humidity": (bikes.scale_humidity, bikes_sql.SCALE_HUMIDITY_SQL),
    "cast_codes_to_string": (bikes.cast_codes_to_string, bikes_sql.CAST_CODES_TO_STRING_SQL),
    "decode_season": (bikes.decode_season, bikes_sql.DECODE_SEASON_SQL),
    "decode_weather": (bikes.decode_weather, bikes_sql.DECODE_WEATHER_SQL),
    "unmapped_codes": (bikes.unmapped_codes, bikes_sql.UNMAPPED_CODES_SQL),
    "profile_columns": (bikes.profile_columns, bikes_sql.PROFILE_COLUMNS_SQL),
    "table_shape": (bikes.table_shape, bikes_sql.TABLE_SHAPE_SQL),
    "weather_code_counts": (bikes.weather_code_counts, bikes_sql.WEATHER_CODE_COUNTS_SQL),
    "season_code_counts": (bikes.season_code_counts, bikes_sql.SEASON_CODE_COUNTS_SQL),
    "preview_head": (bikes.preview_head, bikes_sql.PREVIEW_HEAD_SQL),
    "preview_head_tail": (bikes.preview_head_tail, bikes_sql.PREVIEW_HEAD_TAIL_SQL),
    "row_index": (bikes.row_index, bikes_sql.ROW_INDEX_SQL),
    "peak_usage_times": (bikes.peak_usage_times, bikes_sql.PEAK_USAGE_TIMES_SQL),
    "rides_by_weather": (bikes.rides_by_weather, bikes_sql.RIDES_BY_WEATHER_SQL),
    "rides_by_season": (bikes.rides_by_season, bikes_sql.RIDES_BY_SEASON_SQL),
    "rides_by_temperature_band": (bikes.rides_by_temperature_band, bikes_sql.RIDES_BY_TEMPERATURE_BAND_SQL),
    "holiday_weekend_usage": (bikes.holiday_weekend_usage, bikes_sql.HOLIDAY_WEEKEND_USAGE_SQL),
    "rolling_daily_rides": (bikes.rolling_daily_rides, bikes_sql.ROLLING_DAILY_RIDES_SQL),
    "bike_hours_coverage": (bikes.bike_hours_coverage, bikes_sql.BIKE_HOURS_COVERAGE_SQL),
    "bike_usage_findings": (findings.bike_usage_findings, bikes_sql.BIKE_USAGE_FINDINGS_SQL),
    "popular_routes": (trips.popular_routes, trips_sql.POPULAR_ROUTES_SQL),
    "station_flow_balance": (trips.station_flow_balance, trips_sql.STATION_FLOW_BALANCE_SQL),
    "rides_by_hour_weekday": (trips.rides_by_hour_weekday, trips_sql.RIDES_BY_HOUR_WEEKDAY_SQL),
    "trip_duration_by_station": (trips.trip_duration_by_station, trips_sql.TRIP_DURATION_BY_STATION_SQL),
    "trip_duplicates": (trips.trip_duplicates, trips_sql.TRIP_DUPLICATES_SQL),
    "late_trip_arrivals": (trips.late_trip_arrivals, trips_sql.LATE_TRIP_ARRIVALS_SQL),
    "station_name_variants": (trips.station_name_variants, trips_sql.STATION_NAME_VARIANTS_SQL),
    "bike_trips_clean": (trips.bike_trips_clean, trips_sql.BIKE_TRIPS_CLEAN_SQL),
    "station_idle_bikes": (trips.station_idle_bikes, trips_sql.STATION_IDLE_BIKES_SQL),
    "sales_by_channel": (segments.sales_by_channel, segments_sql.SALES_BY_CHANNEL_SQL),
    "store_hour_heatmap": (segments.store_hour_heatmap, segments_sql.STORE_HOUR_HEATMAP_SQL),
    "loyalty_tier_kpis": (segments.loyalty_tier_kpis, segments_sql.LOYALTY_TIER_KPIS_SQL),
    "meal_deal_pairs": (baskets.meal_deal_pairs, baskets.MEAL_DEAL_PAIRS_SQL),
    "bikes_out_at_once": (fleet.bikes_out_at_once, fleet.BIKES_OUT_AT_ONCE_SQL),
    "station_morning_stock": (fleet.station_morning_stock, fleet.STATION_MORNING_STOCK_SQL),
    "sales_restatements": (restatements.sales_restatements, restatements.SALES_RESTATEMENTS_SQL),
    "bike_hours_gap_fill": (series.bike_hours_gap_fill, series.BIKE_HOURS_GAP_FILL_SQL),
    "customer_retention_cohorts": (retention.customer_retention_cohorts, retention.CUSTOMER_RETENTION_COHORTS_SQL),
    "unsold_menu_items": (segments.unsold_menu_items, segments_sql.UNSOLD_MENU_ITEMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, tiny, name):
    fn, sql = CASES[name]
    assert_matches_sql(fn(spark, tiny), tiny, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_matches_sql(fn(spark, odd), odd, sql)
