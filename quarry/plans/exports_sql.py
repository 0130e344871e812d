"""Reference SQL (DuckDB dialect) for the export jobs: the prepared rows as they read back.

Missing values are written as empty cells or fields, so NaN humidity reads back NULL.
"""

from quarry.plans.bikes_sql import SEASON_LABEL, WEATHER_LABEL

PREPARED_READ_BACK = f"""
SELECT "timestamp" AS time, cnt AS "count", t1 AS temp_real_C, t2 AS temp_feels_like_C,
       CASE WHEN isnan(hum) THEN NULL ELSE hum / 100.0 END AS humidity_percent, wind_speed AS wind_speed_kph,
       {WEATHER_LABEL} AS weather, is_holiday, is_weekend, {SEASON_LABEL} AS season, area_id
FROM bike_hours
"""

PREPARED_TABLE_CSV_EXPORT_SQL = PREPARED_READ_BACK

WORKBOOK_EXPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY time, area_id) - 1)::BIGINT AS row_index, *
FROM ({PREPARED_READ_BACK})
"""
