"""Reference SQL (DuckDB dialect) for the bike-readings reports, used to test the Spark plans."""

WEATHER_LABEL = """CASE weather_code WHEN 1 THEN 'Clear' WHEN 2 THEN 'Scattered clouds' WHEN 3 THEN 'Broken clouds'
    WHEN 4 THEN 'Cloudy' WHEN 7 THEN 'Rain' WHEN 10 THEN 'Rain with thunderstorm' WHEN 26 THEN 'Snowfall' END"""
SEASON_LABEL = "CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer' WHEN 2 THEN 'autumn' WHEN 3 THEN 'winter' END"

PREPARED = f"""
SELECT "timestamp" AS time, cnt AS "count", t1 AS temp_real_C, t2 AS temp_feels_like_C,
       hum / 100.0 AS humidity_percent, wind_speed AS wind_speed_kph, {WEATHER_LABEL} AS weather,
       is_holiday, is_weekend, {SEASON_LABEL} AS season, area_id
FROM bike_hours
"""

BIKE_PREPARE_SQL = PREPARED

RENAME_COLUMNS_SQL = """
SELECT "timestamp" AS time, cnt AS "count", t1 AS temp_real_C, t2 AS temp_feels_like_C, hum AS humidity_percent,
       wind_speed AS wind_speed_kph, weather_code AS weather, is_holiday, is_weekend, season, area_id
FROM bike_hours
"""

SCALE_HUMIDITY_SQL = """
SELECT "timestamp", cnt, t1, t2, hum / 100.0 AS hum, wind_speed, weather_code, is_holiday, is_weekend, season, area_id
FROM bike_hours
"""

CAST_CODES_TO_STRING_SQL = """
SELECT "timestamp", cnt, t1, t2, hum, wind_speed, weather_code::VARCHAR AS weather_code, is_holiday, is_weekend,
       season::VARCHAR AS season, area_id
FROM bike_hours
"""

DECODE_SEASON_SQL = f"""
SELECT "timestamp", cnt, t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, {SEASON_LABEL} AS season,
       area_id
FROM bike_hours
"""

DECODE_WEATHER_SQL = f"""
SELECT "timestamp", cnt, t1, t2, hum, wind_speed, {WEATHER_LABEL} AS weather_code, is_holiday, is_weekend, season,
       area_id
FROM bike_hours
"""

UNMAPPED_CODES_SQL = """
SELECT 'weather_code' AS column_name, weather_code AS code, count(*)::BIGINT AS n FROM bike_hours
WHERE weather_code IS NOT NULL AND NOT isnan(weather_code) AND weather_code NOT IN (1, 2, 3, 4, 7, 10, 26)
GROUP BY 2
UNION ALL
SELECT 'season', season, count(*)::BIGINT FROM bike_hours
WHERE season IS NOT NULL AND NOT isnan(season) AND season NOT IN (0, 1, 2, 3)
GROUP BY 2
"""

_PROFILE = [("timestamp", "timestamp_ntz", False), ("cnt", "bigint", False), ("t1", "double", True),
            ("t2", "double", True), ("hum", "double", True), ("wind_speed", "double", True),
            ("weather_code", "double", True), ("is_holiday", "double", True), ("is_weekend", "double", True),
            ("season", "double", True), ("area_id", "bigint", False)]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i}::INT AS position, '{c}' AS column_name, '{t}' AS dtype, "
    + (f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT isnan(\"{c}\"))::BIGINT" if dbl
       else f"count(\"{c}\")::BIGINT")
    + " AS non_null, count(*)::BIGINT AS n_rows FROM bike_hours"
    for i, (c, t, dbl) in enumerate(_PROFILE))

TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 11::INT AS n_columns FROM bike_hours"


def _counts_sql(col: str) -> str:
    return f"""
SELECT {col} AS value, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, {col})::INT AS rank
FROM bike_hours WHERE {col} IS NOT NULL AND NOT isnan({col}) GROUP BY {col}
"""


WEATHER_CODE_COUNTS_SQL = _counts_sql("weather_code")
SEASON_CODE_COUNTS_SQL = _counts_sql("season")

PREVIEW_HEAD_SQL = f"""
SELECT (row_number() OVER (ORDER BY time, area_id) - 1)::BIGINT AS row_index, *
FROM ({PREPARED}) ORDER BY time, area_id LIMIT 5
"""

ROW_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY "timestamp", area_id) - 1)::BIGINT AS row_index, * FROM bike_hours
"""

PREVIEW_HEAD_TAIL_SQL = f"""
SELECT * FROM ({ROW_INDEX_SQL})
WHERE row_index < 5 OR row_index >= (SELECT count(*) FROM bike_hours) - 5
"""

READINGS = "WITH r AS (SELECT DISTINCT * FROM bike_hours)\n"

PEAK_USAGE_TIMES_SQL = READINGS + """
SELECT hour("timestamp")::INT AS hour, sum(cnt)::BIGINT AS total_rides,
       rank() OVER (ORDER BY sum(cnt) DESC NULLS LAST)::INT AS rank
FROM r GROUP BY 1
"""

DEMAND = "count(*)::BIGINT AS readings, sum(cnt)::BIGINT AS total_rides, avg(cnt)::DOUBLE AS avg_rides_per_reading"

RIDES_BY_WEATHER_SQL = READINGS + f"SELECT {WEATHER_LABEL} AS weather, {DEMAND} FROM r GROUP BY 1"
RIDES_BY_SEASON_SQL = READINGS + f"SELECT {SEASON_LABEL} AS season, {DEMAND} FROM r GROUP BY 1"
RIDES_BY_TEMPERATURE_BAND_SQL = READINGS + f"""
SELECT CASE WHEN t1 IS NOT NULL AND NOT isnan(t1) THEN floor(t1 / 5.0) * 5.0 END AS band_low, {DEMAND}
FROM r GROUP BY 1
"""
HOLIDAY_WEEKEND_USAGE_SQL = READINGS + f"SELECT is_holiday, is_weekend, {DEMAND} FROM r GROUP BY 1, 2"

ROLLING_DAILY_RIDES_SQL = READINGS + """,
d AS (SELECT "timestamp"::DATE AS ride_date, sum(cnt) AS rides FROM r GROUP BY 1)
SELECT ride_date, rides::BIGINT AS rides,
       (SELECT avg(d2.rides) FROM d d2 WHERE d2.ride_date BETWEEN d.ride_date - 6 AND d.ride_date)::DOUBLE
           AS rides_7d_avg
FROM d
"""

BIKE_HOURS_COVERAGE_SQL = """
WITH r AS (SELECT area_id, "timestamp" AS ts FROM bike_hours WHERE "timestamp" IS NOT NULL),
sp AS (SELECT area_id, date_trunc('month', min(ts))::DATE AS lo, date_trunc('month', max(ts))::DATE AS hi
       FROM r GROUP BY 1),
m AS (SELECT area_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start FROM sp),
ob AS (SELECT area_id, date_trunc('month', ts)::DATE AS month_start, count(DISTINCT ts) AS n FROM r GROUP BY 1, 2)
SELECT m.area_id, m.month_start,
       (((m.month_start + INTERVAL 1 MONTH)::DATE - m.month_start) * 24)::INT AS expected_hours,
       coalesce(ob.n, 0)::INT AS observed_hours,
       (((m.month_start + INTERVAL 1 MONTH)::DATE - m.month_start) * 24 - coalesce(ob.n, 0))::INT AS missing_hours
FROM m LEFT JOIN ob ON m.area_id = ob.area_id AND m.month_start = ob.month_start
"""

BIKE_USAGE_FINDINGS_SQL = READINGS + f""",
h AS (SELECT DISTINCT * FROM bike_trips),
st AS (SELECT start_station_id AS station_id, count(*) AS n FROM h GROUP BY 1),
rt AS (SELECT start_station_id AS o, end_station_id AS d, count(*) AS n FROM h
       WHERE end_station_id IS NOT NULL GROUP BY 1, 2)
(SELECT 'peak_hour' AS finding, hour("timestamp")::VARCHAR AS value_text, sum(cnt)::DOUBLE AS value_number
 FROM r GROUP BY hour("timestamp") ORDER BY sum(cnt) DESC NULLS LAST, hour("timestamp") LIMIT 1)
UNION ALL
(SELECT 'peak_weekday', dayname("timestamp"), sum(cnt)::DOUBLE FROM r
 GROUP BY isodow("timestamp"), dayname("timestamp") ORDER BY sum(cnt) DESC NULLS LAST, isodow("timestamp") LIMIT 1)
UNION ALL
(SELECT 'busiest_season', {SEASON_LABEL}, avg(cnt)::DOUBLE FROM r WHERE {SEASON_LABEL} IS NOT NULL
 GROUP BY {SEASON_LABEL}, season ORDER BY avg(cnt) DESC NULLS LAST, season LIMIT 1)
UNION ALL
(SELECT 'busiest_weather', {WEATHER_LABEL}, avg(cnt)::DOUBLE FROM r WHERE {WEATHER_LABEL} IS NOT NULL
 GROUP BY {WEATHER_LABEL}, weather_code ORDER BY avg(cnt) DESC NULLS LAST, weather_code LIMIT 1)
UNION ALL
(SELECT 'top_start_station', s.station_name, st.n::DOUBLE FROM st LEFT JOIN bike_stations s USING (station_id)
 ORDER BY st.n DESC, st.station_id LIMIT 1)
UNION ALL
(SELECT 'top_route', concat_ws(' → ', so.station_name, sd.station_name), rt.n::DOUBLE
 FROM rt LEFT JOIN bike_stations so ON so.station_id = rt.o LEFT JOIN bike_stations sd ON sd.station_id = rt.d
 ORDER BY rt.n DESC, rt.o, rt.d LIMIT 1)
"""
