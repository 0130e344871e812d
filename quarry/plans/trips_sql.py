"""Reference SQL (DuckDB dialect) for the hire-feed reports, used to test the Spark plans."""

HIRES = "WITH h AS (SELECT DISTINCT * FROM bike_trips)\n"

POPULAR_ROUTES_SQL = HIRES + """,
rt AS (SELECT start_station_id AS origin_id, end_station_id AS destination_id, count(*) AS n FROM h
       WHERE end_station_id IS NOT NULL GROUP BY 1, 2 ORDER BY n DESC, 1, 2 LIMIT 10)
SELECT row_number() OVER (ORDER BY n DESC, origin_id, destination_id)::INT AS rank, origin_id,
       so.station_name AS origin_name, destination_id, sd.station_name AS destination_name, n::BIGINT AS n_trips
FROM rt LEFT JOIN bike_stations so ON so.station_id = rt.origin_id
        LEFT JOIN bike_stations sd ON sd.station_id = rt.destination_id
"""

STATION_FLOW_BALANCE_SQL = HIRES + """,
dep AS (SELECT start_station_id AS station_id, count(*) AS n FROM h GROUP BY 1),
arr AS (SELECT end_station_id AS station_id, count(*) AS n FROM h WHERE end_station_id IS NOT NULL GROUP BY 1),
ids AS (SELECT station_id FROM bike_stations UNION SELECT station_id FROM dep UNION SELECT station_id FROM arr)
SELECT ids.station_id, s.station_name, coalesce(dep.n, 0)::BIGINT AS departures,
       coalesce(arr.n, 0)::BIGINT AS arrivals, (coalesce(arr.n, 0) - coalesce(dep.n, 0))::BIGINT AS net_flow
FROM ids LEFT JOIN bike_stations s ON s.station_id = ids.station_id
         LEFT JOIN dep ON dep.station_id = ids.station_id
         LEFT JOIN arr ON arr.station_id = ids.station_id
WHERE ids.station_id IS NOT NULL
"""

RIDES_BY_HOUR_WEEKDAY_SQL = HIRES + """
SELECT isodow(start_ts)::INT AS weekday, hour(start_ts)::INT AS hour, count(*)::BIGINT AS n_trips,
       count(*) FILTER (WHERE member_type = 'member')::DOUBLE / count(*) AS member_share
FROM h GROUP BY 1, 2
"""

TRIP_DURATION_BY_STATION_SQL = HIRES + """,
v AS (SELECT start_station_id, CASE WHEN duration_s >= 0 THEN duration_s END AS d FROM h)
SELECT start_station_id, count(*)::BIGINT AS n_trips, count(d)::BIGINT AS n_valid, avg(d)::DOUBLE AS mean_duration_s,
       max(d)::BIGINT AS max_duration_s, (count(*) - count(d))::BIGINT AS n_invalid
FROM v GROUP BY 1
"""

TRIP_DUPLICATES_SQL = """
SELECT rental_id, count(*)::BIGINT AS n_rows FROM bike_trips GROUP BY 1 HAVING count(*) > 1
"""

LATE_TRIP_ARRIVALS_SQL = HIRES + """,
x AS (SELECT start_ts::DATE AS start_date, epoch_us(loaded_at) - epoch_us(coalesce(end_ts, start_ts)) AS d FROM h)
SELECT start_date, count(*)::BIGINT AS n_trips, count(*) FILTER (WHERE d > 86400000000)::BIGINT AS n_late,
       count(*) FILTER (WHERE d > 86400000000)::DOUBLE / count(*) AS late_share,
       max(d)::DOUBLE / 3600000000 AS max_delay_hours
FROM x GROUP BY 1
"""

STATION_NAME_VARIANTS_SQL = HIRES + """,
occ AS (SELECT start_station_id AS station_id, start_station_name AS typed FROM h
        UNION ALL
        SELECT end_station_id, end_station_name FROM h WHERE end_station_id IS NOT NULL),
j AS (SELECT occ.station_id, occ.typed, s.station_name FROM occ LEFT JOIN bike_stations s USING (station_id))
SELECT station_id, count(DISTINCT typed)::BIGINT AS n_variants,
       count(*) FILTER (WHERE typed IS DISTINCT FROM station_name)::BIGINT AS n_differ,
       count(*) FILTER (WHERE station_name IS NULL OR typed IS NULL
                        OR regexp_replace(lower(nfc_normalize(typed)), '\\s+', '', 'g')
                           <> regexp_replace(lower(nfc_normalize(station_name)), '\\s+', '', 'g'))::BIGINT
           AS n_unmatched
FROM j GROUP BY 1
"""

BIKE_TRIPS_CLEAN_SQL = HIRES + """
SELECT rental_id, bike_id, start_ts, end_ts, ((epoch_us(end_ts) - epoch_us(start_ts)) // 1000000)::BIGINT AS duration_s,
       start_station_id, end_station_id, member_type, bike_type
FROM h WHERE end_ts IS NOT NULL AND end_ts >= start_ts
"""

STATION_IDLE_BIKES_SQL = """
WITH h AS (SELECT DISTINCT rental_id, bike_id, start_ts, end_ts, end_station_id FROM bike_trips),
r AS (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_ts DESC, rental_id DESC) AS k FROM h),
p AS (SELECT end_station_id AS station_id, end_ts FROM r
      WHERE k = 1 AND end_station_id IS NOT NULL AND end_ts IS NOT NULL)
SELECT p.station_id, s.station_name, count(*)::BIGINT AS parked_bikes, min(p.end_ts) AS idle_since
FROM p LEFT JOIN bike_stations s ON s.station_id = p.station_id
GROUP BY p.station_id, s.station_name
"""
