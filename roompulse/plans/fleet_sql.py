"""DuckDB reference queries for the fleet jobs whose results are exact."""

from roompulse.plans.common_sql import ROOM, SENSOR, period_start

FLEET_INVENTORY = f"""
WITH heard AS (
    SELECT area, building, count(DISTINCT room) AS n_rooms, count(DISTINCT sensor) AS n_sensors, max(ts) AS last_ts
    FROM readings GROUP BY ALL
),
mismatches AS (
    SELECT area, building, count(*) - count(controlled) AS n_uncontrolled, count(*) - count(sensed) AS n_unsensed
    FROM (SELECT DISTINCT {ROOM}, true AS sensed FROM readings)
    FULL JOIN (SELECT DISTINCT {ROOM}, true AS controlled FROM hvac_log) USING ({ROOM})
    GROUP BY ALL
)
SELECT area, building, b.area IS NOT NULL AS listed, room_count, coalesce(h.n_rooms, 0) AS n_rooms,
       coalesce(h.n_sensors, 0) AS n_sensors, coalesce(m.n_uncontrolled, 0) AS n_uncontrolled,
       coalesce(m.n_unsensed, 0) AS n_unsensed, last_ts AS last_reading_ts
FROM buildings b FULL JOIN mismatches m USING (area, building) LEFT JOIN heard h USING (area, building)
"""

LATENESS_PROFILE = """
WITH arrivals AS (
    SELECT area, building, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS lag_s,
           row_number() OVER (PARTITION BY area, building ORDER BY epoch_us(ingest_ts) - epoch_us(ts)) AS place,
           count(*) OVER (PARTITION BY area, building) AS n,
           (max(epoch_us(ts)) OVER earlier - epoch_us(ts)) / 1e6 AS behind_s
    FROM readings
    WINDOW earlier AS (
        PARTITION BY area, building ORDER BY ingest_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT area, building, count(*) AS n_readings, min(lag_s) FILTER (place * 100 >= n * 50) AS median_lag_s,
       min(lag_s) FILTER (place * 100 >= n * 99) AS p99_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (behind_s > 0) AS n_out_of_order, count(*) FILTER (behind_s > 10) AS n_behind_10s,
       count(*) FILTER (behind_s > 3600) AS n_behind_1h
FROM arrivals GROUP BY ALL
"""

SENSOR_PEER_BIAS = f"""
WITH cells AS (
    SELECT {ROOM}, sensor, {period_start(60)} AS minute_start, avg(temperature) AS mean
    FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
),
differences AS (
    SELECT {SENSOR}, mean - avg(mean) OVER (
        PARTITION BY {ROOM}, minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS difference
    FROM cells
)
SELECT {SENSOR}, count(*) AS n_cells, median(difference) AS bias, max(abs(difference)) AS worst_gap
FROM differences WHERE difference IS NOT NULL GROUP BY ALL
"""

APPROX_BUSIEST_ROOMS = f"""
SELECT {ROOM}, count(*) AS estimated_readings, (SELECT count(*) FROM readings) AS total_readings
FROM readings GROUP BY {ROOM} HAVING count(*) * 1000 >= (SELECT count(*) FROM readings)
"""

CORRECT_SENSOR_CLOCKS = """
WITH offsets AS (
    SELECT area, building, sensor,
           ceil(list_sort(list(epoch_us(ts) - epoch_us(ingest_ts)))[(count(*) + 1) // 2] / 1e6)::BIGINT AS offset_s
    FROM readings WHERE ts != ingest_ts GROUP BY ALL
)
SELECT seq, area, building, room, sensor, ts, offset_s,
       CASE WHEN ts != ingest_ts AND abs(offset_s) >= 5 THEN ts - to_seconds(offset_s) ELSE ts END AS corrected_ts
FROM readings LEFT JOIN offsets USING (area, building, sensor)
"""
