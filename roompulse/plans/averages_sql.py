"""DuckDB reference queries for the averaging jobs."""

from roompulse.plans.common_sql import (
    ACCEPTED_RECORDS,
    MEANS,
    ROOM,
    at_levels,
    date_of,
    period_start,
    windowed,
)

STANDARD_SHAPES = "(10, 2), (60, 10), (600, 60)"

ROOM_WINDOW_AVERAGES = f"""
WITH {ACCEPTED_RECORDS}
SELECT window_start, window_end, {ROOM}, {MEANS} FROM {windowed("accepted", "(10, 2)")} GROUP BY ALL
"""

BACKFILL_WINDOW_AVERAGES = f"""
SELECT level, size_s, window_start, window_end, {ROOM}, count(*) AS n_readings, {MEANS}
FROM {windowed(at_levels("readings", "'room', 'building'"), STANDARD_SHAPES)} GROUP BY ALL
"""

AREA_WINDOW_AVERAGES = f"""
SELECT size_s, window_start, window_end, area, count(DISTINCT building) AS n_buildings, {MEANS}
FROM {windowed("readings", STANDARD_SHAPES)} GROUP BY ALL
"""

PAYLOAD_TIME_AVERAGES = f"""
WITH {ACCEPTED_RECORDS}
SELECT window_start, window_end, area, building, {MEANS}
FROM {windowed("accepted", "(60, 10)")} WHERE time_source = 'payload' GROUP BY ALL
"""

REWINDOW_ROOM_MINUTES = f"""
SELECT window_start, window_end, {ROOM}, count(DISTINCT {period_start(10)})::INT AS n_panes,
       count(humidity) AS n_humidity, count(temperature) AS n_temperature, {MEANS}
FROM {windowed("readings", "(60, 10)")} GROUP BY ALL
"""

REWINDOW_BUILDING_TEN_MINUTES = f"""
SELECT window_start, window_end, area, building, count(DISTINCT (room, {period_start(10)})) AS n_panes, {MEANS}
FROM {windowed("readings", "(600, 10)")} GROUP BY ALL
"""

HOUR_DAY_WEEK_MOVING_AVERAGES = f"""
SELECT CASE size_s WHEN 3600 THEN 'hour' WHEN 86400 THEN 'day' ELSE 'week' END AS span,
       level, window_start, window_end, {ROOM}, count(*) AS n_readings, {MEANS}
FROM {windowed(at_levels("readings"), "(3600, 600), (86400, 3600), (604800, 86400)")} GROUP BY ALL
"""

MERGE_HOURLY_ROLLUP = f"""
SELECT {ROOM}, {period_start(3600)} AS hour_start, count(*) AS n_readings, {MEANS},
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       count(DISTINCT {date_of("ingest_ts")})::INT AS n_loads, max({date_of("ingest_ts")}) AS last_load
FROM readings GROUP BY ALL
"""

CALENDAR_PERIOD_SUMMARY = f"""
WITH periods AS (
    SELECT area, building, unit, date_trunc(unit, {date_of()})::DATE AS period_start,
           count(*) AS n_readings, count(DISTINCT sensor) AS n_sensors, {MEANS}
    FROM readings, (VALUES ('day'), ('week'), ('month')) AS units(unit) GROUP BY ALL
)
SELECT p.*, p.temperature - earlier.temperature AS temperature_change
FROM periods p LEFT JOIN periods earlier
ON (p.area, p.building, p.unit) = (earlier.area, earlier.building, earlier.unit)
   AND p.period_start = earlier.period_start + ('1 ' || earlier.unit)::INTERVAL
"""

ROOM_WEIGHTED_BUILDING_AVERAGES = f"""
WITH measured AS (SELECT * FROM {windowed("readings", "(600, 60)")} WHERE temperature IS NOT NULL),
rooms AS (SELECT window_start, window_end, {ROOM}, avg(temperature) AS mean FROM measured GROUP BY ALL),
whole AS (SELECT window_start, area, building, avg(temperature) AS by_reading FROM measured GROUP BY ALL)
SELECT window_start, window_end, area, building, count(*) AS n_rooms, by_reading, avg(mean) AS by_room,
       min(mean) AS coldest_room_mean, max(mean) AS warmest_room_mean
FROM rooms JOIN whole USING (window_start, area, building) GROUP BY ALL
"""

DAY_NIGHT_DIFFERENCE = f"""
SELECT *, day_temperature - night_temperature AS difference
FROM (
    SELECT level, {ROOM}, {date_of()} AS utc_date,
           avg(temperature) FILTER (hour(make_timestamp(epoch_us(ts))) BETWEEN 8 AND 19) AS day_temperature,
           avg(temperature) FILTER (hour(make_timestamp(epoch_us(ts))) NOT BETWEEN 8 AND 19) AS night_temperature
    FROM {at_levels("readings")} WHERE temperature IS NOT NULL GROUP BY ALL
)
"""

WARMEST_ROOMS_DAILY = f"""
SELECT area, utc_date,
       (row_number() OVER (PARTITION BY area, utc_date ORDER BY temperature DESC, building, room))::INT AS place,
       building, room, temperature, n_values
FROM (
    SELECT {ROOM}, {date_of()} AS utc_date, avg(temperature) AS temperature, count(*) AS n_values
    FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""
