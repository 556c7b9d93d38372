"""DuckDB reference queries for the time-series jobs."""

from roompulse.plans.common_sql import MINUTES, POINTS, ROOM, SENSOR

RESAMPLE_SENSOR_SERIES = f"""
WITH {POINTS},
pairs AS (
    SELECT {SENSOR}, epoch_us(ts) AS t0, temperature::DOUBLE AS v0, lead(epoch_us(ts)) OVER in_order AS t1,
           lead(temperature::DOUBLE) OVER in_order AS v1
    FROM points WINDOW in_order AS (PARTITION BY {SENSOR} ORDER BY ts)
)
SELECT {SENSOR}, make_timestamptz(t0) AS grid_ts, v0 AS temperature, true AS observed FROM pairs WHERE t0 % 5000000 = 0
UNION ALL
SELECT {SENSOR}, make_timestamptz(t), v0 + (v1 - v0) * (t - t0) / (t1 - t0), false
FROM (SELECT *, unnest(range(t0 - t0 % 5000000 + 5000000, t1, 5000000)) AS t FROM pairs WHERE t1 - t0 <= 60000000)
"""

STUCK_SENSOR_RUNS = f"""
WITH {POINTS}
SELECT {SENSOR}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points, temperature
FROM (
    SELECT *, row_number() OVER (PARTITION BY {SENSOR} ORDER BY ts)
              - row_number() OVER (PARTITION BY {SENSOR}, temperature ORDER BY ts) AS run
    FROM points
)
GROUP BY {SENSOR}, temperature, run HAVING n_points >= 12
"""

TEMPERATURE_SPIKES = f"""
WITH {POINTS}
SELECT seq, {SENSOR}, ts, temperature, median(temperature::DOUBLE) OVER around AS local_median,
       count(*) OVER around AS n_points
FROM points
WINDOW around AS (PARTITION BY {SENSOR} ORDER BY epoch_us(ts) RANGE BETWEEN 30000000 PRECEDING AND 30000000 FOLLOWING)
QUALIFY n_points >= 5 AND abs(temperature - local_median) > 5
"""

ROOM_TEMPERATURE_CORRELATION = f"""
WITH {MINUTES},
changes AS (
    SELECT {ROOM}, minute_start, temperature - lag(temperature) OVER in_order AS change
    FROM minutes WINDOW in_order AS (PARTITION BY {ROOM} ORDER BY minute_start)
    QUALIFY epoch(minute_start) - lag(epoch(minute_start)) OVER in_order = 60
)
SELECT area, building, a.room AS room_a, b.room AS room_b, count(*) AS n_minutes,
       if(least(var_pop(a.change), var_pop(b.change)) < 1e-12, NULL, corr(a.change, b.change)) AS correlation
FROM changes a JOIN changes b USING (area, building, minute_start)
WHERE a.room < b.room GROUP BY ALL HAVING n_minutes >= 5
"""

THERMAL_ZONES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT area, building, unnest([room_a, room_b]) AS member, unnest([room_b, room_a]) AS neighbour
    FROM ({ROOM_TEMPERATURE_CORRELATION}) WHERE correlation >= 0.6
),
reached AS (
    SELECT DISTINCT {ROOM}, room AS member FROM readings
    UNION
    SELECT {ROOM}, neighbour FROM reached JOIN links USING (area, building, member)
)
SELECT {ROOM}, min(member) AS zone, count(*) AS zone_size FROM reached GROUP BY ALL
"""
