"""DuckDB reference queries for the output of each streaming job after it has processed all available input."""

from roompulse.plans.averages_sql import STANDARD_SHAPES
from roompulse.plans.common_sql import (
    ACCEPTED_RECORDS,
    CLASSIFIED_MESSAGES,
    COMMANDS,
    MEANS,
    MINUTES,
    MAX_READING_TS,
    REPORTS,
    ROOM,
    ROUTED_MESSAGES,
    SENSOR,
    anchored,
    at_levels,
    date_of,
    period_start,
    replayed_orders,
    windowed,
    with_limits,
)
from roompulse.plans.hvac_sql import (
    ANCHORED_SLICES,
    COMMANDS_FOR_SLICES,
    REPLAY_HVAC_COMMANDS,
)

STREAM_WINDOW_AVERAGES = f"""
WITH {ACCEPTED_RECORDS}
SELECT level, size_s, window_start, window_end, {ROOM}, {MEANS}
FROM {windowed(at_levels("accepted", "'room', 'building'"), STANDARD_SHAPES)}
WHERE window_end <= (SELECT max(ts) - INTERVAL 1 HOUR FROM accepted) GROUP BY ALL
"""

STREAM_LATE_ROW_AVERAGES = f"""
WITH arrivals AS (SELECT *, {period_start(43_200, "ingest_ts")} AS batch FROM readings),
cutoffs AS (
    SELECT batch,
           max(max(ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 HOUR AS cutoff
    FROM arrivals GROUP BY batch
)
SELECT window_start, window_end, area, building, count(*) AS n_readings, {MEANS}
FROM {windowed("arrivals", "(600, 60)")} JOIN cutoffs USING (batch)
WHERE (cutoff IS NULL OR window_end > cutoff) AND window_end <= {MAX_READING_TS} - INTERVAL 1 HOUR
GROUP BY ALL
"""

STREAM_CASCADED_AVERAGES = f"""
WITH paned AS (SELECT *, avg(temperature) OVER (PARTITION BY {ROOM}, {period_start(10)}) AS pane_mean FROM readings)
SELECT level, window_start, window_end, {ROOM}, {MEANS}, max(pane_mean) AS peak_temperature
FROM {windowed(at_levels("paned"), "(60, 10)")} WHERE window_end <= {MAX_READING_TS} - INTERVAL 1 HOUR GROUP BY ALL
"""

STREAM_ROOM_SESSIONS = f"""
WITH gaps AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY {ROOM} ORDER BY ts) AS gap FROM readings),
numbered AS (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY {ROOM} ORDER BY ts) AS pauses FROM gaps)
SELECT {ROOM}, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, {MEANS}
FROM numbered GROUP BY {ROOM}, pauses HAVING last_ts <= {MAX_READING_TS} - INTERVAL 61 MINUTE
"""

STREAM_INDOOR_OUTDOOR_WINDOWS = f"""
WITH {REPORTS},
indoor AS (
    SELECT window_start, window_end, area, building, avg(temperature) AS indoor_temperature
    FROM {windowed("readings", "(600, 600)")} GROUP BY ALL
),
outdoor AS (
    SELECT {period_start(600)} AS window_start, area, building, count(*) AS n, avg(tempc) AS outdoor_temperature
    FROM reports GROUP BY ALL
)
SELECT indoor.*, coalesce(n, 0) AS n_reports, outdoor_temperature
FROM indoor LEFT JOIN outdoor USING (window_start, area, building)
WHERE window_end <= {MAX_READING_TS} - INTERVAL 1 HOUR AND window_end <= (SELECT max(ts) FROM reports) - INTERVAL 1 HOUR
"""

STREAM_HVAC_CONTROLLER = f"""
WITH RECURSIVE {ROUTED_MESSAGES},
measures AS MATERIALIZED (SELECT {ROOM}, ts, temperature, humidity FROM routed WHERE kind = 'measure' AND is_object),
{anchored("measures")}, {ANCHORED_SLICES}
SELECT {ROOM}, ts, printf('area/%s/building/%s/room/%s/hvac', {ROOM}) AS topic, heating, cooling, ventilation
FROM ({COMMANDS_FOR_SLICES}) WHERE ts <= (SELECT max(ts) FROM measures) - INTERVAL 10 SECOND
"""

STREAM_FIXED_SLICE_COMMANDS = f"""
SELECT * FROM ({REPLAY_HVAC_COMMANDS}) WHERE ts <= {MAX_READING_TS} - INTERVAL 10 SECOND
"""

STREAM_COMFORT_ALERTS = f"""
WITH {MINUTES},
statuses AS (
    SELECT {ROOM}, minute_start + INTERVAL 60 SECOND AS ts, temperature, coalesce(last_value(
        CASE WHEN temperature <= temperature_min - 1 THEN 'cold'
             WHEN temperature >= temperature_max + 1 THEN 'hot'
             WHEN temperature BETWEEN temperature_min AND temperature_max THEN 'ok' END IGNORE NULLS
    ) OVER (PARTITION BY {ROOM} ORDER BY minute_start), 'ok') AS status
    FROM {with_limits("minutes")}
)
SELECT {ROOM}, ts, lag(status, 1, 'ok') OVER (PARTITION BY {ROOM} ORDER BY ts) AS previous_status, status, temperature
FROM statuses WHERE ts <= {MAX_READING_TS} - INTERVAL 10 SECOND QUALIFY status <> previous_status
"""

STREAM_COMMAND_FEEDBACK = f"""
WITH {COMMANDS}
SELECT c.seq AS command_seq, r.seq AS reading_seq, {ROOM}, (epoch_us(r.ts) - epoch_us(c.ts)) / 1e6 AS delay_s,
       heating, cooling, ventilation, temperature, humidity
FROM commands c JOIN readings r USING ({ROOM})
WHERE greatest(heating, cooling, ventilation) > 0 AND delay_s > 0 AND delay_s <= 5
"""

STREAM_SENSOR_TRACKER = f"""
WITH RECURSIVE {CLASSIFIED_MESSAGES}, {replayed_orders("classified")}
SELECT {SENSOR}, seq, valid_from AS ts, room, is_on FROM history
"""

STREAM_UPSERT_LATEST_READINGS = f"""
WITH {ACCEPTED_RECORDS}
SELECT DISTINCT ON ({SENSOR}) {SENSOR}, room, ts, temperature, humidity, origin
FROM (SELECT *, 'readings' AS origin FROM readings UNION ALL BY NAME SELECT *, 'measure_log' AS origin FROM accepted)
ORDER BY ts DESC, origin = 'measure_log' DESC, seq DESC
"""

STREAM_SILENT_SENSORS = f"""
SELECT {SENSOR}, room, ts AS last_ts, ts + INTERVAL 30 SECOND AS alert_ts
FROM readings
QUALIFY coalesce(lead(ts) OVER (PARTITION BY {SENSOR} ORDER BY ts, seq), 'infinity') > alert_ts
        AND alert_ts <= {MAX_READING_TS} - INTERVAL 10 SECOND
"""

STREAM_BRIDGE_AND_LAND = f"""
SELECT seq, printf('area/%s/building/%s/%s', area, building, topic) AS msg_key, payload AS msg_value, ingest_ts,
       {date_of("ingest_ts")} AS ingest_date
FROM broker_log WHERE regexp_full_match(topic, 'room/[^/]*/sensor/[^/]*/measure')
"""

STREAM_ARCHIVE_READINGS = (
    f"WITH {ACCEPTED_RECORDS} SELECT * EXCLUDE (ingest_ts) FROM accepted"
)

STREAM_ROUTE_BROKER_MESSAGES = (
    f"WITH {ROUTED_MESSAGES} SELECT seq, area, building, kind, reason FROM routed"
)

STREAM_DROP_REDELIVERIES = (
    f"SELECT DISTINCT {ROOM}, sensor, ts, temperature, humidity FROM readings"
)

STREAM_ROOM_TAP = f"""
SELECT seq, {ROOM}, string_split(topic, '/')[-1] AS kind, topic, payload, ingest_ts
FROM (SELECT *, split_part(topic, '/', 2) AS room FROM broker_log) SEMI JOIN watched_rooms USING ({ROOM})
WHERE regexp_full_match(topic, 'room/[^/]*/(sensor/[^/]*/measure|hvac)')
"""
