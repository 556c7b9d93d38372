"""DuckDB reference queries for the sensor-state jobs. The queries replay control events sequentially."""

from roompulse.plans.common_sql import (
    COMMANDS,
    MAX_READING_TS,
    REPORTS,
    ROOM,
    SENSOR,
    replayed_orders,
)

_HISTORY = f"WITH RECURSIVE {replayed_orders()}"
_SAME_BUILDING = "r.area = h.area AND r.building = h.building"
_IN_VALID_INTERVAL = "r.ts >= h.valid_from AND r.ts < coalesce(h.valid_to, 'infinity')"

_WITH_STATE = f"""with_state AS (
    SELECT r.*, h.room AS attached_room, coalesce(h.is_on, false) AS is_on
    FROM readings r LEFT JOIN history h ON {_SAME_BUILDING} AND r.sensor = h.sensor AND {_IN_VALID_INTERVAL}
)"""

EXPAND_SWITCHES = f"{_HISTORY} SELECT * EXCLUDE (step) FROM orders"

SENSOR_HISTORY = f"{_HISTORY} SELECT * FROM history"

IGNORED_ATTACHES = f"""
{_HISTORY}
SELECT seq, {SENSOR}, ts, room AS wanted_room, old_room AS kept_room, (
    SELECT min(h.ts) FROM replayed h
    WHERE {_SAME_BUILDING} AND r.sensor = h.sensor AND r.room = h.room AND h.step > r.step AND NOT h.was_on
) AS resolved_ts
FROM replayed r WHERE kind = 'attach' AND was_on
"""

SENSOR_HELD_SETTINGS = f"""
{_HISTORY}, {COMMANDS}, {REPORTS},
weather AS (
    SELECT h.area, h.building, sensor, count(*) AS n, last(r ORDER BY r.ts, r.seq) AS report
    FROM history h JOIN reports r ON {_SAME_BUILDING} AND {_IN_VALID_INTERVAL} WHERE is_on GROUP BY ALL
),
levels AS (
    SELECT h.area, h.building, sensor, count(*) AS n, last(r ORDER BY r.ts, r.seq) AS command
    FROM history h JOIN commands r ON {_SAME_BUILDING} AND r.room = h.room AND {_IN_VALID_INTERVAL} WHERE is_on GROUP BY ALL
)
SELECT {SENSOR}, room, is_on, coalesce(report.tempc, 22) AS tempc, coalesce(report.humidity, 50) AS outdoor_humidity,
       coalesce(command.heating, 0) AS heating, coalesce(command.cooling, 0) AS cooling,
       coalesce(command.ventilation, 0) AS ventilation,
       coalesce(weather.n, 0) AS n_reports, coalesce(levels.n, 0) AS n_commands
FROM history LEFT JOIN weather USING ({SENSOR}) LEFT JOIN levels USING ({SENSOR})
WHERE valid_to IS NULL
"""

LOCATE_READINGS = f"""
{_HISTORY}, {_WITH_STATE}
SELECT seq, {SENSOR}, ts, room AS reported_room, attached_room, room = attached_room AS room_matches
FROM with_state WHERE is_on
"""

UNEXPECTED_READINGS = f"""
{_HISTORY}, {_WITH_STATE}
SELECT seq, {ROOM}, sensor, ts, if(attached_room IS NULL, 'unattached', 'off') AS reason
FROM with_state WHERE NOT is_on
"""

ROOM_SENSOR_COVERAGE = f"""
{_HISTORY},
counts AS (
    SELECT r.*, count(h.sensor) AS n_sensors
    FROM (SELECT DISTINCT {ROOM}, valid_from AS ts FROM history) r
    LEFT JOIN history h ON {_SAME_BUILDING} AND r.room = h.room AND h.is_on AND {_IN_VALID_INTERVAL} GROUP BY ALL
),
changes AS (SELECT * FROM counts QUALIFY n_sensors <> lag(n_sensors, 1, 0) OVER (PARTITION BY {ROOM} ORDER BY ts))
SELECT {ROOM}, ts AS valid_from, lead(ts) OVER (PARTITION BY {ROOM} ORDER BY ts) AS valid_to, n_sensors
FROM changes QUALIFY n_sensors > 0
"""

SENSOR_DELIVERY_RATE = f"""
{_HISTORY}, {_WITH_STATE},
owed AS (
    SELECT {SENSOR}, coalesce(sum(epoch_us(least(valid_to, newest)) - epoch_us(valid_from))
                              FILTER (is_on AND valid_from < newest), 0)::BIGINT AS on_us
    FROM (SELECT *, {MAX_READING_TS} AS newest FROM history) GROUP BY ALL
),
received AS (SELECT {SENSOR}, count(DISTINCT ts) AS n FROM with_state WHERE is_on GROUP BY ALL)
SELECT {SENSOR}, on_us / 1e6 AS on_s, on_us // 5000000 AS n_expected, coalesce(n, 0) AS n_received,
       n_received / nullif(n_expected, 0) AS delivery_rate
FROM owed LEFT JOIN received USING ({SENSOR})
"""

SENSOR_OUTAGES = f"""
{_HISTORY}, {_WITH_STATE},
gaps AS (
    SELECT {SENSOR}, ts AS last_ts, lead(ts) OVER (PARTITION BY {SENSOR} ORDER BY ts) AS next_ts, is_on
    FROM (SELECT DISTINCT {SENSOR}, ts, is_on FROM with_state)
)
SELECT * EXCLUDE (is_on), (epoch_us(next_ts) - epoch_us(last_ts)) / 1e6 AS gap_s
FROM gaps r
WHERE is_on AND gap_s > 15 AND NOT EXISTS (
    SELECT 1 FROM history h
    WHERE {_SAME_BUILDING} AND r.sensor = h.sensor AND NOT h.is_on AND h.valid_from IS DISTINCT FROM h.valid_to
          AND h.valid_from BETWEEN last_ts AND next_ts
)
"""
