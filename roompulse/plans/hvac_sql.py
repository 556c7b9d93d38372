"""DuckDB reference queries for the controller, equipment and comfort jobs."""

from roompulse.plans.common_sql import (
    COMMANDS,
    DEMAND,
    FORWARD_FILLED_LEVELS,
    EFFECTIVE_STATE,
    MEANS,
    MINUTES,
    ROOM,
    anchored,
    date_of,
    period_start,
    with_limits,
)

FIXED_SLICES = f"slices AS (SELECT {ROOM}, {period_start(5)} AS slice_start, {MEANS} FROM readings GROUP BY ALL)"
ANCHORED_SLICES = (
    f"slices AS (SELECT {ROOM}, slice_start, {MEANS} FROM anchored GROUP BY ALL)"
)

COMMANDS_FOR_SLICES = f"""
SELECT {ROOM}, slice_start + INTERVAL 5 SECOND AS ts, {FORWARD_FILLED_LEVELS}
FROM (SELECT *, {DEMAND} FROM {with_limits("slices")})
WINDOW so_far AS (PARTITION BY {ROOM} ORDER BY slice_start)
"""

REPLAY_HVAC_COMMANDS = f"WITH {FIXED_SLICES} {COMMANDS_FOR_SLICES}"

ANCHORED_HVAC_COMMANDS = (
    f"WITH RECURSIVE {anchored('readings')}, {ANCHORED_SLICES} {COMMANDS_FOR_SLICES}"
)

HVAC_DEMAND = f"WITH {FIXED_SLICES} SELECT *, {DEMAND} FROM {with_limits('slices')}"

ANCHORED_SLICE_MEANS = f"""
WITH RECURSIVE {anchored("readings")}
SELECT {ROOM}, slice_start, slice_start + INTERVAL 5 SECOND AS slice_end, count(*) AS n_readings, {MEANS}
FROM anchored GROUP BY ALL
"""

HVAC_COMMAND_CHANGES = f"""
WITH {COMMANDS},
changes AS (
    SELECT *, row_number() OVER in_order AS step, count(*) OVER (PARTITION BY {ROOM}) AS total
    FROM commands WINDOW in_order AS (PARTITION BY {ROOM} ORDER BY ts, seq)
    QUALIFY [heating, cooling, ventilation] IS DISTINCT FROM lag([heating, cooling, ventilation]) OVER in_order
)
SELECT seq, {ROOM}, ts AS valid_from, lead(ts) OVER in_order AS valid_to, heating, cooling, ventilation,
       coalesce(lead(step) OVER in_order, total + 1) - step AS n_commands
FROM changes WINDOW in_order AS (PARTITION BY {ROOM} ORDER BY step)
"""

HVAC_EFFORT_DAILY = f"""
WITH {COMMANDS},
holds AS (
    SELECT *, epoch_us(ts) AS since, lead(epoch_us(ts)) OVER (PARTITION BY {ROOM} ORDER BY ts, seq) AS till
    FROM commands
),
pieces AS (
    SELECT *, (least(till, (n + 1) * 86400000000) - greatest(since, n * 86400000000)) / 1e6 AS held
    FROM (SELECT *, unnest(generate_series(since // 86400000000, till // 86400000000)) AS n FROM holds)
)
SELECT {ROOM}, DATE '1970-01-01' + n::INT AS utc_date, sum(held) AS held_s,
       sum(if(greatest(heating, cooling, ventilation) > 0, 0, held)) AS idle_s,
       sum(greatest(heating, 0) * held) AS heating_effort, sum(greatest(cooling, 0) * held) AS cooling_effort,
       sum(greatest(ventilation, 0) * held) AS ventilation_effort
FROM pieces WHERE held > 0 GROUP BY ALL
"""

HVAC_RUN_CYCLES = f"""
WITH {COMMANDS},
levels AS (UNPIVOT commands ON heating, cooling, ventilation INTO NAME equipment VALUE level),
numbered AS (
    SELECT *, count(*) FILTER (level <= 0) OVER (
        PARTITION BY {ROOM}, equipment ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stops_before
    FROM levels
),
cycles AS (
    SELECT {ROOM}, equipment, stops_before, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ts,
           max(ts) FILTER (level <= 0) AS stop_ts, max(level) AS peak_level
    FROM numbered GROUP BY ALL HAVING peak_level > 0
)
SELECT * EXCLUDE (stops_before),
       (epoch_us(start_ts) - lag(epoch_us(stop_ts)) OVER (PARTITION BY {ROOM}, equipment ORDER BY stops_before)) / 1e6
       AS rest_s
FROM cycles
"""

COMMAND_AUDIT = f"""
WITH {COMMANDS},
means AS (
    SELECT c.seq, c.area, c.building, c.room, {MEANS}
    FROM commands c LEFT JOIN readings r
    ON c.area = r.area AND c.building = r.building AND c.room = r.room
       AND epoch_us(r.ts) >= epoch_us(c.ts) - 5000000 AND r.ts < c.ts
    GROUP BY ALL
)
SELECT seq, c.area, c.building, c.room, ts, e.heating AS expected_heating, e.cooling AS expected_cooling,
       e.ventilation AS expected_ventilation,
       CASE WHEN coalesce(e.heating, e.cooling, e.ventilation) IS NULL THEN 'no_data'
            WHEN e.heating <> c.heating OR e.cooling <> c.cooling OR e.ventilation <> c.ventilation THEN 'differs'
            ELSE 'match' END AS verdict
FROM commands c JOIN (SELECT seq, {DEMAND} FROM {with_limits("means")}) e USING (seq)
"""

HEATING_COOLING_CONFLICTS = f"""
WITH {EFFECTIVE_STATE},
probes AS (
    SELECT * FROM (SELECT DISTINCT area, building, ts FROM settings)
    JOIN (SELECT DISTINCT {ROOM} FROM settings) USING (area, building)
),
instants AS (
    SELECT area, building, probes.ts, count(*) FILTER (heating > 0) AS n_heating,
           count(*) FILTER (cooling > 0) AS n_cooling
    FROM probes ASOF JOIN settings USING ({ROOM}, ts) GROUP BY ALL
),
numbered AS (
    SELECT *, least(n_heating, n_cooling) > 0 AS clash, count(*) FILTER (least(n_heating, n_cooling) = 0) OVER (
        PARTITION BY area, building ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS pauses_before
    FROM instants
)
SELECT area, building, min(ts) AS start_ts, max(ts) FILTER (NOT clash) AS end_ts,
       max(n_heating) FILTER (clash) AS max_heating_rooms, max(n_cooling) FILTER (clash) AS max_cooling_rooms
FROM numbered GROUP BY area, building, pauses_before HAVING bool_or(clash)
"""

CONTROLLER_RESPONSE_TIMES = f"""
WITH {COMMANDS},
waits AS (
    SELECT r.*, (epoch_us(c.ts) - epoch_us(r.ts)) / 1e6 AS wait
    FROM readings r ASOF LEFT JOIN commands c
    ON c.area = r.area AND c.building = r.building AND c.room = r.room AND r.ts < c.ts
)
SELECT {ROOM}, {date_of()} AS utc_date, count(*) AS n_readings, count(*) FILTER (wait <= 10) AS n_answered,
       avg(wait) FILTER (wait <= 10) AS mean_wait_s, max(wait) FILTER (wait <= 10) AS max_wait_s
FROM waits GROUP BY ALL
"""

COMFORT_COMPLIANCE_DAILY = f"""
WITH minutes AS (SELECT {ROOM}, {period_start(60)} AS minute_start, {MEANS} FROM readings GROUP BY ALL),
judged AS (
    SELECT *, temperature < temperature_min AS cold, temperature > temperature_max AS hot,
           humidity > humidity_max AS humid
    FROM {with_limits("minutes")} WHERE temperature IS NOT NULL OR humidity IS NOT NULL
)
SELECT {ROOM}, {date_of("minute_start")} AS utc_date, count(*) AS n_minutes, count(*) FILTER (cold) AS cold_minutes,
       count(*) FILTER (hot) AS hot_minutes, count(*) FILTER (humid) AS humid_minutes,
       avg(if(cold OR hot OR humid, 0, 1)) AS comfortable_share
FROM judged GROUP BY ALL
"""

COMFORT_EXCURSIONS = f"""
WITH {COMMANDS}, {MINUTES},
outside AS (
    SELECT *, if(temperature < temperature_min, 'cold', 'hot') AS side
    FROM {with_limits("minutes")} WHERE temperature < temperature_min OR temperature > temperature_max
),
spells AS (
    SELECT {ROOM}, min(minute_start) AS start_ts, max(minute_start) + INTERVAL 60 SECOND AS end_ts, side,
           max(if(side = 'cold', temperature_min - temperature, temperature - temperature_max)) AS worst_gap
    FROM (
        SELECT *, epoch(minute_start) / 60
                  - row_number() OVER (PARTITION BY {ROOM}, side ORDER BY minute_start) AS spell
        FROM outside
    )
    GROUP BY {ROOM}, side, spell
)
SELECT s.*, (
    SELECT count(*) FROM commands c
    WHERE c.area = s.area AND c.building = s.building AND c.room = s.room AND c.ts >= start_ts AND c.ts < end_ts
          AND if(side = 'cold', heating, cooling) > 0
) AS n_responses
FROM spells s
"""

COMFORT_RANGE_WHAT_IF = f"""
WITH {FIXED_SLICES},
scenarios AS (
    SELECT * REPLACE (temperature_min - margin AS temperature_min, temperature_max + margin AS temperature_max,
                      humidity_max + margin AS humidity_max)
    FROM {with_limits("slices")}, (VALUES (-1), (0), (1), (2)) AS margins(margin)
),
held AS (
    SELECT area, building, margin, {FORWARD_FILLED_LEVELS} FROM (SELECT *, {DEMAND} FROM scenarios)
    WINDOW so_far AS (PARTITION BY {ROOM}, margin ORDER BY slice_start)
)
SELECT area, building, margin, count(*) AS n_slices, sum(heating)::BIGINT AS heating_total,
       sum(cooling)::BIGINT AS cooling_total, sum(ventilation)::BIGINT AS ventilation_total
FROM held GROUP BY ALL
"""
