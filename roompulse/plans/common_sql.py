"""CTEs and SQL fragments shared by the DuckDB reference queries."""

ROOM = "area, building, room"
SENSOR = "area, building, sensor"
MEANS = "avg(humidity) AS humidity, avg(temperature) AS temperature"
MAX_READING_TS = "(SELECT max(ts) FROM readings)"


def period_start(seconds: int, ts: str = "ts") -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned period."""
    return f"to_timestamp(epoch_us({ts}) // {seconds * 1_000_000} * {seconds})"


def date_of(ts: str = "ts") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def windowed(relation: str, window_specs: str) -> str:
    """Return SQL that explodes each row into its sliding windows; ``window_specs`` lists ``(size, slide)`` pairs."""
    return f"""(
    SELECT *, to_timestamp(start_s) AS window_start, to_timestamp(start_s + size_s) AS window_end
    FROM (
        SELECT *, (epoch_us(ts) // 1000000 // slide_s - unnest(range(size_s // slide_s))) * slide_s AS start_s
        FROM {relation}, (VALUES {window_specs}) AS shapes(size_s, slide_s)
    )
)"""


def at_levels(relation: str, levels: str = "'room', 'building', 'area'") -> str:
    """Return SQL that repeats each row per aggregation level, with finer-grained ids set to empty strings."""
    return f"""(
    SELECT * REPLACE (if(level = 'area', '', building) AS building, if(level = 'room', room, '') AS room)
    FROM (SELECT *, unnest([{levels}]) AS level FROM {relation})
)"""


def level_for(excess: str) -> str:
    """Return SQL that converts the excess beyond a comfort limit to an HVAC level."""
    return f"if(({excess}) IS NULL, NULL, floor(least(greatest({excess}, 0), 2147483647)))::INT"


def with_limits(relation: str) -> str:
    """Return SQL that joins each row to its room's comfort limits, using defaults where they are missing."""
    return f"""(
    SELECT r.*, coalesce(temperature_min, 19) AS temperature_min, coalesce(temperature_max, 25) AS temperature_max,
           coalesce(humidity_max, 50) AS humidity_max
    FROM {relation} AS r LEFT JOIN comfort_ranges USING ({ROOM})
)"""


DEMAND = f"""{level_for("temperature_min - temperature")} AS heating,
    {level_for("temperature - temperature_max")} AS cooling,
    {level_for("humidity - humidity_max")} AS ventilation"""

FORWARD_FILLED_LEVELS = """coalesce(last_value(heating IGNORE NULLS) OVER so_far, 0) AS heating,
    coalesce(last_value(cooling IGNORE NULLS) OVER so_far, 0) AS cooling,
    coalesce(last_value(ventilation IGNORE NULLS) OVER so_far, 0) AS ventilation"""

COMMANDS = """commands AS (
    SELECT * FROM hvac_log WHERE heating IS NOT NULL AND cooling IS NOT NULL AND ventilation IS NOT NULL
)"""

REPORTS = "reports AS (SELECT * FROM weather_reports WHERE tempc IS NOT NULL AND humidity IS NOT NULL)"

EFFECTIVE_STATE = f"""{COMMANDS}, {REPORTS},
settings AS (SELECT * FROM commands QUALIFY seq = max(seq) OVER (PARTITION BY {ROOM}, ts)),
weather AS (SELECT * FROM reports QUALIFY seq = max(seq) OVER (PARTITION BY area, building, ts))"""

ENRICHED_READINGS = f"""{EFFECTIVE_STATE},
in_context AS (
    SELECT r.*, w.ts AS weather_ts, coalesce(w.tempc, 22) AS tempc, coalesce(w.humidity, 50) AS outdoor_humidity,
           s.ts AS command_ts, coalesce(s.heating, 0) AS heating, coalesce(s.cooling, 0) AS cooling,
           coalesce(s.ventilation, 0) AS ventilation
    FROM readings r
    ASOF LEFT JOIN weather w ON r.area = w.area AND r.building = w.building AND r.ts >= w.ts
    ASOF LEFT JOIN settings s ON r.area = s.area AND r.building = s.building AND r.room = s.room AND r.ts >= s.ts
)"""

MINUTES = f"""minutes AS (
    SELECT {ROOM}, {period_start(60)} AS minute_start, avg(temperature) AS temperature
    FROM readings WHERE temperature IS NOT NULL GROUP BY ALL
)"""

POINTS = f"""points AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY {SENSOR}, ts)
)"""


def anchored(relation: str) -> str:
    """Build the ``anchored`` CTE, which assigns ``slice_start`` recursively per room. Requires WITH RECURSIVE."""
    return f"""instants AS (SELECT DISTINCT {ROOM}, ts FROM {relation}),
hops AS MATERIALIZED (
    SELECT a.*, b.ts AS next_start FROM instants a ASOF JOIN instants b
    ON a.area = b.area AND a.building = b.building AND a.room = b.room AND a.ts + INTERVAL 5 SECOND <= b.ts
),
starts AS (
    SELECT {ROOM}, min(ts) AS ts FROM instants GROUP BY ALL
    UNION ALL
    SELECT {ROOM}, next_start FROM starts JOIN hops USING ({ROOM}, ts)
),
anchored AS (SELECT r.*, s.ts AS slice_start FROM {relation} r ASOF JOIN starts s USING ({ROOM}, ts))"""


def replayed_orders(control_events: str = "control_events") -> str:
    """Build the ``orders``, ``replayed`` and ``history`` CTEs for per-sensor event replay. Requires WITH RECURSIVE."""
    return f"""attaches AS (SELECT * FROM {control_events} WHERE kind = 'attach' AND sensor IS NOT NULL AND room IS NOT NULL),
orders AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {SENSOR} ORDER BY ts, seq) AS step
    FROM (
        SELECT {SENSOR}, seq, ts, kind, room FROM attaches
        UNION ALL
        SELECT area, building, s.sensor, seq, ts, kind, NULL
        FROM {control_events} JOIN (SELECT DISTINCT {SENSOR} FROM attaches) s USING (area, building)
        WHERE kind IN ('on', 'off')
    )
),
states AS (
    SELECT DISTINCT {SENSOR}, 1::BIGINT AS step, NULL::VARCHAR AS old_room, false AS was_on FROM attaches
    UNION ALL
    SELECT {SENSOR}, step + 1, if(kind = 'attach' AND NOT was_on, room, old_room),
           CASE kind WHEN 'on' THEN old_room IS NOT NULL WHEN 'off' THEN false ELSE was_on END
    FROM states JOIN orders USING ({SENSOR}, step)
),
replayed AS (
    SELECT * FROM orders JOIN (
        SELECT *, lead(old_room) OVER steps AS new_room, lead(was_on) OVER steps AS is_on
        FROM states WINDOW steps AS (PARTITION BY {SENSOR} ORDER BY step)
    ) USING ({SENSOR}, step)
),
history AS (
    SELECT {SENSOR}, seq, new_room AS room, is_on, ts AS valid_from,
           lead(ts) OVER (PARTITION BY {SENSOR} ORDER BY step) AS valid_to
    FROM replayed WHERE new_room IS DISTINCT FROM old_room OR is_on <> was_on
)"""


def parsed_payloads(relation: str) -> str:
    """Build the CTEs ``parsed`` (rows with ``payload`` validated and parsed) and ``fields`` (its top-level fields).

    DuckDB's JSON parser accepts NaN, infinities and trailing commas, so a regex rejects those outside strings.
    """

    def extract_float(name: str) -> str:
        value = "TRY_CAST(text AS FLOAT)"
        return f"max({value}) FILTER (field = '{name}' AND json_type IN ('integer', 'float') AND isfinite({value}))"

    def extract_integer(name: str, sql_type: str) -> str:
        return f"max(TRY_CAST(text AS {sql_type})) FILTER (field = '{name}' AND json_type = 'integer')"

    return rf"""checked AS MATERIALIZED (
    SELECT *, is_json AND regexp_matches(payload, '^\s*\{{') AS is_object
    FROM (
        SELECT *, coalesce(json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'), false) AS is_json
        FROM {relation}
    )
),
fields AS (
    SELECT seq, entry.key AS field, entry.value::VARCHAR AS text,
           CASE WHEN regexp_full_match(entry.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN entry.type = 'DOUBLE' THEN 'float'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE lower(entry.type) END AS json_type
    FROM checked, json_each(if(is_object, payload, '{{}}')) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY seq, entry.key)
),
parsed AS (
    SELECT * FROM checked LEFT JOIN (
        SELECT seq, {extract_float("temperature")} AS temperature, {extract_float("humidity")} AS humidity,
               {extract_float("tempc")} AS tempc, {extract_integer("timestamp", "BIGINT")} AS epoch_s,
               {extract_integer("heating", "INT")} AS heating, {extract_integer("cooling", "INT")} AS cooling,
               {extract_integer("ventilation", "INT")} AS ventilation
        FROM fields GROUP BY seq
    ) USING (seq)
)"""


_DECODED_RECORDS = """(
    SELECT *, coalesce(regexp_full_match(topic, 'area/[^/]+/building/[^/]+/room/[^/]+/sensor/[^/]+/measure'), false)
           AS good_key
    FROM (SELECT *, try(decode(msg_key)) AS topic, try(decode(msg_value)) AS payload FROM measure_log)
)"""

ACCEPTED_RECORDS = f"""{parsed_payloads(_DECODED_RECORDS)},
accepted AS (
    SELECT seq, split_part(topic, '/', 2) AS area, split_part(topic, '/', 4) AS building,
           split_part(topic, '/', 6) AS room, split_part(topic, '/', 8) AS sensor,
           if(epoch_s BETWEEN 0 AND 4102444800, to_timestamp(epoch_s), ingest_ts) AS ts, ingest_ts,
           if(epoch_s BETWEEN 0 AND 4102444800, 'payload', 'ingest') AS time_source, temperature, humidity, payload
    FROM parsed WHERE good_key AND is_object
)"""

CLASSIFIED_MESSAGES = """classified AS (
    SELECT *, ingest_ts AS ts, nullif(split_part(topic, '/', 4), '') AS sensor,
           if(starts_with(topic, 'room/'), split_part(topic, '/', 2), NULL) AS room,
           CASE WHEN regexp_full_match(topic, 'room/[^/]+/sensor/[^/]+/measure') THEN 'measure'
                WHEN regexp_full_match(topic, 'room/[0-9]+/sensor/[0-9]+/attach') THEN 'attach'
                WHEN regexp_full_match(topic, 'room/[^/]+/hvac') THEN 'hvac'
                WHEN topic = 'sensors/on' THEN 'on'
                WHEN topic = 'sensors/off' THEN 'off'
                WHEN topic = 'weather' THEN 'weather'
                ELSE 'unhandled' END AS kind
    FROM broker_log
)"""

ROUTED_MESSAGES = f"""{CLASSIFIED_MESSAGES}, {parsed_payloads("classified")},
routed AS (
    SELECT *, CASE WHEN kind = 'unhandled' THEN 'unknown_topic'
                   WHEN kind IN ('measure', 'hvac', 'weather') AND NOT is_object THEN 'not_object'
                   WHEN kind = 'weather' AND (tempc IS NULL OR humidity IS NULL) THEN 'bad_fields'
                   WHEN kind = 'hvac' AND (heating IS NULL OR cooling IS NULL OR ventilation IS NULL) THEN 'bad_fields'
              END AS reason
    FROM parsed
)"""
