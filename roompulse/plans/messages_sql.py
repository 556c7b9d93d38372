"""DuckDB reference queries for the message jobs."""

from roompulse.plans.common_sql import (
    ACCEPTED_RECORDS,
    CLASSIFIED_MESSAGES,
    COMMANDS,
    ROOM,
    ROUTED_MESSAGES,
    parsed_payloads,
)

PARSE_MEASURE_RECORDS = (
    f"WITH {ACCEPTED_RECORDS} SELECT * EXCLUDE (payload) FROM accepted"
)

PARSE_MEASURES_ZERO_FILL = f"""
WITH {ACCEPTED_RECORDS}
SELECT seq, coalesce(p.temperature, 0) AS temperature, coalesce(p.humidity, 0) AS humidity,
       coalesce(p.epoch_s, 0) AS epoch_s,
       (p.temperature IS NULL)::INT + (p.humidity IS NULL)::INT + (p.epoch_s IS NULL)::INT AS n_filled
FROM parsed p WHERE is_object
"""

REJECTED_MEASURE_RECORDS = f"""
WITH {ACCEPTED_RECORDS}
SELECT seq, ingest_ts,
       CASE WHEN NOT good_key THEN 'bad_key'
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_value'
            WHEN NOT is_json THEN 'not_json'
            ELSE 'not_object' END AS reason,
       coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM parsed WHERE NOT (good_key AND is_object)
"""

REJECTED_BROKER_MESSAGES = f"""
WITH {ROUTED_MESSAGES}
SELECT seq, area, building, kind, topic, payload, ingest_ts, reason FROM routed WHERE reason IS NOT NULL
"""

PARSE_CONTROL_MESSAGES = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT seq, area, building, ts, kind, sensor, room FROM classified WHERE kind IN ('attach', 'on', 'off')
"""

PARSE_WEATHER_MESSAGES = f"""
WITH {ROUTED_MESSAGES}
SELECT seq, area, building, ts, tempc, humidity,
       seq NOT IN (SELECT seq FROM fields WHERE field IN ('tempc', 'humidity') AND json_type = 'integer') AS strict_ok
FROM routed WHERE kind = 'weather' AND reason IS NULL
"""

PARSE_COMMAND_MESSAGES = f"""
WITH {ROUTED_MESSAGES}
SELECT seq, {ROOM}, ts, heating, cooling, ventilation FROM routed WHERE kind = 'hvac' AND reason IS NULL
"""

MATCH_TOPIC_FILTERS = """
WITH sent AS (
    SELECT *, string_split('area/' || area || '/building/' || building || '/' || topic, '/') AS levels
    FROM broker_log WHERE topic IS NOT NULL
),
filters AS (
    SELECT filter_id, parts[-1] = '#' AS is_open, if(is_open, array_pop_back(parts), parts) AS fixed
    FROM (SELECT *, string_split(topic_filter, '/') AS parts FROM topic_filters)
)
SELECT filter_id, area, count(*) AS n_messages, count(DISTINCT levels) AS n_topics,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM sent JOIN filters
ON if(is_open, len(levels) >= len(fixed), len(levels) = len(fixed))
   AND len(list_filter(fixed, lambda part, i: part <> '+' AND part <> levels[i])) = 0
GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {parsed_payloads("broker_log")}
SELECT string_split(topic, '/')[-1] AS leaf, field, json_type, count(*) AS n_messages,
       count(DISTINCT (area, building)) AS n_buildings
FROM broker_log JOIN fields USING (seq) WHERE topic IS NOT NULL GROUP BY ALL
"""

EXPORT_COMMANDS_AS_MESSAGES = f"""
WITH {COMMANDS}
SELECT seq, ts, printf('area/%s/building/%s/room/%s/hvac', {ROOM}) AS topic,
       printf('{{"heating":%d,"ventilation":%d,"cooling":%d}}', heating, ventilation, cooling) AS payload
FROM commands
"""
