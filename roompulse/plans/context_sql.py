"""DuckDB reference queries for the reading enrichment jobs."""

from roompulse.plans.common_sql import (
    COMMANDS,
    ENRICHED_READINGS,
    REPORTS,
    ROOM,
    SENSOR,
    date_of,
)

READINGS_WITH_WEATHER = f"""
WITH {ENRICHED_READINGS}
SELECT seq, area, building, ts, temperature, humidity, weather_ts, tempc, outdoor_humidity FROM in_context
"""

READINGS_WITH_HVAC = f"""
WITH {ENRICHED_READINGS}
SELECT seq, {ROOM}, ts, command_ts, heating, cooling, ventilation FROM in_context
"""

MODEL_RESIDUALS = f"""
WITH {ENRICHED_READINGS}
SELECT seq, {SENSOR}, ts,
       (lag(temperature::DOUBLE, 1, 22) OVER in_order + tempc) / 2 - cooling + heating AS expected_temperature,
       (lag(humidity::DOUBLE, 1, 50) OVER in_order + outdoor_humidity) / 2 - ventilation AS expected_humidity,
       temperature - expected_temperature AS temperature_residual, humidity - expected_humidity AS humidity_residual
FROM in_context WINDOW in_order AS (PARTITION BY {SENSOR} ORDER BY ts, seq)
"""

RESIDUAL_WORST_SENSORS = f"""
SELECT area, (row_number() OVER (PARTITION BY area ORDER BY mean_abs_residual DESC, building, sensor))::INT AS place,
       building, sensor, n_residuals, mean_abs_residual
FROM (
    SELECT {SENSOR}, count(temperature_residual) AS n_residuals, avg(abs(temperature_residual)) AS mean_abs_residual
    FROM ({MODEL_RESIDUALS}) GROUP BY ALL HAVING n_residuals >= 20
)
QUALIFY place <= 5
"""

LATEST_ROOM_STATE = f"""
WITH {COMMANDS}, {REPORTS}
SELECT {ROOM}, r.ts AS reading_ts, sensor, temperature, r.humidity, c.ts AS command_ts,
       coalesce(c.heating, 0) AS heating, coalesce(c.cooling, 0) AS cooling, coalesce(c.ventilation, 0) AS ventilation,
       w.ts AS weather_ts, coalesce(w.tempc, 22) AS tempc, coalesce(w.humidity, 50) AS outdoor_humidity
FROM (SELECT DISTINCT ON ({ROOM}) * FROM readings ORDER BY ts DESC, seq DESC) r
FULL JOIN (SELECT DISTINCT ON ({ROOM}) * FROM commands ORDER BY ts DESC, seq DESC) c USING ({ROOM})
LEFT JOIN (SELECT DISTINCT ON (area, building) * FROM reports ORDER BY ts DESC, seq DESC) w USING (area, building)
"""

CITY_INDOOR_OUTDOOR_DAILY = f"""
WITH {ENRICHED_READINGS}
SELECT country, city, {date_of()} AS utc_date, count(DISTINCT (area, building)) AS n_buildings, count(*) AS n_readings,
       avg(temperature) AS indoor_temperature, avg(tempc) AS outdoor_temperature
FROM in_context JOIN buildings USING (area, building)
WHERE temperature IS NOT NULL AND weather_ts IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
"""
