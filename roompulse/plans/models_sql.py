"""DuckDB reference queries for the models that have a closed-form solution."""

from roompulse.plans.common_sql import EFFECTIVE_STATE

BUILDING_ENERGY_SIGNATURE = f"""
WITH {EFFECTIVE_STATE},
pairs AS (
    SELECT area, building, point::INT AS balance_point, greatest(heating, 0) AS heating,
           greatest(point - tempc::DOUBLE, 0) AS cold
    FROM commands ASOF JOIN weather USING (area, building, ts), generate_series(10, 25) AS points(point)
),
slopes AS (
    SELECT area, building, balance_point, coalesce(sum(cold * heating) / nullif(sum(cold * cold), 0), 0) AS slope
    FROM pairs GROUP BY ALL
),
fits AS (
    SELECT area, building, count(*) AS n_commands, balance_point, slope, avg((heating - slope * cold) ** 2) AS mse
    FROM pairs JOIN slopes USING (area, building, balance_point) GROUP BY ALL HAVING n_commands >= 20
)
SELECT DISTINCT ON (area, building) * FROM fits
QUALIFY mse <= min(mse) OVER (PARTITION BY area, building) + 1e-9
ORDER BY balance_point
"""
