"""Rank sensors by how far their behaviour deviates from the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnan,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from roompulse.functions.climate import clamp
from roompulse.functions.times import seconds_between
from roompulse.models.regression import fit_huber
from roompulse.operators.context import with_context
from roompulse.operators.fleet import peer_differences
from roompulse.operators.ranks import with_rank
from roompulse.operators.timeline import RunningAggregate, RunningSpec
from roompulse.schemas import MEASURES, REPORT_SECONDS, SENSOR
from roompulse.sources.folders import saved, materialize_as_parquet

# Predictors for each measure: its outdoor counterpart and the equipment that affects it.
_PREDICTORS = {
    "temperature": ("tempc", ["heating", "cooling"]),
    "humidity": ("outdoor_humidity", ["ventilation"]),
}

# A temperature more than this many degrees from its prediction counts as a glitch.
GLITCH_THRESHOLD_DEGREES = 5.0

# Minimum scale per symptom: the smallest deviation from the fleet median that counts as one unit of score.
SYMPTOM_SCALES = {
    "temperature_error": 0.02,
    "humidity_error": 0.05,
    "peer_gap": 0.1,
    "glitch_share": 0.005,
    "frozen_share": 0.05,
    "missing_share": 0.05,
}

# Shrinkage for small samples: a sensor with this many readings gets half of its raw score.
_SHRINKAGE_READINGS = 20


def sensor_symptoms(
    readings: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """Compute each sensor's errors against fleet-wide one-step-ahead models, its bad reading rates, and its bias."""
    # Encode missing measures as NaN. Using a struct instead would make the summary aggregation sort all readings.
    lag_aggs = {
        f"last_{name}": RunningAggregate("last", coalesce(name, expr("float('NaN')")))
        for name in MEASURES
    }
    lag_spec = RunningSpec(
        SENSOR,
        {"last_ts": RunningAggregate("max", col("ts")), **lag_aggs},
        inclusive=False,
    )
    gap_seconds = seconds_between("last_ts", "ts")
    is_consecutive = (gap_seconds > 0) & (gap_seconds <= 2 * REPORT_SECONDS)
    predictor_cols = [
        name
        for outdoor, equipment in _PREDICTORS.values()
        for name in (outdoor, *equipment)
    ]
    lagged_readings = materialize_as_parquet(
        with_context(readings, reports, commands, lag_spec).select(
            *SENSOR,
            *MEASURES,
            *predictor_cols,
            *[
                when(is_consecutive & ~isnan(name), col(name)).alias(name)
                for name in lag_aggs
            ],
        )
    )
    residuals = {}
    for measure, (outdoor, equipment) in _PREDICTORS.items():
        previous = col(f"last_{measure}").cast("double")
        delta = col(measure) - previous
        features = {name: clamp(col(name), 20) for name in equipment}
        features["outdoor_gap"] = clamp(col(outdoor) - previous, 40.0)
        model = fit_huber(
            lagged_readings.filter(delta.isNotNull()),
            delta,
            features,
            threshold=0.5,
            ridge=1.0,
        )
        residuals[measure] = delta - model.prediction()

    symptoms = lagged_readings.groupBy(*SENSOR).agg(
        count("*").alias("n_readings"),
        avg(F.abs(clamp(residuals["temperature"], GLITCH_THRESHOLD_DEGREES))).alias(
            "temperature_error"
        ),
        avg(F.abs(clamp(residuals["humidity"], 20.0))).alias("humidity_error"),
        avg(
            (F.abs(residuals["temperature"]) > GLITCH_THRESHOLD_DEGREES).cast("int")
        ).alias("glitch_share"),
        avg((col("temperature") == col("last_temperature")).cast("int")).alias(
            "frozen_share"
        ),
        (1 - (count("temperature") + count("humidity")) / (2 * count("*"))).alias(
            "missing_share"
        ),
    )
    # A constant bias cancels out between consecutive readings, so it can only be detected against other sensors.
    peer_gap = F.abs(avg(clamp(col("difference"), GLITCH_THRESHOLD_DEGREES))).alias(
        "peer_gap"
    )
    return symptoms.join(
        peer_differences(readings).groupBy(*SENSOR).agg(peer_gap), SENSOR, "left"
    )


def anomaly_scores(
    readings: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return each sensor's symptoms, ``score``, ``main_symptom`` and rank (``place``, 1 being the most anomalous).

    Each symptom is scored by how far it exceeds the fleet median, scaled by the fleet's interquartile range.
    """
    sensors = saved(sensor_symptoms(readings, reports, commands))
    quartiles = sensors.agg(
        *[percentile_approx(name, [0.25, 0.5, 0.75]) for name in SYMPTOM_SCALES]
    ).first()
    excess = {}
    for (name, min_scale), symptom_quartiles in zip(SYMPTOM_SCALES.items(), quartiles):
        q1, median, q3 = symptom_quartiles or (0.0, 0.0, 0.0)
        excess[name] = greatest(
            (col(name) - median) / max(q3 - q1, min_scale), lit(0.0)
        )

    shrinkage_factor = col("n_readings") / (col("n_readings") + _SHRINKAGE_READINGS)
    top_symptom = greatest(
        *[
            struct(value.alias("excess"), lit(name).alias("name"))
            for name, value in excess.items()
        ]
    )
    scored = sensors.withColumns(
        {
            "score": shrinkage_factor
            * sqrt(sum(value * value for value in excess.values())),
            "main_symptom": when(top_symptom["excess"] > 0, top_symptom["name"]),
        }
    )
    return with_rank(scored, "score", "place")
