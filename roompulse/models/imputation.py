"""Impute missing humidity values in sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from roompulse.functions.climate import clamp
from roompulse.functions.times import (
    MINUTE,
    epoch_period,
    period_start,
    seconds_between,
)
from roompulse.models.regression import fit_huber
from roompulse.operators.context import with_weather
from roompulse.operators.spans import repartition_by_span, with_overlap, within_span
from roompulse.schemas import DEFAULT_HUMIDITY, REPORT_SECONDS, ROOM
from roompulse.sources.folders import saved, materialize_as_parquet

# Interpolation only uses values from the same sensor that are at most this many seconds away.
MAX_GAP_SECONDS = 60

_ROOM_SENSOR_KEY = [*ROOM, "sensor"]
_NEIGHBOUR_EXPRESSIONS = {
    "earlier": "lag(known, 2)",
    "before": "lag(known, 1)",
    "after": "lead(known, 1)",
    "later": "lead(known, 2)",
}


def impute_humidity(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the readings with null humidity, adding an imputed ``estimate``.

    Interpolates linearly between the sensor's nearest values and applies a learned curvature correction.
    Falls back to the room's mean for that minute, then to a regression on the weather.
    """
    slots_df = materialize_as_parquet(_slots_with_neighbours(readings))
    interpolated = col("line")
    has_humidity = col("humidity").isNotNull()
    curvature_features = {
        name: clamp(coalesce(name, interpolated) - interpolated, 20.0)
        for name in _NEIGHBOUR_EXPRESSIONS
    }
    curvature_model = fit_huber(
        slots_df.filter(has_humidity & interpolated.isNotNull()),
        col("humidity") - interpolated,
        curvature_features,
        0.5,
        ridge=1.0,
    )

    room_minutes_df = slots_df.groupBy(
        *ROOM, period_start("ts", MINUTE).alias("ts")
    ).agg(avg("humidity").alias("humidity"))
    room_minutes_df = saved(with_weather(saved(room_minutes_df), reports, dense=False))
    weather_features = {
        name: clamp(col(name).cast("double"), 100.0)
        for name in ("outdoor_humidity", "tempc")
    }
    weather_model = fit_huber(
        room_minutes_df.filter(has_humidity),
        col("humidity"),
        weather_features,
        threshold=10.0,
        start={"intercept": DEFAULT_HUMIDITY},
        ridge=1.0,
    )

    sensor_estimates_df = slots_df.filter("has_gap").select(
        *_ROOM_SENSOR_KEY,
        col("ts").alias("slot"),
        (interpolated + curvature_model.prediction()).alias("own"),
    )
    room_estimates_df = room_minutes_df.select(
        *ROOM,
        col("ts").alias("minute"),
        coalesce("humidity", weather_model.prediction()).alias("shared"),
    )
    return (
        readings.filter(~has_humidity)
        .withColumns(
            {
                "slot": period_start("ts", REPORT_SECONDS),
                "minute": period_start("ts", MINUTE),
            }
        )
        .join(sensor_estimates_df, [*_ROOM_SENSOR_KEY, "slot"])
        .join(room_estimates_df, [*ROOM, "minute"])
        .select(*readings.columns, coalesce("own", "shared").alias("estimate"))
    )


def held_out_estimates(
    readings: DataFrame, reports: DataFrame, masked_seconds: int = REPORT_SECONDS
) -> DataFrame:
    """Mask and impute humidity in each minute's first ``masked_seconds``, keeping the original values as ``actual``."""
    is_unmasked = pmod(epoch_period("ts", 1), lit(MINUTE)) >= masked_seconds
    masked_df = readings.withColumns(
        {"actual": col("humidity"), "humidity": when(is_unmasked, col("humidity"))}
    )
    return impute_humidity(masked_df, reports).select("seq", "actual", "estimate")


def _slots_with_neighbours(readings: DataFrame) -> DataFrame:
    """Return mean humidity per sensor and reporting period, with neighbouring values and their interpolation (``line``).

    A slot's own value is excluded from both, so slots with an observed humidity can serve as training data.
    """
    slots_df = readings.groupBy(
        *_ROOM_SENSOR_KEY, period_start("ts", REPORT_SECONDS).alias("ts")
    ).agg(
        avg("humidity").alias("humidity"),
        bool_or(col("humidity").isNull()).alias("has_gap"),
    )
    slots_df = slots_df.withColumn(
        "known", when(col("humidity").isNotNull(), struct("ts", "humidity"))
    )
    sensor_window = within_span(_ROOM_SENSOR_KEY).orderBy("ts")
    neighbour_cols = {
        name: expr(f"{offset}" " IGNORE NULLS").over(sensor_window)
        for name, offset in _NEIGHBOUR_EXPRESSIONS.items()
    }

    def get_neighbour_humidity(name: str) -> Column:
        return when(
            F.abs(seconds_between("ts", f"{name}.ts")) <= MAX_GAP_SECONDS,
            col(f"{name}.humidity"),
        )

    before = get_neighbour_humidity("before")
    after = get_neighbour_humidity("after")
    fraction = seconds_between("before.ts", "ts") / seconds_between(
        "before.ts", "after.ts"
    )
    interpolated = coalesce(before + (after - before) * fraction, before, after).alias(
        "line"
    )
    return (
        repartition_by_span(
            with_overlap(
                slots_df, look_back=MAX_GAP_SECONDS, look_ahead=MAX_GAP_SECONDS
            ),
            _ROOM_SENSOR_KEY,
        )
        .withColumns(neighbour_cols)
        .filter("is_own")
        .select(
            *_ROOM_SENSOR_KEY,
            "ts",
            "humidity",
            "has_gap",
            interpolated,
            *[
                get_neighbour_humidity(name).alias(name)
                for name in _NEIGHBOUR_EXPRESSIONS
            ],
        )
    )
