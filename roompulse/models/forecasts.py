"""One-minute-ahead forecasts of a room's mean temperature and its risk of breaching the comfort range.

Both models use a time-based split: the last few dates with readings form the test set, and earlier data
is used for training. Features for each minute use only rows strictly before that minute.
"""

import math
import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from roompulse.functions.climate import clamp
from roompulse.functions.times import (
    DAY,
    MINUTE,
    epoch_period,
    period_start,
    add_seconds,
)
from roompulse.models.regression import fit_huber
from roompulse.operators.context import get_latest_records, with_context, with_weather
from roompulse.operators.control import with_comfort_ranges
from roompulse.schemas import ROOM
from roompulse.sources.folders import saved

TEST_DATES = 3

# Indoor temperatures outside this range are sensor errors and have no predictive value.
PLAUSIBLE_TEMPERATURES = (-20.0, 60.0)


def _pair_consecutive_minutes(readings: DataFrame, n_test_dates: int) -> DataFrame:
    """Join each room's per-minute mean (``actual``) to the prior minute's mean (``previous``) and other statistics.

    ``ts`` is one microsecond before ``minute_start``, for use in point-in-time lookups.
    """
    second_of_minute = pmod(epoch_period("ts", 1), lit(MINUTE))
    valid_temperature = when(
        col("temperature").between(*PLAUSIBLE_TEMPERATURES), col("temperature")
    )
    minutes_df = saved(
        readings.groupBy(*ROOM, period_start("ts", MINUTE).alias("minute_start")).agg(
            avg("temperature").alias("mean"),
            coalesce(avg(valid_temperature), avg("temperature")).alias("level"),
            avg(when(second_of_minute >= 30, valid_temperature)).alias("last_30s"),
            avg(when(second_of_minute >= 50, valid_temperature)).alias("last_10s"),
            avg(when(second_of_minute >= 55, valid_temperature)).alias("last_5s"),
        )
    )
    day = epoch_period("minute_start", DAY)
    test_days_df = (
        minutes_df.select(day.alias("day"))
        .distinct()
        .orderBy(desc("day"))
        .limit(n_test_dates)
    )
    first_test_day = test_days_df.agg(F.min("day")).first()[0]

    non_null_df = minutes_df.filter(col("mean").isNotNull())
    lagged_df = non_null_df.withColumn(
        "minute_start", add_seconds("minute_start", MINUTE)
    )
    return (
        non_null_df.select(*ROOM, "minute_start", col("mean").alias("actual"))
        .join(lagged_df.withColumnRenamed("mean", "previous"), [*ROOM, "minute_start"])
        .withColumn("ts", timestamp_micros(unix_micros("minute_start") - 1))
        .withColumn("is_test", day >= lit(first_test_day))
    )


def _drift_features() -> dict[str, Column]:
    """Return the clamped offsets of the trailing means and outdoor temperature from the previous minute's level."""
    level = col("level")
    trends = {
        name: clamp(coalesce(name, level) - level, 5.0)
        for name in ("last_30s", "last_10s", "last_5s")
    }
    return {**trends, "outdoor_gap": clamp(col("tempc") - level, 40.0) / 10}


def forecast_temperatures(
    readings: DataFrame,
    reports: DataFrame,
    commands: DataFrame,
    n_test_dates: int = TEST_DATES,
) -> DataFrame:
    """Fit a Huber regression on temperature change and return ``predicted`` and ``actual`` for the test minutes."""
    # Only a room's last command of each minute can still be in effect at the start of a later minute.
    last_commands_df = saved(
        get_latest_records(
            commands.withColumn("minute", period_start("ts", MINUTE)), [*ROOM, "minute"]
        )
    )
    minutes_df = saved(
        with_context(
            _pair_consecutive_minutes(readings, n_test_dates),
            reports,
            last_commands_df,
            dense=False,
        )
    )
    equipment_features = {
        name: least(greatest(name, lit(0)), lit(10)) for name in ("heating", "cooling")
    }
    change = col("actual") - col("level")
    train_df = minutes_df.filter(~col("is_test"))
    model = fit_huber(
        train_df,
        change,
        {**_drift_features(), **equipment_features},
        threshold=0.1,
        ridge=0.1,
    )
    predicted = (col("level") + model.prediction()).alias("predicted")
    return minutes_df.filter("is_test").select(
        *ROOM, "minute_start", "previous", "actual", predicted
    )


def predict_breach_risks(
    readings: DataFrame,
    ranges: DataFrame,
    reports: DataFrame,
    n_test_dates: int = TEST_DATES,
) -> DataFrame:
    """Return the predicted ``risk`` and ``breached`` label for test minutes that follow an in-range minute.

    Lower and upper bound breaches are treated as symmetric, so one logistic regression is trained on both.
    """
    low = col("temperature_min")
    high = col("temperature_max")
    level = col("level")
    in_range_df = with_comfort_ranges(
        _pair_consecutive_minutes(readings, n_test_dates), ranges
    ).filter(col("previous").between(low, high))
    minutes_df = saved(with_weather(in_range_df, reports, dense=False))

    def build_features(bound: Column, sign: int) -> list[Column]:
        margin = least(greatest((bound - level) * sign, lit(0.0)), lit(10.0))
        return [
            margin,
            sqrt(margin),
            *[drift * sign for drift in _drift_features().values()],
        ]

    breach_cases = [
        (build_features(low, -1), col("actual") < low),
        (build_features(high, 1), col("actual") > high),
    ]
    examples = [
        struct(array(*features).alias("inputs"), is_breach.cast("int").alias("label"))
        for features, is_breach in breach_cases
    ]
    intercept, weights = _fit_logistic(
        minutes_df.filter(~col("is_test")).select(inline(array(*examples)))
    )
    prob_above_min, prob_below_max = (
        1
        / (
            1
            + exp(
                sum(
                    (feature * weight for feature, weight in zip(features, weights)),
                    lit(intercept),
                )
            )
        )
        for features, _ in breach_cases
    )
    return minutes_df.filter("is_test").select(
        *ROOM,
        "minute_start",
        (~col("actual").between(low, high)).alias("breached"),
        (1 - prob_above_min * prob_below_max).alias("risk"),
    )


def _fit_logistic(train_df: DataFrame) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights, falling back to a smoothed base rate if either class is missing."""
    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        warnings.warn(
            "The training minutes do not show both outcomes; every risk is the smoothed base rate."
        )
        return math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)), []
    estimator = LogisticRegression(
        regParam=1 / sum(label_counts.values()), maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(array_to_vector(col("inputs")).alias("features"), "label")
    )
    return model.intercept, model.coefficients.toArray().tolist()
