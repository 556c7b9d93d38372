"""Learning how rooms respond to weather and equipment, from one reading of a sensor to its next."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    when,
)

from roompulse.functions.times import add_seconds
from roompulse.models.regression import fit_huber, solve_scaled
from roompulse.operators.context import with_context, with_weather
from roompulse.schemas import BUILDING, EQUIPMENT, REPORT_SECONDS, ROOM, SENSOR

# The standard room formula, written as regression weights.
TEMPERATURE_WEIGHTS = {
    "intercept": 0.0,
    "w_previous": 0.5,
    "w_outdoor": 0.5,
    "w_heating": 1.0,
    "w_cooling": -1.0,
}
HUMIDITY_WEIGHTS = {
    "intercept": 0.0,
    "w_previous": 0.5,
    "w_outdoor": 0.5,
    "w_ventilation": -1.0,
}

BALANCE_POINTS = range(10, 26)


def pair_consecutive_readings(
    readings: DataFrame, reports: DataFrame, commands: DataFrame, measure: str
) -> DataFrame:
    """Values whose sensor also has one exactly a reporting period earlier, in their context.

    That one is added as ``previous`` and ``previous_room``. Of several values at one time, the last logged counts.
    """
    measured = readings.where(col(measure).isNotNull()).select(
        "seq", *ROOM, "sensor", "ts", measure
    )
    # Each value ends one step and starts the next, so one aggregation both pairs values and sheds repeats.
    step_ends = explode(array("ts", add_seconds("ts", REPORT_SECONDS)))
    ending = when(col("ts") == col("end"), col("seq"))
    starting = when(col("ts") < col("end"), col("seq"))
    at_end = ["room", measure, "tempc", "outdoor_humidity", *EQUIPMENT]
    return (
        with_context(measured, reports, commands)
        .withColumn("end", step_ends)
        .groupBy(*SENSOR, "end")
        .agg(
            *[max_by(name, ending).alias(name) for name in at_end],
            max_by(measure, starting).cast("double").alias("previous"),
            max_by("room", starting).alias("previous_room"),
        )
        .dropna(subset=[measure, "previous"])
    )


def room_thermal_models(
    readings: DataFrame,
    reports: DataFrame,
    commands: DataFrame,
    min_steps: int = 20,
    max_jump: float = 10.0,
) -> DataFrame:
    """Each room's own temperature formula: least squares, with a ridge towards the standard weights.

    A room is reduced to the 21 sums of its normal equations by ordinary aggregation; only those reach numpy.
    """
    usable = pair_consecutive_readings(
        readings, reports, commands, "temperature"
    ).where(
        (col("previous_room") == col("room"))
        & (F.abs(col("temperature") - col("previous")) <= max_jump)
    )
    inputs = [
        lit(1.0),
        *[
            col(name).cast("double")
            for name in ("previous", "tempc", "heating", "cooling")
        ],
    ]
    # Fitting the change rather than the temperature keeps the sums small, so the error does not cancel out.
    change = col("temperature") - col("previous")
    products = [
        F.sum(a * b) for a, b in combinations_with_replacement([*inputs, change], 2)
    ]
    solve = pandas_udf(
        _solve_room_models,
        ", ".join(f"{name} double" for name in [*TEMPERATURE_WEIGHTS, "rmse"]),
    )
    return (
        usable.groupBy(*ROOM)
        .agg(count("*").alias("n_steps"), array(*products).alias("products"))
        .where(col("n_steps") >= min_steps)
        .select(*ROOM, "n_steps", solve("products").alias("fit"))
        .select(*ROOM, "n_steps", "fit.*")
    )


def _solve_room_models(products: pd.Series) -> pd.DataFrame:
    size = len(TEMPERATURE_WEIGHTS)
    rows, columns = np.triu_indices(size + 1)
    gram = np.zeros((len(products), size + 1, size + 1))
    gram[:, rows, columns] = gram[:, columns, rows] = np.stack(products.to_numpy())
    no_change = np.array(
        [name == "w_previous" for name in TEMPERATURE_WEIGHTS], dtype=float
    )
    prior = list(TEMPERATURE_WEIGHTS.values()) - no_change
    weights = solve_scaled(
        gram[:, :size, :size] + np.eye(size), gram[:, :size, size] + prior
    )
    residual = np.column_stack([-weights, np.ones(len(weights))])
    squared_error = np.maximum(np.einsum("ni,nij,nj->n", residual, gram, residual), 0)
    fits = pd.DataFrame(weights + no_change, columns=list(TEMPERATURE_WEIGHTS))
    return fits.assign(rmse=np.sqrt(squared_error / gram[:, 0, 0]))


def fit_fleet_humidity_model(
    readings: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """One humidity formula for all rooms, under a loss that glitches cannot dominate; no row without steps."""
    features = {
        "w_previous": col("previous"),
        "w_outdoor": col("outdoor_humidity"),
        "w_ventilation": col("ventilation"),
    }
    rows = pair_consecutive_readings(readings, reports, commands, "humidity")
    model = fit_huber(
        rows, col("humidity"), features, start=HUMIDITY_WEIGHTS, tolerance=1e-7
    )
    return readings.sparkSession.range(0, min(model.n_rows, 1), numPartitions=1).select(
        lit(model.n_rows).cast("bigint").alias("n_steps"),
        *[lit(weight).alias(name) for name, weight in model.weights.items()],
        lit(model.mean_loss).cast("double").alias("mean_loss"),
    )


def fit_energy_signatures(
    commands: DataFrame, reports: DataFrame, min_commands: int = 20
) -> DataFrame:
    """Per building, the outdoor temperature below which heating starts, and its rise per degree beneath that."""
    heating = greatest("heating", lit(0)).cast("double")
    n = col("n")
    by_weather = (
        with_weather(commands.select("seq", *BUILDING, "ts", "heating"), reports)
        .where(col("weather_ts").isNotNull())
        .groupBy(*BUILDING, col("tempc").cast("double").alias("tempc"))
        .agg(
            count("*").alias("n"),
            F.sum(heating).alias("total"),
            F.sum(heating * heating).alias("squares"),
        )
    )
    cold = greatest(col("balance_point") - col("tempc"), lit(0.0))
    covariation = F.sum(cold * col("total"))
    slope = coalesce(try_divide(covariation, F.sum(cold * cold * n)), lit(0.0))
    mse = greatest((F.sum("squares") - slope * covariation) / F.sum(n), lit(0.0))
    fits = (
        by_weather.withColumn("balance_point", explode(lit(list(BALANCE_POINTS))))
        .groupBy(*BUILDING, "balance_point")
        .agg(F.sum(n).alias("n_commands"), slope.alias("slope"), mse.alias("mse"))
        .where(col("n_commands") >= min_commands)
        .groupBy(*BUILDING, "n_commands")
        .agg(
            sort_array(collect_list(struct("balance_point", "slope", "mse"))).alias(
                "fits"
            )
        )
    )
    best = F.filter("fits", lambda fit: fit["mse"] <= array_min("fits.mse") + 1e-9)[0]
    return fits.withColumn("best", best).select(*BUILDING, "n_commands", "best.*")
