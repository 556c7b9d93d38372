"""Resampling, stuck-probe detection and spike detection for temperature time series."""

from functools import partial

import numpy as np
import pandas as pd
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from roompulse.functions.times import MICROS, round_down
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.runs import find_runs
from roompulse.operators.spans import (
    SPAN,
    repartition_by_span,
    with_overlap,
    within_span,
)
from roompulse.schemas import REPORT_SECONDS, SENSOR


def temperature_points(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor and ``ts``, keeping the last logged non-null temperature."""
    return (
        readings.where(col("temperature").isNotNull())
        .groupBy(*SENSOR, "ts")
        .agg(
            F.max("seq").alias("seq"), max_by("temperature", "seq").alias("temperature")
        )
    )


def resample(
    points: DataFrame, step_seconds: int = REPORT_SECONDS, max_gap_seconds: int = 60
) -> DataFrame:
    """Resample each series to an epoch-aligned grid, linearly interpolating gaps of up to ``max_gap_seconds``."""
    step = step_seconds * MICROS
    ts_micros = unix_micros("ts")
    value = col("temperature").cast("double")
    window = within_span(SENSOR).orderBy("ts")
    gap, grid = col("gap"), col("grid")
    grid_start = round_down(ts_micros + step - 1, step)
    grid_end = when(gap <= max_gap_seconds * MICROS, ts_micros + gap - 1).otherwise(
        ts_micros
    )
    interpolated = value + (col("next_value") - value) * (grid - ts_micros) / gap
    return (
        repartition_by_span(with_overlap(points, look_ahead=max_gap_seconds), SENSOR)
        .withColumns(
            {
                "gap": lead(ts_micros).over(window) - ts_micros,
                "next_value": lead(value).over(window),
            }
        )
        .where(col("is_own") & (grid_start <= grid_end))
        .withColumn(
            "grid", explode(sequence(grid_start, grid_end, lit(step).cast("bigint")))
        )
        .select(
            *SENSOR,
            timestamp_micros(grid).alias("grid_ts"),
            when(grid == ts_micros, value).otherwise(interpolated).alias("temperature"),
            (grid == ts_micros).alias("observed"),
        )
    )


def find_stuck_runs(points: DataFrame, min_points: int = 12) -> DataFrame:
    """Find runs of consecutive points with identical temperatures, regardless of the time between them."""
    return find_runs(
        points.drop("seq"), SENSOR, ["temperature"], keep=col("n_rows") >= min_points
    ).select(
        *SENSOR,
        "start_ts",
        col("last_ts").alias("end_ts"),
        col("n_rows").alias("n_points"),
        "temperature",
    )


def detect_spikes(
    points: DataFrame, radius_seconds: int = 30, jump: float = 5.0, min_points: int = 5
) -> DataFrame:
    """Find points more than ``jump`` degrees from their sensor's exact median within ``radius_seconds``."""
    spans = with_overlap(points, look_back=radius_seconds, look_ahead=radius_seconds)
    kernel = partial(_find_median_outliers, radius_seconds * MICROS, jump, min_points)
    passthrough_cols = ["seq", *SENSOR, "ts", "temperature"]
    return map_groups(
        spans,
        [*SENSOR, SPAN],
        ["ts"],
        kernel,
        passthrough_cols,
        "local_median double, n_points bigint",
    )


class _PrecomputedWindowIndexer(BaseIndexer):
    """Rolling window indexer with precomputed ``first`` and ``end`` row bounds."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.first, self.end


def _find_median_outliers(
    reach: int, jump: float, min_points: int, spans: GroupedBatch
):
    # Spark re-sorts every sliding window frame; pandas updates its rolling median in logarithmic time.
    axis = spans.on_one_axis(spans["ts"], reach)
    values = spans["temperature"].astype(np.float64)
    starts = np.searchsorted(axis, axis - reach, "left")
    ends = np.searchsorted(axis, axis + reach, "right")
    medians = (
        pd.Series(values)
        .rolling(_PrecomputedWindowIndexer(first=starts, end=ends), min_periods=1)
        .median()
        .to_numpy()
    )
    indices = np.flatnonzero(
        spans["is_own"]
        & (ends - starts >= min_points)
        & (np.abs(values - medians) > jump)
    )
    return indices, {
        "local_median": medians[indices],
        "n_points": (ends - starts)[indices],
    }
