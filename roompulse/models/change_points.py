"""Detect level shifts in room temperature by binary segmentation of each room's per-minute means.

Splitting a segment of ``n`` values after the first ``k`` reduces its squared error by
``cusum ** 2 * n / (k * (n - k))``, where ``cusum`` sums the deviations of those ``k`` values from the segment mean.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, unix_micros, when

from roompulse.operators.averages import minute_temperatures
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import split_by_size
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
)
from roompulse.schemas import ROOM
from roompulse.sources.folders import saved

MINUTES_PER_TASK = 500_000

# Splits whose gains are within this tolerance are treated as tied, and the earliest is chosen.
_TIE = 1e-9

_SEGMENT = [*ROOM, "segment"]


def segment_by_change_points(
    readings: DataFrame,
    min_gain: float = 10.0,
    minutes_per_task: int = MINUTES_PER_TASK,
) -> DataFrame:
    """Recursively split each room's per-minute means at the best split point while the gain exceeds ``min_gain``.

    Segments with more than ``minutes_per_task`` rows are split once per distributed pass. Smaller segments are
    finished within a single task, so a long history only costs the few passes needed to reach that size.
    """
    output_schema = "first_minute timestamp, last_minute timestamp, n_minutes bigint, temperature double"
    pending = minute_temperatures(readings).withColumn("segment", lit(-(2**62)))
    results = []
    while True:
        small, large = split_by_size(pending, _SEGMENT, minutes_per_task)
        results.append(
            map_groups(
                small,
                _SEGMENT,
                ["ts"],
                partial(_segment_in_task, min_gain),
                ROOM,
                output_schema,
            )
        )
        if large is None:
            return reduce(DataFrame.unionByName, results)
        unsplit, pending = _cut_once(large, min_gain)
        results.append(unsplit)


def _segment_in_task(min_gain: float, rooms: GroupedBatch):
    values = rooms["temperature"]
    pending, final_starts = list(rooms.bounds()), []
    while pending:
        start, end = pending.pop()
        n, k = end - start, np.arange(1, end - start)
        cusum = np.cumsum(values[start : end - 1] - values[start:end].mean())
        gains = cusum**2 * n / (k * (n - k))
        if n > 1 and (best_gain := gains.max()) > min_gain:
            split = start + 1 + int(np.argmax(gains >= best_gain - _TIE))
            pending += [(start, split), (split, end)]
        else:
            final_starts.append(start)

    starts = np.sort(final_starts)
    sizes = np.diff(starts, append=len(values))
    return starts, {
        "first_minute": rooms["ts"][starts],
        "last_minute": rooms["ts"][starts + sizes - 1],
        "n_minutes": sizes,
        "temperature": np.add.reduceat(values, starts) / sizes,
    }


def _cut_once(minutes: DataFrame, min_gain: float) -> tuple[DataFrame, DataFrame]:
    """Split each segment at most once. Return summaries of the unsplit segments and the minute rows of the rest.

    The ``segment`` ID is the timestamp of the preceding split.
    """
    segments = minutes.groupBy(*_SEGMENT).agg(
        F.min("ts").alias("first_minute"),
        F.max("ts").alias("last_minute"),
        count("*").alias("n_minutes"),
        avg("temperature").alias("mean"),
    )
    splits = saved(_find_best_splits(saved(minutes.join(segments, _SEGMENT)), min_gain))
    unsplit = (
        segments.join(splits, _SEGMENT, "left_anti")
        .drop("segment")
        .withColumnRenamed("mean", "temperature")
    )
    segment_id = when(col("ts") > col("cut"), unix_micros("cut")).otherwise(
        col("segment")
    )
    return unsplit, minutes.join(splits, _SEGMENT).withColumn(
        "segment", segment_id
    ).drop("cut")


def _find_best_splits(minutes: DataFrame, min_gain: float) -> DataFrame:
    """Return the last minute before each segment's best split as ``cut``, if the gain exceeds ``min_gain``."""
    running_aggs = {
        "k": RunningAggregate("sum", lit(1)),
        "excess": RunningAggregate("sum", col("temperature") - col("mean")),
    }
    n = col("n_minutes")
    k = col("k")
    gain = col("gain")
    candidates = (
        with_running_aggregates(minutes, RunningSpec(_SEGMENT, running_aggs))
        .select(
            *_SEGMENT,
            "ts",
            try_divide(col("excess") ** 2 * n, k * (n - k)).alias("gain"),
        )
        .filter(gain > min_gain - _TIE)
    )
    best_gains = (
        candidates.groupBy(*_SEGMENT)
        .agg(F.max(gain).alias("best"))
        .filter(col("best") > min_gain)
    )
    tied = candidates.join(best_gains, _SEGMENT).filter(gain >= col("best") - _TIE)
    return tied.groupBy(*_SEGMENT).agg(F.min("ts").alias("cut"))
