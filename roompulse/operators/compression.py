"""Compress temperature series into the fewest constant segments that stay within a tolerance of every point.

Greedily extending each segment minimises the segment count, but each boundary depends on the previous one.
A typical sensor-day is small enough to scan in one task. A skewed sensor-day is split into spans and handled
like anchored slices: compute each span's exit state for every possible entry state, chain those transitions,
then segment each span starting from its actual entry value range.
"""

from collections import deque
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from roompulse.functions.times import epoch_period, utc_date
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.series import temperature_points
from roompulse.operators.skew import find_skewed_groups
from roompulse.operators.timeline import forward_fill
from roompulse.schemas import SENSOR
from roompulse.sources.folders import saved

READINGS_PER_TASK = 2_000_000
SPAN_SECONDS = 60

_DAY_KEY = [*SENSOR, "utc_date"]
_SPAN_KEY = [*_DAY_KEY, "span"]
_SEGMENT_SCHEMA = "start_ts timestamp, end_ts timestamp, n_points bigint, low double, high double, n_runs bigint"


def piecewise_constant_segments(
    readings: DataFrame, tolerance: float = 0.25, per_task: int = READINGS_PER_TASK
) -> DataFrame:
    """Split each sensor-day into ``n_runs`` segments, each with a ``temperature`` within tolerance of its points."""
    dated_df = readings.withColumn("utc_date", utc_date("ts"))
    skewed_keys_df = find_skewed_groups(
        dated_df.groupBy(*_DAY_KEY).agg(count("temperature").alias("n")), per_task
    )
    points_df = temperature_points(readings).select(
        *SENSOR,
        utc_date("ts").alias("utc_date"),
        "ts",
        col("temperature").cast("double"),
        lit(1).alias("weight"),
    )
    non_skewed_df = (
        points_df
        if skewed_keys_df is None
        else points_df.join(skewed_keys_df, _DAY_KEY, "left_anti")
    )
    segments_df = map_groups(
        non_skewed_df,
        _DAY_KEY,
        ["ts"],
        partial(_segment_groups, 2 * tolerance),
        _DAY_KEY,
        _SEGMENT_SCHEMA,
    )
    if skewed_keys_df is not None:
        segments_df = segments_df.unionByName(
            _segment_across_spans(
                points_df.join(skewed_keys_df, _DAY_KEY, "left_semi"), 2 * tolerance
            )
        )
    midpoint = ((col("low") + col("high")) / 2).alias("temperature")
    return segments_df.select(
        *_DAY_KEY, "start_ts", "end_ts", "n_points", midpoint, "n_runs"
    )


def _segment_groups(width: float, groups: GroupedBatch):
    """Scan each group in order, starting a new segment whenever the value range would exceed ``width``."""
    values = groups["temperature"]
    is_segment_start = np.zeros(len(values), dtype=bool)
    is_segment_start[groups.starts] = True
    low = high = 0.0
    for row, (value, is_first) in enumerate(
        zip(values.tolist(), is_segment_start.tolist())
    ):
        if is_first or value - low > width or high - value > width:
            is_segment_start[row] = True
            low = high = value
        elif value < low:
            low = value
        elif value > high:
            high = value

    segment_starts = np.flatnonzero(is_segment_start)
    group_ids = groups.of_row[segment_starts]
    return segment_starts, {
        "start_ts": groups["ts"][segment_starts],
        "end_ts": np.maximum.reduceat(groups["ts"], segment_starts),
        "n_points": np.add.reduceat(groups["weight"], segment_starts),
        "low": np.minimum.reduceat(values, segment_starts),
        "high": np.maximum.reduceat(values, segment_starts),
        "n_runs": np.bincount(group_ids)[group_ids],
    }


def _segment_across_spans(points_df: DataFrame, width: float) -> DataFrame:
    spans_df = saved(points_df.withColumn("span", epoch_period("ts", SPAN_SECONDS)))
    range_schema = "low double, high double"
    transitions_df = map_groups(
        spans_df,
        _SPAN_KEY,
        ["ts"],
        partial(_compute_span_transitions, width),
        [*_SPAN_KEY, "ts", "temperature"],
        range_schema,
    )
    entry_ranges_df = map_groups(
        transitions_df,
        _DAY_KEY,
        ["ts"],
        partial(_compute_entry_ranges, width),
        _SPAN_KEY,
        range_schema,
    )

    # Two zero-weight sentinel points just before each span represent the segment carried over from the previous span.
    sentinel_ts = timestamp_seconds(col("span") * SPAN_SECONDS - 1)
    extremes = explode(array("low", "high")).alias("temperature")
    sentinels_df = entry_ranges_df.select(
        *_SPAN_KEY, sentinel_ts.alias("ts"), extremes, lit(0).alias("weight")
    )
    partial_segments_df = map_groups(
        spans_df.unionByName(sentinels_df),
        _SPAN_KEY,
        ["ts"],
        partial(_segment_groups, width),
        _SPAN_KEY,
        _SEGMENT_SCHEMA,
    )
    start_in_span = when(col("start_ts") > sentinel_ts, col("start_ts"))
    partial_segments_df = saved(
        partial_segments_df.filter(col("n_points") > 0).withColumn(
            "start_ts", start_in_span
        )
    )
    aggregations = {"end_ts": F.max, "n_points": F.sum, "low": F.min, "high": F.max}
    segments_df = saved(
        forward_fill(partial_segments_df, _DAY_KEY, ["start_ts"], time="end_ts")
        .groupBy(*_DAY_KEY, "start_ts")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
    )
    return segments_df.join(
        segments_df.groupBy(*_DAY_KEY).agg(count("*").alias("n_runs")), _DAY_KEY
    )


def _compute_span_transitions(width: float, spans: GroupedBatch):
    """Return candidate breakpoints for an incoming segment, each with the resulting range of the span's last segment.

    Only a new minimum or maximum can be a breakpoint, and none can occur after the span's own range exceeds ``width``.
    """
    values = spans["temperature"]
    row_indices = []
    exit_ranges = []
    for start, end in spans.bounds():
        span_values = values[start:end]
        low = np.minimum.accumulate(span_values)
        high = np.maximum.accumulate(span_values)
        is_candidate = np.append(
            True,
            ((span_values[1:] < low[:-1]) | (span_values[1:] > high[:-1]))
            & (high - low <= width)[:-1],
        )
        offsets_from_end = (
            len(span_values)
            - 1
            - _last_segment_starts(span_values.tolist(), width)[is_candidate]
        )
        row_indices.append(start + np.flatnonzero(is_candidate))
        exit_ranges.append(
            [
                ufunc.accumulate(span_values[::-1])[offsets_from_end]
                for ufunc in (np.minimum, np.maximum)
            ]
        )
    low, high = np.concatenate(exit_ranges, axis=1)
    return np.concatenate(row_indices), {"low": low, "high": high}


def _last_segment_starts(values: list[float], width: float) -> np.ndarray:
    """For each index, return the start index of the last segment if segmentation were to begin there."""
    last_starts = list(range(len(values)))
    end = len(values)
    max_queue, min_queue = deque(), deque()
    for row in reversed(range(len(values))):
        for queue, sign in ((max_queue, 1), (min_queue, -1)):
            while queue and sign * (values[queue[0]] - values[row]) <= 0:
                queue.popleft()
            while queue and sign * (values[queue[-1]] - values[row]) > width:
                end = min(end, queue.pop())
            queue.appendleft(row)
        if end < len(values):
            last_starts[row] = last_starts[end]
    return np.array(last_starts)


def _compute_entry_ranges(width: float, days: GroupedBatch):
    """Return the value range of the open segment at the start of each span, excluding each day's first span."""
    spans, values, lows, highs = (
        days[name].tolist() for name in ("span", "temperature", "low", "high")
    )
    row_indices, entry_ranges = [], []
    for start, end in days.bounds():
        low = lows[start]
        high = highs[start]
        has_ended = True
        for row in range(start + 1, end):
            if spans[row] != spans[row - 1]:
                row_indices.append(row)
                entry_ranges.append((low, high))
                has_ended = False
            if not has_ended:
                low = min(low, values[row])
                high = max(high, values[row])
                if high - low > width:
                    low, high, has_ended = lows[row], highs[row], True
    return row_indices, dict(zip(("low", "high"), np.reshape(entry_ranges, (-1, 2)).T))
