"""Group a room's readings into slices, the short time windows on which its actuator bases decisions.

*Fixed* slices are epoch-aligned tumbling windows. *Anchored* slices match real actuator behaviour: the first
reading outside any slice starts the next one, so each boundary depends on the previous one. To parallelise
this sequential dependency, a room's history is partitioned into spans and processed in three steps:

1. For each span, compute the start of its last slice for every possible entry point.
2. Scan those few rows per span in order for each room to resolve each span's actual entry point.
3. Slice each span from that entry point.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roompulse.functions import totals
from roompulse.functions.times import MICROS, add_seconds
from roompulse.operators.averages import to_panes
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.spans import SPAN, with_overlap
from roompulse.schemas import ROOM, SLICE_SECONDS

SLICES_PER_SPAN = 120

_SPAN_KEY = [*ROOM, SPAN]
_TOTALS = totals.TOTALS_COLUMNS


def slice_means(
    readings: DataFrame, mode: str = "fixed", slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return ``n_readings`` and the means across all sensors for each non-empty ``fixed`` or ``anchored`` slice."""
    if mode == "fixed":
        slice_totals = to_panes(readings, slice_seconds).withColumnRenamed(
            "pane_start", "slice_start"
        )
    elif mode == "anchored":
        slice_totals = anchored_totals(to_instants(readings), slice_seconds)
    else:
        raise ValueError(f"Slices are 'fixed' or 'anchored', not {mode!r}")
    return with_slice_means(slice_totals, slice_seconds)


def with_slice_means(
    slice_totals: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Convert slice totals to means and add ``slice_end``."""
    slice_end = add_seconds("slice_start", slice_seconds).alias("slice_end")
    return slice_totals.select(
        *ROOM, "slice_start", slice_end, "n_readings", *totals.means()
    )


def to_instants(readings: DataFrame) -> DataFrame:
    """Aggregate readings across sensors into one row of totals per room and ``ts``."""
    return readings.groupBy(*ROOM, "ts").agg(*totals.aggregate_readings())


def anchored_totals(
    timestamp_totals: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Aggregate per-timestamp totals into anchored slices beginning at ``slice_start``."""
    length = slice_seconds * MICROS
    span_seconds = slice_seconds * SLICES_PER_SPAN
    spans = with_overlap(
        timestamp_totals, look_ahead=slice_seconds, span_seconds=span_seconds
    )

    transitions = map_groups(
        spans,
        _SPAN_KEY,
        ["ts"],
        partial(_span_transitions, length),
        [*_SPAN_KEY, "ts"],
        "last_start bigint",
    )
    carry_overs = map_groups(
        transitions,
        ROOM,
        ["ts"],
        partial(_carry_over_slices, length),
        _SPAN_KEY,
        "ts timestamp",
    )
    markers = carry_overs.withColumns(
        {"is_own": lit(False), **{name: lit(0) for name in _TOTALS}}
    )
    return map_groups(
        spans.unionByName(markers),
        _SPAN_KEY,
        ["ts"],
        partial(_aggregate_slices, length),
        ROOM,
        f"slice_start timestamp, {totals.TOTALS_SCHEMA}",
    )


def _next_slice_indices(
    spans: GroupedBatch, times: np.ndarray, length: int
) -> np.ndarray:
    """For a slice starting at each row, return the next slice's start index, or its own if the span has no more."""
    axis = spans.on_one_axis(times, length)
    next_indices = np.searchsorted(axis, axis + length)
    return np.where(
        next_indices < spans.ends[spans.of_row], next_indices, np.arange(len(axis))
    )


def _span_transitions(length: int, spans: GroupedBatch):
    """Return the rows that could start a span's first slice, each with the resulting start of its last slice.

    Consecutive rows with the same result are deduplicated, keeping the latest.
    """
    times, is_own = spans["ts"], spans["is_own"]
    last_indices = _next_slice_indices(spans, times, length)
    last_indices = np.where(is_own[last_indices], last_indices, np.arange(len(times)))
    while not np.array_equal(last_indices, next_indices := last_indices[last_indices]):
        last_indices = next_indices

    is_candidate = np.append(True, times[:-1] < spans[SPAN][1:] + length)
    is_candidate[spans.starts] = True
    indices = np.flatnonzero(is_candidate & is_own)
    indices = indices[np.diff(last_indices[indices], append=-1) != 0]
    return indices, {"last_start": times[last_indices[indices]]}


def _carry_over_slices(length: int, rooms: GroupedBatch):
    """For each span that begins partway through a slice, return that slice's start time."""
    span_ids, times, last_starts = (
        rooms[name].tolist() for name in (SPAN, "ts", "last_start")
    )
    indices, slice_starts = [], []
    for start, end in rooms.bounds():
        slice_end = span_ids[start]
        for i in range(start, end):
            if i > start and span_ids[i] != span_ids[i - 1] and slice_end > span_ids[i]:
                indices.append(i)
                slice_starts.append(slice_end - length)
            if times[i] >= slice_end:
                slice_end = last_starts[i] + length
    return indices, {"ts": np.array(slice_starts, dtype=np.int64)}


def _aggregate_slices(length: int, spans: GroupedBatch):
    """Find slice boundaries from each span's first row onwards, and sum the slices that start within the span."""
    times = spans["ts"]
    next_indices = _next_slice_indices(spans, times, length)
    is_slice_start = np.zeros(len(times), dtype=bool)
    frontier = spans.starts
    while len(frontier):
        is_slice_start[frontier] = True
        frontier = next_indices[frontier][next_indices[frontier] != frontier]

    start_indices = np.flatnonzero(is_slice_start)
    is_own = spans["is_own"][start_indices]
    sums = {
        name: np.add.reduceat(spans[name], start_indices)[is_own] for name in _TOTALS
    }
    return start_indices[is_own], {"slice_start": times[start_indices[is_own]], **sums}
