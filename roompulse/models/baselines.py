"""Compute room baselines by sigma clipping: iteratively drop outliers until none remain.

Spark aggregates each room's values into narrow bins, whose number is bounded by the range of a float. A task then
clips whole bins as long as every clipping bound falls between bins, which is exact and nearly always converges.
If a bound falls inside a bin, Spark applies it to the raw values and re-bins the remainder.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    signum,
    var_pop,
)

from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.schemas import ROOM
from roompulse.sources.folders import Scratch, saved

# Bins are under 0.01 degrees wide at room temperature, with at most 1.2 million bins per room.
BINS_PER_DOUBLING = 2_048

# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
_TOLERANCE = 1e-6

_CLIP_STATE_SCHEMA = (
    "n_values bigint, n_kept bigint, baseline double, spread double, n_rounds int, "
    "least double, most double, settled boolean"
)


def sigma_clipped_baselines(
    readings: DataFrame,
    deviations: float = 3.0,
    bins_per_doubling: int = BINS_PER_DOUBLING,
) -> DataFrame:
    """Return each room's mean (``baseline``) and standard deviation (``spread``) after sigma clipping converges.

    The result does not depend on ``bins_per_doubling``; fewer bins only require more passes. ``readings`` is
    scanned once, or twice if any room needs another pass.
    """
    value = col("temperature").cast("double").alias("value")
    values = readings.filter(col("temperature").isNotNull()).select(*ROOM, value)
    inliers = values.withColumns({"n_values": lit(0), "n_rounds": lit(0)})
    pass_results = []
    with Scratch(readings.sparkSession) as scratch:
        while True:
            bins = _bin_values(inliers, bins_per_doubling)
            pass_results.append(
                saved(
                    map_groups(
                        bins,
                        ROOM,
                        ["low"],
                        partial(_clip_bins, deviations),
                        ROOM,
                        _CLIP_STATE_SCHEMA,
                    )
                )
            )
            unconverged = pass_results[-1].filter("NOT settled")
            if unconverged.isEmpty():
                break
            if len(pass_results) == 1:
                values = scratch.table(values.join(unconverged, ROOM, "left_semi"))
            inliers = values.join(unconverged, ROOM).filter(
                "value BETWEEN least AND most"
            )
    rooms = reduce(DataFrame.union, pass_results).filter("settled")
    return rooms.select(
        *ROOM,
        "n_kept",
        expr("n_values - n_kept AS n_dropped"),
        "baseline",
        "spread",
        "n_rounds",
    )


def _bin_values(values: DataFrame, bins_per_doubling: int) -> DataFrame:
    magnitude = floor(log2(F.abs("value")) * bins_per_doubling).alias("magnitude")
    return values.groupBy(
        *ROOM, "n_values", "n_rounds", signum("value").alias("sign"), magnitude
    ).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _clip_bins(deviations: float, rooms: GroupedBatch):
    """Clip each room until it converges (``settled``) or a bound (``least`` or ``most``) falls inside a bin."""
    counts, low, high, variance = (
        rooms[name] for name in ("n", "low", "high", "variance")
    )
    mean = rooms["mean"].clip(low, high)
    room = rooms.of_row
    starts = rooms.starts
    sum_by_room = partial(np.add.reduceat, indices=starts)
    any_by_room = partial(np.logical_or.reduceat, indices=starts)
    n_rounds = rooms["n_rounds"][starts]
    while True:
        n_kept = sum_by_room(counts)
        baseline = sum_by_room(counts * mean) / n_kept
        stddev = np.sqrt(
            sum_by_room(counts * (variance + (mean - baseline[room]) ** 2)) / n_kept
        )
        threshold = deviations * stddev + _TOLERANCE
        lower_bound = baseline - threshold
        upper_bound = baseline + threshold
        has_outliers = (counts > 0) & (
            (low < lower_bound[room]) | (high > upper_bound[room])
        )
        needs_rebinning = any_by_room(
            has_outliers & (high >= lower_bound[room]) & (low <= upper_bound[room])
        )
        dropped = has_outliers & ~needs_rebinning[room]
        if not dropped.any():
            break
        n_rounds += any_by_room(dropped)
        counts = np.where(dropped, 0, counts)
    return starts, {
        "n_values": np.maximum(rooms["n_values"][starts], sum_by_room(rooms["n"])),
        "n_kept": n_kept,
        "baseline": baseline,
        "spread": stddev,
        "n_rounds": n_rounds + needs_rebinning,
        "least": np.maximum(
            lower_bound, np.minimum.reduceat(np.where(counts > 0, low, np.inf), starts)
        ),
        "most": np.minimum(
            upper_bound,
            np.maximum.reduceat(np.where(counts > 0, high, -np.inf), starts),
        ),
        "settled": ~needs_rebinning,
    }
