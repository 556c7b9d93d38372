"""Pairwise room temperature correlations and the zones derived from them.

Rooms are correlated on the first differences of their per-minute means. To avoid materialising a row per room
pair and minute, a building's rooms are hashed into blocks of limited size, and the correlations for each
*tile* (a pair of blocks) are computed by matrix multiplication. Most buildings fit in a single tile.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roompulse.functions.times import MINUTE, add_seconds
from roompulse.operators.averages import minute_temperatures
from roompulse.operators.components import resolve_component_roots, label_components
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.schemas import BUILDING, ROOM
from roompulse.sources.folders import saved

MIN_COMMON_MINUTES = 5
# Changes with variance below this threshold are treated as constant, so their correlation is undefined.
MIN_VARIANCE = 1e-12

ROOMS_PER_BLOCK = 256
ROWS_PER_BLOCK = 1_000_000
_MINUTES_PER_MATMUL = 4_096

_TILE = [*BUILDING, "low_block", "high_block"]


def minute_changes(readings: DataFrame) -> DataFrame:
    """Compute the ``change`` in each room's mean temperature from the immediately preceding minute."""
    signed_temperature = when(col("ts") == col("minute"), col("temperature")).otherwise(
        -col("temperature")
    )
    return (
        minute_temperatures(readings)
        .withColumn("minute", explode(array("ts", add_seconds("ts", MINUTE))))
        .groupBy(*ROOM, "minute")
        .agg(F.sum(signed_temperature).alias("change"), count("*").alias("n_means"))
        .filter(col("n_means") == 2)
        .select(*ROOM, col("minute").alias("ts"), "change")
    )


def room_correlations(
    readings: DataFrame, rooms_per_block: int = ROOMS_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation for each pair of rooms in a building with enough minutes in common."""
    output_schema = "room_a string, room_b string, n_minutes bigint, correlation double"
    pairs = map_groups(
        _replicate_to_tiles(readings, rooms_per_block),
        _TILE,
        ["room"],
        _list_pairs,
        BUILDING,
        output_schema,
    )
    return pairs.withColumn(
        "correlation", nanvl("correlation", lit(None).cast("double"))
    )


def room_zones(
    readings: DataFrame,
    min_correlation: float = 0.6,
    rooms_per_block: int = ROOMS_PER_BLOCK,
) -> DataFrame:
    """Assign each room a ``zone``: the minimum room id in its connected component of highly correlated rooms."""
    kernel = partial(_link_to_component_min, min_correlation)
    edges = map_groups(
        _replicate_to_tiles(readings, rooms_per_block),
        _TILE,
        ["room"],
        kernel,
        ROOM,
        "zone string",
    )
    rooms = (
        readings.select(ROOM)
        .distinct()
        .join(resolve_component_roots(edges, "room", "zone", BUILDING), ROOM, "left")
    )
    zoned_rooms = rooms.withColumn("zone", coalesce("zone", "room"))
    zone_sizes = zoned_rooms.groupBy(*BUILDING, "zone").agg(
        count("*").alias("zone_size")
    )
    return zoned_rooms.join(zone_sizes, [*BUILDING, "zone"]).select(
        *ROOM, "zone", "zone_size"
    )


def _replicate_to_tiles(readings: DataFrame, rooms_per_block: int) -> DataFrame:
    """Replicate each temperature change to every tile that includes its room's block."""
    changes = saved(minute_changes(readings))
    required_blocks = greatest(
        count_distinct("room") / rooms_per_block, count("*") / ROWS_PER_BLOCK
    )
    skewed_buildings = find_skewed_groups(
        changes.groupBy(*BUILDING).agg(required_blocks.alias("n")), 1
    )
    return (
        with_split_count(changes, skewed_buildings, BUILDING, 1)
        .withColumn("block", pmod(xxhash64("room"), col("n_parts")))
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE, "block", "room", "ts", "change")
    )


def _tile_correlations(tiles: GroupedBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays for each tile's room pairs (a < b): row indices of a and b, common minute count and correlation."""
    all_starts = tiles.starts_within("room")
    times = tiles["ts"]
    changes = tiles["change"]
    blocks = tiles["block"]
    is_diagonal = tiles["low_block"] == tiles["high_block"]
    for tile_start, tile_end in tiles.bounds():
        starts = all_starts[
            np.searchsorted(all_starts, tile_start) : np.searchsorted(
                all_starts, tile_end
            )
        ]
        ends = np.append(starts[1:], tile_end)
        room_indices = np.repeat(np.arange(len(starts)), ends - starts)
        n, sums, squares, products = _pair_sums(
            room_indices, times[tile_start:tile_end], changes[tile_start:tile_end]
        )

        in_tile = is_diagonal[tile_start] | (blocks[starts][:, None] != blocks[starts])
        a, b = np.nonzero(np.triu(in_tile & (n >= MIN_COMMON_MINUTES), 1))
        n = n[a, b]
        m2_a = squares[a, b] - sums[a, b] ** 2 / n
        m2_b = squares[b, a] - sums[b, a] ** 2 / n
        comoment = products[a, b] - sums[a, b] * sums[b, a] / n
        # Nearly constant changes cause catastrophic cancellation, so recompute those pairs from centred values.
        for i in np.flatnonzero(
            (m2_a < 1e-6 * squares[a, b]) | (m2_b < 1e-6 * squares[b, a])
        ):
            row_indices = [np.arange(starts[room], ends[room]) for room in (a[i], b[i])]
            m2_a[i], m2_b[i], comoment[i] = _centred_sums(row_indices, times, changes)

        has_variance = np.minimum(m2_a, m2_b) / n >= MIN_VARIANCE
        correlation = comoment / np.sqrt(np.where(has_variance, m2_a * m2_b, np.nan))
        yield starts[a], starts[b], n.astype(np.int64), np.clip(correlation, -1, 1)


def _pair_sums(
    room_indices: np.ndarray, times: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    """Return the count and the sums of a, a * a and a * b over the common minutes of each room pair ``[a, b]``."""
    n_rooms = room_indices[-1] + 1
    minutes, minute_indices = np.unique(times, return_inverse=True)
    sums = np.zeros((4, n_rooms, n_rooms))
    for offset in range(0, len(minutes), _MINUTES_PER_MATMUL):
        in_chunk = (minute_indices >= offset) & (
            minute_indices < offset + _MINUTES_PER_MATMUL
        )
        values, present = np.zeros(
            (2, n_rooms, min(_MINUTES_PER_MATMUL, len(minutes) - offset))
        )
        cells = room_indices[in_chunk], minute_indices[in_chunk] - offset
        values[cells], present[cells] = changes[in_chunk], 1
        sums += [
            present @ present.T,
            values @ present.T,
            values**2 @ present.T,
            values @ values.T,
        ]
    return sums


def _centred_sums(
    row_indices: Sequence[np.ndarray], times: np.ndarray, changes: np.ndarray
) -> tuple[float, float, float]:
    _, *common_indices = np.intersect1d(
        times[row_indices[0]], times[row_indices[1]], return_indices=True
    )
    x, y = (
        changes[rows[common]] - changes[rows[common]].mean()
        for rows, common in zip(row_indices, common_indices)
    )
    return x @ x, y @ y, x @ y


def _list_pairs(tiles: GroupedBatch):
    a, b, n, correlation = map(np.concatenate, zip(*_tile_correlations(tiles)))
    rooms = tiles.table["room"]
    return a, {
        "room_a": rooms.take(a),
        "room_b": rooms.take(b),
        "n_minutes": n,
        "correlation": correlation,
    }


def _link_to_component_min(min_correlation: float, tiles: GroupedBatch):
    """Reduce each tile's edges to at most one per room, pointing to the minimum room id in its local component."""
    a, b, _, correlation = map(np.concatenate, zip(*_tile_correlations(tiles)))
    is_correlated = correlation >= min_correlation
    roots = label_components(tiles.table.num_rows, a[is_correlated], b[is_correlated])
    non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
    return non_root_rows, {"zone": tiles.table["room"].take(roots[non_root_rows])}
