"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partitions with the largest spread are
merged, pairing the largest subset of one with the smallest of the other, until a single partition remains.

A task can process only a limited number of groups, so groups are assigned in batches, largest first, and each batch is
hash-partitioned into blocks. Each block also receives its share of the current shard loads as an extra partial partition,
so the blocks jointly correct any imbalance: even a shard-sized group is offset by small groups from all tasks.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)

from roompulse.llm.frames import output_columns, temp_column_name, with_position
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

GROUPS_PER_TASK = 32_768


def text_size(text: Column | str) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def text_group_key(text: Column | str) -> Column:
    """Return a hash key that groups identical texts. Null is treated as empty."""
    return unhex(md5(coalesce(text, lit(""))))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    order_cols: Sequence[str] = ("doc_id",),
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Add a 0-based ``shard`` that approximately balances total size, and a consecutive 0-based ``slot`` within it.

    Rows with the same ``group``, including null, share a shard even if that makes it oversized. Duplicate rows each
    count and get a slot. A null or negative ``size`` is treated as 0. Slots are ordered by a hash of ``order_cols`` and
    the group, and ties between groups are broken by key, so the result does not depend on partitioning. Existing
    ``shard`` and ``slot`` columns are replaced. ``df`` is read three times.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = temp_column_name("group")
    keyed = df.withColumn(key, xxhash64(group))
    groups = keyed.groupBy(col(key).alias("group")).agg(
        F.sum(greatest(size.cast("bigint"), lit(0))).alias("size"),
        count("*").alias("n_rows"),
    )
    with Scratch(df.sparkSession) as scratch:
        assignment = _ShardAssignment(n_shards)
        assignment.add_all(scratch.table(groups), groups_per_task)
    shards = reduce(DataFrame.union, assignment.placed).select(
        col("group").alias(key), "shard"
    )
    with_slots = with_position(
        keyed.drop("shard").join(shards, key),
        "slot",
        "shard",
        [*order_cols, key],
        max(assignment.rows),
    )
    return with_slots.select(output_columns(df, "shard", "slot"))


def write_shards(documents: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``. Identical texts share a shard."""
    sharded = assign_shards(
        documents, n_shards, text_group_key("text"), text_size("text")
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def difference(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return a shard index for each size using the largest differencing method, given the current shard ``loads``."""
    n_shards, n_sizes = len(loads), len(sizes)
    # A subset is a (total, representative member) pair. Merged members form a union-find tree; shard i is
    # member n_sizes + i. A partial partition stores only its non-empty subsets, in descending order of total.
    parent = list(range(n_sizes + n_shards))

    def make_heap_entry(subsets: list[tuple[float, int]]):
        subsets.sort(reverse=True)
        return (
            (subsets[-1][0] if len(subsets) == n_shards else 0) - subsets[0][0],
            subsets[0][1],
            subsets,
        )

    heap = [make_heap_entry([(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, n_sizes + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heap[0][2]
        # Subsets are paired in opposite orders, so the largest of each partition match the other's empty ones.
        n_paired = max(len(first) + len(second) - n_shards, 0)
        subsets = first[: len(first) - n_paired] + second[: len(second) - n_paired]
        for (total, member), (other_total, other) in zip(
            first[len(first) - n_paired :], reversed(second)
        ):
            parent[min(member, other)] = max(member, other)
            subsets.append((total + other_total, max(member, other)))
        heapq.heapreplace(heap, make_heap_entry(subsets))
    for member in reversed(range(n_sizes)):
        parent[member] = parent[parent[member]]
    return [root - n_sizes for root in parent[:n_sizes]]


class _ShardAssignment:
    """Track the group assignments made so far and each shard's total size and row count."""

    def __init__(self, n_shards: int):
        self.placed: list[DataFrame] = []
        self.loads = [0] * n_shards
        self.rows = [0] * n_shards

    def add_all(self, groups: DataFrame, groups_per_task: int) -> None:
        magnitude = length(F.bin("size"))
        counts = dict(groups.groupBy(magnitude).count().collect())
        for magnitudes in _batch_by_magnitude(counts, groups_per_task, len(self.loads)):
            n_blocks = max(
                1, math.ceil(sum(counts[m] for m in magnitudes) / groups_per_task)
            )
            batch = groups.filter(magnitude.isin(magnitudes)).withColumn(
                "block", pmod("group", lit(n_blocks))
            )
            if n_blocks > 1:
                self._add(batch.filter("block > 0"), n_blocks - 1)
            # Assign one block last to correct the residual imbalance left by the others.
            self._add(batch.filter("block = 0"), 1)

    def _add(self, blocks: DataFrame, n_blocks: int) -> None:
        kernel = partial(
            _balance_blocks,
            [(load - min(self.loads)) / n_blocks for load in self.loads],
        )
        assigned = map_groups(
            blocks,
            ["block"],
            ["group"],
            kernel,
            ["group", "size", "n_rows"],
            "shard int",
        )
        self.placed.append(materialize_as_parquet(assigned))
        for shard, size, n_rows in (
            self.placed[-1].groupBy("shard").sum("size", "n_rows").collect()
        ):
            self.loads[shard] += size
            self.rows[shard] += n_rows


def _batch_by_magnitude(
    counts: Mapping[int, int], groups_per_task: int, n_shards: int
) -> Iterator[list[int]]:
    """Yield descending batches of binary magnitudes that fit in one task or are close enough for any block to balance."""
    batch, n_groups = [], 0
    for magnitude in sorted(counts, reverse=True):
        range_too_wide = (
            batch and 2 ** (batch[0] - magnitude + 1) * n_shards > groups_per_task
        )
        if range_too_wide and n_groups + counts[magnitude] > groups_per_task:
            yield batch
            batch, n_groups = [], 0
        batch.append(magnitude)
        n_groups += counts[magnitude]
    yield batch


def _balance_blocks(loads: Sequence[float], blocks: GroupedBatch):
    sizes = blocks["size"]
    shards = [
        difference(sizes[start:end].tolist(), loads) for start, end in blocks.bounds()
    ]
    return np.arange(len(sizes)), {"shard": np.concatenate(shards)}
