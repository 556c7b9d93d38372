"""Batched NumPy processing of many small, sorted groups.

``applyInPandas`` incurs a round trip per group, which dominates the runtime for groups of around a hundred
rows. Here Spark shuffles and sorts, and a kernel receives Arrow batches aligned to group boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


class GroupedBatch:
    """A batch of complete, contiguous groups: group ``g`` occupies rows ``starts[g]:ends[g]``."""

    def __init__(self, table: pa.Table, starts: np.ndarray):
        self.table = table
        self.starts = starts
        self.ends = np.append(starts[1:], table.num_rows)
        self.of_row = np.repeat(np.arange(len(starts)), self.ends - starts)

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array, converting timestamps to epoch microseconds."""
        column = self.table[name]
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_numpy()

    def bounds(self) -> Iterable[tuple[int, int]]:
        """Return each group's start (inclusive) and end (exclusive) row indices."""
        return zip(self.starts.tolist(), self.ends.tolist())

    def starts_within(self, *names: str) -> np.ndarray:
        """Return the row indices where a group starts or any of the given columns changes value."""
        return np.union1d(self.starts, _group_starts(self.table, names))

    def on_one_axis(self, times: np.ndarray, min_gap: int) -> np.ndarray:
        """Offset times into one sorted array with groups more than ``min_gap`` apart, so one search covers all groups."""
        relative_times = times - times[self.starts][self.of_row]
        return relative_times + self.of_row * (relative_times.max() + min_gap + 1)


Kernel = Callable[[GroupedBatch], tuple[Sequence[int], Mapping[str, Sequence]]]


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    passthrough_cols: Sequence[str],
    computed_schema: str,
) -> DataFrame:
    """Apply a kernel to the groups of a non-null ``key``, each sorted by ``order_by``.

    For each output row, the kernel returns the index of the input row that supplies ``passthrough_cols``, and the
    values for ``computed_schema`` (a DDL string). Each group is held in memory, so the key must bound its size.
    """
    schema = StructType(
        [StructField(name, df.schema[name].dataType) for name in passthrough_cols]
    )
    schema = StructType(schema.fields + StructType.fromDDL(computed_schema).fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            row_indices, values = kernel(groups)
            columns = (
                groups.table.select(list(passthrough_cols))
                .take(np.asarray(row_indices, dtype=np.int64))
                .columns
            )
            table = pa.table({**dict(zip(passthrough_cols, columns)), **values})
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    # Sorting by a hash first avoids most string comparisons.
    shuffled = df.repartition(*key).withColumn("_hash", xxhash64(*key))
    return (
        shuffled.sortWithinPartitions("_hash", *key, *order_by)
        .drop("_hash")
        .mapInArrow(process_partition, schema)
    )


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], target_rows: int = 200_000
) -> Iterator[pa.Table]:
    """Combine a task's batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def factorize_keys(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    """Encode each row's ``key`` as a zero-based integer code, one per distinct key. Nulls compare equal."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for name in key:
        encoded = table[name].combine_chunks().dictionary_encode("encode")
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes


def _group_starts(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(table.num_rows - 1, dtype=bool)
    for name in key:
        key_changed |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return np.flatnonzero(np.append(True, key_changed))


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[GroupedBatch]:
    """Align sorted batches to group boundaries, buffering each batch's last group until it is complete."""

    def concat_groups(tables: list[pa.Table]) -> GroupedBatch:
        table = pa.concat_tables(tables)
        return GroupedBatch(table, _group_starts(table, key))

    buffer: list[pa.Table] = []
    buffered_key = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        last_start = int(_group_starts(table, key)[-1])
        last_key = [table[name][-1] for name in key]
        if last_key != buffered_key and (buffer or last_start):
            yield concat_groups([*buffer, table[:last_start]])
            buffer = []
        buffer.append(table[last_start:])
        buffered_key = last_key
    if buffer:
        yield concat_groups(buffer)
