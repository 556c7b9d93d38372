"""Stream-stream interval join of commands to the readings that follow them.

The watermark only advances between micro-batches, so an entire backlog passes through the state store. Spark's
built-in stream-stream join stores each row under its own key, at many times its size in the log. This module
instead shuffles and stores rows as compressed blocks, one per *cell*: an (hour, room hash bucket) state key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roompulse.functions.times import HOUR, MICROS, round_down
from roompulse.operators.control import valid_commands
from roompulse.operators.grouped import batches_to_tables, factorize_keys
from roompulse.schemas import (
    EQUIPMENT,
    EQUIPMENT_FIELDS,
    ROOM,
    ROOM_FIELDS,
    SLICE_SECONDS,
)
from roompulse.streaming.windows import ANALYTICS_DELAY, with_watermark

_CELL_KEY = ["cell_end", "bucket"]
_CELL_MICROS = HOUR * MICROS
_PAIRS_PER_FRAME = 100_000
_MEASURES = ["temperature", "humidity"]
_PAIR_SCHEMA = (
    f"command_seq bigint, reading_seq bigint, {ROOM_FIELDS}, delay_s double, {EQUIPMENT_FIELDS}, "
    "temperature float, humidity float, temperature_is_nan boolean, humidity_is_nan boolean"
)


def command_feedback(
    hvac_log: DataFrame,
    readings: DataFrame,
    within_seconds: int = SLICE_SECONDS,
    delay: str = ANALYTICS_DELAY,
    n_salts: int = 4,
    n_buckets: int = 8,
) -> DataFrame:
    """Join each command that runs any equipment to its room's readings in the next ``within_seconds``.

    A pair is emitted as soon as both rows have arrived. Once the slower stream is ``delay`` past the end of an
    hour, that hour's state is evicted and further rows for it are dropped. Each hour is split into ``n_buckets``.
    To reduce skew, a room's readings are salted by sensor across ``n_salts`` buckets and its commands are
    replicated to each, so even simultaneous readings from a large room span several cells. Spark hash-partitions
    cells, so some may share a task. ``n_salts`` and ``n_buckets`` must not change when resuming from a checkpoint.
    """

    def get_bucket(salt: Column) -> Column:
        return pmod(
            F.hash(*ROOM).cast("bigint") + salt, lit(max(n_buckets, n_salts))
        ).cast("int")

    def get_cell_end(micros: Column) -> Column:
        return round_down(micros, _CELL_MICROS) + _CELL_MICROS

    ts_micros = unix_micros("ts")
    within_micros = within_seconds * MICROS
    commands_df = (
        with_watermark(valid_commands(hvac_log).where(greatest(*EQUIPMENT) > 0), delay)
        .withColumn(
            "cell_end",
            explode(
                sequence(
                    get_cell_end(ts_micros),
                    get_cell_end(ts_micros + within_micros),
                    lit(_CELL_MICROS),
                )
            ),
        )
        .withColumn("lane", explode(lit(list(range(n_salts)))))
        .withColumns(
            {
                "bucket": get_bucket(col("lane")),
                "at": ts_micros,
                "is_command": lit(True),
            }
        )
    )
    salt = pmod(F.hash("sensor"), lit(n_salts))
    readings_df = with_watermark(
        readings.select("seq", *ROOM, "sensor", "ts", *_MEASURES), delay
    ).withColumns(
        {
            "cell_end": get_cell_end(ts_micros),
            "bucket": get_bucket(salt),
            "at": ts_micros,
            "is_command": lit(False),
        }
    )
    common_columns = [*_CELL_KEY, "is_command", "seq", *ROOM, "at"]
    combined_df = commands_df.select(*common_columns, *EQUIPMENT).unionByName(
        readings_df.select(*common_columns, *_MEASURES), allowMissingColumns=True
    )
    # Copy the watermark metadata so that the cell end becomes the event-time column.
    cell_end_ts = timestamp_micros("cell_end").alias(
        "closes", metadata=readings_df.schema["ts"].metadata
    )
    pairs_df = (
        combined_df.dropna(subset=[*ROOM, "at"])
        .mapInArrow(_to_cell_blocks, "cell_end bigint, bucket int, block binary")
        .select("*", cell_end_ts)
        .groupBy(*_CELL_KEY)
        .applyInPandasWithState(
            partial(_process_cell_batch, within_micros),
            _PAIR_SCHEMA,
            "block binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    # pandas conflates NaN and null, so restore NaN values from the flag columns.
    nan = expr("float('NaN')")
    measures = {
        name: when(col(f"{name}_is_nan"), nan).otherwise(col(name))
        for name in _MEASURES
    }
    return pairs_df.withColumns(measures).drop(
        *[f"{name}_is_nan" for name in _MEASURES]
    )


def _to_cell_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a partition's rows by cell and serialize them into compressed blocks."""
    for rows in batches_to_tables(batches):
        cell_ids = factorize_keys(rows, _CELL_KEY)
        rows, offsets = rows.take(np.argsort(cell_ids, kind="stable")), np.append(
            0, np.cumsum(np.bincount(cell_ids))
        )
        blocks = [
            _serialize_block(rows[start:end].drop_columns(_CELL_KEY))
            for start, end in pairwise(offsets.tolist())
        ]
        yield from rows.select(_CELL_KEY).take(offsets[:-1]).append_column(
            "block", pa.array(blocks)
        ).to_batches()


def _process_cell_batch(
    reach: int, cell: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a cell's new pairs for one micro-batch and update its state, or evict the state on timeout."""
    if state.hasTimedOut:
        state.remove()
        return
    stored_tables = [_deserialize_block(state.get[0])] if state.exists else []
    rows = pa.concat_tables(
        [
            *stored_tables,
            *(
                _deserialize_block(block)
                for frame in frames
                for block in frame["block"]
            ),
        ]
    )
    yield from _new_pairs(rows.combine_chunks(), sum(map(len, stored_tables)), reach)
    state.update((_serialize_block(rows),))
    state.setTimeoutTimestamp(
        max(int(cell[0]) // 1_000, state.getCurrentWatermarkMs() + 1)
    )


def _new_pairs(rows: pa.Table, n_stored: int, reach: int) -> Iterator[pd.DataFrame]:
    """Join a cell's commands to readings from the same room in the next ``reach`` microseconds.

    Pairs within the first ``n_stored`` rows are skipped because they have already been emitted.
    """
    times = rows["at"].to_numpy()
    is_command = rows["is_command"].to_numpy()
    # Separate the rooms' time ranges by more than the join interval so that one binary search covers all rooms.
    sort_key = (
        times - times.min() + factorize_keys(rows, ROOM) * (np.ptp(times) + reach + 1)
    )
    order = np.argsort(sort_key, kind="stable")
    command_idx = order[is_command[order]]
    reading_idx = order[~is_command[order]]
    is_stored = reading_idx < n_stored
    for left_idx, right_idx in (
        (command_idx, reading_idx[~is_stored]),
        (command_idx[command_idx >= n_stored], reading_idx[is_stored]),
    ):
        match_start, match_end = (
            np.searchsorted(sort_key[right_idx], sort_key[left_idx] + delta, "right")
            for delta in (0, reach)
        )
        offsets = np.append(0, np.cumsum(match_end - match_start))
        for start in range(0, offsets[-1], _PAIRS_PER_FRAME):
            pair_idx = np.arange(start, min(start + _PAIRS_PER_FRAME, offsets[-1]))
            left_pos = np.searchsorted(offsets, pair_idx, "right") - 1
            yield _build_pairs_frame(
                rows,
                left_idx[left_pos],
                right_idx[match_start[left_pos] + pair_idx - offsets[left_pos]],
            )


def _build_pairs_frame(
    rows: pa.Table, command_idx: np.ndarray, reading_idx: np.ndarray
) -> pd.DataFrame:
    commands = rows.select(["seq", "at", *ROOM, *EQUIPMENT]).take(command_idx)
    readings = rows.select(["seq", "at", *_MEASURES]).take(reading_idx)
    columns = {
        "command_seq": commands["seq"],
        "reading_seq": readings["seq"],
        **{name: commands[name] for name in ROOM},
        "delay_s": (readings["at"].to_numpy() - commands["at"].to_numpy()) / MICROS,
        **{name: commands[name] for name in EQUIPMENT},
        **{name: readings[name] for name in _MEASURES},
        **{
            f"{name}_is_nan": pc.is_nan(readings[name]).fill_null(False)
            for name in _MEASURES
        },
    }
    return pa.table(columns).to_pandas(use_threads=False)


def _serialize_block(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    delta_encodings = dict.fromkeys(["seq", "at"], "DELTA_BINARY_PACKED")
    dictionary_columns = [
        name for name in rows.column_names if name not in delta_encodings
    ]
    metadata_options = {"write_statistics": False, "store_schema": False}
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=delta_encodings,
        **metadata_options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)
