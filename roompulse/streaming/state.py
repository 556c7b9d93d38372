"""Per-room time slicing and rule evaluation for a stream of readings, using Spark's keyed state.

Each task pre-aggregates its readings by room and timestamp before the shuffle. This prevents skew even when one
hall has a third of the fleet's sensors. State is keyed by a hash bucket of rooms to amortize the cost of each
Python call. A bucket stores only its open slices and the latest decisions of its non-idle rooms.

The job tracks event time itself, because Spark's watermark has only millisecond precision and silently drops late
rows. Each task sends its maximum event time to every bucket; the *cutoff* is the maximum seen so far minus the
delay. A slice is evaluated when the cutoff reaches its end.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    pmod,
    split,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roompulse.functions import totals
from roompulse.functions.times import MICROS, round_down
from roompulse.operators.control import with_comfort_ranges
from roompulse.schemas import DEFAULT_LIMITS, MEASURES, ROOM

CONTROL_DELAY_SECONDS = 10

# Row types sent to a bucket: partial aggregates, maximum event times and raw records.
_TOTALS, _CLOCK, _RECORD = range(3)
_INSTANT = ["room", "at", *DEFAULT_LIMITS]
_RAW = {"seq": 0, "msg_key": None, "msg_value": None}
_STATE_SCHEMA = "cutoff bigint, waiting binary, held binary"
# A backlog is buffered in Arrow format to save memory and processed in chunks of roughly this many rows.
_INSTANTS_PER_STEP = 100_000


@dataclass(frozen=True)
class TimeSliceRule:
    """Defines how a room's readings are grouped into time slices and how each slice is evaluated.

    ``decide`` receives slices with their means and limits, and returns the columns in ``fields`` (a DDL schema).
    Nulls are forward-filled from the room's previous decision, or default to ``idle`` if there is none.
    """

    seconds: int
    anchored: bool
    decide: Callable[[pd.DataFrame], pd.DataFrame]
    fields: str
    idle: Mapping[str, float]


def evaluate_time_slices(
    readings: DataFrame,
    comfort_ranges: DataFrame | None,
    rule: TimeSliceRule,
    n_buckets: int,
    delay_seconds: int,
) -> DataFrame:
    """Evaluate ``rule`` on each room's time slices, emitting one row per closed slice.

    Each row has the room, slice end (``ts``), ``n_readings``, ``temperature``, the decision columns and their
    ``previous_`` values.

    A reading is late, and excluded from its slice, if the cutoff had reached its timestamp (anchored slices) or
    the end of its slice (fixed slices) before its micro-batch. If ``readings`` has ``msg_key`` and ``msg_value``,
    each late reading is also emitted with those columns, its ``seq`` and ``ts``, and a null room.
    """
    event_time = unix_micros("ts")
    slice_micros = rule.seconds * MICROS
    room_key = concat_ws("/", *ROOM)
    bucket = pmod(F.hash(*ROOM), lit(n_buckets))
    group_time = event_time if rule.anchored else round_down(event_time, slice_micros)
    key_columns = {
        "kind": lit(_TOTALS),
        "bucket": bucket,
        "room": room_key,
        "at": group_time,
    }
    totals_df = with_comfort_ranges(readings, comfort_ranges).withColumns(
        {**key_columns, **totals.single_reading_totals(), "newest": event_time}
    )
    raw_columns = list(_RAW) if "msg_key" in readings.columns else []
    totals_df = totals_df.select(
        "kind", "bucket", *_INSTANT, *totals.TOTALS_COLUMNS, *raw_columns, "newest"
    )
    aggregated_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in totals_df.drop("newest").dtypes
    )

    def update_state(
        _key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_bucket_state(rule, delay_seconds * MICROS, frames, state)

    previous_fields = ", ".join(
        f"previous_{field}" for field in rule.fields.split(", ")
    )
    slice_schema = f"room string, at bigint, n_readings bigint, temperature double, {rule.fields}, {previous_fields}"
    decisions_df = (
        totals_df.mapInArrow(
            partial(_pre_aggregate_batches, n_buckets), aggregated_schema
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            f"{slice_schema}, seq bigint, msg_key binary, msg_value binary",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    room_id_columns = {
        name: split("room", "/")[level] for level, name in enumerate(ROOM)
    }
    return decisions_df.withColumns(
        {**room_id_columns, "ts": timestamp_micros("at")}
    ).drop("at")


def _pre_aggregate_batches(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by room and timestamp before the shuffle.

    Raw records, if present, are hash-distributed across all buckets. After the last batch, the task's maximum
    event time is sent to every bucket.
    """
    max_event_time = schema = None

    def build_batches(kind: int, columns: Mapping[str, object]) -> list[pa.RecordBatch]:
        n_rows = len(columns["at"])
        # Default integers to zero: pandas casts integer columns with nulls to float, losing precision in ``seq``.
        zeros = pa.repeat(0, n_rows)
        nulls = pa.nulls(n_rows)
        defaults = {
            field.name: zeros if pa.types.is_integer(field.type) else nulls
            for field in schema
        }
        return (
            pa.table({**defaults, **columns, "kind": pa.repeat(kind, n_rows)})
            .cast(schema)
            .to_batches()
        )

    for batch in batches:
        schema = pa.schema(
            [field.with_nullable(True) for field in batch.drop_columns("newest").schema]
        )
        max_event_time = max(
            ts
            for ts in (max_event_time, pc.max(batch["newest"]).as_py())
            if ts is not None
        )
        grouped = pa.table(batch).group_by(["bucket", *_INSTANT], use_threads=False)
        aggregated = grouped.aggregate(
            [(name, "sum") for name in totals.TOTALS_COLUMNS]
        )
        yield from build_batches(
            _TOTALS,
            {
                name.removesuffix("_sum"): aggregated[name]
                for name in aggregated.column_names
            },
        )
        if "msg_key" in schema.names:
            key_columns = {
                "bucket": pd.util.hash_array(batch["seq"].to_numpy()) % n_buckets,
                "at": batch["newest"],
            }
            yield from build_batches(
                _RECORD, {**key_columns, **{name: batch[name] for name in _RAW}}
            )
    if max_event_time is not None:
        yield from build_batches(
            _CLOCK,
            {"bucket": np.arange(n_buckets), "at": np.full(n_buckets, max_event_time)},
        )


def _update_bucket_state(
    rule: TimeSliceRule,
    delay_micros: int,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Process one micro-batch for a bucket, yielding late records and closed slices.

    Raw records are checked for lateness on arrival and are never buffered or stored in state.
    """
    slice_micros = rule.seconds * MICROS
    previous_cutoff, pending_totals, active_decisions = (
        state.get if state.exists else (-(2**63), None, None)
    )
    output_columns = [
        "room",
        "at",
        "n_readings",
        "temperature",
        *rule.idle,
        *(f"previous_{name}" for name in rule.idle),
    ]
    cutoff, on_time_batches = previous_cutoff, []
    for pdf in frames:
        is_late = (
            pdf["at"]
            if rule.anchored
            else pdf["at"] // slice_micros * slice_micros + slice_micros
        ) <= previous_cutoff
        cutoff = max(cutoff, int(pdf["at"].max()) - delay_micros)
        late_records = pdf[is_late & (pdf["kind"] == _RECORD)]
        if len(late_records):
            yield late_records.reindex(columns=[*output_columns, *_RAW], fill_value=0)
        on_time_batches.append(
            _encode_instants(pdf[~is_late & (pdf["kind"] == _TOTALS)])
        )

    for chunk, chunk_end in _merge_sorted_parts(on_time_batches):
        if pending_totals or len(chunk):
            room_totals = _aggregate_by_room_and_time(
                _concat_with_stored_rows(pending_totals, chunk)
            )
            slice_ends = (
                _compute_anchored_slice_ends(room_totals, slice_micros)
                if rule.anchored
                else room_totals["at"].to_numpy() + slice_micros
            )
            is_closed = slice_ends <= min(cutoff, chunk_end)
            pending_totals = _serialize_rows(room_totals[~is_closed])
            slices = _aggregate_by_room_and_time(
                room_totals.assign(at=slice_ends)[is_closed]
            )
            if len(slices):
                slices, active_decisions = _apply_slice_rule(
                    rule, slices, active_decisions
                )
                yield slices[output_columns].assign(**_RAW)
    state.update((cutoff, pending_totals, active_decisions))


def _encode_instants(room_totals: pd.DataFrame) -> pa.RecordBatch:
    """Convert totals to an Arrow batch sorted by timestamp, with the room column dictionary-encoded."""
    columns = {
        name: room_totals[name].to_numpy()
        for name in [*_INSTANT, *totals.TOTALS_COLUMNS]
    }
    batch = pa.record_batch(
        {**columns, "room": pa.array(columns["room"], pa.string()).dictionary_encode()}
    )
    return batch.take(np.argsort(columns["at"], kind="stable"))


def _merge_sorted_parts(
    sorted_batches: list[pa.RecordBatch],
) -> Iterator[tuple[pd.DataFrame, int]]:
    """Merge time-sorted batches into one or more chunks covering consecutive time ranges.

    Each chunk is yielded with its exclusive end time; no later chunk contains a row before that time.
    """
    batch_timestamps = [batch["at"].to_numpy() for batch in sorted_batches]
    boundaries = np.unique(
        np.sort(np.concatenate(batch_timestamps))[
            _INSTANTS_PER_STEP::_INSTANTS_PER_STEP
        ]
    ).tolist()
    for start, end in pairwise([-(2**63), *boundaries, 2**63 - 1]):
        chunk = pa.Table.from_batches(
            [
                batch[slice(*timestamps.searchsorted([start, end]))]
                for batch, timestamps in zip(sorted_batches, batch_timestamps)
            ]
        )
        yield chunk.set_column(0, "room", chunk["room"].cast(pa.string())).to_pandas(
            use_threads=False
        ), end


def _aggregate_by_room_and_time(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum totals by room and timestamp, sorted by those keys.

    If a room's limits changed while the job was stopped, the newer limits are used.
    """
    aggregations = {
        **dict.fromkeys(DEFAULT_LIMITS, "last"),
        **dict.fromkeys(totals.TOTALS_COLUMNS, "sum"),
    }
    return pdf.groupby(["room", "at"], as_index=False).agg(aggregations)


def _compute_anchored_slice_ends(room_totals: pd.DataFrame, length: int) -> np.ndarray:
    """Return the slice end time for each row. The input must be sorted by room and timestamp.

    A new slice of ``length`` microseconds starts at the first row not covered by its room's current slice.
    """
    slice_ends, current_room, slice_end = [], None, 0
    for room, event_time in zip(room_totals["room"], room_totals["at"].tolist()):
        if room != current_room or event_time >= slice_end:
            current_room = room
            slice_end = event_time + length
        slice_ends.append(slice_end)
    return np.array(slice_ends)


def _apply_slice_rule(
    rule: TimeSliceRule, slices: pd.DataFrame, active_decisions: bytes | None
) -> tuple[pd.DataFrame, bytes | None]:
    """Apply ``rule`` to slices sorted by room and end time.

    Return the slices with their means and decisions, and the serialized latest decision of each non-idle room.
    """
    slices = slices.assign(
        **{name: slices[f"sum_{name}"] / slices[f"n_{name}"] for name in MEASURES}
    )
    history = _concat_with_stored_rows(
        active_decisions, rule.decide(slices).assign(room=slices["room"])
    )
    effective_decisions = history.groupby("room").ffill().fillna(rule.idle)
    previous_decisions = (
        effective_decisions.groupby(history["room"])
        .shift()
        .fillna(rule.idle)
        .add_prefix("previous_")
    )
    is_latest_active = ~history["room"].duplicated(keep="last") & (
        effective_decisions != pd.Series(rule.idle)
    ).any(axis=1)
    decisions = (
        pd.concat([effective_decisions, previous_decisions], axis=1)
        .tail(len(slices))
        .reset_index(drop=True)
    )
    return pd.concat([slices, decisions], axis=1), _serialize_rows(
        effective_decisions.assign(room=history["room"])[is_latest_active]
    )


def _serialize_rows(pdf: pd.DataFrame) -> bytes | None:
    return (
        pa.ipc.serialize_pandas(pdf, preserve_index=False).to_pybytes()
        if len(pdf)
        else None
    )


def _concat_with_stored_rows(
    serialized_rows: bytes | None, new_rows: pd.DataFrame
) -> pd.DataFrame:
    """Deserialize the stored rows and append the new ones. At least one input must be non-empty."""
    stored_frames = (
        [pa.ipc.deserialize_pandas(serialized_rows, use_threads=False)]
        if serialized_rows
        else []
    )
    return pd.concat(
        [frame for frame in [*stored_frames, new_rows] if len(frame)], ignore_index=True
    )
