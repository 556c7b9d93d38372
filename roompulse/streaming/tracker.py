"""Track each sensor's room and on/off state from the control events in a stream of broker messages.

A building's control events are kept in Spark's keyed state. In-order events are applied incrementally. An
out-of-order event triggers a replay of the stored events, and any changes it invalidates are corrected or
retracted, so the result never depends on batch boundaries. To reduce skew, a building's sensors are
hash-partitioned into lanes, and its on/off events are replicated to every lane.
"""

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roompulse.operators.context import get_latest_records
from roompulse.operators.messages import parse_control
from roompulse.schemas import BUILDING, SENSOR, SENSOR_FIELDS
from roompulse.sources.partitioned import BucketedTable
from roompulse.sources.sinks import Destination

CHANGE_LOG = "sensor_changes"
CHANGE_SCHEMA = f"{SENSOR_FIELDS}, seq bigint, ts timestamp, room string, is_on boolean"
DEFAULT_NUM_LANES = 4

_CHANGE_COLUMNS = [*SENSOR, "seq", "ts", "room", "is_on"]
# Output record types (the "says" column): a new or corrected change, a retraction, or a sensor's latest state.
_STANDS = "stands"
_WITHDRAWN = "withdrawn"
_CURRENT = "current"


class ControlEvent(NamedTuple):
    """A sensor attach event or a building-wide on/off event; ``at`` is in epoch microseconds."""

    at: int
    seq: int
    kind: str
    sensor: str | None
    room: str | None


class SensorChange(NamedTuple):
    """A sensor's state after the control event that changed it."""

    sensor: str
    seq: int
    at: int
    room: str
    is_on: bool


def start_tracker(
    broker_messages: DataFrame,
    destination: Destination,
    num_lanes: int = DEFAULT_NUM_LANES,
) -> StreamingQuery:
    """Start a query that logs changes, corrections and retractions, and upserts each sensor's latest state."""
    spark = broker_messages.sparkSession
    current_table, num_lanes = current_sensors(
        spark, destination
    ), destination.remembered(spark, "lanes", lambda: num_lanes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.count():
            log_df = batch_df.where(col("says") != _CURRENT).withColumn(
                "withdrawn", col("says") == _WITHDRAWN
            )
            destination.write_batch(
                log_df.select(*_CHANGE_COLUMNS, "withdrawn"), CHANGE_LOG, batch_id
            )
            current_table.upsert(
                batch_df.where(col("says") == _CURRENT).select(_CHANGE_COLUMNS)
            )

    sensor_lane = array(pmod(F.hash("sensor"), lit(num_lanes)))
    lane = explode(
        when(col("kind") == "attach", sensor_lane).otherwise(
            lit(list(range(num_lanes)))
        )
    )
    events = (
        parse_control(broker_messages)
        .withColumn("at", unix_micros("ts"))
        .withColumn("lane", lane)
        .drop("ts")
    )
    output_schema = f"{SENSOR_FIELDS}, seq bigint, at bigint, room string, is_on boolean, says string"
    updates = events.groupBy(*BUILDING, "lane").applyInPandasWithState(
        _track,
        output_schema,
        "orders string, sensors string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return destination.for_each_batch(
        updates.withColumn("ts", timestamp_micros("at")), CHANGE_LOG, process_batch
    )


def read_changes(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return the latest version of each logged change, excluding retracted changes."""
    log_df = destination.read(
        spark, CHANGE_LOG, f"{CHANGE_SCHEMA}, withdrawn boolean, batch bigint"
    )
    return (
        get_latest_records(log_df, [*SENSOR, "seq"], ["batch"])
        .where("NOT withdrawn")
        .select(_CHANGE_COLUMNS)
    )


def current_sensors(spark: SparkSession, destination: Destination) -> BucketedTable:
    """Return the table in which ``start_tracker`` stores each sensor's latest state."""
    n_buckets = destination.n_buckets(spark)
    return BucketedTable(
        spark, destination.path("current_sensors"), CHANGE_SCHEMA, SENSOR, n_buckets
    )


def merge_control_events(
    events: list[ControlEvent],
    sensors: dict[str, SensorChange],
    new_events: set[ControlEvent],
) -> tuple[set[SensorChange], set[SensorChange]]:
    """Merge new events into the sorted history and update sensors in place. Return the changes to log and retract."""
    if not events or min(new_events) > events[-1]:
        events += sorted(new_events)
        return _apply_control_events(sorted(new_events), sensors), set()
    logged_changes = _apply_control_events(events, {})
    events[:] = sorted({*events, *new_events})
    sensors.clear()
    changes = _apply_control_events(events, sensors)
    valid_keys = {(change.sensor, change.seq) for change in changes}
    return changes - logged_changes, {
        change
        for change in logged_changes
        if (change.sensor, change.seq) not in valid_keys
    }


def _track(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_events, stored_sensors = map(
        json.loads, state.get if state.exists else ("[]", "[]")
    )
    events = [ControlEvent(*event) for event in stored_events]
    previous_sensors = {change[0]: SensorChange(*change) for change in stored_sensors}
    pdf = pd.concat(frames)
    sensors = dict(previous_sensors)
    upserts, retractions = merge_control_events(
        events,
        sensors,
        set(map(ControlEvent, *(pdf[name].tolist() for name in ControlEvent._fields))),
    )
    state.update((json.dumps(events), json.dumps(list(sensors.values()))))

    changes_by_type = {
        _STANDS: upserts,
        _WITHDRAWN: retractions,
        _CURRENT: set(sensors.values()) - set(previous_sensors.values()),
    }
    if output_rows := [
        (*key[:2], *change, record_type)
        for record_type, changes in changes_by_type.items()
        for change in changes
    ]:
        yield pd.DataFrame(
            output_rows, columns=[*BUILDING, *SensorChange._fields, "says"]
        )


def _apply_control_events(
    events: Iterable[ControlEvent], sensors: dict[str, SensorChange]
) -> set[SensorChange]:
    """Apply sorted control events to the sensor states in place and return all resulting changes."""
    changes = set()
    for event_time, seq, kind, sensor, room in events:
        if kind == "attach":
            latest = sensors.get(sensor)
            new_changes = (
                []
                if latest and (latest.is_on or latest.room == room)
                else [SensorChange(sensor, seq, event_time, room, False)]
            )
        else:
            to_toggle = [
                latest for latest in sensors.values() if latest.is_on != (kind == "on")
            ]
            new_changes = [
                latest._replace(seq=seq, at=event_time, is_on=not latest.is_on)
                for latest in to_toggle
            ]
        sensors.update((change.sensor, change) for change in new_changes)
        changes.update(new_changes)
    return changes
