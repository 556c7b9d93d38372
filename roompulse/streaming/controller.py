"""The control loop for every room, from raw broker messages to published commands.

Time slices are anchored, as on a real actuator, and use the arrival time at the building's broker. A command is
published once the latest measurement across the fleet is ``delay_seconds`` past the end of its slice, and is never
updated. A measurement is late if it arrives at least ``delay_seconds`` behind that fleet-wide maximum timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roompulse.operators.messages import (
    validate_feed,
    encode_commands,
    parse_local_measures,
)
from roompulse.schemas import EQUIPMENT, EQUIPMENT_FIELDS, ROOM, ROOM_FIELDS
from roompulse.sources.sinks import Destination
from roompulse.streaming.rooms import COMMANDS, control_rule
from roompulse.streaming.state import CONTROL_DELAY_SECONDS, evaluate_time_slices

LATE_MESSAGES = "late_messages"
MESSAGE_SCHEMA = f"{ROOM_FIELDS}, ts timestamp, n_messages bigint, {EQUIPMENT_FIELDS}, topic string, payload string"


def start_controller(
    broker_messages: DataFrame,
    ranges: DataFrame | None,
    destination: Destination,
    delay_seconds: int = CONTROL_DELAY_SECONDS,
) -> StreamingQuery:
    """Publish a command for each slice, skipping other topics, malformed payloads and late measurements."""
    slices = _build_control_slices(
        parse_local_measures(broker_messages), ranges, destination, delay_seconds
    )
    return destination.append(_to_command_messages(slices), COMMANDS)


def start_feed_controller(
    records: DataFrame,
    ranges: DataFrame | None,
    destination: Destination,
    delay_seconds: int = CONTROL_DELAY_SECONDS,
) -> StreamingQuery:
    """Publish commands from the central feed's key-value records, writing raw late records to a separate output."""

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter("room IS NULL").select(
            "seq", "msg_key", "msg_value", col("ts").alias("ingest_ts")
        )
        destination.write_batch(
            _to_command_messages(batch_df.filter("room IS NOT NULL")),
            COMMANDS,
            batch_id,
        )
        destination.write_batch(late_df, LATE_MESSAGES, batch_id)

    measures = parse_local_measures(
        validate_feed(records), keep=["msg_key", "msg_value"]
    )
    return destination.for_each_batch(
        _build_control_slices(measures, ranges, destination, delay_seconds),
        "controller",
        write_outputs,
    )


def _build_control_slices(
    measures: DataFrame,
    ranges: DataFrame | None,
    destination: Destination,
    delay_seconds: int,
) -> DataFrame:
    n_buckets = destination.n_buckets(measures.sparkSession)
    return evaluate_time_slices(
        measures, ranges, control_rule(anchored=True), n_buckets, delay_seconds
    )


def _to_command_messages(slices: DataFrame) -> DataFrame:
    return encode_commands(
        slices.select(*ROOM, "ts", col("n_readings").alias("n_messages"), *EQUIPMENT)
    )
