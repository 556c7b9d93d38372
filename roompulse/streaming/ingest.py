"""Streaming ingestion from brokers to the backend log, and from raw logs to typed tables."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.util import inheritable_thread_target

from roompulse.functions import topics
from roompulse.functions.times import utc_date
from roompulse.operators import messages
from roompulse.schemas import BUILDING_FIELDS, ROOM, ROOM_FIELDS
from roompulse.sources.compaction import compact_dates, last_closed_date, open_archive
from roompulse.sources.folders import Folder
from roompulse.sources.sinks import Destination, append_new_by_date
from roompulse.sources.tables import tail_messages

BACKEND_LOG = "measure_log"
BROKER_LOG = "broker_log"
ARCHIVE = "readings"
DISTINCT_READINGS = "distinct_readings"
QUARANTINE = "quarantine"
TAP = "tap"
TAIL = "tail"

_READING_SCHEMA = (
    f"seq bigint, {ROOM_FIELDS}, sensor string, ts timestamp, ingest_ts timestamp, time_source string, "
    "temperature float, humidity float"
)
ARCHIVE_SCHEMA = f"{_READING_SCHEMA}, payload string"
DISTINCT_SCHEMA = (
    f"{ROOM_FIELDS}, sensor string, ts timestamp, temperature float, humidity float"
)

# Micro-batches between compactions of closed date partitions: hourly with a five-second trigger.
COMPACT_EVERY = 720


def bridged_records(broker_messages: DataFrame) -> DataFrame:
    """Convert all buildings' measure messages to backend records with an ingest date, without parsing payloads."""
    measures = messages.qualify_topics(
        messages.filter_topic(broker_messages, topics.BRIDGED_TOPICS)
    )
    return messages.to_records(measures).withColumn(
        "ingest_date", utc_date("ingest_ts")
    )


def start_bridge(
    broker_messages: DataFrame, destination: Destination
) -> StreamingQuery:
    """Append the measure messages of all buildings to one durable log."""
    return destination.append(
        bridged_records(broker_messages), BACKEND_LOG, ["ingest_date"]
    )


def _start_multi_output_stream(
    validated_df: DataFrame,
    split_outputs: Callable[[DataFrame], Mapping[str, DataFrame]],
    destination: Destination,
    name: str,
) -> StreamingQuery:
    """Parse each micro-batch once and write its outputs concurrently, each partitioned by ``utc_date``.

    The job compacts its own Parquet outputs between batches, when nothing else is writing to them.
    """

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_compaction_due = batch_id and batch_id % COMPACT_EVERY == 0
        closed_date = (
            last_closed_date(batch_df)
            if is_compaction_due and destination.format == "parquet"
            else None
        )

        def write_output(output_name: str, df: DataFrame) -> None:
            if closed_date and any(
                "=" in entry
                for entry in Folder(spark, destination.path(output_name)).names()
            ):
                compact_dates(
                    open_archive(spark, destination.path(output_name)),
                    closed_date,
                    unfinished_batch=batch_id,
                )
            dated_df = df.withColumn(
                "utc_date", utc_date("ts" if "ts" in df.columns else "ingest_ts")
            )
            destination.write_batch(dated_df, output_name, batch_id, ["utc_date"])

        outputs = split_outputs(batch_df)
        with ThreadPoolExecutor(len(outputs)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(write_output), *output)
                for output in outputs.items()
            ]
        for future in futures:
            future.result()

    return destination.for_each_batch(validated_df, name, write_outputs)


def start_archive(records: DataFrame, destination: Destination) -> StreamingQuery:
    """Archive valid backend records as typed readings, and quarantine the rest with their raw bytes and a reason."""

    def split_outputs(validated_df: DataFrame) -> dict[str, DataFrame]:
        return {
            ARCHIVE: messages.accepted_records(validated_df),
            QUARANTINE: messages.rejected_records(validated_df),
        }

    validated_df = messages.null_raw_columns_if_valid(
        messages.validate_records(records).drop("topic"), ["msg_key", "msg_value"]
    )
    return _start_multi_output_stream(
        validated_df, split_outputs, destination, "archive"
    )


def start_router(
    broker_messages: DataFrame, destination: Destination
) -> StreamingQuery:
    """Route valid measurements, commands, weather and control events to separate tables, and quarantine the rest."""
    validated_df = messages.null_raw_columns_if_valid(
        messages.validate_messages(broker_messages), ["topic", "payload"]
    )
    return _start_multi_output_stream(
        validated_df, messages.split_by_kind, destination, "router"
    )


def routing_outcomes(spark: SparkSession, destination: Destination) -> DataFrame:
    """Union the router's five outputs, with each message's ``kind`` and, if quarantined, the ``reason``."""
    schema = f"seq bigint, {BUILDING_FIELDS}, kind string, reason string"
    default_kinds = {
        "measures": "measure",
        "commands": "hvac",
        "weather": "weather",
        "control": None,
        QUARANTINE: None,
    }
    outputs = [
        destination.read(spark, name, schema).withColumn(
            "kind", coalesce("kind", lit(kind))
        )
        for name, kind in default_kinds.items()
    ]
    return reduce(DataFrame.unionByName, outputs)


def start_feed_landing(records: DataFrame, destination: Destination) -> StreamingQuery:
    """Ingest the central feed's key-value records into ``broker_log``, and quarantine malformed records."""

    def split_outputs(validated_df: DataFrame) -> dict[str, DataFrame]:
        return {
            BROKER_LOG: messages.accepted_feed(validated_df),
            QUARANTINE: messages.rejected_records(validated_df),
        }

    validated_df = messages.null_raw_columns_if_valid(
        messages.validate_feed(records), ["msg_key", "msg_value"]
    )
    return _start_multi_output_stream(validated_df, split_outputs, destination, "feed")


def start_deduplication(
    readings: DataFrame, destination: Destination
) -> StreamingQuery:
    """Append each distinct reading to a date-partitioned Parquet table once, on first arrival.

    Each batch is deduplicated against the matching date partitions of the target table. There is no state expiry
    or lateness limit, regardless of sensor clock skew.
    """

    def append_new_readings(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_by_date(
            batch_df.distinct(), destination.path(DISTINCT_READINGS), utc_date("ts")
        )

    values_df = readings.select(*ROOM, "sensor", "ts", "temperature", "humidity")
    return destination.for_each_batch(values_df, DISTINCT_READINGS, append_new_readings)


def tapped_messages(broker_messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the unparsed measure and command messages for the given rooms."""
    return messages.filter_rooms(broker_messages, rooms).select(
        "seq", *ROOM, "kind", "topic", "payload", "ingest_ts"
    )


def start_tap(
    stream_df: DataFrame,
    destination: Destination,
    name: str = TAP,
    n_preview_rows: int = 20,
) -> StreamingQuery:
    """Print a stream's schema and the first rows of each micro-batch, and write all rows to an output."""

    def write_and_show(batch_df: DataFrame, batch_id: int) -> None:
        destination.write_batch(batch_df, name, batch_id)
        batch_df.show(n_preview_rows, truncate=False)

    stream_df.printSchema()
    return destination.for_each_batch(stream_df, name, write_and_show)


def start_tail(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    destination: Destination,
) -> StreamingQuery:
    """Subscribe to a live backend log at its latest offset, then write and preview incoming readings."""
    records = tail_messages(spark, source_format, options, destination)
    return start_tap(messages.to_readings(records), destination, TAIL)


def read_tail(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return the readings that ``start_tail`` has written so far."""
    return destination.read(spark, TAIL, _READING_SCHEMA)
