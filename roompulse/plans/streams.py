"""Streaming jobs that process all available input and then stop.

Each job returns the contents of its main output. Rerunning with the same ``output`` resumes from its checkpoint.
To run a job continuously, start it through ``roompulse.streaming`` and pass its queries to ``supervise``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roompulse.functions.times import HOUR, epoch_period
from roompulse.operators import messages
from roompulse.operators.averages import LONG_WINDOW, WINDOW
from roompulse.schemas import BUILDING, EQUIPMENT, MEASURES, ROOM, TABLES
from roompulse.session import DISABLE_NO_DATA_BATCHES, borrowed_settings
from roompulse.sources.folders import new_folder
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import read_table, stream_table
from roompulse.streaming import (
    controller,
    feedback,
    ingest,
    rooms,
    sensors,
    tracker,
    windows,
)
from roompulse.streaming.replay import replay_in_batches
from roompulse.streaming.supervision import drain


def _resolve_destination(spark: SparkSession, output: str | None) -> Destination:
    return Destination(output or new_folder(spark, "stream"))


def _run_append_stream(
    df: DataFrame, output: str | None, name: str, holds_rows_back: bool = True
) -> DataFrame:
    """Drain a stream into one output. Only streams that buffer rows need a final no-data batch to emit them."""
    destination = _resolve_destination(df.sparkSession, output)
    with borrowed_settings(
        df.sparkSession, {} if holds_rows_back else DISABLE_NO_DATA_BATCHES
    ):
        query = destination.append(df, name)
    drain([query])
    return destination.read(df.sparkSession, name, df.schema)


def stream_window_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute room and building averages over three sliding window sizes from raw backend records."""
    destination = _resolve_destination(spark, output)
    drain(
        [
            windows.start_averages(
                messages.to_readings(stream_table(spark, data_dir, "measure_log")),
                destination,
            )
        ]
    )
    return windows.read_averages(spark, destination).select(
        "level", "size_s", *WINDOW, *ROOM, *MEASURES
    )


def stream_late_row_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay readings by ingestion time to reproduce the live job's ten-minute building averages."""
    destination = _resolve_destination(spark, output)
    replay_in_batches(
        read_table(spark, data_dir, "readings").select(
            *BUILDING, "ts", "ingest_ts", *MEASURES
        ),
        epoch_period("ingest_ts", 12 * HOUR),
        destination.path("arrivals"),
        lambda readings: windows.start_averages(
            readings, destination, ["building"], [LONG_WINDOW]
        ),
    )
    return windows.read_averages(spark, destination).select(
        *WINDOW, *BUILDING, "n_readings", *MEASURES
    )


def stream_cascaded_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up 10-second room totals into 60-second room, building and area averages in one query."""
    return _run_append_stream(
        windows.cascaded_averages(stream_table(spark, data_dir, "readings")),
        output,
        "cascaded_averages",
    )


def stream_room_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each room's readings per closed session window, using a one-minute inactivity gap."""
    return _run_append_stream(
        windows.compute_room_sessions(stream_table(spark, data_dir, "readings")),
        output,
        "sessions",
    )


def stream_indoor_outdoor_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute ten-minute indoor and outdoor temperature averages per building from the readings and weather streams."""
    readings, reports = (
        stream_table(spark, data_dir, name) for name in ("readings", "weather_reports")
    )
    return _run_append_stream(
        windows.compute_indoor_outdoor_averages(readings, reports),
        output,
        "indoor_outdoor",
    )


def stream_hvac_controller(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each room's raw measure messages into arrival-time slices and publish one HVAC command per slice."""
    destination = _resolve_destination(spark, output)
    comfort_ranges = read_table(spark, data_dir, "comfort_ranges")
    destination.fit_buckets(read_table(spark, data_dir, "broker_log"))
    drain(
        [
            controller.start_controller(
                stream_table(spark, data_dir, "broker_log"), comfort_ranges, destination
            )
        ]
    )
    return destination.read(spark, rooms.COMMANDS, controller.MESSAGE_SCHEMA).select(
        *ROOM, "ts", "topic", *EQUIPMENT
    )


def stream_controller_stragglers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the controller on the central feed in delivery order, diverting measures more than ten seconds late."""
    destination = _resolve_destination(spark, output)
    comfort_ranges = read_table(spark, data_dir, "comfort_ranges")
    destination.fit_buckets(read_table(spark, data_dir, "broker_feed"))
    replay_in_batches(
        read_table(spark, data_dir, "broker_feed"),
        col("delivery"),
        destination.path("deliveries"),
        lambda records: controller.start_feed_controller(
            records, comfort_ranges, destination
        ),
    )
    commands = destination.read(spark, rooms.COMMANDS, controller.MESSAGE_SCHEMA)
    return commands.select(*ROOM, "ts", "n_messages", *EQUIPMENT)


def stream_fixed_slice_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute commands from typed readings over tumbling event-time windows. Results match a batch replay."""
    destination = _resolve_destination(spark, output)
    comfort_ranges = read_table(spark, data_dir, "comfort_ranges")
    destination.fit_buckets(read_table(spark, data_dir, "readings"))
    drain(
        [
            rooms.start_fixed_slice_commands(
                stream_table(spark, data_dir, "readings"), comfort_ranges, destination
            )
        ]
    )
    return destination.read(spark, rooms.COMMANDS, rooms.COMMAND_SCHEMA)


def stream_comfort_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a room is at least one degree outside its comfort range, and clear the alert once back in range."""
    destination = _resolve_destination(spark, output)
    comfort_ranges = read_table(spark, data_dir, "comfort_ranges")
    destination.fit_buckets(read_table(spark, data_dir, "readings"))
    drain(
        [
            rooms.start_comfort_alerts(
                stream_table(spark, data_dir, "readings"), comfort_ranges, destination
            )
        ]
    )
    return destination.read(spark, rooms.ALERTS, rooms.ALERT_SCHEMA)


def stream_command_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each command that ran any equipment to the room's readings from the following 5 seconds."""
    hvac_log, readings = (
        stream_table(spark, data_dir, name) for name in ("hvac_log", "readings")
    )
    return _run_append_stream(
        feedback.command_feedback(hvac_log, readings),
        output,
        "feedback",
        holds_rows_back=False,
    )


def stream_sensor_tracker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a changelog of each sensor's room and on/off state from raw broker messages."""
    destination = _resolve_destination(spark, output)
    drain(
        [
            tracker.start_tracker(
                stream_table(spark, data_dir, "broker_log"), destination
            )
        ]
    )
    return tracker.read_changes(spark, destination)


def stream_upsert_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a table of each sensor's latest reading from the archive, then upsert from the raw stream."""
    destination = _resolve_destination(spark, output)
    archive = read_table(spark, data_dir, "readings")
    drain(
        [
            sensors.start_latest_readings(
                archive, stream_table(spark, data_dir, "measure_log"), destination
            )
        ]
    )
    return sensors.latest_readings(spark, destination).read().drop("seq")


def stream_silent_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a sensor stops reporting for 30 seconds."""
    return _run_append_stream(
        sensors.silence_alerts(stream_table(spark, data_dir, "readings")),
        output,
        "silences",
    )


def stream_bridge_and_land(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward every building's measure messages into one backend log under qualified topics."""
    destination = _resolve_destination(spark, output)
    broker_messages = stream_table(spark, data_dir, "broker_log")
    drain([ingest.start_bridge(broker_messages, destination)])
    backend_log = destination.read(
        spark, ingest.BACKEND_LOG, ingest.bridged_records(broker_messages).schema
    )
    return backend_log.withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def stream_archive_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw backend records into a date-partitioned archive of typed readings, quarantining invalid records."""
    destination = _resolve_destination(spark, output)
    records = stream_table(spark, data_dir, "measure_log")
    drain([ingest.start_archive(records, destination)])
    return destination.read(spark, ingest.ARCHIVE, ingest.ARCHIVE_SCHEMA).drop(
        "ingest_ts"
    )


def stream_route_broker_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each broker message to the table for its kind or to quarantine, and return the routing outcomes."""
    destination = _resolve_destination(spark, output)
    broker_messages = stream_table(spark, data_dir, "broker_log")
    drain([ingest.start_router(broker_messages, destination)])
    return ingest.routing_outcomes(spark, destination)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings stream, removing duplicates caused by at-least-once delivery."""
    destination = _resolve_destination(spark, output)
    drain(
        [
            ingest.start_deduplication(
                stream_table(spark, data_dir, "readings"), destination
            )
        ]
    )
    return destination.read(spark, ingest.DISTINCT_READINGS, ingest.DISTINCT_SCHEMA)


def stream_ingest_broker_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reader_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the central key-value feed into per-building messages and quarantine invalid records.

    Returns both valid and quarantined rows, with the quarantine ``reason``. ``reader_options`` can limit batch size.
    """
    destination = _resolve_destination(spark, output)
    schema = f"{TABLES['broker_log']}, reason string"
    drain(
        [
            ingest.start_feed_landing(
                stream_table(spark, data_dir, "broker_feed", reader_options),
                destination,
            )
        ]
    )
    return destination.read(spark, ingest.BROKER_LOG, schema).union(
        destination.read(spark, ingest.QUARANTINE, schema)
    )


def stream_room_tap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Capture the raw measure and command messages of watched rooms as they arrive, for debugging."""
    watched = read_table(spark, data_dir, "watched_rooms")
    return _run_append_stream(
        ingest.tapped_messages(stream_table(spark, data_dir, "broker_log"), watched),
        output,
        ingest.TAP,
    )
