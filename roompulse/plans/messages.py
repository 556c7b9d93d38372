"""Jobs that parse, validate, profile and export raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from roompulse.functions.times import utc_date
from roompulse.operators import messages, traffic
from roompulse.operators.control import valid_commands
from roompulse.schemas import ROOM
from roompulse.sources.folders import new_folder, materialize_as_parquet
from roompulse.sources.sinks import append_new_by_date, write_table
from roompulse.sources.tables import read_table, read_tables


def parse_measure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw backend log into typed readings, using the sensor timestamp or falling back to ingestion time."""
    return messages.to_readings(read_table(spark, data_dir, "measure_log"))


def parse_measures_zero_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse measure payloads, filling missing or invalid fields with 0 for consumers that cannot handle nulls.

    Message keys are not validated. Values that are not JSON objects are quarantined in ``output``.
    """
    records = messages.decode_envelope(read_table(spark, data_dir, "measure_log"))
    parsed = messages.parse_measure(records, zero_fill=True).withColumn(
        "reason", messages.value_error_reason()
    )
    parsed = materialize_as_parquet(
        messages.null_raw_columns_if_valid(
            parsed.drop("topic", "payload"), ["msg_key", "msg_value"]
        )
    )
    write_table(
        messages.rejected_records(parsed),
        output or new_folder(spark, "malformed-values"),
    )
    epoch_seconds = col("timestamp").alias("epoch_s")
    return parsed.filter("is_object").select(
        "seq", "temperature", "humidity", epoch_seconds, "n_filled"
    )


def recover_framed_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover readings whose JSON a converter prefixed with a binary header, and return each framed record's outcome.

    Recovered rows are appended by date to ``readings`` and unrecoverable ones to ``quarantine``. Reruns are idempotent.
    """
    output_dir = output or new_folder(spark, "recovered")
    framed = materialize_as_parquet(
        messages.decode_framed_records(read_table(spark, data_dir, "measure_log"))
    )
    is_recovered = col("outcome") == "recovered"
    raw_value = col("framed_value").alias("msg_value")
    readings = framed.filter(is_recovered).select(
        "seq", *ROOM, "sensor", "ts", "ingest_ts", "temperature", "humidity"
    )
    append_new_by_date(readings, f"{output_dir}/readings", utc_date("ts"))
    unrecoverable = framed.filter(~is_recovered).select(
        "seq", "msg_key", raw_value, "ingest_ts", "outcome"
    )
    append_new_by_date(unrecoverable, f"{output_dir}/quarantine", utc_date("ingest_ts"))
    return framed.drop("ingest_ts", "msg_key", "framed_value")


def rejected_measure_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid backend records with their raw bytes intact, and return the rejection reason for each."""
    rejected = messages.rejected_records(
        messages.validate_records(read_table(spark, data_dir, "measure_log"))
    )
    value_size = coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes")
    return write_table(rejected, output or new_folder(spark, "rejects")).select(
        "seq", "ingest_ts", "reason", value_size
    )


def rejected_broker_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker messages that no device would accept, with their kind and rejection reason."""
    return messages.rejected_messages(
        messages.validate_messages(read_table(spark, data_dir, "broker_log"))
    )


def parse_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed attach, on and off control events from raw broker messages."""
    return messages.parse_control(read_table(spark, data_dir, "broker_log"))


def parse_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complete weather reports from raw broker messages and flag whether sensors accept them."""
    return messages.parse_weather(read_table(spark, data_dir, "broker_log"))


def parse_command_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed equipment commands from raw broker messages."""
    return messages.parse_commands(read_table(spark, data_dir, "broker_log"))


def match_topic_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic matching each wildcard subscription, per area."""
    return traffic.subscription_traffic(
        *read_tables(spark, data_dir, "broker_log", "topic_filters")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON fields and types per message kind to detect schema drift."""
    return traffic.field_profile(read_table(spark, data_dir, "broker_log"))


def export_readings_as_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export archived readings as a backend log for streaming replay, and return its keys and values as strings."""
    records = messages.encode_readings(read_table(spark, data_dir, "readings"))
    exported = write_table(records, output or new_folder(spark, "exported-readings"))
    return exported.select(
        "seq", col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def export_commands_as_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export stored commands as a log of the messages that sensors consume, keyed by topic."""
    commands = messages.encode_commands(
        valid_commands(read_table(spark, data_dir, "hvac_log"))
    )
    records = messages.to_records(commands.withColumnRenamed("ts", "ingest_ts"))
    exported = messages.decode_envelope(
        write_table(records, output or new_folder(spark, "exported-commands"))
    )
    return exported.select("seq", col("ingest_ts").alias("ts"), "topic", "payload")
