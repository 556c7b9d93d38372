"""Streaming sensor monitoring: the latest reading per sensor, and inactivity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.times import add_seconds
from roompulse.operators.context import get_latest_records
from roompulse.operators.messages import to_readings
from roompulse.schemas import SENSOR, SENSOR_FIELDS
from roompulse.sources.partitioned import BucketedTable
from roompulse.sources.sinks import Destination
from roompulse.streaming.windows import group_by_session, pre_aggregate_session_rows

_LATEST_SCHEMA = f"{SENSOR_FIELDS}, room string, ts timestamp, temperature float, humidity float, origin string, seq bigint"


def latest_readings(spark: SparkSession, destination: Destination) -> BucketedTable:
    """Return the table in which ``start_latest_readings`` stores each sensor's latest reading."""
    n_buckets = destination.n_buckets(spark)
    return BucketedTable(
        spark, destination.path("latest_readings"), _LATEST_SCHEMA, SENSOR, n_buckets
    )


def start_latest_readings(
    archive: DataFrame, records: DataFrame, destination: Destination
) -> StreamingQuery:
    """Bootstrap a table with each sensor's latest archived reading, then upsert from raw backend records.

    The reading with the latest event time is kept. Ties prefer the stream over the archive, then the higher
    ``seq``. This is a total order, so batching and replays do not affect the result.
    """
    table = latest_readings(records.sparkSession, destination)

    def get_latest_per_sensor(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, SENSOR, ["ts", col("origin") == "measure_log", "seq"]
        )

    def to_upsert_rows(readings: DataFrame, origin: str) -> DataFrame:
        return readings.select(
            *SENSOR,
            "room",
            "ts",
            "temperature",
            "humidity",
            lit(origin).alias("origin"),
            "seq",
        )

    if not table.exists():
        table.upsert(to_upsert_rows(archive, "readings"), get_latest_per_sensor)
    updates_df = to_upsert_rows(to_readings(records), "measure_log")
    return destination.for_each_batch(
        updates_df,
        "latest",
        lambda batch_df, _: table.upsert(batch_df, get_latest_per_sensor),
    )


def silence_alerts(
    readings: DataFrame, silence_seconds: int = 30, delay_seconds: int = 10
) -> DataFrame:
    """Emit an alert each time a previously active sensor sends no readings for ``silence_seconds``.

    The alert fires when the watermark closes the sensor's session window, so the sensor need not report again.
    """
    alert_ts = add_seconds("last.ts", silence_seconds).alias("alert_ts")
    activity_df = pre_aggregate_session_rows(
        readings.select(*SENSOR, "room", "ts", "seq"), SENSOR, silence_seconds
    )
    return (
        group_by_session(activity_df, SENSOR, silence_seconds, delay_seconds)
        .agg(F.max(struct("ts", "seq", "room")).alias("last"))
        .select(*SENSOR, "last.room", col("last.ts").alias("last_ts"), alert_ts)
    )
