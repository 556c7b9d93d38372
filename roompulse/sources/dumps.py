"""JSON Lines dumps of broker messages from buildings without a live bridge."""

from pyspark.sql import DataFrame, SparkSession

from roompulse.operators.messages import qualify_topics
from roompulse.schemas import TABLES
from roompulse.sources.sinks import write_table

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_dumps(messages: DataFrame, path: str) -> None:
    """Write broker messages as JSON Lines. Each record includes its area and building."""
    messages.write.options(**_JSON_OPTIONS).json(path)


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read all dumps under a directory in one scan. The explicit schema preserves IDs such as ``007`` as strings."""
    reader = spark.read.schema(TABLES["broker_log"]).options(
        timeZone="UTC", recursiveFileLookup="true"
    )
    return reader.json(path, mode="FAILFAST")


def merge_dumps(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Merge dumps into one log table, qualifying topics of every kind with their building prefix."""
    return write_table(
        qualify_topics(read_dumps(spark, path)).select(
            "seq", "topic", "payload", "ingest_ts"
        ),
        output,
    )
