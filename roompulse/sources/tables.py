"""Batch and streaming readers that apply a fixed schema to each input table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftleft, shiftright

from roompulse.schemas import TABLES
from roompulse.sources.folders import Folder
from roompulse.sources.sinks import Destination

# Parsing these logs costs far more than reading them, so even small files benefit from repartitioning.
_RAW_LOGS = {"measure_log", "broker_log", "broker_feed"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the data directory."""
    df = _scan(spark, data_dir, name)
    return _repartition_to_cores(df, df) if name in _RAW_LOGS else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table as a stream, starting with existing files and then picking up new ones.

    ``options`` are passed to Spark's reader. A rate limit such as ``maxBytesPerTrigger`` splits a backlog across
    micro-batches.
    """
    stream = _load(
        spark,
        name,
        "parquet",
        {**(options or {}), "path": table_path(data_dir, name)},
        streaming=True,
    )
    return (
        _repartition_to_cores(stream, _scan(spark, data_dir, name))
        if name in _RAW_LOGS
        else stream
    )


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _load(
        spark, name, "parquet", {"path": table_path(data_dir, name)}, streaming=False
    )


def _load(
    spark: SparkSession,
    name: str,
    file_format: str,
    options: Mapping[str, str],
    streaming: bool,
) -> DataFrame:
    """Load files with the table's schema, dropping any extra partition columns."""
    if streaming and Folder(spark, options["path"]).is_file():
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        options = {**options, "path": f"{options['path'][:-1]}[{options['path'][-1]}]"}
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .options(**options)
    )
    return (
        reader.schema(TABLES[name])
        .load()
        .select([field.split()[0] for field in TABLES[name].split(", ")])
    )


def _repartition_to_cores(log_df: DataFrame, static_df: DataFrame) -> DataFrame:
    """Repartition ``log_df`` to the core count, skipping the shuffle if ``static_df`` has enough partitions."""
    cores = log_df.sparkSession.sparkContext.defaultParallelism
    if static_df.rdd.getNumPartitions() >= cores:
        return log_df
    return log_df.repartition(cores, shiftright("seq", 10))


def read_messages(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    streaming: bool = True,
) -> DataFrame:
    """Read raw records from Kafka or files with the ``measure_log`` schema.

    ``options`` are passed to Spark's reader: ``path`` for files, or ``kafka.bootstrap.servers`` and ``subscribe``.
    A Kafka stream starts at the latest offsets by default.
    """
    if source_format != "kafka":
        return _load(spark, "measure_log", source_format, options, streaming)
    return from_kafka_records(
        (spark.readStream if streaming else spark.read)
        .format("kafka")
        .options(**options)
        .load()
    )


def tail_messages(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    destination: Destination,
) -> DataFrame:
    """Stream a log from its latest offset, returning only records that arrive after the job's first start."""
    if source_format == "kafka":
        return read_messages(
            spark, source_format, {**options, "startingOffsets": "latest"}
        )

    def get_next_seq() -> int:
        existing_df = read_messages(spark, source_format, options, streaming=False)
        return existing_df.agg(coalesce(F.max("seq") + 1, lit(-(2**63)))).first()[0]

    start_seq = destination.remembered(spark, "tail_from", get_next_seq)
    return read_messages(spark, source_format, options).filter(col("seq") >= start_seq)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename Kafka's columns. ``seq`` is unique across up to 65,536 partitions and preserves per-partition order."""
    return records.select(
        (shiftleft("offset", 16) + col("partition")).alias("seq"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("ingest_ts"),
    )
