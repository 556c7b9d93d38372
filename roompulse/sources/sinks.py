"""Output sinks for batch and streaming jobs."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from roompulse.session import borrowed_settings, stream_settings
from roompulse.sources.folders import Folder
from roompulse.sources.partitioned import PartitionedTable, empty_table

_FILE_FORMATS = {"parquet", "orc", "json"}

BACKLOG_ROWS_PER_BUCKET = 250_000


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Raises if the path already exists."""
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def write_by_date(
    df: DataFrame,
    path: str,
    date_expr: Column,
    merge: Callable[[PartitionedTable], DataFrame] | None = None,
) -> DataFrame:
    """Write to a table partitioned by ``utc_date``, overwriting only the partitions that receive rows.

    To retain existing rows in those partitions, pass ``merge``: it receives the table, if one exists, and returns
    the rows to write instead. Returns the full stored table with the columns of ``df``.
    """
    table = PartitionedTable(
        df.sparkSession, path, df.withColumn("utc_date", date_expr).schema, "utc_date"
    )
    table.replace(
        (merge(table) if merge and table.partitions() else df).withColumn(
            "utc_date", date_expr
        )
    )
    return table.read().select(df.columns)


def append_new_by_date(df: DataFrame, path: str, date_expr: Column) -> None:
    """Append idempotently to a table partitioned by ``utc_date``, skipping rows that it already contains."""
    dated_df = df.withColumn("utc_date", date_expr)
    PartitionedTable(df.sparkSession, path, dated_df.schema, "utc_date").append_new(
        dated_df
    )


def read_back(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``schema`` columns of a table, or return an empty DataFrame if the path does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    column_names = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).names
    return spark.read.load(path, file_format, schema).select(column_names)


def as_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to Kafka records. Messages use their topic as ``key``; other rows become a JSON ``value``."""
    for key_column, value_column in (("msg_key", "msg_value"), ("topic", "payload")):
        if key_column in df.columns and value_column in df.columns:
            return df.select(
                col(key_column).alias("key"), col(value_column).alias("value")
            )
    return df.select(to_json(struct("*")).alias("value"))


@dataclass(frozen=True)
class Destination:
    """Sink configuration for a streaming job's named outputs, checkpoints and internal tables.

    Restarting a job with the same ``folder`` resumes it. With a file ``format``, every row is written
    exactly once. With ``kafka``, an output's name is its topic and delivery is at least once; ``console``
    prints rows untruncated. ``options`` are passed to the writer and ``trigger`` to ``DataStreamWriter.trigger``.
    """

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    trigger: Mapping[str, object] = field(default_factory=dict)
    buckets: int | None = None

    def path(self, name: str) -> str:
        """Return the path of a named output or table."""
        return f"{self.folder}/{name}"

    def read(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read the current contents of a file output. Safe to call while the job is running."""
        return read_back(spark, self.path(name), schema, self.format)

    def remembered(
        self, spark: SparkSession, name: str, first_value: Callable[[], int]
    ) -> int:
        """Return an integer setting that is computed on the job's first run and persisted across restarts."""
        setting_dir = Folder(spark, self.path(f"_settings/{name}"))
        if not setting_dir.names():
            setting_dir.touch(str(first_value()))
        return int(setting_dir.names()[0])

    def n_buckets(self, spark: SparkSession) -> int:
        """Return the job's hash bucket count, initialised on the first run to ``buckets`` or one per core."""
        return self.remembered(
            spark,
            "buckets",
            lambda: self.buckets or spark.sparkContext.defaultParallelism,
        )

    def fit_buckets(self, backlog_df: DataFrame) -> None:
        """Size the default bucket count to the backlog before the job's first run, with at least one per core."""
        spark = backlog_df.sparkSession

        def estimate_bucket_count() -> int:
            return max(
                spark.sparkContext.defaultParallelism,
                math.ceil(backlog_df.count() / BACKLOG_ROWS_PER_BUCKET),
            )

        self.remembered(
            spark, "buckets", lambda: self.buckets or estimate_bucket_count()
        )

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start appending a stream to an output."""
        writer = (
            self._shaped(df)
            .writeStream.format(self.format)
            .options(**self._options(name))
        )
        if self.format in _FILE_FORMATS:
            writer = writer.partitionBy(*partition_by)
        return self._start(df.sparkSession, writer, name)

    def for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each cached micro-batch. A batch may be replayed after a restart."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            df.sparkSession, df.writeStream.foreachBatch(process_cached_batch), name
        )

    def write_batch(
        self, df: DataFrame, name: str, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one micro-batch to an output. For file sinks, a retry moves the previous attempt to ``_superseded``."""
        if self.format in _FILE_FORMATS:
            output_dir, superseded_dir = (
                Folder(df.sparkSession, self.path(subdir))
                for subdir in (name, "_superseded")
            )
            for previous_attempt in output_dir.below(
                len(partition_by), f"batch={batch_id}"
            ):
                superseded_dir.create()
                previous_attempt.move_to(superseded_dir / uuid.uuid4().hex)
            rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
            writer = rebalanced_df.withColumn("batch", lit(batch_id)).write.partitionBy(
                *partition_by, "batch"
            )
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        else:
            writer = self._shaped(df).write.mode("append")
        writer.format(self.format).options(**self._options(name)).save()

    def _shaped(self, df: DataFrame) -> DataFrame:
        return as_kafka_records(df) if self.format == "kafka" else df

    def _options(self, name: str) -> dict[str, str]:
        defaults = {"kafka": {"topic": name}, "console": {"truncate": "false"}}
        return {**defaults.get(self.format, {"path": self.path(name)}), **self.options}

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        writer = writer.outputMode("append").option(
            "checkpointLocation", self.path(f"_checkpoints/{name}")
        )
        with borrowed_settings(
            spark,
            stream_settings(spark, Folder(spark, self.folder).is_local()),
            override=False,
        ):
            return (writer.trigger(**self.trigger) if self.trigger else writer).start()
