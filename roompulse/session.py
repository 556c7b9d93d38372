"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_STREAMING = "spark.sql.streaming"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# Session windows are shuffled by key alone, so merge sessions within each partition before the shuffle.
_STREAM_DEFAULTS = {
    f"{_STREAMING}.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Defer watermark-driven output and state eviction to the next micro-batch that has data.
DISABLE_NO_DATA_BATCHES = {f"{_STREAMING}.noDataMicroBatches.enabled": "false"}

# Use RocksDB because streaming state for a full device fleet does not fit in the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    f"{_STREAMING}.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tracking the row count costs the RocksDB state store an extra lookup on every write or delete.
DISABLE_STATE_ROW_TRACKING = {
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# Hadoop's local file system already provides atomic renames and checksums. Spark's default implementation
# of both spawns several processes per local file, which doubles the duration of a small micro-batch.
_LOCAL_CHECKPOINTS = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same with any other session."""
    builder = SparkSession.builder.appName("roompulse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def stream_settings(spark: SparkSession, local_checkpoints: bool) -> dict[str, str]:
    """Return streaming settings tuned for local or cluster execution and for the checkpoint file system."""
    # Stateful streams cannot coalesce small shuffle partitions, and the default of 200 is too many for one machine.
    local_shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return {
        **_STREAM_DEFAULTS,
        **(
            local_shuffle_settings
            if is_single_machine(spark)
            else ROCKSDB_STATE_SETTINGS
        ),
        **(_LOCAL_CHECKPOINTS if local_checkpoints else {}),
    }


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Apply SQL settings until the block exits. A stream started in the block keeps them for its lifetime.

    If ``override`` is false, settings already configured on the session are left unchanged.
    """
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in settings}
        keys_to_set = [
            key for key in settings if override or original_values[key] is None
        ]
        try:
            for key in keys_to_set:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in keys_to_set:
                if original_values[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_values[key])
