"""Replay an archive as a stream to measure the impact of a late-data policy."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.times import MINUTE, epoch_period
from roompulse.session import DISABLE_NO_DATA_BATCHES, borrowed_settings
from roompulse.sources.folders import Folder
from roompulse.sources.partitioned import PartitionedTable
from roompulse.streaming.supervision import catch_up


def replay_in_batches(
    df: DataFrame,
    batch_key: Column,
    path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay ``df`` through ``start_query``, with one micro-batch per integer ``batch_key`` in ascending order.

    A single pass stages the rows under ``path``, partitioned by batch. The partitions are then moved into the
    stream's input directory one at a time, which requires a file system with atomic renames. Calling again resumes
    the replay.
    """
    spark = df.sparkSession
    # Each partition adds files to every batch, so cap the partition count at the number of input splits.
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(df.rdd.getNumPartitions(), 1),
    )
    # Repartition by ingest minute so that each batch has several files and is read in parallel.
    repartitioned_df = df.repartition(
        n_partitions, epoch_period("ingest_ts", MINUTE)
    ).withColumn("turn", batch_key)
    staging = PartitionedTable(
        spark, f"{path}/staging", repartitioned_df.schema, "turn"
    )
    input_dir = Folder(spark, f"{path}/inbox")
    if not input_dir.exists():
        staging.replace(repartitioned_df)
        input_dir.create()

    with borrowed_settings(
        spark,
        {**DISABLE_NO_DATA_BATCHES, "spark.sql.shuffle.partitions": str(n_partitions)},
    ):
        query = start_query(
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(input_dir.path)
        )
    try:
        catch_up([query])
        for partition_value, folder in sorted(
            staging.partitions().items(), key=lambda item: int(item[0])
        ):
            folder.move_to(input_dir / partition_value)
            catch_up([query])
        # Trigger one last empty batch so that the final watermark closes its windows.
        df.limit(0).write.parquet((input_dir / "end").path, mode="append")
        catch_up([query])
    finally:
        query.stop()
