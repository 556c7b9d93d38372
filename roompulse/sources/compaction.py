"""Small-file compaction for the closed date partitions of streaming output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from roompulse.functions.times import DAY, HOUR, add_seconds, utc_date
from roompulse.sources.folders import Folder
from roompulse.sources.partitioned import PartitionedTable

# A date partition is closed once a record is ingested at least this long after the end of that date.
GRACE_SECONDS = HOUR
# Sentinel batch ID for compacted rows in a streaming output.
MERGED_BATCH = -1


def last_closed_date(df: DataFrame) -> date | None:
    """Return the latest closed UTC date based on the maximum ``ingest_ts``, or None if there are no rows."""
    return df.agg(
        utc_date(add_seconds(F.max("ingest_ts"), -GRACE_SECONDS - DAY))
    ).first()[0]


def open_archive(
    spark: SparkSession, path: str, date_column: str = "utc_date"
) -> PartitionedTable:
    """Open a table partitioned by date and optionally by streaming ``batch``, using a sibling work directory."""
    work_path = f"{path.rstrip('/')}_work"
    # Open the table once to recover any interrupted commit, so there are files to infer the schema from.
    PartitionedTable(spark, path, f"{date_column} date", date_column, work=work_path)
    schema = spark.read.parquet(path).schema
    return PartitionedTable(
        spark,
        path,
        schema,
        date_column,
        *({"batch"} & set(schema.names)),
        work=work_path,
    )


def compact_archive(
    spark: SparkSession, path: str, date_column: str = "utc_date"
) -> list[str]:
    """Compact closed date partitions and return the compacted dates. The table must have no active writer."""
    table = open_archive(spark, path, date_column)
    return compact_dates(table, last_closed_date(table.read()))


def compact_dates(
    table: PartitionedTable, end_date: date | None, unfinished_batch: int | None = None
) -> list[str]:
    """Compact partitions through ``end_date`` into as few files as their size allows, and return the compacted dates.

    Partitions with no new files since their last compaction are skipped. Existing files are replaced only
    if the new files match on row count and checksum; otherwise this raises and leaves the table unchanged.
    Streaming callers pass the batch they are about to write as ``unfinished_batch`` to drop its previous attempt.
    """
    dates_to_compact = [
        day
        for day, folder in table.partitions().items()
        if end_date and day <= str(end_date) and _needs_compaction(folder)
    ]
    if not dates_to_compact:
        return dates_to_compact
    source_df = table.read(dates_to_compact)
    if "batch" in table.partition_by:
        source_df = source_df.filter(
            ~col("batch").eqNullSafe(unfinished_batch)
        ).withColumn("batch", lit(MERGED_BATCH))

    def collect_counts_and_checksums(df: DataFrame) -> list:
        checksum = F.sum(xxhash64(*table.schema.names).cast("decimal(38)"))
        return sorted(
            df.groupBy(table.partition_by[0]).agg(count("*"), checksum).collect()
        )

    def validate_compaction(compacted_df: DataFrame) -> None:
        if collect_counts_and_checksums(compacted_df) != collect_counts_and_checksums(
            source_df
        ):
            raise OSError(
                "The merged files do not hold the same rows as those they were to replace."
            )

    table.replace(
        source_df.hint("rebalance", table.partition_by[0]), check=validate_compaction
    )
    for day, folder in table.partitions().items():
        if day in dates_to_compact:
            folder.touch(_compaction_marker_name(folder))
    return dates_to_compact


def _needs_compaction(folder: Folder) -> bool:
    return not (folder / _compaction_marker_name(folder)).exists()


def _compaction_marker_name(folder: Folder) -> str:
    return f"_COMPACTED_TO_{len(folder.files())}_FILES"
