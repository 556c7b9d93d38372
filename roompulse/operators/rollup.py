"""An hourly rollup table per room, updated incrementally by ingestion date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from roompulse.functions import totals
from roompulse.functions.times import HOUR, epoch_day, midnight, period_start, utc_date
from roompulse.schemas import ROOM, ROOM_FIELDS
from roompulse.sources.folders import Folder
from roompulse.sources.partitioned import PartitionedTable

_HOUR_KEY = [*ROOM, "utc_date", "hour_start"]
_SCHEMA = (
    f"{ROOM_FIELDS}, utc_date date, hour_start timestamp, {totals.TOTALS_SCHEMA}, "
    "min_temperature float, max_temperature float, n_loads bigint, last_load date"
)


def summarise_loads(readings: DataFrame) -> DataFrame:
    """Aggregate hourly totals per room and *load*, the UTC date on which the readings were ingested."""
    time_key = [
        utc_date("ts").alias("utc_date"),
        period_start("ts", HOUR).alias("hour_start"),
    ]
    return readings.groupBy(
        *ROOM, *time_key, utc_date("ingest_ts").alias("last_load")
    ).agg(
        *totals.aggregate_readings(),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        lit(1).cast("bigint").alias("n_loads"),
    )


def merge_loads(summaries: DataFrame) -> DataFrame:
    """Merge per-load summaries into one row per room and hour."""
    return summaries.groupBy(*_HOUR_KEY).agg(
        *totals.sum_totals("n_loads"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.max("last_load").alias("last_load"),
    )


class HourlyRollup:
    """The persisted rollup table. Per-load summaries are stored alongside it so that a load can be reapplied."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, _SCHEMA, "utc_date")
        self._loads = PartitionedTable(spark, f"{path}/_loads", _SCHEMA, "last_load")
        self._finished = Folder(spark, f"{path}/_finished")

    def load(self, readings: DataFrame) -> None:
        """Merge each ingestion date that is new or has grown, oldest first, overwriting only affected partitions.

        For every ingestion date it contains, ``readings`` must include all rows ingested so far.
        """
        completed_markers = set(self._finished.names())
        daily_counts = sorted(readings.groupBy(utc_date("ingest_ts")).count().collect())
        pending = {
            day: marker
            for day, count in daily_counts
            if (marker := f"{day}_{count}_rows") not in completed_markers
        }
        if not pending:
            return
        recent_readings = readings.filter(
            col("ingest_ts") >= midnight(epoch_day(min(pending)))
        )
        summaries = summarise_loads(recent_readings).filter(
            col("last_load").isin(list(pending))
        )
        self._loads.replace(summaries.hint("rebalance", "last_load"))

        # Collect one row per ingestion date, listing the event dates that it affects.
        affected_dates = dict(
            self._loads.read(pending)
            .groupBy("last_load")
            .agg(collect_set("utc_date"))
            .collect()
        )
        loads = self._loads.read()
        for day, marker in pending.items():
            is_applied = ~col("last_load").isin(
                [other_day for other_day in pending if other_day > day]
            )
            self.table.replace(
                merge_loads(
                    loads.filter(col("utc_date").isin(affected_dates[day]) & is_applied)
                )
            )
            self._finished.touch(marker)

    def read(self) -> DataFrame:
        """Return one row per room and hour, with the stored totals converted to means."""
        return self.table.read().select(
            *ROOM,
            "hour_start",
            "n_readings",
            *totals.means(),
            "min_temperature",
            "max_temperature",
            col("n_loads").cast("int"),
            "last_load",
        )
