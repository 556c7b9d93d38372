"""Averages and summaries of the readings archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roompulse.functions.times import utc_date
from roompulse.operators import averages
from roompulse.operators.averages import (
    MEDIUM_WINDOW,
    SHORT_WINDOW,
    WINDOW,
    SlidingWindow,
)
from roompulse.operators.context import get_latest_records
from roompulse.operators.messages import to_readings
from roompulse.operators.rollup import HourlyRollup
from roompulse.plans.inputs import covered_dates
from roompulse.schemas import BUILDING, MEASURES, ROOM
from roompulse.sources.folders import new_folder
from roompulse.sources.partitioned import PartitionedTable
from roompulse.sources.sinks import write_by_date
from roompulse.sources.tables import read_table

PANE_SECONDS = 10


def room_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-second averages per room, sliding every 2 seconds, directly from the raw backend log."""
    readings = to_readings(read_table(spark, data_dir, "measure_log"))
    return averages.window_averages(readings, ["room"], [SHORT_WINDOW]).select(
        *WINDOW, *ROOM, *MEASURES
    )


def backfill_window_averages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Backfill the six sliding averages from the archive, including late data that the stream dropped.

    Output is partitioned by the date of ``window_start``. A rerun overwrites the partitions it covers: every date
    in the archive, or only the inclusive range ``dates``. Windows that start on a date without readings are
    upserted into that date's partition, keeping the row with the most readings for each window.
    """
    readings = read_table(spark, data_dir, "readings")
    key = ["level", "size_s", *WINDOW, *ROOM]
    if dates:
        windows = averages.averages_for_dates(readings, *dates)
    else:
        windows = averages.window_averages(
            readings, daily_readings=averages.readings_per_day(readings)
        )
    windows = windows.select(*key, "n_readings", *MEASURES)

    def merge_boundary_partitions(table: PartitionedTable) -> DataFrame:
        reading_dates = covered_dates(readings)
        boundary_dates = {
            day - timedelta(days=1) for day in reading_dates
        } - reading_dates
        is_boundary = utc_date("window_start").isin(list(boundary_dates))
        combined = table.read(boundary_dates).unionByName(
            windows.filter(is_boundary), allowMissingColumns=True
        )
        deduplicated = get_latest_records(
            combined, key, ["n_readings", col("utc_date").isNotNull()]
        )
        return windows.filter(~is_boundary).unionByName(deduplicated.drop("utc_date"))

    path = output or new_folder(spark, "averages")
    return write_by_date(
        windows,
        path,
        utc_date("window_start"),
        None if dates else merge_boundary_partitions,
    )


def area_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three sliding averages per area, with the number of contributing buildings."""
    return averages.area_averages(read_table(spark, data_dir, "readings"))


def payload_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-second averages per building from the raw log, using only records with a sensor timestamp."""
    readings = to_readings(
        read_table(spark, data_dir, "measure_log"), use_arrival=False
    )
    return averages.window_averages(readings, ["building"], [MEDIUM_WINDOW]).select(
        *WINDOW, *BUILDING, *MEASURES
    )


def _write_panes(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    panes = averages.to_panes(read_table(spark, data_dir, "readings"), PANE_SECONDS)
    return write_by_date(
        panes, output or new_folder(spark, "panes"), utc_date("pane_start")
    )


def rewindow_room_minutes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 10-second totals per room and derive each room's 60-second sliding averages from those totals alone."""
    windows = averages.panes_to_windows(
        _write_panes(spark, data_dir, output), ROOM, [MEDIUM_WINDOW], PANE_SECONDS
    )
    return windows.select(
        *WINDOW,
        *ROOM,
        col("n_panes").cast("int"),
        "n_humidity",
        "n_temperature",
        *MEASURES
    )


def rewindow_building_ten_minutes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 10-second totals per room and derive ten-minute averages per building, sliding every 10 seconds."""
    window = SlidingWindow(600, PANE_SECONDS)
    windows = averages.panes_to_windows(
        _write_panes(spark, data_dir, output), BUILDING, [window], PANE_SECONDS
    )
    return windows.select(*WINDOW, *BUILDING, "n_panes", *MEASURES)


def hour_day_week_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over an hour, a day and a week for rooms, buildings and areas in one result."""
    return averages.calendar_moving_averages(read_table(spark, data_dir, "readings"))


def merge_hourly_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each ingestion date's readings into an hourly rollup per room, so late data updates earlier hours.

    Reruns on the same ``output`` are incremental: only dates that are new or have gained rows are merged.
    """
    rollup = HourlyRollup(spark, output or new_folder(spark, "hourly"))
    rollup.load(read_table(spark, data_dir, "readings"))
    return rollup.read()


def calendar_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each building by calendar day, week and month, with the period-over-period temperature change."""
    return averages.calendar_summary(read_table(spark, data_dir, "readings"))


def room_weighted_building_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare building means weighted per reading and per room to show the bias from rooms with many sensors."""
    return averages.room_weighted_averages(read_table(spark, data_dir, "readings"))


def day_night_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between day (08:00 to 20:00 UTC) and night temperature per room, building and area."""
    return averages.day_night_temperatures(read_table(spark, data_dir, "readings"))


def warmest_rooms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rooms with the highest mean temperature per area and date."""
    return averages.warmest_rooms(read_table(spark, data_dir, "readings"))
