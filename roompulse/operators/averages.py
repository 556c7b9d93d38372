"""Averages over sliding windows and calendar periods, for rooms, buildings and areas.

Readings are pre-aggregated into *panes* (sums and counts over short non-overlapping periods) before being
shuffled or exploded into overlapping windows. Readings are weighted equally at every level unless noted otherwise.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    when,
    xxhash64,
)

from roompulse.functions import totals
from roompulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_day,
    floor_div,
    midnight,
    epoch_period,
    period_start,
    add_seconds,
    round_down,
    utc_date,
)
from roompulse.schemas import AREA, BUILDING, LEVEL_KEYS, ROOM, SENSOR


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned, end-exclusive windows of ``size`` seconds that start every ``slide`` seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"A window needs 0 < slide <= size, not size {self.size} and slide {self.slide}"
            )

    @property
    def pane(self) -> int:
        """The pane length in seconds: the largest period that divides both the size and the slide."""
        return math.gcd(self.size, self.slide)

    def over(self, time: Column | str) -> Column:
        """Return the native Spark window expression, which streaming queries need to finalise windows."""
        return F.window(time, f"{self.size} seconds", f"{self.slide} seconds")


SHORT_WINDOW = SlidingWindow(10, 2)
MEDIUM_WINDOW = SlidingWindow(60, 10)
LONG_WINDOW = SlidingWindow(600, 60)
STANDARD_WINDOWS = (SHORT_WINDOW, MEDIUM_WINDOW, LONG_WINDOW)
STANDARD_LEVELS = ("room", "building")
ALL_LEVELS = tuple(LEVEL_KEYS)

CALENDAR_WINDOWS = {
    "hour": SlidingWindow(HOUR, 10 * MINUTE),
    "day": SlidingWindow(DAY, HOUR),
    "week": SlidingWindow(7 * DAY, DAY),
}

WINDOW = ["window_start", "window_end"]
DAYTIME_HOURS = range(8, 20)

# Length of a time block, in window lengths. One task computes all of a location's windows in a block.
_BLOCK_WINDOWS = 64

# Spark sizes partitions by compressed pane size, but each task must hold all the windows its panes expand into.
# A sensor that reports regularly produces up to six standard windows per reading.
READINGS_PER_TASK = 125_000


def explode_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Replicate each row once per level, setting the ids below that level to ``''``."""
    depths = [len(LEVEL_KEYS[level]) for level in levels]
    df = df.withColumns({name: lit("") for name in ROOM[max(depths) :]})
    if len(depths) == 1:
        return df
    masked_ids = {
        ROOM[i]: when(col("_depth") > i, col(ROOM[i])).otherwise("")
        for i in range(min(depths), max(depths))
    }
    return (
        df.withColumn("_depth", explode(lit(depths)))
        .withColumns(masked_ids)
        .drop("_depth")
    )


def level_name() -> Column:
    """Return the aggregation level of a row produced by ``explode_levels``."""
    return (
        when(col("building") == "", "area")
        .when(col("room") == "", "building")
        .otherwise("room")
    )


def to_panes(readings: DataFrame, seconds: int, key: Sequence[str] = ROOM) -> DataFrame:
    """Aggregate readings into totals per key and epoch-aligned period starting at ``pane_start``."""
    return readings.groupBy(*key, period_start("ts", seconds).alias("pane_start")).agg(
        *totals.aggregate_readings()
    )


def readings_per_day(readings: DataFrame) -> list[int]:
    """Return the reading count for each UTC date present in the data."""
    return [n for _, n in readings.groupBy(utc_date("ts")).count().collect()]


def _repartition_by_block(
    panes_df: DataFrame, key: Sequence[str], daily_readings: Sequence[int]
) -> DataFrame:
    """Repartition panes by key and ``block``.

    Above ``READINGS_PER_TASK`` readings per core, blocks get an explicit partition id (``task``), and each day
    gets as many partitions as the largest day needs. Partitions are assigned to days round-robin, so a task
    writing date-partitioned output creates a few files rather than one per date.
    """
    spark = panes_df.sparkSession
    n_readings = sum(daily_readings)
    if n_readings <= READINGS_PER_TASK * spark.sparkContext.defaultParallelism:
        return panes_df.repartition(*key, "block")
    readings_per_task = min(
        READINGS_PER_TASK,
        n_readings / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tasks_per_day = math.ceil(max(daily_readings) / readings_per_task)
    # Incorrect clocks produce many nearly empty days; cap the task count so they share tasks with other days.
    n_tasks = min(
        tasks_per_day * len(daily_readings),
        2 * math.ceil(n_readings / readings_per_task),
    )
    bucket = floor_div(col("block"), DAY) * tasks_per_day + pmod(
        xxhash64(*key, "block"), lit(tasks_per_day)
    )
    return panes_df.withColumn(
        "task", pmod(bucket, lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")


def panes_to_windows(
    panes_df: DataFrame,
    key: Sequence[str],
    windows: Sequence[SlidingWindow],
    pane_seconds: int = 1,
    daily_readings: Sequence[int] = (),
) -> DataFrame:
    """Aggregate panes into totals, ``n_panes`` and means for each key and non-empty window.

    The key may be coarser than that of the panes. Panes are shuffled by time block before being exploded
    into windows, so window overlap adds no shuffle cost and a hot key is spread across many tasks.
    Pass ``readings_per_day`` of the source readings as ``daily_readings`` to scale the task count with the data.
    """
    if any(window.pane % pane_seconds for window in windows):
        raise ValueError(
            f"Panes of {pane_seconds} seconds do not add up to {list(windows)}"
        )
    window_structs = [
        struct(
            *[lit(getattr(w, name)).alias(name) for name in ("size", "slide", "pane")]
        )
        for w in windows
    ]
    size, slide, pane_start, block, start = map(
        col, ("size", "slide", "at", "block", "start")
    )

    merged_panes_df = (
        panes_df.select("*", lit(1).alias("n_panes"), inline(array(*window_structs)))
        .groupBy(
            *key,
            size,
            slide,
            round_down(epoch_period("pane_start", 1), col("pane")).alias("at"),
        )
        .agg(*totals.sum_totals("n_panes"))
    )
    block_length = (slide * _BLOCK_WINDOWS * ceil(size / slide)).cast("bigint")
    earliest_start = round_down(pane_start - size, slide) + slide
    block_starts = sequence(
        round_down(earliest_start, block_length), pane_start, block_length
    )
    window_starts = sequence(
        greatest(earliest_start, block),
        least(pane_start, block + block_length - 1),
        slide.cast("bigint"),
    )
    repartitioned_df = _repartition_by_block(
        merged_panes_df.withColumn("block", explode(block_starts)), key, daily_readings
    )
    # Include the task column in the grouping key so Spark reuses the partitioning and avoids another shuffle.
    task_cols = ["task"] if "task" in repartitioned_df.columns else []
    return (
        repartitioned_df.withColumn("start", explode(window_starts))
        .groupBy(*task_cols, *key, block, size, slide, start)
        .agg(*totals.sum_totals("n_panes"))
        .select(
            size.alias("size_s"),
            slide.alias("slide_s"),
            timestamp_seconds(start).alias("window_start"),
            timestamp_seconds(start + size).alias("window_end"),
            *key,
            "n_panes",
            *totals.TOTALS_COLUMNS,
            *totals.means(),
        )
    )


def window_averages(
    readings: DataFrame,
    levels: Sequence[str] = STANDARD_LEVELS,
    windows: Sequence[SlidingWindow] = STANDARD_WINDOWS,
    daily_readings: Sequence[int] = (),
) -> DataFrame:
    """Compute humidity and temperature means and totals for multiple levels and windows in one scan.

    For a large archive, pass its ``readings_per_day`` as ``daily_readings`` to limit memory use per task.
    """
    panes_df = explode_levels(readings, levels).withColumns(
        {"pane_start": col("ts"), **totals.single_reading_totals()}
    )
    averages_df = panes_to_windows(
        panes_df, ROOM, windows, daily_readings=daily_readings
    )
    return averages_df.drop("n_panes").withColumn("level", level_name())


def averages_for_dates(readings: DataFrame, first: date, last: date) -> DataFrame:
    """Compute the standard averages for windows starting on UTC dates ``first`` to ``last``, inclusive.

    Only the time range needed for those windows is read.
    """
    start = midnight(epoch_day(first))
    end = midnight(epoch_day(last) + 1)
    scan_end = add_seconds(end, max(window.size for window in STANDARD_WINDOWS))
    in_range_df = readings.filter((col("ts") >= start) & (col("ts") < scan_end))
    averages_df = window_averages(
        in_range_df, daily_readings=readings_per_day(in_range_df)
    )
    return averages_df.filter(
        (col("window_start") >= start) & (col("window_start") < end)
    )


def area_averages(
    readings: DataFrame, windows: Sequence[SlidingWindow] = STANDARD_WINDOWS
) -> DataFrame:
    """Compute sliding averages per area, with the number of buildings that reported in each window."""
    return (
        window_averages(readings, ["building"], windows)
        .groupBy("size_s", "slide_s", *WINDOW, *AREA)
        .agg(count("*").alias("n_buildings"), *totals.sum_totals())
        .select("size_s", *WINDOW, *AREA, "n_buildings", *totals.means())
    )


def calendar_moving_averages(readings: DataFrame) -> DataFrame:
    """Compute moving averages over one hour, day and week (``span``) at all three levels."""
    span = coalesce(
        *[
            when(col("size_s") == window.size, name)
            for name, window in CALENDAR_WINDOWS.items()
        ]
    )
    pane_seconds = min(window.pane for window in CALENDAR_WINDOWS.values())
    panes_df = explode_levels(to_panes(readings, pane_seconds), ALL_LEVELS)
    return panes_to_windows(
        panes_df, ROOM, list(CALENDAR_WINDOWS.values()), pane_seconds
    ).select(
        span.alias("span"),
        level_name().alias("level"),
        *WINDOW,
        *ROOM,
        "n_readings",
        "humidity",
        "temperature",
    )


def room_weighted_averages(
    readings: DataFrame, window: SlidingWindow = LONG_WINDOW
) -> DataFrame:
    """Compute each building's mean temperature two ways: weighting readings equally and weighting rooms equally."""
    room_averages_df = window_averages(
        readings.filter(col("temperature").isNotNull()), ["room"], [window]
    )
    return room_averages_df.groupBy(*WINDOW, *BUILDING).agg(
        count("*").alias("n_rooms"),
        (F.sum("sum_temperature") / F.sum("n_temperature")).alias("by_reading"),
        avg("temperature").alias("by_room"),
        F.min("temperature").alias("coldest_room_mean"),
        F.max("temperature").alias("warmest_room_mean"),
    )


def minute_temperatures(readings: DataFrame, key: Sequence[str] = ROOM) -> DataFrame:
    """Average non-null ``temperature`` values per key and minute; ``ts`` is the start of the minute."""
    non_null_df = readings.filter(col("temperature").isNotNull())
    return non_null_df.groupBy(*key, period_start("ts", MINUTE).alias("ts")).agg(
        avg("temperature").alias("temperature")
    )


def calendar_summary(readings: DataFrame) -> DataFrame:
    """Summarise each building by day, week (from Monday) and month, with period-over-period temperature change."""
    unit = col("unit")
    day = col("day")
    start = col("period_start")

    def truncate_to_period(date: Column) -> Column:
        return (
            when(unit == "day", date)
            .when(unit == "week", trunc(date, "week"))
            .otherwise(trunc(date, "month"))
        )

    periods_df = (
        readings.groupBy(*SENSOR, utc_date("ts").alias("day"))
        .agg(*totals.aggregate_readings())
        .withColumn("unit", explode(lit(["day", "week", "month"])))
        .groupBy(*BUILDING, unit, truncate_to_period(day).alias("period_start"))
        .agg(count_distinct("sensor").alias("n_sensors"), *totals.sum_totals())
        .select(*BUILDING, unit, start, "n_readings", "n_sensors", *totals.means())
    )
    period_window = Window.partitionBy(*BUILDING, unit).orderBy(start)
    is_consecutive = lag(start).over(period_window) == truncate_to_period(
        date_sub(start, 1)
    )
    change = col("temperature") - lag("temperature").over(period_window)
    return periods_df.withColumn("temperature_change", when(is_consecutive, change))


def day_night_temperatures(readings: DataFrame) -> DataFrame:
    """Compute mean daytime and night-time temperatures and their difference per date, at all three levels."""
    is_daytime = pmod(epoch_period("ts", HOUR), lit(24)).between(
        DAYTIME_HOURS[0], DAYTIME_HOURS[-1]
    )
    day_night_totals_df = (
        readings.filter(col("temperature").isNotNull())
        .groupBy(*ROOM, utc_date("ts").alias("utc_date"), is_daytime.alias("by_day"))
        .agg(F.sum("temperature").alias("total"), count("*").alias("n"))
    )

    def mean_where(condition: Column) -> Column:
        return F.sum(when(condition, col("total"))) / F.sum(when(condition, col("n")))

    day_mean = mean_where(col("by_day"))
    night_mean = mean_where(~col("by_day"))
    return (
        explode_levels(day_night_totals_df, ALL_LEVELS)
        .groupBy(level_name().alias("level"), *ROOM, "utc_date")
        .agg(
            day_mean.alias("day_temperature"),
            night_mean.alias("night_temperature"),
            (day_mean - night_mean).alias("difference"),
        )
    )


def warmest_rooms(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` rooms with the highest mean temperature per area and date."""
    rank_window = Window.partitionBy(*AREA, "utc_date").orderBy(
        desc("temperature"), "building", "room"
    )
    return (
        readings.filter(col("temperature").isNotNull())
        .groupBy(*ROOM, utc_date("ts").alias("utc_date"))
        .agg(avg("temperature").alias("temperature"), count("*").alias("n_values"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *AREA, "utc_date", "place", "building", "room", "temperature", "n_values"
        )
    )
