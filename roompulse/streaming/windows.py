"""Event-time windows over streams of readings. Each window is emitted once, when the watermark reaches its end.

These use Spark's built-in streaming aggregation, which partially aggregates rows before the shuffle, so even a
high-volume room needs only one state row per window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    session_window,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions import totals
from roompulse.functions.climate import clamp
from roompulse.functions.times import HOUR, MICROS, MINUTE, epoch_period, round_down
from roompulse.operators.averages import (
    ALL_LEVELS,
    MEDIUM_WINDOW,
    STANDARD_LEVELS,
    STANDARD_WINDOWS,
    SlidingWindow,
    explode_levels,
    level_name,
)
from roompulse.operators.context import valid_reports
from roompulse.operators.grouped import batches_to_tables, factorize_keys
from roompulse.schemas import BUILDING, MEASURES, ROOM, ROOM_FIELDS
from roompulse.session import DISABLE_STATE_ROW_TRACKING, borrowed_settings
from roompulse.sources.sinks import Destination

ANALYTICS_DELAY = "1 hour"
AVERAGES_TABLE = "averages"

_AVERAGES_SCHEMA = (
    f"level string, size_s int, slide_s int, window_start timestamp, window_end timestamp, {ROOM_FIELDS}, "
    "n_readings bigint, humidity double, temperature double"
)

# By default Spark filters late rows with the previous batch's watermark, to support chained stateful operators.
# A single aggregation can use the current watermark, so lateness does not depend on batch timing.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def with_watermark(df: DataFrame, delay: str = ANALYTICS_DELAY) -> DataFrame:
    """Add an event-time watermark on ``ts`` with the given delay."""
    return df.withWatermark("ts", delay)


def _window_bound_columns() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("n_readings"),
        *[avg(measure).alias(measure) for measure in MEASURES],
    ]


def compute_sliding_averages(
    readings: DataFrame, levels: Sequence[str], windows: Sequence[SlidingWindow]
) -> DataFrame:
    """Compute ``n_readings`` and the means of watermarked readings for each sliding window and aggregation level.

    A query can call ``window`` only once, so window bounds are computed explicitly. ``window_end`` inherits the
    watermark metadata from ``ts``.
    """

    def assign_windows(window: SlidingWindow) -> list[Column]:
        latest_end = (
            round_down(unix_micros("ts"), window.slide * MICROS) + window.size * MICROS
        )
        spec_columns = [
            lit(window.size).alias("size_s"),
            lit(window.slide).alias("slide_s"),
        ]
        return [
            struct(*spec_columns, (latest_end - offset * MICROS).alias("end"))
            for offset in range(0, window.size, window.slide)
        ]

    end = timestamp_micros("end").alias(
        "window_end", metadata=readings.schema["ts"].metadata
    )
    start = timestamp_micros(
        unix_micros("window_end") - col("size_s").cast("bigint") * MICROS
    )
    return (
        explode_levels(readings, levels)
        .select(
            "*",
            inline(
                array(
                    *[
                        window_struct
                        for window in windows
                        for window_struct in assign_windows(window)
                    ]
                )
            ),
        )
        .filter(col("end") > unix_micros("ts"))
        .select("size_s", "slide_s", end, *ROOM, *MEASURES)
        .groupBy("size_s", "slide_s", "window_end", *ROOM)
        .agg(*_summary_aggregates())
        .withColumns({"level": level_name(), "window_start": start})
        .select(
            "level",
            "size_s",
            "slide_s",
            "window_start",
            "window_end",
            *ROOM,
            "n_readings",
            *MEASURES,
        )
    )


def start_averages(
    readings: DataFrame,
    destination: Destination,
    levels: Sequence[str] = STANDARD_LEVELS,
    windows: Sequence[SlidingWindow] = STANDARD_WINDOWS,
    delay: str = ANALYTICS_DELAY,
) -> StreamingQuery:
    """Start a single query that computes averages for every level and window, reading each record once.

    File output is partitioned by window size and level. A late reading is included in any of its windows that
    are still open and silently dropped from the rest.

    Every window passes through the state store, so RocksDB row tracking is disabled to reduce overhead. To see
    ``numRowsTotal`` in the query's progress, enable RocksDB's ``trackTotalNumberOfRows`` in the session.
    """
    spark = readings.sparkSession
    averages = compute_sliding_averages(
        with_watermark(readings, delay), levels, windows
    )
    with borrowed_settings(spark, _CURRENT_WATERMARK_CONF), borrowed_settings(
        spark, DISABLE_STATE_ROW_TRACKING, override=False
    ):
        return destination.append(averages, AVERAGES_TABLE, ["size_s", "level"])


def read_averages(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the finalized windows that ``start_averages`` has written so far."""
    return destination.read(spark, AVERAGES_TABLE, _AVERAGES_SCHEMA)


def cascaded_averages(
    readings: DataFrame,
    window: SlidingWindow = MEDIUM_WINDOW,
    delay: str = ANALYTICS_DELAY,
) -> DataFrame:
    """Roll up room panes into sliding averages at all three levels, with the highest per-pane mean temperature."""
    panes = (
        with_watermark(readings, delay)
        .groupBy(F.window("ts", f"{window.pane} seconds"), *ROOM)
        .agg(*totals.aggregate_readings())
    )
    # Co-locate adjacent panes so their exploded rows are partially aggregated before the next shuffle.
    return (
        explode_levels(
            panes.repartition(*BUILDING, epoch_period("window.start", HOUR)), ALL_LEVELS
        )
        .groupBy(window.over("window"), *ROOM)
        .agg(
            *totals.sum_totals(),
            F.max(totals.mean("temperature")).alias("peak_temperature"),
        )
        .select(
            level_name().alias("level"),
            *_window_bound_columns(),
            *ROOM,
            *totals.means(),
            "peak_temperature",
        )
    )


def group_by_session(
    df: DataFrame, key: Sequence[str], gap_seconds: int, delay_seconds: int
) -> GroupedData:
    """Group rows by key and session window.

    A session closes exactly when the maximum ``ts`` seen reaches its last event time plus the gap and the delay.

    Watermarks have millisecond precision, so event time is scaled by 1000 to get microsecond precision.
    Timestamps are clamped at the year 2255 to avoid overflow.
    """
    scaled_ts = timestamp_millis(clamp(unix_micros("ts"), 9 * 10**15))
    watermarked_df = df.withColumn("fast_ts", scaled_ts).withWatermark(
        "fast_ts", f"{1000 * delay_seconds} seconds"
    )
    return watermarked_df.groupBy(
        *key, session_window("fast_ts", f"{1000 * gap_seconds} seconds")
    )


def pre_aggregate_session_rows(
    df: DataFrame, key: Sequence[str], gap_seconds: int, summed: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate rows without changing their sessions, since Spark sorts a task's whole input to session windows.

    Rows with the same key in one gap-sized time bucket share a session, so each task keeps only the first and last,
    ordered by ``ts`` and then ``seq`` if present. The last row holds the sums of the ``summed`` columns, which must
    not be null.
    """
    return df.filter("ts IS NOT NULL").mapInArrow(
        partial(_reduce_to_period_endpoints, key, gap_seconds, summed), df.schema
    )


def _reduce_to_period_endpoints(
    key: Sequence[str],
    seconds: int,
    summed: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in batches_to_tables(batches):
        key_codes = factorize_keys(table, key)
        timestamps = table["ts"].cast(pa.int64()).to_numpy()
        tiebreakers = [table["seq"].to_numpy()] if "seq" in table.column_names else []
        order = np.lexsort((*tiebreakers, timestamps, key_codes))
        is_boundary = (np.diff(key_codes[order]) != 0) | (
            np.diff(timestamps[order] // (seconds * MICROS)) != 0
        )
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        endpoints = table.take(order[is_first | is_last])
        for name in summed:
            sums = np.zeros_like(endpoints[name].to_numpy())
            sums[is_last[is_first | is_last]] = np.add.reduceat(
                table[name].to_numpy()[order], np.flatnonzero(is_first)
            )
            endpoints = endpoints.set_column(
                endpoints.column_names.index(name),
                endpoints.field(name),
                pa.array(sums),
            )
        yield from endpoints.to_batches()


def compute_room_sessions(
    readings: DataFrame, gap_seconds: int = MINUTE, delay_seconds: int = HOUR
) -> DataFrame:
    """Sessionize each room's readings. A new session starts only after a gap longer than ``gap_seconds``."""
    reading_totals = readings.withColumns(totals.single_reading_totals()).select(
        *ROOM, "ts", *totals.TOTALS_COLUMNS
    )
    return (
        group_by_session(
            pre_aggregate_session_rows(
                reading_totals, ROOM, gap_seconds, totals.TOTALS_COLUMNS
            ),
            ROOM,
            gap_seconds,
            delay_seconds,
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *totals.sum_totals(),
        )
        .select(*ROOM, "first_ts", "last_ts", "n_readings", *totals.means())
    )


def compute_indoor_outdoor_averages(
    readings: DataFrame,
    reports: DataFrame,
    window_duration: str = "10 minutes",
    delay: str = ANALYTICS_DELAY,
) -> DataFrame:
    """Compute mean indoor and outdoor temperatures for each building and window with at least one reading.

    A single aggregation over the union of both streams replaces an outer join. A window closes when the slower
    stream's watermark has passed it.
    """
    indoor = with_watermark(readings.select(*BUILDING, "ts", "temperature"), delay)
    outdoor = with_watermark(
        valid_reports(reports).select(*BUILDING, "ts", "tempc"), delay
    )
    return (
        indoor.unionByName(outdoor, allowMissingColumns=True)
        .groupBy(F.window("ts", window_duration), *BUILDING)
        .agg(
            count("*").alias("n_rows"),
            avg("temperature").alias("indoor_temperature"),
            count("tempc").alias("n_reports"),
            avg("tempc").alias("outdoor_temperature"),
        )
        .filter(col("n_rows") > col("n_reports"))
        .select(
            *_window_bound_columns(),
            *BUILDING,
            "indoor_temperature",
            "n_reports",
            "outdoor_temperature",
        )
    )
