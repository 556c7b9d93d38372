"""Partition each key's history into *spans*, so that a window never processes a whole key in one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, and one hall can produce a third of a
fleet's readings. A span normally covers one hour of one key. Its id, ``SPAN``, increases along the history:
it is the span's first microsecond, plus a small offset where rows with the same timestamp have been split.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    max_by,
    percentile_approx,
    sequence,
    size,
    unix_micros,
    when,
    width_bucket,
    xxhash64,
)

from roompulse.functions.times import HOUR, MICROS, round_down
from roompulse.operators.skew import find_skewed_groups
from roompulse.sources.folders import saved

SPAN = "_span"
SPAN_SECONDS = HOUR

# Sort columns within a key's history: time in microseconds, then role, then the tie-breaker.
AT, ROLE, TIE = "_at", "_role", "_tie"
# The role sorts lookup rows before or after the regular rows with the same timestamp.
BEFORE, ROW, AFTER = -1, 0, 1

# An hour or a timestamp is skewed if its row count for one key exceeds this setting.
SPAN_ROWS_SETTING = "spark.roompulse.spanRows"
SPAN_ROWS = 250_000

# Spark sizes tasks by compressed bytes, but a repetitive log is many times larger once sorted and grouped.
ROWS_PER_TASK = 250_000

# Split span widths are a multiple of this many microseconds, which reserves ids for splitting a timestamp.
_GRAIN = 10_000
# A skewed timestamp is split into this many quantile segments, and each segment into equal-width buckets.
_SEGMENTS = 16
_IDS_PER_SEGMENT = _GRAIN // (_SEGMENTS + 2)

_HASH = "_hash"


@dataclass(frozen=True)
class Timeline:
    """A row ordering (by ``time``, then by ``seq`` if present) and its span boundaries."""

    key: Sequence[str]
    time: str = "ts"
    backward: bool = False
    crowded_hours: DataFrame | None = None
    crowded_instants: DataFrame | None = None

    def fitted_to(
        self, df: DataFrame, *lookup_dfs: DataFrame, hours: DataFrame | None = None
    ) -> "Timeline":
        """Count rows and return a timeline that splits skewed hours by time and skewed timestamps by ``seq``.

        Rows in ``lookup_dfs`` share the spans, so they also count towards an hour's size. If ``hours`` provides
        precomputed ``extent_aggregates`` per hour, ``df`` is read only when some hours are skewed.
        """
        threshold = int(df.sparkSession.conf.get(SPAN_ROWS_SETTING, str(SPAN_ROWS)))
        row_count = F.sum("_n")
        width = (
            ceil(
                (F.max("_last") - F.min("_first") + 1) / row_count * threshold / _GRAIN
            )
            * _GRAIN
        )
        extents = [
            self.place(input_df).groupBy(*self.key, SPAN).agg(*extent_aggregates())
            for input_df in (df, *lookup_dfs)
        ]
        if hours is not None:
            extents[0] = hours.select(extents[0].columns)
        hour_sizes = (
            reduce(DataFrame.unionByName, extents)
            .groupBy(*self.key, SPAN)
            .agg(row_count.alias("n"), width.alias("_width"))
        )
        skewed_hours = find_skewed_groups(hour_sizes, threshold)
        if skewed_hours is None:
            return self
        grain_stats = self._grains(df, skewed_hours)
        split_timeline = replace(
            self,
            crowded_hours=self._narrowed_for_bursts(
                skewed_hours, grain_stats, threshold
            ),
        )
        return replace(
            split_timeline,
            crowded_instants=split_timeline._peaks(df, grain_stats, threshold),
        )

    def _grains(self, df: DataFrame, crowded: DataFrame) -> DataFrame:
        """Return each grain's row count (``_n``), peak timestamp and peak row count (``_n_at``) in skewed hours."""
        hour_key = [*self.key, SPAN]
        timestamp_counts = (
            self.place(df)
            .join(crowded, hour_key, "left_semi")
            .groupBy(*hour_key, AT)
            .count()
        )
        aggregates = [
            F.sum("count").alias("_n"),
            F.max("count").alias("_n_at"),
            max_by(AT, "count").alias(AT),
        ]
        return saved(
            timestamp_counts.groupBy(
                *hour_key, round_down(col(AT), _GRAIN).alias("_grain")
            ).agg(*aggregates)
        )

    def _narrowed_for_bursts(
        self, crowded: DataFrame, grain_stats: DataFrame, threshold: int
    ) -> DataFrame:
        """Halve an hour's ``_width`` until no span exceeds ``2 * threshold`` rows, excluding its largest grain."""
        hour_key = [*self.key, SPAN]
        n_grains_sql = f"_width div {_GRAIN}"
        candidate_widths_sql = f"transform(sequence(1, length(bin({n_grains_sql}))), i -> shiftright({n_grains_sql}, i - 1) * {_GRAIN})"
        best_widths = (
            grain_stats.join(crowded, hour_key)
            .withColumn("_tried", explode(expr(candidate_widths_sql)))
            .groupBy(
                *hour_key,
                "n",
                "_width",
                "_tried",
                round_down(col(AT) - col(SPAN), col("_tried")),
            )
            .agg((F.sum("_n") - F.max("_n")).alias("_rest"))
            .groupBy(*hour_key, "n", "_width", "_tried")
            .agg(F.max("_rest").alias("_rest"))
            .filter(col("_rest") <= 2 * threshold)
            .groupBy(*hour_key, "n", "_width")
            .agg(F.max("_tried").alias("_tried"))
        )
        bursty_hours = find_skewed_groups(
            best_widths.filter("_tried < _width"), threshold
        )
        if bursty_hours is None:
            return crowded
        hours = crowded.join(bursty_hours.select(*hour_key, "_tried"), hour_key, "left")
        return find_skewed_groups(
            hours.select(*hour_key, "n", least("_tried", "_width").alias("_width")),
            threshold,
        )

    def _peaks(
        self, df: DataFrame, grain_stats: DataFrame, threshold: int
    ) -> DataFrame | None:
        """Return each span's most skewed timestamp, if any, with the tie-breaker quantiles at that timestamp."""
        span_key = [*self.key, SPAN]
        peak_aggregates = [
            F.max("_n_at").alias("n"),
            max_by(AT, "_n_at").alias("_peak"),
        ]
        peaks = find_skewed_groups(
            self._in_cut_hours(grain_stats).groupBy(span_key).agg(*peak_aggregates),
            threshold,
        )
        if peaks is None:
            return None
        peak_rows = (
            self._by_time(df, ROW)
            .select(*span_key, AT, TIE)
            .join(peaks, span_key)
            .filter(col(AT) == col("_peak"))
        )
        quantiles = percentile_approx(
            TIE, [i / _SEGMENTS for i in range(_SEGMENTS + 1)], 1_000
        ).alias("_cuts")
        buckets_per_segment = least(
            ceil(col("n") / threshold / _SEGMENTS), lit(_IDS_PER_SEGMENT - 2)
        ).alias("_parts")
        return find_skewed_groups(
            peak_rows.groupBy(*span_key, "n", "_peak").agg(
                quantiles, buckets_per_segment
            ),
            threshold,
        )

    def place(self, df: DataFrame, role: int = ROW) -> DataFrame:
        """Add the ``SPAN``, ``AT``, ``ROLE`` and ``TIE`` columns."""
        span_df = self._by_time(df, role).drop("_width")
        if self.crowded_instants is None:
            return span_df
        segment = size(F.filter("_cuts", lambda quantile: quantile <= col(TIE)))
        bucket = width_bucket(
            TIE, get("_cuts", segment - 1), get("_cuts", segment), "_parts"
        )
        max_offset = lit(_GRAIN - 1)
        peak_offsets = {
            BEFORE: lit(0),
            ROW: segment * _IDS_PER_SEGMENT + coalesce(bucket, lit(0)),
            AFTER: max_offset,
        }
        offset = when(col(AT) > col("_peak"), max_offset).when(
            col(AT) == col("_peak"), peak_offsets[role]
        )
        return self._shifted(span_df, self.crowded_instants, offset).drop(
            "_peak", "_cuts", "_parts"
        )

    def _by_time(self, df: DataFrame, role: int) -> DataFrame:
        ts_micros = unix_micros(self.time)
        tie_breaker = col("seq") if "seq" in df.columns else lit(0).cast("bigint")
        if self.backward:
            ts_micros = bitwise_not(ts_micros)
            tie_breaker = bitwise_not(tie_breaker)
        span_df = df.withColumns(
            {
                AT: ts_micros,
                ROLE: lit(role),
                TIE: tie_breaker,
                SPAN: round_down(ts_micros, SPAN_SECONDS * MICROS),
            }
        )
        return span_df if self.crowded_hours is None else self._in_cut_hours(span_df)

    def _in_cut_hours(self, span_df: DataFrame) -> DataFrame:
        return self._shifted(
            span_df, self.crowded_hours, round_down(col(AT) - col(SPAN), col("_width"))
        )

    def _shifted(
        self, span_df: DataFrame, crowded: DataFrame, offset: Column
    ) -> DataFrame:
        joined = span_df.join(crowded.drop("n"), [*self.key, SPAN], "left")
        return joined.withColumn(SPAN, col(SPAN) + coalesce(offset, lit(0)))


def extent_aggregates() -> list[Column]:
    """Return the row count and min/max time aggregates for the output of ``Timeline.place``."""
    return [count("*").alias("_n"), F.min(AT).alias("_first"), F.max(AT).alias("_last")]


def with_overlap(
    df: DataFrame,
    look_back: int = 0,
    look_ahead: int = 0,
    span_seconds: int = SPAN_SECONDS,
) -> DataFrame:
    """Assign rows to overlapping spans by ``ts``, for operations with a bounded look-back or look-ahead in seconds.

    Rows near a boundary are replicated to the adjacent span, with ``is_own`` set to false on the copies. Reduce
    the input to one row per key and timestamp first, so that a span's duration bounds its size.
    """
    ts_micros = unix_micros("ts")
    width = span_seconds * MICROS
    span_ids = sequence(
        round_down(ts_micros - look_ahead * MICROS, width),
        ts_micros + look_back * MICROS,
        lit(width),
    )
    return df.withColumn(SPAN, explode(span_ids)).withColumn(
        "is_own", col(SPAN) == round_down(ts_micros, width)
    )


def repartition_by_span(
    df: DataFrame, key: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Repartition by key and span, so that any number of ``within_span`` windows can share one shuffle.

    If ``n_rows`` exceeds ``ROWS_PER_TASK`` per core, use one partition for every ``ROWS_PER_TASK`` rows.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    is_large = n_partitions > df.sparkSession.sparkContext.defaultParallelism
    return with_sort_hash(
        (
            df.repartition(n_partitions, *key, SPAN)
            if is_large
            else df.repartition(*key, SPAN)
        ),
        key,
    )


def with_sort_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a hash of key and span to repartitioned rows. Windows sort by it first, avoiding most string comparisons."""
    return df.withColumn(_HASH, xxhash64(*key, SPAN))


def within_span(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and span, for repartitioned rows that have the sort hash."""
    return Window.partitionBy(_HASH, *key, SPAN)
