"""Order-dependent work on per-key histories: running values and as-of lookups.

Windows work inside a span of time. What a span needs from the ones before it is worked out on a summary
with one row per key and span, and only that summary is ever sorted by key alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from roompulse.functions.times import MICROS
from roompulse.operators import spans
from roompulse.operators.spans import AFTER, AT, BEFORE, ROLE, ROW, SPAN, TIE, Timeline
from roompulse.sources.folders import saved


@dataclass(frozen=True)
class RunningAggregate:
    """How to condense the values seen so far: ``last`` (skipping nulls), ``sum`` or ``max``."""

    how: str
    value: Column

    def of_span(self, name: str, position: Column) -> Column:
        """The fold over a span's rows in no particular order."""
        if self.how == "last":
            return max_by(name, when(col(name).isNotNull(), position))
        return self.in_order(name)

    def in_order(self, name: str) -> Column:
        """The fold over an ordered window frame."""
        return (
            last(name, ignorenulls=True)
            if self.how == "last"
            else {"sum": F.sum, "max": F.max}[self.how](name)
        )


@dataclass(frozen=True)
class RunningSpec:
    """Columns to compute along the history of each ``key``.

    The folds run over ``source``, or over the rows themselves if there is none. ``inclusive`` says whether
    a row sees its own value, or the source's rows at its own instant.
    """

    key: Sequence[str]
    folds: Mapping[str, RunningAggregate]
    source: DataFrame | None = None
    inclusive: bool = True


def with_running_aggregates(
    rows: DataFrame,
    *tracks: RunningSpec,
    time: str = "ts",
    backward: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Add each track's folds to every row: running totals, previous values and as-of lookups alike.

    Rows are ordered by ``time``, then by ``seq`` in frames that have it; ``backward`` reverses that.
    Several tracks share one shuffle, on the part of the key that they have in common. Set ``dense`` when
    nothing limits how many rows a key can have in an hour; a job then counts them, and cuts crowded hours.
    ``rows`` is read twice, once of that for one summary that serves all tracks, and again only if hours are cut.
    """
    shared = [
        name for name in tracks[0].key if all(name in track.key for track in tracks)
    ]
    finest = list(dict.fromkeys(name for track in tracks for name in track.key))
    own_folds = {
        name: fold
        for track in tracks
        if track.source is None
        for name, fold in track.folds.items()
    }
    hourly = timeline = Timeline(shared, time, backward)

    def placed(
        frame: DataFrame, folds: Mapping[str, RunningAggregate], role: int
    ) -> DataFrame:
        return timeline.place(frame, role).withColumns(
            {name: fold.value for name, fold in folds.items()}
        )

    def summarised() -> DataFrame:
        per_span = _summarise_spans(
            placed(rows, own_folds, ROW), finest, own_folds, positioned=len(tracks) > 1
        )
        return saved(per_span) if dense or len(tracks) > 1 else per_span

    summary = summarised()
    if dense:
        sources = [track.source for track in tracks if track.source is not None]
        timeline = hourly.fitted_to(rows, *sources, hours=summary)
        summary = summary if timeline is hourly else summarised()

    merged = placed(rows, own_folds, ROW)
    for number, track in enumerate(tracks):
        if track.source is None:
            helpers = _prefix_aggregates(
                (
                    summary
                    if set(track.key) == set(finest)
                    else _roll_up_summary(summary, track)
                ),
                track,
            )
        else:
            updates = placed(
                track.source, track.folds, BEFORE if track.inclusive else AFTER
            )
            carried = _prefix_aggregates(
                _summarise_spans(updates, track.key, track.folds),
                track,
                readers=summary,
            )
            helpers = updates.select(*track.key, SPAN, AT, ROLE, TIE, *track.folds)
            if timeline is not hourly:
                helpers = _aggregate_by_timestamp(helpers, track)
            helpers = helpers.unionByName(carried, allowMissingColumns=True)
        merged = merged.unionByName(
            helpers.withColumn("_track", lit(number)), allowMissingColumns=True
        )

    merged = merged.repartition(*shared, SPAN)
    sorted_by = None
    for number, track in enumerate(tracks):
        if track.key != sorted_by:
            merged = spans.with_sort_hash(merged, track.key)
            sorted_by = track.key
        so_far = spans.within_span(track.key).orderBy(AT, ROLE, TIE)
        so_far = so_far.rowsBetween(
            Window.unboundedPreceding, 0 if track.inclusive else -1
        )
        merged = merged.withColumns(
            {
                name: fold.in_order(name).over(so_far)
                for name, fold in track.folds.items()
            }
        )
        merged = merged.filter(~col("_track").eqNullSafe(number))
    return merged.select(
        *rows.columns,
        *[name for track in tracks for name in track.folds if name not in rows.columns],
    )


def _summarise_spans(
    updates: DataFrame,
    key: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    positioned: bool = False,
) -> DataFrame:
    """Per key and span: its extent and each fold; if ``positioned``, also where the fold's last value lay."""
    # Time and tie-breaker as one number: a struct would turn the hash aggregation into a sort of all updates.
    with_tie = expr(
        f"CAST(pmod({AT}, {spans.SPAN_SECONDS * MICROS}) AS DECIMAL(10)) * {2**64} + {TIE}"
    )
    position = col("_position")
    lasts = [
        F.max(when(col(name).isNotNull(), position)).alias(f"_position_of_{name}")
        for name in folds
    ]
    return (
        updates.withColumn(
            "_position", with_tie if "seq" in updates.columns else col(AT)
        )
        .groupBy(*key, SPAN)
        .agg(
            *spans.extent_aggregates(),
            *[fold.of_span(name, position).alias(name) for name, fold in folds.items()],
            *(lasts if positioned else []),
        )
    )


def _aggregate_by_timestamp(updates: DataFrame, track: RunningSpec) -> DataFrame:
    """Fold the looked-up rows of each instant into one, since no cut in time could divide a crowd of them."""
    folds = [
        fold.of_span(name, col(TIE)).alias(name) for name, fold in track.folds.items()
    ]
    return updates.groupBy(*track.key, SPAN, AT, ROLE).agg(
        F.max(TIE).alias(TIE), *folds
    )


def _roll_up_summary(summary: DataFrame, track: RunningSpec) -> DataFrame:
    """A summary by a finer key, folded further to the key of a track."""
    folds = [
        fold.of_span(name, col(f"_position_of_{name}")).alias(name)
        for name, fold in track.folds.items()
    ]
    return summary.groupBy(*track.key, SPAN).agg(*folds)


def _prefix_aggregates(
    summary: DataFrame, track: RunningSpec, readers: DataFrame | None = None
) -> DataFrame:
    """One row for each span, holding the folds of all earlier spans. It has no time, so it sorts first."""
    summary = summary.select(
        *track.key, SPAN, *track.folds, lit(readers is None).alias("_read")
    )
    if readers is not None:
        read = (
            readers.select(*track.key, SPAN).distinct().withColumn("_read", lit(True))
        )
        summary = summary.unionByName(read, allowMissingColumns=True)
    earlier = (
        Window.partitionBy(*track.key)
        .orderBy(SPAN, desc("_read"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.withColumns(
        {name: fold.in_order(name).over(earlier) for name, fold in track.folds.items()}
    )
    return carried.filter("_read").drop("_read").withColumn(ROLE, lit(BEFORE))


def forward_fill(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str], time: str = "ts"
) -> DataFrame:
    """Replace the nulls in each column with the key's last earlier value, however old."""
    return with_running_aggregates(
        rows,
        RunningSpec(
            key, {name: RunningAggregate("last", col(name)) for name in columns}
        ),
        time=time,
    )


def with_next_time(
    rows: DataFrame,
    key: Sequence[str],
    name: str,
    time: str = "ts",
    dense: bool = False,
) -> DataFrame:
    """Add the time of the key's next row as ``name``, null for its last."""
    following = RunningSpec(
        key, {name: RunningAggregate("max", -unix_micros(time))}, inclusive=False
    )
    found = with_running_aggregates(
        rows, following, time=time, backward=True, dense=dense
    )
    return found.withColumn(name, timestamp_micros(-col(name)))
