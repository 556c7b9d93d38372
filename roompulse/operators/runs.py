"""Gaps-and-islands detection: maximal runs of consecutive rows with matching values.

The first pass finds runs within each span of a key's history. Only a span's first and last runs can cross its
boundaries, so only those are grouped across the whole key, in a second pass that applies the same rule.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from roompulse.functions.times import MICROS, micros_between
from roompulse.operators.spans import (
    SPAN,
    TIE,
    Timeline,
    repartition_by_span,
    within_span,
)


def find_runs(
    df: DataFrame,
    key: Sequence[str],
    match_cols: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]] | None = None,
    max_gap_seconds: int | None = None,
    keep: Column | None = None,
    dense: bool = False,
) -> DataFrame:
    """Find each key's runs of consecutive rows, ordered by ``(ts, seq)``, with equal values in ``match_cols``.

    Each run has ``start_ts``, ``start_seq``, ``last_ts``, ``n_rows`` and ``next_ts``, the timestamp of the next
    row. ``aggregates`` maps additional columns to ``F.sum``, ``F.min`` or ``F.max``. A gap longer than
    ``max_gap_seconds`` ends a run, and ``keep`` filters the runs. ``dense`` counts the rows in order to split
    skewed hours and bound the number of rows per task.
    """
    rule = _RunRule(key, match_cols, aggregates or {}, max_gap_seconds)
    keep = lit(True) if keep is None else keep
    timeline = Timeline(key).fitted_to(df) if dense else Timeline(key)
    n_rows = df.count() if dense else 0
    single_row_runs = repartition_by_span(timeline.place(df), key, n_rows).withColumns(
        {
            "start_ts": col("ts"),
            "start_seq": col(TIE),
            "last_ts": col("ts"),
            "n_rows": lit(1),
            "next_ts": lit(None).cast("timestamp"),
        }
    )
    at_boundary = col("_is_first") | col("next_ts").isNull()
    span_runs = rule.join_neighbours(single_row_runs).filter(at_boundary | keep)
    regrouped_runs = repartition_by_span(
        span_runs.withColumn(SPAN, when(~at_boundary, col(SPAN))), key, n_rows
    )
    return rule.join_neighbours(regrouped_runs).filter(keep).drop(SPAN, "_is_first")


@dataclass(frozen=True)
class _RunRule:
    key: Sequence[str]
    same: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]]
    max_gap_seconds: int | None

    def join_neighbours(self, partial_runs: DataFrame) -> DataFrame:
        """Merge adjacent partial runs within each span. A run with a non-null ``next_ts`` is already closed."""
        window = within_span(self.key).orderBy("start_ts", "start_seq")
        open_end = when(col("next_ts").isNull(), col("last_ts")).alias("open_end")
        neighbour_cols = {
            "_before": lag(struct(open_end, *self.same)).over(window),
            "next_ts": coalesce("next_ts", lead("start_ts").over(window)),
        }
        is_run_start = ~self._continues(col("_before"))
        return (
            partial_runs.withColumns(neighbour_cols)
            .withColumn(
                "_run",
                count_if(is_run_start).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*self.key, SPAN, "_run", *self.same)
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max(when(is_run_start, col("start_seq"))).alias("start_seq"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_rows").alias("n_rows"),
                when(bool_and(col("next_ts").isNotNull()), F.max("next_ts")).alias(
                    "next_ts"
                ),
                bool_or(col("_before").isNull()).alias("_is_first"),
                *[agg_fn(name).alias(name) for name, agg_fn in self.aggregates.items()],
            )
            .drop("_run")
        )

    def _continues(self, previous: Column) -> Column:
        continues_run = previous["open_end"].isNotNull()
        for name in self.same:
            continues_run &= previous[name].eqNullSafe(col(name))
        if self.max_gap_seconds is not None:
            continues_run &= (
                micros_between(previous["open_end"], "start_ts")
                <= self.max_gap_seconds * MICROS
            )
        return continues_run
