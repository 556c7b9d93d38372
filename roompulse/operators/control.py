"""The control loop as a batch job: slice means, comfort limits, demand and forward-filled equipment levels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from roompulse.functions import totals
from roompulse.functions.climate import required_equipment_levels
from roompulse.functions.times import MICROS, epoch_period
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.operators.slices import slice_means, to_instants
from roompulse.operators.spans import (
    SPAN,
    SPAN_ROWS,
    SPAN_ROWS_SETTING,
    repartition_by_span,
    with_overlap,
    with_sort_hash,
    within_span,
)
from roompulse.operators.timeline import forward_fill
from roompulse.schemas import (
    BUILDING,
    DEFAULT_LIMITS,
    EQUIPMENT,
    MEASURES,
    ROOM,
    SLICE_SECONDS,
)

_PERIODS_PER_SPAN = 60


def valid_commands(hvac_log: DataFrame) -> DataFrame:
    """Return logged commands with all three equipment levels; sensors ignore incomplete commands."""
    return hvac_log.filter(" AND ".join(f"{name} IS NOT NULL" for name in EQUIPMENT))


def with_comfort_ranges(df: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add each room's comfort limits, filling missing limits with defaults.

    The ranges table grows with the fleet, so Spark broadcasts it only while it is small enough.
    """
    if ranges is None:
        return df.withColumns(
            {name: lit(value) for name, value in DEFAULT_LIMITS.items()}
        )
    limits = {
        name: coalesce(name, lit(value)) for name, value in DEFAULT_LIMITS.items()
    }
    return df.join(ranges, ROOM, "left").withColumns(limits)


def with_demand(slices: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add comfort limits and the equipment levels required by each row's means; a null mean gives a null level."""
    return with_comfort_ranges(slices, ranges).withColumns(required_equipment_levels())


def forward_fill_levels(demand: DataFrame) -> DataFrame:
    """Forward-fill null equipment levels per room, with no lookback limit. Equipment starts idle."""
    return forward_fill(demand, ROOM, EQUIPMENT).fillna(0, EQUIPMENT)


def demand_at_slice_end(
    slices: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Return each slice's demand as a command timestamped at the end of the slice."""
    return with_demand(slices, ranges).select(
        *ROOM, col("slice_end").alias("ts"), *EQUIPMENT
    )


def hvac_commands(
    readings: DataFrame, ranges: DataFrame | None = None, mode: str = "fixed"
) -> DataFrame:
    """Generate one command per room and non-empty slice, even if the levels are unchanged."""
    return forward_fill_levels(demand_at_slice_end(slice_means(readings, mode), ranges))


def demand_by_margin(
    readings: DataFrame, ranges: DataFrame, margins: Sequence[int] = (-1, 0, 1, 2)
) -> DataFrame:
    """Compute each building's total demand with its comfort ranges widened by each margin."""
    # A room's limits are constant, so forward-filling means once is equivalent to filling levels for every margin.
    slices = slice_means(readings).select(*ROOM, "slice_start", *MEASURES)
    filled_slices = with_comfort_ranges(
        forward_fill(slices, ROOM, MEASURES, time="slice_start"), ranges
    )
    scenarios = [
        struct(
            lit(margin).alias("margin"),
            count("*").alias("n_slices"),
            *[
                coalesce(F.sum(level), lit(0)).alias(f"{name}_total")
                for name, level in required_equipment_levels(margin).items()
            ],
        )
        for margin in margins
    ]
    return (
        filled_slices.groupBy(*BUILDING)
        .agg(array(*scenarios).alias("scenarios"))
        .select(*BUILDING, inline("scenarios"))
    )


def with_trailing_means(
    events: DataFrame, readings: DataFrame, window_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add the means of the room's readings over ``[ts - window_seconds, ts)`` to each event.

    The window covers the tail of one fixed period and the head of the next, split at the event's offset in its
    period. Two running sums therefore replace a range join, keeping the work linear in the size of both inputs.
    Readings are pre-aggregated per timestamp and co-partitioned with the events in spans of many periods, so only
    a span's last period is shuffled twice. Events with a null room key or timestamp are dropped.
    """
    span_seconds = window_seconds * _PERIODS_PER_SPAN
    is_reading = col("_is_reading")
    span_events, reading_totals = _split_skewed_spans(
        with_overlap(events.dropna(subset=[*ROOM, "ts"]), span_seconds=span_seconds),
        with_overlap(
            to_instants(readings), look_back=window_seconds, span_seconds=span_seconds
        ),
    )
    combined = span_events.withColumn("_is_reading", lit(0)).unionByName(
        reading_totals.withColumn("_is_reading", lit(1)), allowMissingColumns=True
    )
    period = epoch_period("ts", window_seconds)
    period_offset = pmod(unix_micros("ts"), lit(window_seconds * MICROS))
    sort_key = period_offset * 2 + is_reading
    with_head_totals = _with_running_totals(
        repartition_by_span(combined, ROOM), "_head", period, sort_key
    )
    with_tail_totals = _with_running_totals(
        with_head_totals, "_tail", period + is_reading, -sort_key
    )
    sums = {
        name: col(f"_head_{name}") + col(f"_tail_{name}")
        for name in totals.TOTALS_COLUMNS
    }
    return (
        with_tail_totals.filter(is_reading == 0)
        .withColumns(sums)
        .select(*events.columns, *totals.means())
    )


def _split_skewed_spans(
    events: DataFrame, reading_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the span key of events in skewed spans, and replicate the reading totals for each salt value."""
    key = [*ROOM, SPAN]
    max_rows = int(events.sparkSession.conf.get(SPAN_ROWS_SETTING, str(SPAN_ROWS)))
    skewed_spans = find_skewed_groups(
        events.groupBy(*key).agg(count("*").alias("n")), max_rows
    )
    if skewed_spans is None:
        return events, reading_totals
    span, n_parts = col(SPAN), col("n_parts")
    return (
        with_split_count(events, skewed_spans, key, max_rows).withColumn(
            SPAN, span + pmod(xxhash64(*events.columns), n_parts)
        ),
        with_split_count(reading_totals, skewed_spans, key, max_rows).withColumn(
            SPAN, explode(sequence(span, span + n_parts - 1))
        ),
    )


def _with_running_totals(
    df: DataFrame, prefix: str, period: Column, order_by: Column
) -> DataFrame:
    """Add prefixed running totals per room and period. ``df`` must already be partitioned by span."""
    key = [*ROOM, "_period"]
    running_window = (
        within_span(key).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{prefix}_{name}": coalesce(F.sum(name).over(running_window), lit(0))
        for name in totals.TOTALS_COLUMNS
    }
    return with_sort_hash(df.withColumn("_period", period), key).withColumns(sums)


def audit_commands(
    commands: DataFrame, readings: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Compare each command with the levels that the control rule derives from the room's trailing means."""
    expected = required_equipment_levels()
    has_mismatch = reduce(
        lambda a, b: a | b, [expected[name] != col(name) for name in EQUIPMENT]
    )
    verdict = (
        when(coalesce(*MEASURES).isNull(), "no_data")
        .when(has_mismatch, "differs")
        .otherwise("match")
    )
    return with_comfort_ranges(with_trailing_means(commands, readings), ranges).select(
        "seq",
        *ROOM,
        "ts",
        *[expected[name].alias(f"expected_{name}") for name in EQUIPMENT],
        verdict.alias("verdict"),
    )
