"""Heating, cooling and ventilation activity metrics derived from published commands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from roompulse.functions.times import (
    DAY,
    MICROS,
    micros_between,
    round_down,
    seconds_between,
    utc_date,
)
from roompulse.operators.runs import find_runs
from roompulse.operators.spans import repartition_by_span, with_overlap, within_span
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
    with_next_time,
)
from roompulse.schemas import BUILDING, EQUIPMENT, ROOM
from roompulse.sources.folders import saved


def setting_intervals(commands: DataFrame) -> DataFrame:
    """Collapse each run of identical commands in a room into one interval, valid until the next run starts."""
    return find_runs(commands, ROOM, EQUIPMENT, dense=True).select(
        col("start_seq").alias("seq"),
        *ROOM,
        col("start_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        *EQUIPMENT,
        col("n_rows").alias("n_commands"),
    )


def daily_effort(commands: DataFrame) -> DataFrame:
    """Sum level times seconds per room and date. A command applies until the next; the last has zero duration."""
    start = unix_micros("ts")
    end = unix_micros("until")
    midnight = col("midnight")
    day_micros = DAY * MICROS
    duration = least(end, midnight + day_micros) - greatest(start, midnight)
    effort_aggregates = [
        (F.sum(greatest(name, lit(0)) * duration.cast("double")) / MICROS).alias(
            f"{name}_effort"
        )
        for name in EQUIPMENT
    ]
    return (
        with_next_time(commands, ROOM, "until", dense=True)
        .filter(end > start)
        .withColumn(
            "midnight",
            explode(sequence(round_down(start, day_micros), end - 1, lit(day_micros))),
        )
        .groupBy(*ROOM, utc_date(timestamp_micros(midnight)).alias("utc_date"))
        .agg(
            (F.sum(duration) / MICROS).alias("held_s"),
            (
                F.sum(when(greatest(*EQUIPMENT) <= 0, duration).otherwise(0)) / MICROS
            ).alias("idle_s"),
            *effort_aggregates,
        )
    )


def run_cycles(commands: DataFrame) -> DataFrame:
    """Return each equipment run cycle with its peak level and preceding idle time."""
    # Most commands leave the on/off state unchanged, so collapse them before the unpivot triples the row count.
    flags = {f"{name}_runs": col(name) > 0 for name in EQUIPMENT}
    state_runs = find_runs(
        commands.withColumns(flags),
        ROOM,
        list(flags),
        dict.fromkeys(EQUIPMENT, F.max),
        dense=True,
    )
    levels = (
        state_runs.withColumnsRenamed({"start_ts": "ts", "start_seq": "seq"})
        .unpivot(["seq", *ROOM, "ts"], EQUIPMENT, "equipment", "peak_level")
        .withColumn("is_running", col("peak_level") > 0)
    )
    equipment_key = [*ROOM, "equipment"]
    cycles = find_runs(
        levels,
        equipment_key,
        ["is_running"],
        {"peak_level": F.max},
        keep=col("is_running"),
    ).select(
        *equipment_key,
        col("start_seq").alias("seq"),
        "start_ts",
        col("next_ts").alias("stop_ts"),
        "peak_level",
    )
    last_stop_spec = RunningSpec(
        equipment_key,
        {"last_stop": RunningAggregate("max", col("stop_ts"))},
        inclusive=False,
    )
    return (
        with_running_aggregates(saved(cycles), last_stop_spec, time="start_ts")
        .withColumn("rest_s", seconds_between("last_stop", "start_ts"))
        .withColumnRenamed("seq", "start_seq")
        .drop("last_stop")
    )


def conflict_periods(commands: DataFrame) -> DataFrame:
    """Find periods of simultaneous heating and cooling in a building, in the same room or different rooms."""
    modes = ["heating", "cooling"]
    active_flags = commands.select(
        "seq", *ROOM, "ts", *[(col(mode) > 0).cast("int").alias(mode) for mode in modes]
    )
    lag_spec = RunningSpec(
        ROOM,
        {f"was_{mode}": RunningAggregate("last", col(mode)) for mode in modes},
        inclusive=False,
    )
    deltas = {mode: col(mode) - coalesce(f"was_{mode}", lit(0)) for mode in modes}
    building_deltas = (
        with_running_aggregates(active_flags, lag_spec, dense=True)
        .filter((deltas["heating"] != 0) | (deltas["cooling"] != 0))
        .groupBy(*BUILDING, "ts")
        .agg(*[F.sum(deltas[mode]).alias(mode) for mode in modes])
    )
    active_room_counts = with_running_aggregates(
        saved(building_deltas),
        RunningSpec(
            BUILDING, {mode: RunningAggregate("sum", col(mode)) for mode in modes}
        ),
    )
    flagged = active_room_counts.withColumn("in_conflict", least(*modes) > 0)
    return find_runs(
        flagged,
        BUILDING,
        ["in_conflict"],
        dict.fromkeys(modes, F.max),
        keep=col("in_conflict"),
    ).select(
        *BUILDING,
        "start_ts",
        col("next_ts").alias("end_ts"),
        *[col(mode).alias(f"max_{mode}_rooms") for mode in modes],
    )


def response_times(
    readings: DataFrame, commands: DataFrame, timeout_seconds: int = 10
) -> DataFrame:
    """Count readings followed by a command within the timeout and summarize their latency, per room and date."""
    reading_counts = readings.groupBy(*ROOM, "ts").agg(count("*").alias("n"))
    responses = commands.select(*ROOM, "ts", col("ts").alias("answer_ts")).distinct()
    combined = with_overlap(
        reading_counts.unionByName(responses, allowMissingColumns=True),
        look_ahead=timeout_seconds,
        span_seconds=60 * timeout_seconds,
    )
    lookahead_window = (
        within_span(ROOM)
        .orderBy(desc("ts"), desc("n"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latency = when(col("wait") <= timeout_seconds * MICROS, col("wait"))
    n = col("n")
    n_answered = F.sum(when(latency.isNotNull(), n).otherwise(0))
    return (
        repartition_by_span(combined, ROOM)
        .withColumn(
            "wait", micros_between("ts", F.min("answer_ts").over(lookahead_window))
        )
        .filter(col("is_own") & n.isNotNull())
        .groupBy(*ROOM, utc_date("ts").alias("utc_date"))
        .agg(
            F.sum(n).alias("n_readings"),
            n_answered.alias("n_answered"),
            (try_divide(F.sum(latency.cast("double") * n), n_answered) / MICROS).alias(
                "mean_wait_s"
            ),
            (F.max(latency) / MICROS).alias("max_wait_s"),
        )
    )
