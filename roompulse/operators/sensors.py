"""Derive each sensor's room and on/off state from operator control events.

A sensor is initially off and has no room. ``attach`` assigns a room, but only while the sensor is off. Switch
events (``on`` and ``off``) target a whole building: ``on`` applies to sensors that have a room, and ``off``
preserves room assignments.

No sequential replay is needed. A sensor's first attach always succeeds, so it is on if and only if the
building's latest switch event is an ``on`` that came after that attach.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)

from roompulse.functions.times import MICROS, floor_div, micros_between, seconds_between
from roompulse.operators.runs import find_runs
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
    with_next_time,
)
from roompulse.schemas import (
    BUILDING,
    DEFAULT_HUMIDITY,
    DEFAULT_TEMPERATURE,
    EQUIPMENT,
    REPORT_SECONDS,
    ROOM,
    SENSOR,
)
from roompulse.sources.folders import saved

# Approximate number of sensors per task when fanning out a building's switch events.
SENSORS_PER_SALT_BUCKET = 256

# Sentinel end time for open-ended intervals: the last second of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799


def _is_attach() -> Column:
    return (
        (col("kind") == "attach") & col("sensor").isNotNull() & col("room").isNotNull()
    )


def _is_switch() -> Column:
    return col("kind").isin("on", "off")


def _fan_out_switches(switches: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join switch events to their building's sensors, salting large buildings to spread them across tasks."""
    switches = switches.drop("sensor").withColumn("room", lit(None).cast("string"))
    skewed_buildings = find_skewed_groups(
        sensors.groupBy(*BUILDING).agg(count("*").alias("n")), SENSORS_PER_SALT_BUCKET
    )
    if skewed_buildings is None:
        return switches.join(sensors, BUILDING)

    # The output is far larger than the input, so partitions must not be coalesced based on input size.
    n_partitions = int(sensors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_key = [*BUILDING, "lane"]
    n_buckets = col("n_parts")

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = with_split_count(
            df, skewed_buildings, BUILDING, SENSORS_PER_SALT_BUCKET
        ).withColumn("lane", salt)
        return salted.drop("n_parts").repartition(n_partitions, *join_key)

    replicated_switches = repartition_with_salt(
        switches, explode(sequence(lit(0), n_buckets - 1))
    )
    return replicated_switches.join(
        repartition_with_salt(sensors, pmod(xxhash64("sensor"), n_buckets)), join_key
    ).drop("lane")


def events_per_sensor(control: DataFrame) -> DataFrame:
    """Return all attach events, plus a copy of each switch event for every sensor ever attached in its building."""
    attaches = control.filter(_is_attach())
    switches = _fan_out_switches(
        control.filter(_is_switch()), attaches.select(*SENSOR).distinct()
    )
    return attaches.unionByName(switches).select(*SENSOR, "seq", "ts", "kind", "room")


def _with_latest_switch(control: DataFrame) -> DataFrame:
    """Return attach and switch events with their building's most recent preceding ``switch``."""
    latest_switch = RunningAggregate(
        "last",
        when(_is_switch(), struct("kind", struct("ts", "seq").alias("position"))),
    )
    events = control.filter(_is_attach() | _is_switch()).select(
        "seq", *SENSOR, "ts", "kind", "room"
    )
    return saved(
        with_running_aggregates(
            events,
            RunningSpec(BUILDING, {"switch": latest_switch}, inclusive=False),
            dense=True,
        )
    )


def _first_attaches(events: DataFrame) -> DataFrame:
    """Return the positions of each sensor's ``first_attach`` and of the preceding switch (``came_after``)."""
    position = struct("ts", "seq")
    aggregates = [
        F.min(position).alias("first_attach"),
        min_by("switch.position", position).alias("came_after"),
    ]
    return saved(events.filter(_is_attach()).groupBy(*SENSOR).agg(*aggregates))


def _was_on() -> Column:
    """Check whether the sensor was on immediately before the event."""
    return coalesce(
        (col("switch.kind") == "on") & (col("switch.position") > col("first_attach")),
        lit(False),
    )


def effective_orders(control: DataFrame) -> DataFrame:
    """Return each sensor's accepted attaches and the switches that toggled it, with the resulting ``is_on``.

    Only attaches have a ``room``. Operators that take ``state_events`` accept this output or that of
    ``sensor_changes``.
    """
    events = _with_latest_switch(control)
    sensors = _first_attaches(events)
    turns_on = col("kind") == "on"
    follows_on = col("switch.kind").eqNullSafe("on")
    attaches = events.filter(_is_attach()).join(sensors, SENSOR).filter(~_was_on())

    candidate_toggles = _fan_out_switches(
        events.filter(_is_switch() & (turns_on != follows_on)), sensors
    )
    toggles = candidate_toggles.filter(
        (struct("ts", "seq") > col("first_attach")) & (turns_on != _was_on())
    )
    # A repeated ``on`` affects only the sensors first attached since the previous ``on``.
    repeated_on_events = events.filter(turns_on & follows_on).withColumn(
        "came_after", col("switch.position")
    )
    new_activations = repeated_on_events.drop("sensor", "room").join(
        sensors, [*BUILDING, "came_after"]
    )

    applied_events = attaches.unionByName(toggles).unionByName(
        new_activations, allowMissingColumns=True
    )
    return applied_events.select(
        *SENSOR, "seq", "ts", "kind", "room", turns_on.alias("is_on")
    )


def sensor_changes(control: DataFrame) -> DataFrame:
    """Return the events that changed a sensor's state, with ``kind`` and the resulting ``room`` and ``is_on``."""
    previous_room_spec = RunningSpec(
        SENSOR, {"room_before": RunningAggregate("last", col("room"))}, inclusive=False
    )
    return (
        with_running_aggregates(saved(effective_orders(control)), previous_room_spec)
        .filter(_is_switch() | ~col("room").eqNullSafe(col("room_before")))
        .withColumn("room", coalesce("room", "room_before"))
        .drop("room_before")
    )


def state_intervals(changes: DataFrame) -> DataFrame:
    """Return each sensor state with its validity interval. ``valid_to`` is null for the current state."""
    return with_next_time(changes, SENSOR, "valid_to").select(
        *SENSOR, "seq", "room", "is_on", col("ts").alias("valid_from"), "valid_to"
    )


def find_ignored_attaches(control: DataFrame) -> DataFrame:
    """Return ignored attaches, with the room the sensor kept and the time the same attach later succeeded."""
    events = _with_latest_switch(control)
    attaches = events.filter(_is_attach()).join(_first_attaches(events), SENSOR)
    attaches = saved(
        attaches.select(*SENSOR, "seq", "ts", "room", _was_on().alias("was_on"))
    )
    is_accepted = ~col("was_on")
    with_kept_room = with_running_aggregates(
        attaches,
        RunningSpec(
            SENSOR,
            {"kept_room": RunningAggregate("last", when(is_accepted, col("room")))},
        ),
    )
    resolution_spec = RunningSpec(
        [*SENSOR, "room"],
        {"resolved_ts": RunningAggregate("last", when(is_accepted, col("ts")))},
    )
    return (
        with_running_aggregates(saved(with_kept_room), resolution_spec, backward=True)
        .filter("was_on")
        .select(
            "seq",
            *SENSOR,
            "ts",
            col("room").alias("wanted_room"),
            "kept_room",
            "resolved_ts",
        )
    )


def with_sensor_state(readings: DataFrame, state_events: DataFrame) -> DataFrame:
    """Add the sensor's ``attached_room`` and ``is_on`` as of each row's ``ts``, including events at that time."""
    state_aggregates = {
        "attached_room": RunningAggregate("last", col("room")),
        "is_on": RunningAggregate("last", col("is_on")),
    }
    return with_running_aggregates(
        readings, RunningSpec(SENSOR, state_aggregates, source=state_events), dense=True
    ).fillna(False, ["is_on"])


def located_readings(readings: DataFrame, state_events: DataFrame) -> DataFrame:
    """Return readings taken while the sensor was on, with both the reported and the attached room."""
    active_readings = with_sensor_state(
        readings.select("seq", *SENSOR, "ts", "room"), state_events
    ).filter("is_on")
    room_matches = col("room") == col("attached_room")
    return active_readings.select(
        "seq",
        *SENSOR,
        "ts",
        col("room").alias("reported_room"),
        "attached_room",
        room_matches.alias("room_matches"),
    )


def readings_while_off(readings: DataFrame, state_events: DataFrame) -> DataFrame:
    """Return unexpected readings from sensors that were ``off`` or ``unattached``."""
    columns = ["seq", *ROOM, "sensor", "ts"]
    reason = when(col("attached_room").isNull(), "unattached").otherwise("off")
    inactive_readings = with_sensor_state(
        readings.select(columns), state_events
    ).filter(~col("is_on"))
    return inactive_readings.select(*columns, reason.alias("reason"))


def _active_count_deltas(state_events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-zero net changes (``step``) in the number of active sensors per key and timestamp."""
    delta = F.sum(when(col("is_on"), 1).otherwise(-1)).alias("step")
    return (
        state_events.filter(_is_switch())
        .groupBy(*key, "ts")
        .agg(delta)
        .filter(col("step") != 0)
    )


def room_coverage(changes: DataFrame) -> DataFrame:
    """Return the intervals in which a room had a constant, positive number of active sensors."""
    counts = with_running_aggregates(
        _active_count_deltas(changes, ROOM),
        RunningSpec(ROOM, {"n_sensors": RunningAggregate("sum", col("step"))}),
    )
    return find_runs(counts, ROOM, ["n_sensors"], keep=col("n_sensors") > 0).select(
        *ROOM,
        col("start_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        "n_sensors",
    )


def delivery_rates(readings: DataFrame, state_events: DataFrame) -> DataFrame:
    """Compare each sensor's count of distinct reading timestamps while on with the expected count."""
    latest_ts = readings.agg(F.max("ts")).scalar()
    remaining_micros = greatest(micros_between("ts", "newest"), lit(0))
    uptime_delta = (
        when(col("kind") == "on", remaining_micros)
        .when(col("kind") == "off", -remaining_micros)
        .otherwise(0)
    )
    uptime = (
        state_events.withColumn("newest", latest_ts)
        .groupBy(*SENSOR)
        .agg(
            F.sum(uptime_delta.cast("decimal(20, 0)")).cast("bigint").alias("on_micros")
        )
    )
    received = (
        with_sensor_state(readings.select("seq", *SENSOR, "ts"), state_events)
        .filter("is_on")
        .groupBy(*SENSOR)
        .agg(count_distinct("ts").alias("n_received"))
    )
    n_expected = floor_div(col("on_micros"), REPORT_SECONDS * MICROS)
    n_received = coalesce("n_received", lit(0))
    return uptime.join(received, SENSOR, "left").select(
        *SENSOR,
        (col("on_micros") / MICROS).alias("on_s"),
        n_expected.alias("n_expected"),
        n_received.alias("n_received"),
        try_divide(n_received, n_expected).alias("delivery_rate"),
    )


def find_outages(
    readings: DataFrame,
    state_events: DataFrame,
    longer_than_seconds: int = 3 * REPORT_SECONDS,
) -> DataFrame:
    """Find long gaps between a sensor's readings during which it was continuously on."""
    previous_reading_spec = RunningSpec(
        SENSOR, {"last_ts": RunningAggregate("max", col("ts"))}, inclusive=False
    )
    switch_aggregates = {
        "on_ts": RunningAggregate("max", when(col("step") > 0, col("ts"))),
        "switch_ts": RunningAggregate("max", col("ts")),
    }
    continuously_on = (col("on_ts") == col("switch_ts")) & (
        col("on_ts") <= col("last_ts")
    )
    switch_spec = RunningSpec(
        SENSOR, switch_aggregates, source=_active_count_deltas(state_events, SENSOR)
    )
    return (
        with_running_aggregates(
            readings.select("seq", *SENSOR, "ts"),
            previous_reading_spec,
            switch_spec,
            dense=True,
        )
        .filter(
            (micros_between("last_ts", "ts") > longer_than_seconds * MICROS)
            & continuously_on
        )
        .select(
            *SENSOR,
            "last_ts",
            col("ts").alias("next_ts"),
            seconds_between("last_ts", "ts").alias("gap_s"),
        )
    )


def _summarise_received_messages(
    on_periods: DataFrame,
    messages: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return the message count (``n``) and ``last`` message for the sensor's key in each period it was on.

    Both are derived from the running count and latest message just before the period's start and end,
    which avoids joining each sensor to every message it received.
    """
    period_key = [*key, "valid_from", "valid_to"]
    endpoints = (
        on_periods.select(period_key)
        .distinct()
        .withColumn("ts", explode(array("valid_from", "valid_to")))
    )
    running_aggregates = {
        "n": RunningAggregate("sum", lit(1)),
        "last": RunningAggregate("last", struct("ts", "seq", *fields)),
    }
    is_end = col("ts") == col("valid_to")
    running_count = coalesce("n", lit(0))
    per_period = (
        with_running_aggregates(
            endpoints,
            RunningSpec(key, running_aggregates, source=messages, inclusive=False),
            dense=True,
        )
        .groupBy(period_key)
        .agg(
            F.sum(when(is_end, running_count).otherwise(-running_count)).alias("n"),
            F.max(when(col("last.ts") >= col("valid_from"), col("last"))).alias("last"),
        )
    )
    return on_periods.join(per_period, period_key).select(*SENSOR, "n", "last")


def latest_sensor_settings(
    changes: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return each sensor's final settings. Sensors receive weather reports and room commands only while on."""
    states = saved(state_intervals(changes))
    on_periods = (
        states.filter("is_on")
        .withColumn(
            "valid_to", coalesce("valid_to", timestamp_seconds(lit(_MAX_EPOCH_SECONDS)))
        )
        .filter(col("valid_from") < col("valid_to"))
    )
    report_summary = _summarise_received_messages(
        on_periods, reports, BUILDING, ["tempc", "humidity"]
    ).toDF(*SENSOR, "n_reports", "report")
    command_summary = _summarise_received_messages(
        on_periods, commands, ROOM, EQUIPMENT
    ).toDF(*SENSOR, "n_commands", "command")
    counts = {name: F.sum(name).alias(name) for name in ("n_reports", "n_commands")}
    received = (
        report_summary.unionByName(command_summary, allowMissingColumns=True)
        .groupBy(*SENSOR)
        .agg(
            F.max("report").alias("report"),
            F.max("command").alias("command"),
            *counts.values(),
        )
    )
    final_states = states.filter(col("valid_to").isNull())
    return final_states.join(received, SENSOR, "left").select(
        *SENSOR,
        "room",
        "is_on",
        coalesce("report.tempc", lit(DEFAULT_TEMPERATURE).cast("float")).alias("tempc"),
        coalesce("report.humidity", lit(DEFAULT_HUMIDITY).cast("float")).alias(
            "outdoor_humidity"
        ),
        *[coalesce(f"command.{name}", lit(0)).alias(name) for name in EQUIPMENT],
        *[coalesce(name, lit(0)).alias(name) for name in counts],
    )
