"""Per-room decisions on a stream of typed readings: equipment commands on fixed slices, and comfort alerts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.climate import MAX_LEVEL
from roompulse.functions.times import MINUTE
from roompulse.schemas import (
    EQUIPMENT,
    EQUIPMENT_FIELDS,
    ROOM,
    ROOM_FIELDS,
    SLICE_SECONDS,
)
from roompulse.sources.sinks import Destination
from roompulse.streaming.state import (
    CONTROL_DELAY_SECONDS,
    TimeSliceRule,
    evaluate_time_slices,
)

COMMANDS = "commands"
COMMAND_SCHEMA = f"{ROOM_FIELDS}, ts timestamp, {EQUIPMENT_FIELDS}"

ALERTS = "alerts"
ALERT_SCHEMA = f"{ROOM_FIELDS}, ts timestamp, previous_status string, status string, temperature double"

# A room must be this many degrees outside its range to raise an alert, and back inside to clear it.
DEAD_BAND = 1.0
_STATUSES = ["cold", "hot", "ok"]


def control_rule(anchored: bool) -> TimeSliceRule:
    """Build the actuator rule: one equipment level per whole unit beyond a limit.

    The previous level is carried forward while the measurement is missing.
    """
    return TimeSliceRule(
        SLICE_SECONDS,
        anchored,
        _compute_equipment_levels,
        EQUIPMENT_FIELDS,
        dict.fromkeys(EQUIPMENT, 0),
    )


def start_fixed_slice_commands(
    readings: DataFrame,
    ranges: DataFrame | None,
    destination: Destination,
    delay_seconds: int = CONTROL_DELAY_SECONDS,
) -> StreamingQuery:
    """Append a command for every room and fixed slice, matching the output of a replay of the readings."""
    n_buckets = destination.n_buckets(readings.sparkSession)
    slices = evaluate_time_slices(
        readings, ranges, control_rule(anchored=False), n_buckets, delay_seconds
    )
    return destination.append(slices.select(*ROOM, "ts", *EQUIPMENT), COMMANDS)


def start_comfort_alerts(
    readings: DataFrame,
    ranges: DataFrame | None,
    destination: Destination,
    delay_seconds: int = CONTROL_DELAY_SECONDS,
) -> StreamingQuery:
    """Append each room's transitions between ``ok``, ``cold`` and ``hot``, based on per-minute mean temperature."""
    rule = TimeSliceRule(
        MINUTE,
        False,
        _classify_comfort_status,
        "status int",
        {"status": _STATUSES.index("ok")},
    )
    minute_slices = evaluate_time_slices(
        readings,
        ranges,
        rule,
        destination.n_buckets(readings.sparkSession),
        delay_seconds,
    )
    status_labels = [
        get(lit(_STATUSES), name).alias(name) for name in ("previous_status", "status")
    ]
    transitions = minute_slices.where("status != previous_status").select(
        *ROOM, "ts", *status_labels, "temperature"
    )
    return destination.append(transitions, ALERTS)


def _compute_equipment_levels(slices: pd.DataFrame) -> pd.DataFrame:
    excess = {
        "heating": slices["temperature_min"] - slices["temperature"],
        "cooling": slices["temperature"] - slices["temperature_max"],
        "ventilation": slices["humidity"] - slices["humidity_max"],
    }
    return np.floor(pd.DataFrame(excess)).clip(0, MAX_LEVEL)


def _classify_comfort_status(minutes: pd.DataFrame) -> pd.DataFrame:
    mean, low, high = (
        minutes[name] for name in ("temperature", "temperature_min", "temperature_max")
    )
    conditions = [
        mean <= low - DEAD_BAND,
        mean >= high + DEAD_BAND,
        mean.between(low, high),
    ]
    return pd.DataFrame(
        {"status": np.select(conditions, range(len(_STATUSES)), np.nan)}
    )
