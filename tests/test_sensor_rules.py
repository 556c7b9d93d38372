"""Check every short control event sequence, one per building, against a sequential reference state machine."""

from itertools import product

import pytest

from roompulse.operators.sensors import sensor_changes
from roompulse.streaming.tracker import ControlEvent, merge_control_events
from tests.rows import at, group_rows, table, values

CONTROL_EVENT_TEMPLATES = [
    {"kind": "on"},
    {"kind": "off"},
    {"kind": "attach", "sensor": "1", "room": "1"},
    {"kind": "attach", "sensor": "1", "room": "2"},
    {"kind": "attach", "sensor": "2", "room": "1"},
]
EVENTS = [
    {**template, "building": str(building), "seq": seq, "ts": at(seq // 2 * 3_000)}
    for building, sequence in enumerate(product(CONTROL_EVENT_TEMPLATES, repeat=5))
    for seq, template in enumerate(sequence)
]
COLUMNS = ["building", "sensor", "seq", "room", "is_on"]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    changes = []
    for ((building,), events), sensor in product(
        group_rows(EVENTS, ["building"]).items(), ["1", "2"]
    ):
        room, is_on = None, False
        for event in events:
            previous_state = room, is_on
            if event["kind"] != "attach":
                is_on = event["kind"] == "on" and room is not None
            elif event["sensor"] == sensor and not is_on:
                room = event["room"]
            if (room, is_on) != previous_state:
                changes.append((building, sensor, event["seq"], room, is_on))
    return sorted(changes)


def test_batch_changes_match_reference(spark, expected):
    assert (
        values(sensor_changes(table(spark, "control_events", EVENTS)), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize(
    "batches", ["01 234", "012 34", "4 3 2 1 0", "024 13", "34 01 2 2"]
)
def test_incremental_changes_match_reference_in_any_arrival_order(expected, batches):
    changelog = {}
    for (building,), rows in group_rows(EVENTS, ["building"]).items():
        events = [
            ControlEvent(
                row["seq"] // 2,
                row["seq"],
                row["kind"],
                row.get("sensor"),
                row.get("room"),
            )
            for row in rows
        ]
        event_history, sensor_states = [], {}
        for batch in batches.split():
            upserts, retractions = merge_control_events(
                event_history, sensor_states, {events[int(seq)] for seq in batch}
            )
            changelog |= {
                (building, change.sensor, change.seq): (change.room, change.is_on)
                for change in upserts
            }
            for change in retractions:
                del changelog[building, change.sensor, change.seq]
    assert sorted(key + state for key, state in changelog.items()) == expected
