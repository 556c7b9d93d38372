"""Tests for ingesting the central key-value feed and controlling rooms from out-of-order deliveries."""

import math
from statistics import fmean

import pytest

from roompulse.operators.messages import validate_feed, parse_local_measures
from roompulse.plans import streams
from roompulse.schemas import DEFAULT_LIMITS, EQUIPMENT, ROOM
from roompulse.sources.folders import Folder
from roompulse.sources.tables import read_table
from roompulse.streaming.controller import LATE_MESSAGES
from tests.rows import at, group_rows, records, values, write_tables

TOPIC_PREFIX = b"area/a/building/007/"
SLICE, DELAY = at(5) - at(0), at(10) - at(0)

# Synthetic records, including malformed ones: key, value, and the expected (building, topic, payload, reason).
FEED_CASES = [
    (
        TOPIC_PREFIX + b"weather",
        b" {not json\n",
        ("007", "weather", " {not json\n", None),
    ),
    (TOPIC_PREFIX + b"sensors/on\n", None, ("007", "sensors/on\n", None, None)),
    (TOPIC_PREFIX, b"", ("007", "", "", None)),
    (
        TOPIC_PREFIX + TOPIC_PREFIX + b"x",
        b"1",
        ("007", "area/a/building/007/x", "1", None),
    ),
    (TOPIC_PREFIX + b"weather", b"\xc3", (None, None, None, "bad_value")),
    (TOPIC_PREFIX + b"\xff", b"\xc3", (None, None, None, "bad_key")),
    (b"area/a/building/007", b"1", (None, None, None, "bad_key")),
    (b"area//building/007/x", b"1", (None, None, None, "bad_key")),
    (b"\n" + TOPIC_PREFIX, b"1", (None, None, None, "bad_key")),
    (None, b"1", (None, None, None, "bad_key")),
]


def test_feed_is_ingested_or_quarantined_one_file_per_batch_across_restart(
    spark, tmp_path
):
    feed = [
        {"seq": seq, "msg_key": key, "msg_value": value}
        for seq, (key, value, _) in enumerate(FEED_CASES)
    ]
    write_tables(tmp_path, {"broker_feed": feed[::3]})
    for batch in (feed[1::3], feed[2::3]):
        data_dir = write_tables(tmp_path, {"broker_feed": batch})
        result = streams.stream_ingest_broker_feed(
            spark, data_dir, str(tmp_path), {"maxFilesPerTrigger": "1"}
        )
    actual = values(result, "seq", "building", "topic", "payload", "reason")
    assert actual == [
        (seq, *expected) for seq, (_, _, expected) in enumerate(FEED_CASES)
    ]
    assert len(list(tmp_path.glob("_checkpoints/feed/commits/[0-9]"))) == 3
    quarantined = values(
        spark.read.parquet(str(tmp_path / "quarantine")), "seq", "msg_key", "msg_value"
    )
    assert quarantined == [
        (seq, key, value)
        for seq, (key, value, expected) in enumerate(FEED_CASES)
        if expected[-1]
    ]


def compute_reference_commands(
    measures: list[dict], ranges: list[dict]
) -> tuple[list[tuple], set[int]]:
    """Return the expected commands and the ``seq`` values of late measurements."""
    watermark, late_seqs = at(-(10**9)), set()
    for _, delivery in sorted(group_rows(measures, ["delivery"]).items()):
        late_seqs |= {row["seq"] for row in delivery if row["ts"] <= watermark}
        watermark = max(watermark, max(row["ts"] for row in delivery) - DELAY)

    commands = []
    on_time = sorted(
        (row for row in measures if row["seq"] not in late_seqs),
        key=lambda row: row["ts"],
    )
    for room, rows in group_rows(on_time, ROOM).items():
        [limits] = group_rows(ranges, ROOM).get(room, [{}])
        min_temp, max_temp, max_humidity = (
            default if limits.get(name) is None else limits[name]
            for name, default in DEFAULT_LIMITS.items()
        )
        excess = [0, 0, 0]
        while rows and (end := rows[0]["ts"] + SLICE) <= watermark:
            window_rows, rows = [row for row in rows if row["ts"] < end], [
                row for row in rows if row["ts"] >= end
            ]
            if temperatures := [
                row["temperature"]
                for row in window_rows
                if row["temperature"] is not None
            ]:
                excess[:2] = (
                    min_temp - fmean(temperatures),
                    fmean(temperatures) - max_temp,
                )
            if humidities := [
                row["humidity"] for row in window_rows if row["humidity"] is not None
            ]:
                excess[2] = fmean(humidities) - max_humidity
            levels = [min(max(math.floor(value), 0), 2**31 - 1) for value in excess]
            commands.append(
                (*room, (end - at(0)).total_seconds(), len(window_rows), *levels)
            )
    return sorted(commands), late_seqs


def test_out_of_order_records_are_aggregated_or_routed_to_late_sink_across_restart(
    spark, awkward, awkward_dir, tmp_path
):
    original_move_to = Folder.move_to

    def fail_before_third_delivery(folder, target):
        if target.path.endswith("inbox/2"):
            raise OSError("stopped")
        original_move_to(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_before_third_delivery)
        streams.stream_controller_stragglers(spark, awkward_dir, str(tmp_path))
    result = streams.stream_controller_stragglers(spark, awkward_dir, str(tmp_path))

    measures = records(
        parse_local_measures(
            validate_feed(read_table(spark, awkward_dir, "broker_feed")), ["delivery"]
        )
    )
    expected_commands, late_seqs = compute_reference_commands(
        measures, awkward["comfort_ranges"]
    )
    assert values(result, *ROOM, "ts", "n_messages", *EQUIPMENT) == expected_commands
    expected_late = sorted(
        (row["seq"], row["msg_key"], row["msg_value"])
        for row in awkward["broker_feed"]
        if row["seq"] in late_seqs
    )
    assert (
        expected_late
        and values(
            spark.read.parquet(str(tmp_path / LATE_MESSAGES)),
            "seq",
            "msg_key",
            "msg_value",
        )
        == expected_late
    )
