"""Tests for topic and payload parsing. All malformed or corrupted messages here are synthetic."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, date_trunc

from roompulse.functions import payloads, topics
from roompulse.operators import messages, traffic
from roompulse.plans.messages import export_readings_as_messages
from roompulse.schemas import ROOM, TABLES
from roompulse.sources.sinks import as_kafka_records
from roompulse.sources.tables import from_kafka_records, read_table
from tests.awkward_fleet import EDGE_CASE_PAYLOADS
from tests.compare import assert_same_rows
from tests.rows import at, records, table, values

MESSAGE_KEY = b"area/a/building/b/room/1/sensor/2/measure"

TRICKY_PAYLOADS = [
    '{"temperature":1}],"x":[1',
    '{"temperature":1},{"end":"end"}]}',
    '{}],"items":[{"temperature":1}',
    '1,"end"]}',
    '{"temperature":1}{"temperature":2}',
    '{"temper\\u0061ture":2.5}',
    '{" temperature":2.5,"end":"end","corrupt":"x"}',
    '{"note":"\\"temperature\\":3","mytemperature":4}',
    '{"mytemperature":4,"temperatures":5}',
    '{"temperature":2.5,"temperature":null}',
    '{"temperature":{"a":1,"a":2},"timestamp":9223372036854775807}',
    '{"temperature":1e400,"timestamp":9223372036854775808}',
    '{"temperature":3.4e38,"timestamp":-0}',
    '{"temperature":' + "9" * 45 + ',"timestamp":1e0}',
    '{"temperature":01}',
    '{"temperature":1.}',
    '{"note":"line\nbreak"}',
    '{"note":"\\x"}',
    '{"temperature":1 /* comment */}',
    '\ufeff{"temperature":1}',
    '{"pad":"' + '\\"x' * 100_000,
    '{"pad":"' + '\\"x' * 100_000 + '","temperature":7}',
    '{"pad":"' + "x" * 100_000 + '","temperature":7}',
]


def generate_mutated_payloads(count: int) -> list[str]:
    """Fuzz valid payloads by inserting, replacing or deleting a few characters."""
    rng = random.Random(1)
    seeds = [
        '{"humidity":41.5,"temperature":-20.25,"timestamp":170}',
        '{"a":[1,{"b":"c\\"d"}], "temperature":2e1}',
    ]
    texts = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ .-+e0n\t'])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def parse_with_python(text: str | None) -> dict:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return {
            "is_json": False,
            "is_object": False,
            "temperature": None,
            "timestamp": None,
        }
    fields = value if isinstance(value, dict) else {}
    temperature = fields.get("temperature")
    timestamp = fields.get("timestamp")
    fits_float32 = type(temperature) in (int, float) and abs(temperature) <= float(
        np.finfo(np.float32).max
    )
    return {
        "is_json": True,
        "is_object": isinstance(value, dict),
        "temperature": float(np.float32(temperature)) if fits_float32 else None,
        "timestamp": (
            timestamp
            if type(timestamp) is int and -(2**63) <= timestamp < 2**63
            else None
        ),
    }


def test_payload_parsing_matches_standard_json_parser(spark):
    texts = [*EDGE_CASE_PAYLOADS, *TRICKY_PAYLOADS, *generate_mutated_payloads(5_000)]
    parsed = messages.parse_measure(
        table(spark, "broker_log", [{"payload": text} for text in texts])
    )
    for row in records(parsed.withColumn("is_json", payloads.is_json(col("payload")))):
        expected = parse_with_python(row["payload"])
        assert {name: row[name] for name in expected} == expected, row["payload"]


def test_field_types_are_inferred_from_last_literal_per_key(spark):
    payload = (
        '{"i":'
        + "9" * 50
        + ',"f":1e400,"s":"1","b":true,"n":1,"n":null,"a":[],"o":{"x":1},"":0.0,"\\"\\\\":1}'
    )
    profile = traffic.field_profile(
        table(spark, "broker_log", [{"topic": "x/", "payload": payload}])
    )
    assert dict(values(profile, "field", "json_type")) == {
        "i": "integer",
        "f": "float",
        "s": "string",
        "b": "boolean",
        "n": "null",
        "a": "array",
        "o": "object",
        "": "float",
        '"\\': "integer",
    }


def test_event_time_falls_back_to_ingest_time_unless_disabled(spark):
    timestamps = [int(at(-30).timestamp()), None, -1, 4_102_444_801, "5", 5.0]
    bodies = [json.dumps({"timestamp": timestamp}).encode() for timestamp in timestamps]
    log = table(
        spark,
        "measure_log",
        [
            {"msg_key": MESSAGE_KEY, "msg_value": body, "ingest_ts": at(9)}
            for body in bodies
        ],
    )
    assert values(messages.to_readings(log), "ts", "time_source") == [
        (-30, "payload"),
        *[(9, "ingest")] * 5,
    ]
    assert values(messages.to_readings(log, use_arrival=False), "seq") == [(0,)]


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (None, None, "bad_key"),
        (b"area/a/building/b/room/1/measure", b"{}", "bad_key"),
        (MESSAGE_KEY + b"\n", b"{}", "bad_key"),
        (MESSAGE_KEY, b"", "empty_value"),
        (MESSAGE_KEY, b'\x00\x86{"temperature":1}', "not_json"),
        (MESSAGE_KEY, b"null", "not_object"),
        (MESSAGE_KEY, b"{}", None),
    ]
    log = table(
        spark,
        "measure_log",
        [{"msg_key": key, "msg_value": value} for key, value, _ in cases],
    )
    assert values(messages.validate_records(log), "seq", "reason") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("topic_filter", "matching", "other"),
    [
        (
            "room/+/hvac",
            ["room/1/hvac", "room//hvac"],
            ["room/1/x/hvac", "room/1/hvac\n", None],
        ),
        ("a/#", ["a", "a/", "a/b\n/c"], ["ab", "b/a"]),
        ("#", ["", "a/b"], [None]),
        ("a.(\\E/#/b+", ["a.(\\E/#/b+"], ["ax(\\E/#/b+", "a.(\\E/x/b+", "a.(\\E/#/bb"]),
    ],
)
def test_topic_filters(spark, topic_filter, matching, other):
    log = table(spark, "broker_log", [{"topic": topic} for topic in matching + other])
    assert values(messages.filter_topic(log, topic_filter), "topic") == [
        (topic,) for topic in sorted(matching)
    ]


def test_only_attach_topics_require_numeric_ids(spark):
    kinds = {
        "room/lab/sensor/x/measure": "measure",
        "room/lab/sensor/2/attach": "unhandled",
        "room/lab/hvac": "hvac",
    }
    log = table(spark, "broker_log", [{"topic": topic} for topic in kinds])
    assert (
        dict(
            values(
                log.withColumn("kind", topics.classify_topic(col("topic"))),
                "topic",
                "kind",
            )
        )
        == kinds
    )


def test_strict_weather_parsing_rejects_integer_literals(spark):
    bodies = [
        '{"humidity":60,"tempc":20.5}',
        '{"humidity":6e1,"tempc":20.0}',
        '{"tempc":20.5}',
    ]
    log = table(
        spark, "broker_log", [{"topic": "weather", "payload": body} for body in bodies]
    )
    assert values(messages.parse_weather(log), "seq", "strict_ok") == [
        (0, False),
        (1, True),
    ]
    assert values(messages.parse_weather(log, strict=True), "seq") == [(1,)]


def test_merge_buildings_preserves_duplicates_and_null_topics(spark):
    log = table(
        spark, "broker_log", [{"topic": "weather"}, {"topic": "weather"}, {}]
    ).drop("area", "building")
    merged = messages.merge_buildings(
        {("n", "007"): log, ("s", "x"): log.filter("seq = 0")}
    )
    expected = [
        None,
        "area/n/building/007/weather",
        "area/n/building/007/weather",
        "area/s/building/x/weather",
    ]
    assert values(merged, "topic") == [(topic,) for topic in expected]


def test_exported_readings_round_trip(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "log")
    exported = export_readings_as_messages(spark, awkward_dir, output_dir)
    assert exported.filter(col("msg_value").contains("null")).isEmpty()

    stored = spark.read.parquet(output_dir)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in stored.dtypes)
        == TABLES["measure_log"]
    )
    columns = [
        "seq",
        *ROOM,
        "sensor",
        date_trunc("second", "ts").alias("ts"),
        "temperature",
        "humidity",
    ]
    original = read_table(spark, awkward_dir, "readings")
    assert_same_rows(
        messages.to_readings(stored).select(columns), original.select(columns)
    )


def test_kafka_records_round_trip(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame(
        [
            (MESSAGE_KEY, b"{}", partition, offset, at(0))
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        schema,
    )
    log = from_kafka_records(kafka_df)
    assert len(set(values(messages.to_readings(log), "seq"))) == 4
    assert set(values(as_kafka_records(log), "key", "value")) == {(MESSAGE_KEY, b"{}")}
