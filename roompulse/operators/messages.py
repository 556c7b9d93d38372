"""Convert between raw messages and typed rows. All transformations are stateless and support streaming.

Backend *records* have a qualified topic and a payload as bytes (``msg_key``, ``msg_value``). Broker
*messages* have text ``topic`` and ``payload``, local to the building identified by ``area`` and ``building``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    explode_outer,
    length,
    lit,
    octet_length,
    split,
    struct,
    substr,
    substring,
    to_json,
    when,
)

from roompulse.functions import payloads, topics
from roompulse.functions.times import epoch_period
from roompulse.schemas import BUILDING, EQUIPMENT, ROOM

CONTROL_KINDS = ["attach", "on", "off"]
_JSON_KINDS = ["measure", "hvac", "weather"]

# Data type of each payload field, across all message kinds.
_FIELD_TYPES = {
    "temperature": "float",
    "humidity": "float",
    "timestamp": "bigint",
    "tempc": "float",
    "heating": "int",
    "cooling": "int",
    "ventilation": "int",
}
_MEASURE_FIELDS = ["temperature", "humidity", "timestamp"]
_WEATHER_FIELDS = ["tempc", "humidity"]


def _with_payload_fields(
    messages: DataFrame, field_names: Sequence[str], payload: Column
) -> DataFrame:
    """Add ``is_object``, ``tokens`` and the given payload fields; missing or wrongly typed fields are null."""
    tokens = col("tokens")
    columns = {"is_object": tokens.isNotNull()}
    for name in field_names:
        value = tokens[name]
        data_type = _FIELD_TYPES[name]
        columns[name] = (
            payloads.as_float(value)
            if data_type == "float"
            else payloads.as_integer(value, data_type)
        )
    return _with_pushdown_barrier(
        messages, "tokens", payloads.parse_fields(payload, field_names)
    ).withColumns(columns)


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator to block predicate pushdown, which would re-evaluate a costly ``expr`` per filter."""
    return df.withColumn(name, array(expr)).withColumn(name, explode_outer(name))


def _all_not_null(names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [col(name).isNotNull() for name in names])


def decode_envelope(records: DataFrame) -> DataFrame:
    """Decode each record's key and value into ``topic`` and ``payload``; invalid UTF-8 becomes null."""
    return records.withColumns(
        {
            "topic": payloads.decode_utf8("msg_key"),
            "payload": payloads.decode_utf8("msg_value"),
        }
    )


def parse_location(records: DataFrame) -> DataFrame:
    """Extract area, building, room and sensor from a qualified measure ``topic``; all are null for other topics."""
    levels = when(topics.is_qualified_measure(col("topic")), split("topic", "/"))
    ids = {name: col("levels")[2 * i + 1] for i, name in enumerate([*ROOM, "sensor"])}
    return (
        _with_pushdown_barrier(records, "levels", levels)
        .withColumns(ids)
        .drop("levels")
    )


def parse_measure(messages: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Add ``is_object`` and the payload's ``temperature``, ``humidity`` and ``timestamp``.

    Missing or invalid fields are null. With ``zero_fill`` they are 0 instead, and ``n_filled`` counts them.
    """
    measures = _with_payload_fields(messages, _MEASURE_FIELDS, col("payload")).drop(
        "tokens"
    )
    if not zero_fill:
        return measures
    filled = {
        name: coalesce(name, lit(0).cast(_FIELD_TYPES[name]))
        for name in _MEASURE_FIELDS
    }
    n_filled = sum(col(name).isNull().cast("int") for name in _MEASURE_FIELDS)
    return measures.withColumns({**filled, "n_filled": n_filled})


def with_event_time(measures: DataFrame, use_arrival: bool = True) -> DataFrame:
    """Add ``ts`` and ``time_source`` from the payload timestamp, falling back to arrival time as many sensors omit it.

    If ``use_arrival`` is false, rows without a valid payload timestamp are dropped.
    """
    payload_ts = payloads.as_valid_timestamp(col("timestamp"))
    filtered = measures if use_arrival else measures.filter(payload_ts.isNotNull())
    time_source = when(payload_ts.isNull(), "ingest").otherwise("payload")
    return filtered.withColumns(
        {"ts": coalesce(payload_ts, "ingest_ts"), "time_source": time_source}
    )


def value_error_reason() -> Column:
    """Return the rejection reason for a parsed record's value, or null if it is a JSON object."""
    return (
        when(col("is_object"), lit(None))
        .when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty_value")
        .when(payloads.is_json(col("payload")), "not_object")
        .otherwise("not_json")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse backend records and add a rejection ``reason``, which is null for valid records."""
    parsed = parse_measure(parse_location(decode_envelope(records)))
    return parsed.withColumn(
        "reason", when(col("area").isNull(), "bad_key").otherwise(value_error_reason())
    )


def accepted_records(checked: DataFrame, use_arrival: bool = True) -> DataFrame:
    """Return the records that passed validation as readings, including the raw ``payload``."""
    valid = with_event_time(
        checked.filter(col("area").isNotNull() & col("is_object")), use_arrival
    )
    return valid.select(
        "seq",
        *ROOM,
        "sensor",
        "ts",
        "ingest_ts",
        "time_source",
        "temperature",
        "humidity",
        "payload"
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Return the records that failed validation, preserving the raw bytes for repair and replay."""
    return checked.filter(col("reason").isNotNull()).select(
        "seq", "msg_key", "msg_value", "ingest_ts", "reason"
    )


def null_raw_columns_if_valid(
    checked: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    """Set the raw columns of valid rows to null, which makes the result much cheaper to cache."""
    return checked.withColumns(
        {name: when(col("reason").isNotNull(), col(name)) for name in raw_columns}
    )


def to_readings(
    records: DataFrame, use_arrival: bool = True, keep_raw: bool = False
) -> DataFrame:
    """Parse backend records into typed readings. Invalid records are dropped; objects without measures are kept."""
    readings = accepted_records(validate_records(records), use_arrival)
    return readings if keep_raw else readings.drop("payload")


def validate_feed(records: DataFrame) -> DataFrame:
    """Parse records of any message kind into building, local topic and payload, or set a rejection ``reason``."""
    key = payloads.decode_utf8("msg_key")
    payload = payloads.decode_utf8("msg_value")
    reason = when(~coalesce(topics.is_qualified(key), lit(False)), "bad_key")
    reason = reason.when(payload.isNull() & col("msg_value").isNotNull(), "bad_value")
    is_valid = col("reason").isNull()
    levels = col("levels")
    return (
        records.withColumn("reason", reason)
        .withColumn("levels", when(is_valid, split(key, "/", 5)))
        .withColumns({"area": levels[1], "building": levels[3], "topic": levels[4]})
        .withColumn("payload", when(is_valid, payload))
        .drop("levels")
    )


def accepted_feed(checked: DataFrame) -> DataFrame:
    """Return the feed records that passed validation, in the ``broker_log`` schema."""
    return checked.filter(col("reason").isNull()).select(
        "seq", *BUILDING, "topic", "payload", "ingest_ts"
    )


def decode_framed_records(records: DataFrame) -> DataFrame:
    """Decode records whose value has a converter header into ``schema_id``, ``outcome`` and any recovered reading.

    The original value is preserved as ``framed_value``.
    """
    header = payloads.extract_frame_header("msg_value")
    unframed = records.filter(header != "").withColumns(
        {
            "schema_id": conv(substring(header, 3, 8), 16, 10).cast("bigint"),
            "framed_value": col("msg_value"),
            "msg_value": substr("msg_value", (length(header) / 2 + 1).cast("int")),
        }
    )
    outcome = (
        when(col("area").isNull(), "bad_key")
        .when(col("is_object"), "recovered")
        .otherwise("bad_body")
    )
    checked = with_event_time(validate_records(unframed)).withColumn("outcome", outcome)
    reading_cols = [*ROOM, "sensor", "ts", "temperature", "humidity"]
    recovered_cols = [
        when(col("outcome") == "recovered", col(name)).alias(name)
        for name in reading_cols
    ]
    return checked.select(
        "seq",
        "schema_id",
        "outcome",
        *recovered_cols,
        "ingest_ts",
        "msg_key",
        "framed_value"
    )


def filter_topic(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Return messages matching a topic filter, which may contain ``+`` and ``#`` wildcards."""
    return messages.filter(topics.matches_filter(col("topic"), topic_filter))


def filter_rooms(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return measure and command messages for the given rooms, with ``room`` and ``kind`` added."""
    topic = col("topic")
    kind = when(topics.matches_filter(topic, topics.BRIDGED_TOPICS), "measure").when(
        topics.matches_filter(topic, "room/+/hvac"), "hvac"
    )
    room_messages = messages.withColumns(
        {"room": topics.level(topic, 2), "kind": kind}
    ).filter(col("kind").isNotNull())
    return room_messages.join(rooms, ROOM, "left_semi")


def qualify_topics(messages: DataFrame) -> DataFrame:
    """Prefix each message's topic with its area and building."""
    return messages.withColumn("topic", topics.qualify_topic(col("topic")))


def merge_buildings(logs: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Union logs keyed by ``(area, building)`` and qualify their topics, without deduplicating.

    This suits a handful of separate sources. For a whole fleet, scan one table and use ``qualify_topics``.
    """
    labelled_logs = [
        log.withColumns({"area": lit(area), "building": lit(building)})
        for (area, building), log in logs.items()
    ]
    return qualify_topics(reduce(DataFrame.unionByName, labelled_logs))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each broker message's ``kind``, plus ``room`` and ``sensor`` if present in its topic."""
    topic, kind = col("topic"), col("kind")
    return messages.withColumn("kind", topics.classify_topic(topic)).withColumns(
        {
            "room": when(
                kind.isin("measure", "attach", "hvac"), topics.level(topic, 2)
            ),
            "sensor": when(kind.isin("measure", "attach"), topics.level(topic, 4)),
        }
    )


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(topics.is_kind(col("topic"), *kinds)).withColumn(
        "ts", col("ingest_ts")
    )


def parse_control(messages: DataFrame) -> DataFrame:
    """Parse attach, on and off events. Their payloads carry no information and are ignored."""
    events = classify_messages(_filter_by_kind(messages, *CONTROL_KINDS))
    return events.select("seq", *BUILDING, "ts", "kind", "sensor", "room")


def parse_local_measures(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse readings timestamped by broker arrival, as an actuator sees them, passing through the ``keep`` columns."""
    topic = col("topic")
    measures = parse_measure(_filter_by_kind(messages, "measure")).filter("is_object")
    readings = measures.withColumns(
        {"room": topics.level(topic, 2), "sensor": topics.level(topic, 4)}
    )
    return readings.select(
        "seq", *ROOM, "sensor", "ts", "temperature", "humidity", *keep
    )


def parse_weather(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse weather messages that have both a numeric temperature and humidity.

    Sensors reject numbers written as integers; ``strict_ok`` marks the messages they accept, and
    ``strict`` keeps only those.
    """
    is_integer = [payloads.is_integer(col("tokens")[name]) for name in _WEATHER_FIELDS]
    weather = (
        _with_payload_fields(
            _filter_by_kind(messages, "weather"), _WEATHER_FIELDS, col("payload")
        )
        .filter(col("is_object") & _all_not_null(_WEATHER_FIELDS))
        .select(
            "seq",
            *BUILDING,
            "ts",
            *_WEATHER_FIELDS,
            (~is_integer[0] & ~is_integer[1]).alias("strict_ok")
        )
    )
    return weather.filter("strict_ok") if strict else weather


def parse_commands(messages: DataFrame) -> DataFrame:
    """Parse command messages whose three levels are all 32-bit integers. Their range is not validated."""
    return (
        _with_payload_fields(
            _filter_by_kind(messages, "hvac"), EQUIPMENT, col("payload")
        )
        .filter(col("is_object") & _all_not_null(EQUIPMENT))
        .select(
            "seq",
            *BUILDING,
            topics.level(col("topic"), 2).alias("room"),
            "ts",
            *EQUIPMENT
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Classify and parse broker messages in one pass, adding a rejection ``reason`` that is null for valid messages."""
    kind = col("kind")
    expects_json = kind.isin(_JSON_KINDS)
    is_incomplete = ((kind == "weather") & ~_all_not_null(_WEATHER_FIELDS)) | (
        (kind == "hvac") & ~_all_not_null(EQUIPMENT)
    )
    reason = (
        when(kind == "unhandled", "unknown_topic")
        .when(expects_json & ~col("is_object"), "not_object")
        .when(is_incomplete, "bad_fields")
    )
    parsed = _with_payload_fields(
        classify_messages(messages),
        list(_FIELD_TYPES),
        when(expects_json, col("payload")),
    )
    return parsed.drop("tokens").withColumn("reason", reason)


def rejected_messages(checked: DataFrame) -> DataFrame:
    """Return the broker messages that failed validation, with their original topic and payload."""
    invalid = checked.filter(col("reason").isNotNull())
    return invalid.select(
        "seq", *BUILDING, "kind", "topic", "payload", "ingest_ts", "reason"
    )


def split_by_kind(checked: DataFrame) -> dict[str, DataFrame]:
    """Route each validated broker message to exactly one output: one of four typed tables or the quarantine table."""
    kind = col("kind")
    valid = checked.filter(col("reason").isNull()).withColumn("ts", col("ingest_ts"))
    measures = with_event_time(valid.filter(kind == "measure"))
    return {
        "measures": measures.select(
            "seq", *ROOM, "sensor", "ts", "ingest_ts", "temperature", "humidity"
        ),
        "commands": valid.filter(kind == "hvac").select("seq", *ROOM, "ts", *EQUIPMENT),
        "weather": valid.filter(kind == "weather").select(
            "seq", *BUILDING, "ts", *_WEATHER_FIELDS
        ),
        "control": valid.filter(kind.isin(CONTROL_KINDS)).select(
            "seq", *BUILDING, "ts", "kind", "sensor", "room"
        ),
        "quarantine": rejected_messages(checked),
    }


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages with qualified topics to the backend log schema."""
    key = col("topic").cast("binary")
    value = col("payload").cast("binary")
    return messages.select(
        "seq", key.alias("msg_key"), value.alias("msg_value"), "ingest_ts"
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize readings as backend records that ``to_readings`` can parse, rounding ``ts`` down to the second."""
    body = struct("humidity", "temperature", epoch_period("ts", 1).alias("timestamp"))
    payload = to_json(body, {"ignoreNullFields": "true"})
    return to_records(
        readings.withColumns({"topic": topics.measure_topic(), "payload": payload})
    )


def encode_commands(commands: DataFrame) -> DataFrame:
    """Add the ``topic`` and JSON ``payload`` used to publish each command."""
    payload = to_json(struct("heating", "ventilation", "cooling"))
    return commands.withColumns({"topic": topics.command_topic(), "payload": payload})
