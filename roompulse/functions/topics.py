"""Column expressions for MQTT topics, whose slash-separated levels identify a message's source and kind."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

# Topic patterns on a building's broker, by message kind. Only attach commands require numeric ids.
LOCAL_TOPICS = {
    "measure": "room/[^/]+/sensor/[^/]+/measure",
    "hvac": "room/[^/]+/hvac",
    "weather": "weather",
    "attach": "room/[0-9]+/sensor/[0-9]+/attach",
    "on": "sensors/on",
    "off": "sensors/off",
}
BUILDING_PREFIX = "area/[^/]+/building/[^/]+/"

# Topic filter for the measures that a building forwards to the backend.
BRIDGED_TOPICS = "room/+/sensor/+/measure"


def _full_match(topic: Column, pattern: str) -> Column:
    return topic.rlike(rf"(?s)\A(?:{pattern})\z")


def is_kind(topic: Column, *kinds: str) -> Column:
    """Check whether a local topic matches any of the given message kinds."""
    return _full_match(topic, "|".join(LOCAL_TOPICS[kind] for kind in kinds))


def classify_topic(topic: Column) -> Column:
    """Return the message kind of a local topic, or ``unhandled`` if none matches."""
    return coalesce(
        *[when(is_kind(topic, kind), kind) for kind in LOCAL_TOPICS], lit("unhandled")
    )


def is_qualified(topic: Column) -> Column:
    """Check whether a topic starts with an area and building prefix. The remainder is not validated."""
    return topic.rlike(rf"\A{BUILDING_PREFIX}")


def is_qualified_measure(topic: Column) -> Column:
    """Check whether a topic is a measure topic qualified with area, building, room and sensor."""
    return _full_match(topic, BUILDING_PREFIX + LOCAL_TOPICS["measure"])


def level(topic: Column, position: int) -> Column:
    """Extract the topic level at a 1-based position. The topic must have at least that many levels."""
    return substring_index(substring_index(topic, "/", position), "/", -1)


def qualify_topic(
    topic: Column, area: Column | str = "area", building: Column | str = "building"
) -> Column:
    """Prefix a local topic with its area and building. Preserves nulls."""
    return concat(lit("area/"), area, lit("/building/"), building, lit("/"), topic)


def measure_topic() -> Column:
    """Build the qualified measure topic for a row's sensor."""
    return qualify_topic(
        concat(lit("room/"), "room", lit("/sensor/"), "sensor", lit("/measure"))
    )


def command_topic() -> Column:
    """Build the qualified HVAC command topic for a row's room."""
    return qualify_topic(concat(lit("room/"), "room", lit("/hvac")))


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Check whether a topic matches an MQTT filter: ``+`` matches one level, a trailing ``#`` zero or more."""
    levels = topic_filter.split("/")
    suffix_pattern = ""
    if levels[-1] == "#":
        levels.pop()
        suffix_pattern = "(?:/.*)?" if levels else ".*"
    return _full_match(
        topic,
        "/".join(
            "[^/]*" if segment == "+" else _escape_regex(segment) for segment in levels
        )
        + suffix_pattern,
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)
