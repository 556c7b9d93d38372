"""Broker traffic analysis: subscription matching and payload profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from roompulse.functions import payloads, topics
from roompulse.schemas import BUILDING


def subscription_traffic(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Count the messages, distinct topics and payload bytes each subscription would receive per area.

    Matching avoids a cross join of topics and filters. A filter's *shape* is its depth, whether it ends in ``#``
    and the positions of its ``+`` wildcards. Each distinct topic is rewritten as one pattern per shape compatible
    with its depth, then equi-joined to the filters on shape and pattern.
    """
    levels = col("levels")
    is_open = col("is_open")
    depth = col("depth")
    shape_cols = ["depth", "is_open", "wildcards"]
    filter_patterns = (
        filters.withColumn("levels", split("topic_filter", "/"))
        .withColumn("is_open", element_at(levels, -1) == "#")
        .withColumn("depth", size(levels) - is_open.cast("int"))
        .withColumn("pattern", F.slice(levels, 1, depth))
        .withColumn("wildcards", transform("pattern", lambda level: level == "+"))
        .select("filter_id", *shape_cols, "pattern")
    )
    distinct_topics = (
        messages.filter(col("topic").isNotNull())
        .groupBy(*BUILDING, "topic")
        .agg(
            count("*").alias("n"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("bytes"),
        )
        .select(
            "area",
            split(topics.qualify_topic(col("topic")), "/").alias("levels"),
            "n",
            "bytes",
        )
    )
    # A topic can match "#" filters of any depth up to its own; the last choice covers fixed filters of equal depth.
    choice = col("choice")
    topic_patterns = (
        distinct_topics.withColumn(
            "choice", explode(sequence(lit(0), size(levels) + 1))
        )
        .withColumns(
            {"is_open": choice <= size(levels), "depth": least(choice, size(levels))}
        )
        .join(filter_patterns.select(shape_cols).distinct(), ["depth", "is_open"])
        .withColumn(
            "pattern",
            transform(
                "wildcards",
                lambda is_wildcard, i: when(is_wildcard, "+").otherwise(levels[i]),
            ),
        )
    )
    return (
        topic_patterns.join(filter_patterns, [*shape_cols, "pattern"])
        .groupBy("filter_id", "area")
        .agg(
            F.sum("n").alias("n_messages"),
            count("*").alias("n_topics"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Count messages and buildings by last topic level, top-level payload field and JSON type."""
    leaf = substring_index("topic", "/", -1).alias("leaf")
    outline_counts = (
        messages.filter(col("topic").isNotNull())
        .groupBy(*BUILDING, leaf, payloads.outline(col("payload")).alias("outline"))
        .count()
    )
    return (
        outline_counts.select(
            "*",
            posexplode(payloads.parse_entries(col("outline"))).alias(
                "position", "entry"
            ),
        )
        .groupBy(*outline_counts.columns, col("entry.field").alias("field"))
        .agg(payloads.json_type(max_by("entry.token", "position")).alias("json_type"))
        .groupBy("leaf", "field", "json_type")
        .agg(
            F.sum("count").alias("n_messages"),
            count_distinct(*BUILDING).alias("n_buildings"),
        )
    )
