"""DataFrame helpers shared by several operators."""

import math
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from roompulse.operators.components import resolve_component_roots, label_components
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

LINKS_PER_TASK = 1_000_000
_ROWS_PER_SALT = 100_000
_MIN_SALT_BUCKETS = 64


def temp_column_name(purpose: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def deterministic_random(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_position(
    df: DataFrame,
    output_col: str,
    key: str,
    order_by: Sequence[str],
    max_group_size: int,
) -> DataFrame:
    """Add a contiguous 0-based row number per non-null ``key``, in a pseudo-random order determined by ``order_by``.

    Each key is salted into buckets, whose count grows with ``max_group_size``. Buckets are numbered independently
    and offset by the sizes of the preceding buckets, so no task has to process a whole key. ``df`` is read twice.
    """
    salt = temp_column_name("lane")
    offset = temp_column_name("shift")
    salted = df.withColumn(
        salt,
        pmod(
            xxhash64(*order_by),
            lit(max(_MIN_SALT_BUCKETS, max_group_size // _ROWS_PER_SALT)),
        ),
    )
    bucket_sizes = salted.groupBy(key, salt).agg(count("*").alias(offset))
    bucket_start = F.sum(offset).over(Window.partitionBy(key).orderBy(salt)) - col(
        offset
    )
    local_index = (
        row_number().over(Window.partitionBy(key, salt).orderBy(*order_by)) - 1
    )
    numbered = salted.withColumn(output_col, local_index).join(
        bucket_sizes.withColumn(offset, bucket_start), [key, salt]
    )
    return numbered.withColumn(output_col, col(output_col) + col(offset)).select(
        output_columns(df, output_col)
    )


def output_columns(df: DataFrame, *new_columns: str) -> list[str]:
    """Return the quoted column names of ``df`` followed by ``new_columns``, which replace any of the same name."""
    retained_columns = [name for name in df.columns if name.lower() not in new_columns]
    return [
        "`" + name.replace("`", "``") + "`"
        for name in [*retained_columns, *new_columns]
    ]


def tiles(
    left: DataFrame, right: DataFrame, key: str, hash_col: str, rows_per_side: int
) -> DataFrame:
    """Replicate two same-schema DataFrames into tiles, so each left/right pair sharing a ``key`` is in exactly one.

    A tile is identified by ``(key, left_block, right_block)`` and holds up to about ``rows_per_side`` rows per side,
    flagged by ``is_left``. A skewed key is split across many tiles, and row pairs are never materialized.
    """
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    is_left = col("is_left")

    def select_by_side(left_col: str, right_col: str) -> Column:
        return when(is_left, col(left_col)).otherwise(col(right_col))

    block_counts = combined.groupBy(key).agg(
        ceil(count_if(is_left) / rows_per_side).alias("n_left"),
        ceil(count_if(~is_left) / rows_per_side).alias("n_right"),
    )
    return (
        combined.join(
            materialize_as_parquet(block_counts.filter("n_left > 0 AND n_right > 0")),
            key,
        )
        .withColumn(
            "own", pmod(xxhash64(hash_col), select_by_side("n_left", "n_right"))
        )
        .withColumn(
            "facing", explode(sequence(lit(0), select_by_side("n_right", "n_left") - 1))
        )
        .withColumns(
            {
                "left_block": select_by_side("own", "facing"),
                "right_block": select_by_side("facing", "own"),
            }
        )
        .drop("own", "facing", "n_left", "n_right")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has integer columns ``node`` and ``other``. Roots get no output row. Tasks first contract batches of
    ``links_per_task`` edges into star graphs, which saves most of the join iterations that follow.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    with Scratch(edges.sparkSession) as scratch:
        distinct_edges = scratch.table(oriented.filter("node != root").distinct())
        n_partitions = max(1, math.ceil(distinct_edges.count() / links_per_task))
        partitioned = distinct_edges.withColumn(
            "part", pmod(xxhash64("node", "root"), lit(n_partitions))
        )
        stars = map_groups(
            partitioned,
            ["part"],
            [],
            _contract_to_stars,
            [],
            "node bigint, root bigint",
        )
        return resolve_component_roots(stars, "node", "root")


def _contract_to_stars(parts: GroupedBatch):
    nodes, endpoints = np.unique(
        np.concatenate([parts["node"], parts["root"]]), return_inverse=True
    )
    roots = nodes[label_components(len(nodes), *np.split(endpoints, 2))]
    return [], {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
