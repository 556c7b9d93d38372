"""Detect skewed groups so that they can be handled separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, lit

from roompulse.sources.folders import saved

# Broadcast up to this many groups (a few megabytes); above that, use a shuffle join.
MAX_BROADCAST_ROWS = 50_000


def find_skewed_groups(group_sizes: DataFrame, threshold: int) -> DataFrame | None:
    """Return the groups whose size ``n`` exceeds ``threshold`` (broadcast if few), or None if there are none."""
    skewed_groups = saved(group_sizes.filter(col("n") > threshold))
    count = skewed_groups.count()
    if count == 0:
        return None
    return broadcast(skewed_groups) if count <= MAX_BROADCAST_ROWS else skewed_groups


def with_split_count(
    df: DataFrame, skewed_groups: DataFrame | None, key: Sequence[str], target_size: int
) -> DataFrame:
    """Add ``n_parts``, the number of splits of about ``target_size`` needed for each row's group."""
    if skewed_groups is None:
        return df.withColumn("n_parts", lit(1).cast("bigint"))
    n_parts = coalesce(ceil(col("n") / target_size), lit(1))
    return (
        df.join(skewed_groups, list(key), "left")
        .withColumn("n_parts", n_parts)
        .drop("n")
    )


def split_by_size(
    df: DataFrame, key: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those of groups that fit in one task and those of skewed groups (None if there are none)."""
    df = saved(df)
    skewed_groups = find_skewed_groups(
        df.groupBy(*key).agg(F.count("*").alias("n")), threshold
    )
    if skewed_groups is None:
        return df, None
    return df.join(skewed_groups, list(key), "left_anti"), saved(
        df.join(skewed_groups, list(key), "left_semi")
    )
