"""Exact ranks and quantiles, computed without sorting or holding all of a key's values in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, signum, when

# Values are bucketed into log-scale bands, each about 3 percent wide, down to this magnitude.
# Fewer than 50,000 bands cover the full range of doubles.
_MIN_BAND_WIDTH = 1e-3
_BANDS_PER_LOG_UNIT = 32


def _banded_counts(
    df: DataFrame, key: Sequence[str], value_col: str, weight: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return row counts per distinct value, and each band's rank range ``(below, upto]`` out of ``n`` rows."""
    magnitude = floor(log1p(F.abs(value_col) / _MIN_BAND_WIDTH) * _BANDS_PER_LOG_UNIT)
    counts = df.groupBy(*key, value_col).agg(F.sum(weight or lit(1)).alias("count"))
    counts = counts.withColumn("band", signum(value_col).cast("int") * magnitude)
    window = Window.partitionBy(*key).orderBy("band")
    cumulative_count = F.sum("size").over(window)
    total_count = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bands = counts.groupBy(*key, "band").agg(F.sum("count").alias("size"))
    return counts, bands.select(
        *key,
        "band",
        (cumulative_count - col("size")).alias("below"),
        cumulative_count.alias("upto"),
        total_count.alias("n")
    )


def _rank_ranges(
    counts: DataFrame, bands: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the rank range ``(below, upto]`` of each distinct value in the given bands."""
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy(*key, "band").orderBy(value_col)
    )
    return counts.join(bands, [*key, "band"]).withColumns(
        {"below": cumulative_count - col("count"), "upto": cumulative_count}
    )


def values_at_ranks(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return each key's row count ``n`` and its non-null values at the requested ranks.

    ``ranks`` maps each output column to a function of ``n`` that returns a 1-based rank.
    If a ``weight`` column is given, each row is counted that many times.
    """
    rank_conditions = {
        name: rank_fn(col("n")).between(col("below") + 1, col("upto"))
        for name, rank_fn in ranks.items()
    }
    counts, bands = _banded_counts(df, key, value_col, weight)
    matching_bands = bands.filter(reduce(lambda a, b: a | b, rank_conditions.values()))
    aggregates = [
        F.max(when(condition, col(value_col))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return (
        _rank_ranges(counts, matching_bands, key, value_col)
        .groupBy(*key, "n")
        .agg(*aggregates)
    )


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's global rank in descending order of value. Ties share a rank."""
    key = ["_all"]
    ranges = _rank_ranges(
        *_banded_counts(
            df.withColumn("_all", col(value_col).isNotNull()), key, value_col
        ),
        key,
        value_col
    )
    ranked = ranges.select(value_col, (col("n") - col("upto") + 1).alias(output_col))
    return df.join(ranked, value_col, "left").select(*df.columns, output_col)
