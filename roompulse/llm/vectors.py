"""Shared helpers for embedding operators: vector validation and bounded sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, size, struct

from roompulse.llm.frames import deterministic_random


def is_valid_embedding(dimensions: int | None = None) -> Column:
    """Check that ``embedding`` is non-null, non-zero and finite, and has length ``dimensions`` if given."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    is_valid = coalesce((squared_norm > 0) & (squared_norm < float("inf")), lit(False))
    return (
        is_valid if dimensions is None else is_valid & (size("embedding") == dimensions)
    )


def most_common_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid embeddings (the largest on a tie), or 0 if there are none."""
    size_counts = (
        embeddings.filter(is_valid_embedding())
        .groupBy(size("embedding").alias("size"))
        .count()
    )
    return size_counts.agg(F.max(struct("count", "size"))["size"]).first()[0] or 0


def collect_sample(
    df: DataFrame, n_rows: int, sample_size: int, key_col: str
) -> pa.Table:
    """Collect up to ``sample_size`` of the ``n_rows`` rows in ``df``, taking the lowest hashes of ``key_col``."""
    sample_hash = deterministic_random(lit("sample"), key_col)
    return (
        df.filter(sample_hash < 2 * sample_size / max(n_rows, 1))
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
    )
