"""Additive partial aggregates (sums and counts) that can be rolled up without averaging averages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from roompulse.schemas import MEASURES

TOTALS_COLUMNS = [
    "n_readings",
    "sum_humidity",
    "n_humidity",
    "sum_temperature",
    "n_temperature",
]
TOTALS_SCHEMA = "n_readings bigint, sum_humidity double, n_humidity bigint, sum_temperature double, n_temperature bigint"


def aggregate_readings() -> list[Column]:
    """Return aggregate expressions that reduce readings to totals. Nulls are ignored per measure."""
    agg_exprs = [count("*").alias("n_readings")]
    for measure in MEASURES:
        agg_exprs.append(coalesce(F.sum(measure), lit(0.0)).alias(f"sum_{measure}"))
        agg_exprs.append(count(measure).alias(f"n_{measure}"))
    return agg_exprs


def single_reading_totals() -> dict[str, Column]:
    """Return the totals of a single reading as non-aggregate expressions."""
    columns = {"n_readings": lit(1).cast("bigint")}
    for measure in MEASURES:
        columns[f"sum_{measure}"] = coalesce(col(measure).cast("double"), lit(0.0))
        columns[f"n_{measure}"] = col(measure).isNotNull().cast("bigint")
    return columns


def sum_totals(*extra_cols: str) -> list[Column]:
    """Return aggregate expressions that sum the totals columns and any additive ``extra_cols``."""
    return [F.sum(name).alias(name) for name in [*TOTALS_COLUMNS, *extra_cols]]


def mean(measure: str) -> Column:
    """Compute a measure's mean from its totals, or null if it has no values."""
    return try_divide(f"sum_{measure}", f"n_{measure}")


def means() -> list[Column]:
    """Compute mean ``humidity`` and ``temperature`` from totals."""
    return [mean(measure).alias(measure) for measure in MEASURES]
