"""Column expressions for the HVAC control rule and the room response model."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MAX_LEVEL = 2**31 - 1


def level_for_excess(excess: Column) -> Column:
    """Return one equipment level per whole unit beyond a limit, so the first unit is a dead band. Preserves nulls."""
    return (
        when(excess >= MAX_LEVEL, MAX_LEVEL)
        .when(excess < 1, 0)
        .otherwise(excess.cast("int"))
    )


def required_equipment_levels(margin: int = 0) -> dict[str, Column]:
    """Compute equipment levels from a row's mean measures and its limits, widened by ``margin``."""
    temperature = col("temperature")
    humidity = col("humidity")
    return {
        "heating": level_for_excess((col("temperature_min") - margin) - temperature),
        "cooling": level_for_excess(temperature - (col("temperature_max") + margin)),
        "ventilation": level_for_excess(humidity - (col("humidity_max") + margin)),
    }


def expected_temperature(previous: Column) -> Column:
    """Return the mean of the previous and outdoor temperatures, minus cooling, plus heating."""
    return (
        (previous.cast("double") + col("tempc")) / 2 - col("cooling") + col("heating")
    )


def expected_humidity(previous: Column) -> Column:
    """Return the mean of the previous and outdoor humidity, minus ventilation."""
    return (previous.cast("double") + col("outdoor_humidity")) / 2 - col("ventilation")


def clamp(value: Column, bound: float) -> Column:
    """Clamp a value to ``[-bound, bound]``. Preserves nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
