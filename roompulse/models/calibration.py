"""Estimate sensor calibration offsets from the minutes in which sensors shared a room.

A *cell* is one sensor's mean temperature in one room and minute. It is modelled as a fixed effect for that room
and minute plus the sensor's offset, with a ridge penalty on the offsets. Eliminating the fixed effects gives

    (I + S' C S) offsets = S' C cells

where S maps each sensor's value to its cells and C subtracts the mean of each room and minute. The conjugate
gradient (CG) method only needs matrix-vector products, so sensor pairs are never materialized. All eigenvalues
are at least 1, so the residual norm bounds the error of every offset.

The matrix depends only on sensor co-occurrence counts, so the cells are read once and aggregated into distinct
weighted *peer groups* (the ``company`` column). Each building's peer groups are hashed into task-sized partitions.
Each partition solves its local system, and those solutions precondition CG across partitions (the Neumann-Neumann
method). Each building has its own step sizes and stops iterating once it converges, which takes one step for a
building with a single partition.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, expr, lit, pmod, xxhash64

from roompulse.operators.averages import minute_temperatures
from roompulse.operators.grouped import GroupedBatch, Kernel, map_groups
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.schemas import BUILDING, ROOM, SENSOR
from roompulse.sources.folders import saved

MEMBERS_PER_TASK = 1_000_000

# Convergence tolerance: the maximum error of an offset, in degrees.
TOLERANCE = 1e-3


def estimate_sensor_offsets(
    readings: DataFrame, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return ``n_cells`` and ``temperature_offset`` for every sensor with a temperature reading."""
    members = _build_peer_group_members(readings, members_per_task)
    offset, residual, direction = map(
        col, ("temperature_offset", "residual", "direction")
    )

    def apply_kernel(sensors: DataFrame, kernel: Kernel, value: Column) -> DataFrame:
        """Run ``kernel`` on each partition and add its output, summed per sensor, as ``result``."""
        inputs = members.join(
            sensors.select(*SENSOR, "n_cells", value.alias("value")), SENSOR
        )
        results = map_groups(
            inputs, [*BUILDING, "part"], ["company"], kernel, SENSOR, "result double"
        )
        return sensors.join(
            results.groupBy(*SENSOR).agg(F.sum("result").alias("result")), SENSOR
        )

    def dot(a: Column, b: Column) -> Column:
        return F.sum(a * b).over(Window.partitionBy(*BUILDING))

    sensors = members.groupBy(*SENSOR).agg(
        F.sum("weight").alias("n_cells"), F.sum("excess").alias("residual")
    )
    sensors = sensors.withColumns(
        {"temperature_offset": lit(0.0), "direction": lit(0.0), "fit": lit(1.0)}
    )
    converged = sensors.select(*SENSOR, "n_cells", offset).limit(0)
    while True:
        sensors = saved(
            sensors.withColumn("is_solved", dot(residual, residual) <= TOLERANCE**2)
        )
        converged = converged.union(
            sensors.filter("is_solved").select(converged.columns)
        )
        sensors = sensors.filter("NOT is_solved")
        if sensors.isEmpty():
            return converged
        preconditioned = apply_kernel(sensors, _solve_partitions, residual).withColumn(
            "new_fit", dot(residual, col("result"))
        )
        direction_updates = {
            "direction": expr("result + new_fit / fit * direction"),
            "fit": col("new_fit"),
        }
        sensors = saved(
            preconditioned.withColumns(direction_updates).drop("result", "new_fit")
        )
        product = apply_kernel(sensors, _multiply_partitions, direction)
        product = product.withColumn("step", col("fit") / dot(direction, col("result")))
        step = col("step")
        step_updates = {
            "temperature_offset": offset + step * direction,
            "residual": residual - step * col("result"),
        }
        sensors = product.withColumns(step_updates).drop("result", "step")


def _build_peer_group_members(readings: DataFrame, members_per_task: int) -> DataFrame:
    """Aggregate cells by peer group and sensor.

    ``weight`` is the cell count, ``excess`` the summed deviation from the room-minute means, ``part`` the partition.
    """
    cells = saved(minute_temperatures(readings, [*ROOM, "sensor"]))
    peer_group_id = bit_xor(xxhash64("sensor")).alias("company")
    room_minutes = cells.groupBy(*ROOM, "ts").agg(
        avg("temperature").alias("mean"), peer_group_id
    )
    members = saved(
        cells.join(room_minutes, [*ROOM, "ts"])
        .groupBy(*SENSOR, "company")
        .agg(
            count("*").alias("weight"),
            F.sum(col("temperature") - col("mean")).alias("excess"),
        )
    )
    skewed = find_skewed_groups(
        members.groupBy(*BUILDING).agg(count("*").alias("n")), members_per_task
    )
    return with_split_count(members, skewed, BUILDING, members_per_task).withColumn(
        "part", pmod("company", "n_parts")
    )


class _PartitionedSystem:
    """The local linear systems for a batch of partitions, with one unknown per partition and sensor.

    A sensor's ridge penalty is weighted by each partition's ``share`` of its cells, so the local matrices sum to
    the global matrix.
    """

    def __init__(self, batch: GroupedBatch):
        sensor_ids = batch.table["sensor"].combine_chunks().dictionary_encode()
        codes = (
            batch.of_row * len(sensor_ids.dictionary) + sensor_ids.indices.to_numpy()
        )
        _, self.rows, self._unknown = np.unique(
            codes, return_index=True, return_inverse=True
        )
        self._part = batch.of_row[self.rows]
        self._weight = batch["weight"]
        self._starts = batch.starts_within("company")
        self._sizes = np.diff(self._starts, append=len(codes))
        self.values, self.n_cells = batch["value"][self.rows], np.bincount(
            self._unknown, self._weight
        )
        self.share = self.n_cells / batch["n_cells"][self.rows]

    def multiply(self, vector: np.ndarray) -> np.ndarray:
        values = vector[self._unknown]
        means = np.repeat(
            np.add.reduceat(values, self._starts) / self._sizes, self._sizes
        )
        return self.share * vector + np.bincount(
            self._unknown, self._weight * (values - means)
        )

    def dot(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(self._part, a * b)[self._part]


def _multiply_partitions(groups: GroupedBatch):
    system = _PartitionedSystem(groups)
    return system.rows, {"result": system.multiply(system.values)}


def _solve_partitions(groups: GroupedBatch):
    """Solve a batch of partitions with vectorized conjugate gradients, using separate step sizes for each."""
    system = _PartitionedSystem(groups)
    residual = system.share * system.values
    solution = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    previous_rho = np.ones_like(residual)
    squared_tolerance = np.minimum(
        1e-14 * system.dot(residual, residual), (TOLERANCE / 10) ** 2
    )
    while (unconverged := system.dot(residual, residual) > squared_tolerance).any():
        preconditioned = residual / (system.n_cells + system.share)
        rho = np.where(unconverged, system.dot(residual, preconditioned), 1.0)
        direction = np.where(
            unconverged, preconditioned + rho / previous_rho * direction, 0.0
        )
        product = system.multiply(direction)
        step = rho / np.where(unconverged, system.dot(direction, product), 1.0)
        solution = solution + step * direction
        residual = residual - step * product
        previous_rho = rho
    return system.rows, {"result": system.share * solution}
