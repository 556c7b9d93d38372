"""Tests for scan counts on the largest table, streaming state size and micro-batch parallelism."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from roompulse.operators.spans import SPAN_ROWS, SPAN_ROWS_SETTING
from roompulse.plans import context, fleet
from roompulse.session import borrowed_settings
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import stream_table
from roompulse.streaming.feedback import command_feedback
from roompulse.streaming.rooms import start_fixed_slice_commands
from roompulse.streaming.supervision import drain
from tests.plans import recorded_plans
from tests.rows import at, values, write_tables


@pytest.mark.parametrize(
    "job", [context.model_residuals, context.readings_with_hvac, fleet.lateness_profile]
)
def test_readings_are_scanned_twice_including_eager_jobs(spark, sample_dir, job):
    settings = {
        SPAN_ROWS_SETTING: str(SPAN_ROWS),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with borrowed_settings(spark, settings), recorded_plans() as collect_plans:
        job(spark, sample_dir).toArrow()
        assert (
            len(
                re.findall(r"FileScan .*/readings\.parquet", "\n".join(collect_plans()))
            )
            == 2
        )


def test_idle_rooms_do_not_increase_state_size(spark, tmp_path):
    def measure_state_bytes(n_rooms):
        readings = [
            {"room": str(room), "ts": at(0), "temperature": 21.0}
            for room in range(n_rooms)
        ]
        data_dir = write_tables(
            tmp_path / str(n_rooms), {"readings": [*readings, {"ts": at(60)}]}
        )
        query = start_fixed_slice_commands(
            stream_table(spark, data_dir, "readings"), None, Destination(data_dir)
        )
        drain([query])
        return (
            query.recentProgress[0]
            .stateOperators[0]
            .customMetrics["stateOnCurrentVersionSizeBytes"]
        )

    assert measure_state_bytes(5_000) == measure_state_bytes(1)


def test_feedback_join_spreads_skewed_room_across_partitions(spark, tmp_path):
    tables = {
        "hvac_log": [{"ts": at(0), "heating": 1, "cooling": 0, "ventilation": 0}],
        "readings": [{"sensor": str(sensor), "ts": at(1)} for sensor in range(400)],
    }
    data_dir = write_tables(tmp_path, tables)
    joined_df = command_feedback(
        *(stream_table(spark, data_dir, name) for name in tables)
    )
    destination = Destination(data_dir)
    drain(
        [
            destination.append(
                joined_df.select(spark_partition_id().alias("task")), "tasks"
            )
        ]
    )
    rows_per_task = [
        n
        for (n,) in values(
            destination.read(spark, "tasks", "task int").groupBy("task").count(),
            "count",
        )
    ]
    assert sum(rows_per_task) == 400 and len(rows_per_task) > 1
