"""Tests for per-command trailing means: shuffle count, edge-case rows and data skew."""

import math
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from roompulse.operators.control import audit_commands, with_trailing_means
from roompulse.session import borrowed_settings
from tests.plans import recorded_plans
from tests.rows import at, table, values

IDLE = {"heating": 0, "cooling": 0, "ventilation": 0}


def test_trailing_means_plan_has_no_join(spark):
    commands_df = table(spark, "hvac_log", [{"ts": at(5)}])
    readings_df = table(spark, "readings", [{"ts": at(1)}])
    with recorded_plans() as collect_plans:
        with_trailing_means(commands_df, readings_df).toArrow()
        plans = collect_plans()
    assert "Join" not in "\n".join(plans)
    assert plans[-1].count("Exchange") == 2


def test_means_cross_bucket_boundaries_without_leaking_nan_or_outliers(spark):
    temperatures = {
        -12: math.nan,
        -5.000001: 1e30,
        -5: 10.0,
        -0.000001: 20.0,
        0: 30.0,
        2: None,
        3: 40.0,
    }
    readings_df = table(
        spark,
        "readings",
        [{"ts": at(second), "temperature": t} for second, t in temperatures.items()],
    )
    commands_df = table(
        spark,
        "hvac_log",
        [{"ts": at(second)} for second in (-6, 0, 0.000001, 4.999999, 5, 8, 9)],
    )
    actual = values(with_trailing_means(commands_df, readings_df), "ts", "temperature")
    assert actual == [
        (-6, None),
        (0, 15),
        (0.000001, 25),
        (4.999999, 30),
        (5, 35),
        (8, 40),
        (9, None),
    ]


def test_audit_keeps_duplicates_and_drops_commands_with_null_key_or_timestamp(spark):
    invalid_rows = [
        {"ts": at(2), column: None} for column in ("area", "building", "room", "ts")
    ]
    valid_rows = [{"seq": 9, "ts": at(2)}] * 2 + [
        {"seq": 9, "ts": at(2), "heating": 2},
        {"seq": None, "ts": at(60)},
    ]
    commands_df = table(
        spark, "hvac_log", [{**IDLE, **row} for row in invalid_rows + valid_rows]
    )
    readings_df = table(
        spark,
        "readings",
        [{"temperature": 17.0, **row} for row in [*invalid_rows, {"ts": at(1)}]],
    )
    actual = values(audit_commands(commands_df, readings_df), "seq", "verdict")
    assert actual == [(None, "no_data"), (9, "differs"), (9, "differs"), (9, "match")]


def test_command_burst_at_one_timestamp_is_distributed_across_partitions(spark):
    commands_df = table(
        spark, "hvac_log", [{"ts": at(1)}] * 3_000 + [{"ts": at(1), "room": "2"}]
    )
    readings_df = table(
        spark,
        "readings",
        [{"ts": at(-1), "temperature": 10.0}, {"ts": at(0), "temperature": 20.0}],
    )
    with borrowed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        means_df = with_trailing_means(commands_df, readings_df).withColumn(
            "task", spark_partition_id()
        )
        actual = means_df.select("room", "temperature", "task").collect()
    assert Counter((row.room, row.temperature) for row in actual) == {
        ("1", 15): 3_000,
        ("2", None): 1,
    }
    assert max(Counter(row.task for row in actual).values()) < 2_000
