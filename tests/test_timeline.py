"""Tests comparing span-partitioned operators with plain Python implementations over each key's full history."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from roompulse.operators.grouped import map_groups
from roompulse.operators.ranks import values_at_ranks, with_rank
from roompulse.operators.runs import find_runs
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.operators.slices import slice_means
from roompulse.operators.spans import SPAN, SPAN_ROWS_SETTING, Timeline
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
)
from roompulse.schemas import BUILDING, ROOM
from roompulse.session import borrowed_settings
from tests.rows import at, group_rows, records, table, values


@pytest.fixture(scope="module")
def commands():
    """Generate commands for a dense room, one with mostly tied timestamps, and a sparse one; some predate 1970."""
    rng = random.Random(3)
    seconds_by_room = {
        "crowded": [rng.randrange(-900, 900) / 4 for _ in range(1_200)],
        "copies": [rng.choice([7, 7, 7, 7, rng.randrange(15)]) for _ in range(900)],
        "quiet": [rng.choice([0, -2e9]) + rng.randrange(50_000) for _ in range(60)],
    }
    rows = [
        {"room": room, "ts": at(second)}
        for room, seconds in seconds_by_room.items()
        for second in seconds
    ]
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), len(rows))]
    seqs[100::100] = [seq + 10**15 for seq in seqs[100::100]]
    return [
        {**row, "seq": seq, "heating": rng.choice([None, 0, 1, 1, 1, 5])}
        for row, seq in zip(rows, seqs)
    ]


def get_room_histories(rows, backward=False):
    return group_rows(
        sorted(rows, key=lambda row: (row["ts"], row["seq"]), reverse=backward),
        ["room"],
    ).values()


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize(
    ("inclusive", "dense"), [(True, True), (False, True), (False, False)]
)
def test_running_aggregates_match_reference(
    spark, commands, backward, inclusive, dense
):
    expected = []
    for history in get_room_histories(commands, backward):
        for i, row in enumerate(history):
            levels = [
                other["heating"]
                for other in history[: i + inclusive]
                if other["heating"] is not None
            ]
            expected.append(
                (
                    row["seq"],
                    *(
                        (levels[-1], sum(levels), max(levels))
                        if levels
                        else (None,) * 3
                    ),
                )
            )

    spec = RunningSpec(
        ROOM,
        {agg: RunningAggregate(agg, col("heating")) for agg in ("last", "sum", "max")},
        inclusive=inclusive,
    )
    result_df = with_running_aggregates(
        table(spark, "hvac_log", commands), spec, backward=backward, dense=dense
    )
    assert values(result_df, "seq", "last", "sum", "max") == sorted(expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_lookups_on_two_keys_in_one_call(spark, commands, inclusive):
    rows = commands[::2]
    source_rows = sorted(commands[1::2], key=lambda row: (row["ts"], row["seq"]))
    expected = []
    for row in rows:
        prior_rows = [
            other
            for other in source_rows
            if other["ts"] < row["ts"] or (inclusive and other["ts"] == row["ts"])
        ]
        room_seqs = [
            other["seq"] for other in prior_rows if other["room"] == row["room"]
        ]
        expected.append(
            (row["seq"], room_seqs[-1] if room_seqs else None, len(prior_rows) or None)
        )

    source_df = table(spark, "hvac_log", source_rows)
    latest_spec = RunningSpec(
        ROOM, {"latest": RunningAggregate("last", col("seq"))}, source_df, inclusive
    )
    count_spec = RunningSpec(
        BUILDING, {"count": RunningAggregate("sum", lit(1))}, source_df, inclusive
    )
    result_df = with_running_aggregates(
        table(spark, "hvac_log", rows), latest_spec, count_spec, dense=True
    )
    assert values(result_df, "seq", "latest", "count") == sorted(expected)


@pytest.mark.parametrize("room", ["crowded", "copies"])
def test_hot_key_is_distributed_across_partitions(spark, commands, room):
    commands_df = table(
        spark, "hvac_log", [row for row in commands if row["room"] == room]
    )
    with borrowed_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        result_df = with_running_aggregates(
            commands_df,
            RunningSpec(ROOM, {"total": RunningAggregate("sum", col("heating"))}),
            dense=True,
        )
        rows_by_partition = group_rows(
            records(result_df.withColumn("task", spark_partition_id())), ["task"]
        )
    assert max(map(len, rows_by_partition.values())) < 0.45 * commands_df.count()


def test_runs_continue_across_spans(spark, commands):
    expected = []
    for history in get_room_histories(commands):
        runs = [
            list(rows) for _, rows in groupby(history, key=lambda row: row["heating"])
        ]
        for rows, next_rows in zip(runs, [*runs[1:], None]):
            next_ts = next_rows and next_rows[0]["ts"]
            run = {
                "start_seq": rows[0]["seq"],
                "last_ts": rows[-1]["ts"],
                "n_rows": len(rows),
                "next_ts": next_ts,
            }
            expected.append(run)

    result_df = (
        find_runs(table(spark, "hvac_log", commands), ROOM, ["heating"])
        .select(*expected[0])
        .orderBy("start_seq")
    )
    assert records(result_df) == sorted(expected, key=lambda run: run["start_seq"])


def test_map_groups_passes_complete_sorted_groups_to_kernel(spark, commands):
    def get_group_starts_and_sizes(groups):
        return groups.starts, {"size": groups.ends - groups.starts}

    expected_groups = group_rows(commands, ["room", "ts"]).values()
    with borrowed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "600"}
    ):
        commands_df = table(spark, "hvac_log", commands)
        result_df = map_groups(
            commands_df,
            ["room", "ts"],
            ["seq"],
            get_group_starts_and_sizes,
            ["seq"],
            "size int",
        )
        actual = values(result_df, "seq", "size")
    assert actual == sorted(
        (min(row["seq"] for row in rows), len(rows)) for rows in expected_groups
    )


def test_anchored_slices_match_reference_for_continuous_readings(spark):
    rng = random.Random(5)
    seconds_by_room = {
        "steady": [0.7 * i for i in range(4_000)],
        "random": [rng.randrange(3_000_000) / 1_000 for _ in range(4_000)],
        "only_a_tail_in_a_span": [
            598,
            601,
            602.999999,
            1_199,
            1_204,
            1_799.999999,
            1_804.999998,
            1_804.999999,
        ],
    }
    expected = []
    for room, seconds in seconds_by_room.items():
        slices = []
        for ts in sorted(map(at, seconds)):
            if not slices or (ts - slices[-1][0]).total_seconds() >= 5:
                slices.append([])
            slices[-1].append(ts)
        expected += [
            (room, (rows[0] - at(0)).total_seconds(), len(rows)) for rows in slices
        ]

    rows = [
        {"room": room, "ts": at(second)}
        for room, seconds in seconds_by_room.items()
        for second in seconds
    ]
    readings_df = table(spark, "readings", rows)
    assert values(
        slice_means(readings_df, "anchored"), "room", "slice_start", "n_readings"
    ) == sorted(expected)


def test_ranks_are_exact_for_values_of_any_magnitude(spark):
    rng = random.Random(9)
    numbers = [
        rng.choice([-1e30, -1e-9, 0.0, 0.0, 1.0, 1e12]) * rng.randrange(1, 30)
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [("k", number) for number in numbers], "key string, value double"
    )

    ranks = {
        "least": lambda n: lit(1),
        "middle": lambda n: n - 150,
        "greatest": lambda n: n,
    }
    assert values(values_at_ranks(df, ["key"], "value", ranks), *ranks) == [
        (min(numbers), sorted(numbers)[249], max(numbers))
    ]
    expected = [
        (number, 1 + sum(other > number for other in numbers)) for number in numbers
    ]
    assert values(with_rank(df, "value", "place"), "value", "place") == sorted(expected)


def test_all_skewed_groups_are_split_regardless_of_group_count(spark):
    sizes_df = spark.range(150_000).selectExpr("id AS key", "id % 100 AS n")
    split_counts_df = with_split_count(
        sizes_df.select("key"), find_skewed_groups(sizes_df, 1), ["key"], 1
    )
    assert split_counts_df.filter("n_parts != greatest(key % 100, 1)").isEmpty()


@pytest.mark.parametrize(("n_seconds", "per_second"), [(6, 400), (24, 100)])
def test_burst_in_sparse_hour_is_split_across_spans(spark, n_seconds, per_second):
    seconds = [
        0,
        *(1_810 + second for second in range(n_seconds) for _ in range(per_second)),
        3_599,
    ]
    commands_df = table(spark, "hvac_log", [{"ts": at(second)} for second in seconds])
    (max_span_rows,) = values(
        Timeline(ROOM).fitted_to(commands_df).place(commands_df).groupBy(SPAN).count(),
        "count",
    )[-1]
    assert max_span_rows <= 3 * int(spark.conf.get(SPAN_ROWS_SETTING))
    result_df = with_running_aggregates(
        commands_df,
        RunningSpec(ROOM, {"nth": RunningAggregate("sum", lit(1))}),
        dense=True,
    )
    assert values(result_df, "seq", "nth") == [
        (seq, seq + 1) for seq in range(len(seconds))
    ]
