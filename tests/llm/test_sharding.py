import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from roompulse.llm import queries, sharding
from tests.llm.tables import make_dataframe, write_table, to_sorted_tuples


def compute_reference_shard_sizes(sizes: list[int], n_shards: int) -> list[int]:
    partitions = [[size] + [0] * (n_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        partitions.append(
            [
                a + b
                for a, b in zip(
                    sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
                )
            ]
        )
    return sorted(partitions[0])


def compute_shard_sizes(sizes: list[int], initial_loads: list[int]) -> list[int]:
    return (
        (
            np.bincount(
                sharding.difference(sizes, initial_loads), sizes, len(initial_loads)
            )
            + initial_loads
        )
        .astype(int)
        .tolist()
    )


def test_karmarkar_karp_textbook_example_has_difference_of_two():
    assert sorted(compute_shard_sizes([8, 7, 6, 5, 4], [0, 0])) == [14, 16]


@pytest.mark.parametrize(
    ("n_sizes", "n_shards"), [(1, 1), (3, 5), (40, 2), (60, 3), (200, 16)]
)
def test_differencing_matches_reference_implementation(n_sizes, n_shards):
    sizes = random.Random(n_sizes).sample(range(1, 10**12), n_sizes)
    assert sorted(
        compute_shard_sizes(sizes, [0] * n_shards)
    ) == compute_reference_shard_sizes(sizes, n_shards)


def test_differencing_balances_uneven_initial_loads():
    assert compute_shard_sizes([4, 3, 2, 1], [7, 0, 4]) == [7, 7, 7]


def test_blockwise_assignment_stays_balanced_with_groups_near_shard_size(spark):
    rng = random.Random(2)
    sizes = [60_000, 50_000, *(rng.randint(20, 160) for _ in range(2_000))]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    assignments = [
        to_sorted_tuples(
            sharding.assign_shards(
                input_df, 4, col("doc_id"), col("size"), groups_per_task=300
            )
        )
        for input_df in (df, df.repartition(3))
    ]
    loads = np.bincount([row[2] for row in assignments[0]], sizes)
    assert assignments[0] == assignments[1] and np.ptp(loads) <= 20


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(
    spark, sample_documents, tmp_path
):
    texts = [
        None,
        None,
        "",
        "é" * 5_000,
        *["copy " * 20] * 100,
        *(row["text"][:3_000] for row in sample_documents),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = to_sorted_tuples(
        queries.balanced_shards(spark, write_table(tmp_path, "documents", rows))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert [row[:4] for row in result] == [
        (i, len(data) + 1, zlib.crc32(data), "bytes") for i, data in encoded
    ]

    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for _, size, checksum, _, shard, slot, _ in result:
        shards_by_checksum[checksum].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_write_shards_preserves_all_columns(spark, tmp_path):
    sharding.write_shards(
        make_dataframe(spark, "documents", [(1, "abcde"), (2, "ab"), (3, "ab")]),
        str(tmp_path / "out"),
        2,
    )
    written = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "text", "size", "`odd.name`", "shard"
    )
    assert [row[:3] for row in written] == [
        (text, "size", "odd.name") for text in ("ab", "ab", "abcde")
    ]
    assert written[0][3] == written[1][3] != written[2][3]
