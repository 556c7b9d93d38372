import random

import pytest

from roompulse.llm import queries, simhash
from roompulse.llm.frames import connected_components
from tests.llm import plain
from tests.llm.tables import (
    make_dataframe,
    generate_random_text,
    write_table,
    to_sorted_tuples,
)


def test_fingerprints_and_components_match_brute_force(
    spark, sample_documents, tmp_path
):
    rng = random.Random(5)
    base_text = generate_random_text(rng, 600)
    texts = [
        None,
        "",
        " \x0b\r",
        "One",
        "one\tTWO ",
        "É\u00a0é a b c",
        "a b c d",
        "a " * 30_000,
    ]
    texts += [
        f"{base_text} {generate_random_text(rng, n_words)}" for n_words in range(25)
    ] + [row["text"] for row in sample_documents[:80]]
    fingerprints = [plain.fingerprint(text) for text in texts]
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in enumerate(plain.cluster_fingerprints(fingerprints))
    ]
    expected += [(None, f"{fingerprints[3]:016x}", 3)] * 2 + [
        (None, f"{plain.fingerprint('alone'):016x}", None)
    ]
    rows = [*enumerate(texts), (None, "ONE"), (None, "ONE"), (None, "alone")]
    assert to_sorted_tuples(
        queries.similar_texts(spark, write_table(tmp_path, "documents", rows))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(3, 40), (1, 10_000)])
def test_oversized_buckets_are_split_without_losing_edges(
    spark, max_distance, bucket_limit
):
    rng = random.Random(6)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    }
    fingerprints = sorted((base_fingerprint ^ mask) - 2**63 for mask in flip_masks)
    roots = plain.cluster_fingerprints(fingerprints, max_distance)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = [
        (value, fingerprints[root])
        for value, root in zip(fingerprints, roots)
        if value != fingerprints[root]
    ]
    assert 10 < len(expected) < len(fingerprints) - 10
    assert (
        to_sorted_tuples(simhash.find_fingerprint_roots(df, max_distance, bucket_limit))
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        *[(2, "A  B C")] * 2,
        (None, "a b c"),
        (2, "other words"),
        (None, "unnamed"),
        (7, None),
    ]
    documents = make_dataframe(spark, "documents", rows)
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (2, "A  B C"),
        (2, "other words"),
        (7, None),
        (None, "unnamed"),
    ]


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(7).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long"), links_per_task=10
    )
    assert dict(to_sorted_tuples(roots)) == {
        **dict.fromkeys(range(-29, 30), -30),
        **dict.fromkeys([*range(101, 160), 500], 100),
    }
