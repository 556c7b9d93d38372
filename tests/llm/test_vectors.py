from collections import defaultdict

import numpy as np
import pytest

from roompulse.llm import descent, nearest, queries
from roompulse.llm.centroids import CentroidGraph, fit_balanced_centroids
from roompulse.llm.descent import NNDescentSettings
from roompulse.llm.frames import tiles
from roompulse.llm.similar_vectors import find_near_duplicate_vectors
from tests.llm import plain
from tests.llm.tables import make_dataframe, write_table, to_sorted_tuples

VECTOR_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * VECTOR_DIM,
    [1.0] * 3,
    *(
        [invalid_value] + [1.0] * (VECTOR_DIM - 1)
        for invalid_value in (None, np.nan, np.inf)
    ),
]


def make_vector_rows(vectors: np.ndarray) -> list[tuple]:
    """Return (row index, vector) tuples, followed by invalid vectors with IDs divisible by 100."""
    return [
        *enumerate(vectors.tolist()),
        *(
            (100_000 + 100 * i, invalid_vector)
            for i, invalid_vector in enumerate(INVALID_VECTORS)
        ),
    ]


def test_posting_lists_are_balanced_and_graph_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(12)
    sample = np.vstack(
        [
            rng.normal(10 * centre, 1, (size, 4))
            for centre, size in enumerate([8_000, 1_500, 500])
        ]
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, 400))
    list_ids = graph.lists_of(sample, max_replicas=3, boundary_ratio=1.1)
    assert (
        np.bincount(list_ids[:, 0]).max() < 3 * 25
        and 0.05 < (list_ids[:, 1] >= 0).mean() < 0.5
    )
    for query in sample[::200]:
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        assert (
            sorted(graph.search(query, 1.5, 1))
            == np.flatnonzero(distances <= 1.5 * distances.min()).tolist()
        )


def test_neighbours_have_exact_scores_and_high_recall(spark, tmp_path):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(4_500, VECTOR_DIM)).astype(np.float32).astype(float)
    vectors[3_000:] = vectors[3_000]
    neighbours_by_query = defaultdict(list)
    recalls = []
    for query_id, *neighbour in to_sorted_tuples(
        queries.nearest_vectors(
            spark, write_table(tmp_path, "embeddings", make_vector_rows(vectors))
        )
    ):
        neighbours_by_query[query_id].append(neighbour)
    assert list(neighbours_by_query) == list(range(0, 4_500, 100))
    for query_id, rows in neighbours_by_query.items():
        ranks, ids, scores = map(list, zip(*rows))
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert ranks == list(range(1, 11)) and scores == pytest.approx(
            distances[ids], abs=1e-12
        )
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        recalls.append(
            len(set(ids) & set(np.argsort(distances, kind="stable")[:10])) / 10
        )
    assert np.mean(recalls[:30]) >= 0.9 and set(recalls[30:]) == {1}


def test_outlier_queries_return_exact_neighbours(spark, tmp_path):
    vectors = (
        np.random.default_rng(19)
        .normal(size=(4_000, 64))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::100] *= 16
    expected = set()
    for query_id in range(0, len(vectors), 100):
        neighbour_ids = np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[
            1:11
        ]
        expected |= {
            (query_id, neighbour_id) for neighbour_id in neighbour_ids.tolist()
        }
    result = queries.nearest_vectors(
        spark, write_table(tmp_path, "embeddings", make_vector_rows(vectors))
    )
    assert to_sorted_tuples(result, "query_id", "vec_id") == sorted(expected)


def test_search_deduplicates_ids_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = make_dataframe(spark, "embeddings", rows)
    result = nearest.search(
        nearest.build_index(embeddings), embeddings.filter("vec_id = 1")
    )
    assert to_sorted_tuples(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_search_prunes_duplicate_vectors_and_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(17)
    distinct = np.array(
        [[1.0, 0.0], [1.0, 1.0], [1.0, -1.0], [5.0, 0.0], [2.0, 0.0], [9.0, 9.0]]
    )
    vectors = rng.permutation(np.repeat(distinct, [600, 3, 4, 5, 1, 1], axis=0))
    embeddings = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    expected = []
    scanned_counts = []
    for query_id, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbour_ids = [
            neighbour_id
            for neighbour_id in np.argsort(distances, kind="stable")
            if neighbour_id != query_id
        ]
        expected += [
            (query_id, rank, neighbour_id, distances[neighbour_id])
            for rank, neighbour_id in enumerate(neighbour_ids[:3], start=1)
        ]

    def tiles_spy(left, right, *args):
        scanned_counts.extend(
            df.select("vec_id").distinct().count() for df in (left, right)
        )
        return tiles(left, right, *args)

    monkeypatch.setattr(nearest, "tiles", tiles_spy)
    assert (
        to_sorted_tuples(
            nearest.search(nearest.build_index(embeddings), embeddings, k=3)
        )
        == expected
    )
    assert scanned_counts == [len(distinct), 4 + 3 + 4 + 4 + 1 + 1]


def generate_test_vectors() -> np.ndarray:
    """Generate random vectors, pairs and a chain just above the cosine threshold, pairs just below it, and three clusters of varying density."""
    rng = np.random.default_rng(14)

    def generate_arc(cosine, n_points):
        plane = np.linalg.qr(rng.normal(size=(VECTOR_DIM, 2)))[0].T
        angles = np.arccos(cosine) * np.arange(n_points)
        return (
            np.stack([np.cos(angles), np.sin(angles)], axis=1)
            @ plane
            * rng.uniform(0.1, 10, (n_points, 1))
        )

    parts = [
        rng.normal(size=(600, VECTOR_DIM)),
        generate_arc(0.91, 8),
        *(generate_arc(cosine, 2) for cosine in [0.901, 0.899] * 30),
    ]
    for noise, size in ((0, 80), (0.05, 200), (0.3, 150)):
        parts.append(rng.normal(rng.normal(size=VECTOR_DIM), noise, (size, VECTOR_DIM)))
    return rng.permutation(np.concatenate(parts)).astype(np.float32).astype(float)


def test_link_counts_and_components_match_brute_force(spark, tmp_path):
    vectors = generate_test_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    result = to_sorted_tuples(
        queries.similar_vectors(
            spark, write_table(tmp_path, "embeddings", make_vector_rows(vectors))
        )
    )
    assert result[len(vectors) :] == [
        (vec_id, 0, vec_id, True)
        for vec_id, _ in make_vector_rows(vectors)[len(vectors) :]
    ]
    _, n_links, components, is_kept = map(np.array, zip(*result[: len(vectors)]))
    expected_n_links = adjacency.sum(axis=1) - 1
    assert (n_links <= expected_n_links).all() and (n_links == expected_n_links)[
        expected_n_links > 0
    ].mean() >= 0.98
    assert (components == plain.find_connected_components(adjacency)).mean() >= 0.995
    assert (is_kept == (components == np.arange(len(vectors)))).all()


def test_audit_iterates_to_target_recall_after_poor_initialization(spark):
    rng = np.random.default_rng(15)
    vectors = np.repeat(rng.normal(size=(30, VECTOR_DIM)), 10, axis=0) + rng.normal(
        0, 0.2, (300, VECTOR_DIM)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    settings = NNDescentSettings(
        list_size=4, n_trees=2, leaf_size=8, target_recall=0.95, min_gain=0.2
    )
    rows = [*enumerate(vectors.tolist()), *[(None, [1.0] * VECTOR_DIM)] * 2]
    result, recall = find_near_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows), settings=settings
    )
    actual = to_sorted_tuples(result)
    expected_n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert actual[300:] == [(None, 1, None, True)] * 2
    assert (
        0.95
        <= recall
        == pytest.approx(
            np.mean([row[1] / n for row, n in zip(actual, expected_n_links) if n])
        )
    )


def test_previously_compared_neighbours_are_excluded_from_candidates(
    spark, monkeypatch
):
    vectors = np.random.default_rng(18).normal(size=(5, VECTOR_DIM))
    candidate_counts = []
    original_update = descent._updated_lists

    def update_spy(neighbour_lists, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_update(neighbour_lists, candidates, *args)

    monkeypatch.setattr(descent, "_updated_lists", update_spy)
    embeddings = make_dataframe(spark, "embeddings", enumerate((10 + vectors).tolist()))
    with pytest.warns(UserWarning, match="not settled"):
        result, _ = find_near_duplicate_vectors(
            embeddings, settings=NNDescentSettings(min_gain=-1, max_passes=3)
        )
    assert to_sorted_tuples(result, "n_links") == [(4,)] * 5
    assert candidate_counts[1] > 0 == candidate_counts[2]


def rotate_randomly(
    rng: np.random.Generator, vectors: np.ndarray, angle: float
) -> np.ndarray:
    """Normalize each vector and rotate it by ``angle`` radians in a random direction."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return np.cos(angle) * unit_vectors + np.sin(angle) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_dense_cluster_does_not_mask_missing_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(19)
    random_vectors = rng.normal(size=(1_500, VECTOR_DIM))
    dense_cluster = rng.normal(rng.normal(size=VECTOR_DIM), 0.01, (3_000, VECTOR_DIM))
    vectors = np.vstack(
        [
            rotate_randomly(rng, random_vectors[:30], np.arccos(0.901)),
            random_vectors,
            dense_cluster,
        ]
    )
    settings = NNDescentSettings(list_size=4, max_list_size=8, n_trees=4, leaf_size=4)
    embeddings = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    result, recall = find_near_duplicate_vectors(embeddings, settings=settings)
    n_pairs = result.filter(
        "vec_id BETWEEN 30 AND 59 AND component_id = vec_id - 30"
    ).count()
    assert (n_pairs, recall) == (30, 1.0)


def test_finds_pairs_too_rare_to_audit_and_reports_recall_as_unmeasured(spark, recwarn):
    rng = np.random.default_rng(20)
    random_vectors = rng.normal(size=(3_000, VECTOR_DIM))
    vectors = np.vstack(
        [rotate_randomly(rng, random_vectors[:100], np.arccos(0.901)), random_vectors]
    )
    settings = NNDescentSettings(list_size=4, n_trees=6, leaf_size=8, audited_nodes=8)
    embeddings = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    result, recall = find_near_duplicate_vectors(embeddings, settings=settings)
    assert (result.filter("NOT kept").count(), recall) == (100, None)
    assert any("not measured" in str(warning.message) for warning in recwarn)


def test_estimated_tree_count_increases_with_depth_and_proximity_to_centre():
    point = np.eye(1, VECTOR_DIM)
    origin = np.zeros(VECTOR_DIM)
    assert [
        descent._estimate_trees_needed(point, origin, depth, 0.9, 0.98)
        for depth in (0, 9, 17)
    ] == [1, 14, 53]
    assert descent._estimate_trees_needed(point, point[0] / 2, 9, 0.9, 0.98) > 53


def test_finds_all_links_from_dense_cluster_to_boundary_vectors_and_adjacent_cluster(
    spark,
):
    rng = np.random.default_rng(21)
    centre = np.eye(1, VECTOR_DIM)
    angle = np.arccos(0.9)
    boundary_vectors = rotate_randomly(rng, centre.repeat(40, axis=0), angle + 0.025)
    clusters = [
        rng.normal(cluster_centre, 0.01, (1_200, VECTOR_DIM))
        for cluster_centre in (centre, rotate_randomly(rng, centre, angle + 0.05))
    ]
    vectors = (
        np.vstack(
            [boundary_vectors, boundary_vectors[:10], *clusters, clusters[0][:300]]
        )
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    settings = NNDescentSettings(
        list_size=4, max_list_size=16, leaf_size=8, max_passes=4
    )
    result, _ = find_near_duplicate_vectors(
        make_dataframe(spark, "embeddings", enumerate(vectors.tolist())),
        settings=settings,
    )
    _, n_links, components, _ = map(np.array, zip(*to_sorted_tuples(result)))
    count_mismatches = n_links != adjacency.sum(axis=1) - 1
    component_mismatches = components != plain.find_connected_components(adjacency)
    assert (count_mismatches.sum(), component_mismatches.sum()) == (0, 0)


def test_oversized_leaf_is_split_into_bounded_groups_covering_all_pairs(spark):
    members = spark.range(100).selectExpr(
        "id AS node", "id AS dice", "0 AS tree", "if(id < 95, 0L, 1L) AS leaf"
    )
    nodes_by_group = defaultdict(list)
    shares_group = np.zeros((100, 100), dtype=bool)
    for group_id, node in to_sorted_tuples(
        descent._exhaustive_leaf_groups(members, NNDescentSettings(leaf_size=4)),
        "meeting",
        "node",
    ):
        nodes_by_group[group_id].append(node)
    for nodes in nodes_by_group.values():
        shares_group[np.ix_(nodes, nodes)] = True
    assert (
        shares_group[:95, :95].all()
        and shares_group[95:, 95:].all()
        and not shares_group[:95, 95:].any()
    )
    assert max(map(len, nodes_by_group.values())) < 48
