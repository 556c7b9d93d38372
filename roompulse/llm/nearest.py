"""Nearest-neighbour search over balanced posting lists (Chen et al., "SPANN", 2021).

Centroids are fitted on a bounded sample. Spark then assigns each vector to its nearest centroid's posting list and
replicates boundary vectors to neighbouring lists. A query traverses the centroid graph, probes the lists within a
ratio of the nearest centroid's distance, and computes exact distances to their vectors. Lists and their queries
are grouped into tiles of bounded size, so a long list is spread across many tasks.

A single ratio suits typical queries but not outliers, so an exact refinement pass follows. A query's initial
results give an upper bound on its neighbours' distances, and any unprobed list within that bound is scanned.

Duplicates are never compared pairwise. Identical queries are searched once and share their results, and identical
vectors are pruned to those that could win the tie-break. Neither optimisation changes the result.

Distances are Euclidean, in double precision. A row is dropped if its ``vec_id`` is null, or its ``embedding`` is
null, is zero, has a null or non-finite component, or does not have the most common dimension. Rows are
deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
"""

import logging
import math
import warnings
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from roompulse.llm.arrays import to_matrix
from roompulse.llm.centroids import CentroidGraph, fit_balanced_centroids
from roompulse.llm.frames import tiles
from roompulse.llm.vectors import (
    collect_sample,
    most_common_dimension,
    is_valid_embedding,
)
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import find_skewed_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

SAMPLE_VECTORS = 32_768
AUDITED_QUERIES = 256
TARGET_RECALL = 0.97

_MIN_SAMPLED_PER_LIST = 8
_TILE_SIDE = 1_024
# Lists with consecutive ids are spatially close, so exact refinement groups them and sends a query once per group.
_LISTS_PER_SHELF = 32
_DIFFERENCES_PER_BLOCK = 4_000_000
_FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RATIOS = 1 + 0.005 * 1.1 ** np.arange(80)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph and a materialized table of each vector's ``vec_id``, ``embedding`` and posting ``lists``."""

    graph: CentroidGraph
    vectors: DataFrame

    @property
    def dimensions(self) -> int:
        return self.graph.centroids.shape[1]


def build_index(
    embeddings: DataFrame,
    list_size: int = 32,
    max_replicas: int = 4,
    boundary_ratio: float = 1.05,
    sample_size: int = SAMPLE_VECTORS,
) -> VectorIndex:
    """Index all valid vectors into posting lists of about ``list_size`` vectors each, excluding replicas.

    At most ``sample_size`` vectors are collected to the driver. This also caps the graph at one centroid per eight
    sampled vectors; beyond that, the lists grow longer.
    """
    dimensions = most_common_dimension(embeddings)
    vectors = materialize_as_parquet(_deduplicate_by_id(embeddings, dimensions))
    n_vectors = vectors.count()
    centroids = np.zeros((1, dimensions))
    if n_vectors:
        sample = to_matrix(
            collect_sample(vectors, n_vectors, sample_size, "vec_id")["embedding"]
        )
        n_lists = min(
            math.ceil(n_vectors / list_size),
            math.ceil(len(sample) / _MIN_SAMPLED_PER_LIST),
        )
        centroids = fit_balanced_centroids(sample, n_lists)
    graph = CentroidGraph(centroids)

    def assign_lists(batch: pa.Array) -> pa.Array:
        lists = graph.lists_of(to_matrix(batch), max_replicas, boundary_ratio)
        return pa.array(
            [row[row >= 0] for row in lists.astype(np.int32)], pa.list_(pa.int32())
        )

    assigned = vectors.withColumn(
        "lists", arrow_udf(assign_lists, "array<int>")("embedding")
    )
    return VectorIndex(graph, materialize_as_parquet(assigned))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    ratio: float | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties go to the smaller id. A query never matches its own id, and gets fewer than ``k`` results only if the index
    has no more. If ``ratio`` is omitted, ``tune_ratio`` chooses it. Disabling ``exact`` refinement saves work on
    unclustered vectors, where it can prune little, but then only the mean recall is controlled.
    """
    queries = materialize_as_parquet(_deduplicate_by_id(queries, index.dimensions))
    ratio = ratio or tune_ratio(index, queries, k)[0]
    graph = index.graph

    def select_lists(batch: pa.Array) -> pa.Array:
        return pa.array(
            [graph.search(query, ratio, k + 1) for query in to_matrix(batch)],
            pa.list_(pa.int32()),
        )

    # Fetch k + 1 neighbours, since one of them may be the query itself.
    with Scratch(queries.sparkSession) as scratch:
        lists = arrow_udf(select_lists, "array<int>")("embedding")
        probes = scratch.table(
            _deduplicate_by_embedding(queries).withColumn("lists", lists)
        )
        candidates = _limit_duplicate_vectors(index.vectors, k + 1, scratch)
        top_k = _collect_top_k(_scan_lists(probes, candidates, k + 1), k + 1)
        if exact:
            top_k = _refine_to_exact_knn(
                graph, top_k, probes, candidates, k + 1, scratch
            )
        results = top_k.join(probes, col("query_id") == col("vec_id"))
        results = materialize_as_parquet(results.select("embedding", "nearest"))
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["vec_id"] != col("vec_id")),
        1,
        k,
    )
    return (
        queries.join(results, "embedding")
        .select(
            col("vec_id").alias("query_id"),
            posexplode(neighbours).alias("place", "found"),
        )
        .select(
            "query_id", (col("place") + 1).alias("rank"), "found.vec_id", "found.score"
        )
    )


def tune_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target: float = TARGET_RECALL,
    sample_size: int = AUDITED_QUERIES,
) -> tuple[float, float]:
    """Return the smallest distance ratio that reaches the target recall, and its measured recall. Warn if none does.

    Recall is measured on up to ``sample_size`` distinct queries, against their exact neighbours among all vectors.
    """
    queries = _deduplicate_by_embedding(_deduplicate_by_id(queries, index.dimensions))
    sample = collect_sample(queries, queries.count(), sample_size, "vec_id")
    if sample.num_rows == 0:
        return 1.0, 1.0
    ids = sample["vec_id"].to_numpy()
    points = to_matrix(sample["embedding"])

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch["vec_id"].to_numpy()
            top_k = _merge_top_k(
                list(
                    _brute_force_knn(
                        ids, points, candidates, to_matrix(batch["embedding"]), k + 1
                    )
                ),
                k + 1,
            )
            row_indices = pc.index_in(top_k["vec_id"], batch["vec_id"])
            yield pa.record_batch({**top_k, "lists": batch["lists"].take(row_indices)})

    exact = index.vectors.mapInArrow(
        find_exact_neighbours, f"{_FOUND_SCHEMA}, lists array<int>"
    ).filter("query_id != vec_id")
    ground_truth = (
        exact.withColumn("rank", _neighbour_rank())
        .filter(col("rank") <= k)
        .select("query_id", "lists")
        .collect()
    )

    def measure_recall(ratio: float) -> float:
        probed = {
            query: set(index.graph.search(point, ratio, k + 1).tolist())
            for query, point in zip(ids, points)
        }
        return float(
            np.mean(
                [not probed[query].isdisjoint(lists) for query, lists in ground_truth]
                or 1
            )
        )

    ratio = float(
        _RATIOS[bisect_left(_RATIOS, target, hi=len(_RATIOS) - 1, key=measure_recall)]
    )
    recall = measure_recall(ratio)
    _log.info(
        "A distance ratio of %.3f gives a recall of %.3f on %d queries.",
        ratio,
        recall,
        len(ids),
    )
    if recall < target:
        warnings.warn(
            f"The index reaches a recall of only {recall:.3f}; use longer lists or more replicas."
        )
    return ratio, recall


def _scan_lists(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return a superset of each probe's ``k`` nearest neighbours among the candidates that share a posting list."""

    def explode_lists(vectors: DataFrame) -> DataFrame:
        return vectors.select(
            explode_outer("lists").alias("list"), "vec_id", "embedding"
        )

    tiled = tiles(
        explode_lists(probes), explode_lists(candidates), "list", "vec_id", _TILE_SIDE
    )
    tile_keys = ["list", "left_block", "right_block"]
    return map_groups(
        tiled, tile_keys, ["is_left"], partial(_scan_tiles, k), [], _FOUND_SCHEMA
    )


def _refine_to_exact_knn(
    graph: CentroidGraph,
    top_k: DataFrame,
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    scratch: Scratch,
) -> DataFrame:
    """Refine the approximate ``top_k`` to exact results by scanning the lists that could hold closer vectors."""

    def select_list_groups(
        vectors: pa.Array, probed: pa.Array, radii: pa.Array
    ) -> pa.Array:
        rows = zip(to_matrix(vectors), probed, radii.to_pylist())
        unprobed = (
            np.setdiff1d(graph.lists_in_reach(query, radius), lists.values)
            for query, lists, radius in rows
        )
        return pa.array(
            [np.unique(lists // _LISTS_PER_SHELF) for lists in unprobed],
            pa.list_(pa.int32()),
        )

    top_k = scratch.table(top_k)
    max_distance = coalesce(get("nearest", k - 1)["score"], lit(math.inf))
    list_groups = arrow_udf(select_list_groups, "array<int>")(
        "embedding", "lists", max_distance
    ).alias("lists")
    probe_results = probes.join(top_k, col("query_id") == col("vec_id"))
    to_refine = scratch.table(
        probe_results.select("vec_id", "embedding", list_groups)
    ).filter(size("lists") > 0)
    if to_refine.isEmpty():
        return top_k
    grouped = candidates.withColumn(
        "lists", array((col("lists")[0] / _LISTS_PER_SHELF).cast("int"))
    )
    return _collect_top_k(
        _scan_lists(to_refine, grouped, k).unionByName(
            top_k.select("query_id", inline("nearest"))
        ),
        k,
    )


def _deduplicate_by_id(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid = embeddings.filter(
        is_valid_embedding(dimensions) & col("vec_id").isNotNull()
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _deduplicate_by_embedding(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))


def _limit_duplicate_vectors(vectors: DataFrame, n: int, scratch: Scratch) -> DataFrame:
    """Keep the ``n`` smallest ids per distinct vector. They win ties, so no other duplicate can be in a top ``n``.

    Only hashes are shuffled to find the skewed groups, and each task drops its excess duplicates before ranking.
    """
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    hot_keys = find_skewed_groups(hashed.groupBy("hash").agg(count("*").alias("n")), n)
    if hot_keys is None:
        return vectors
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    capped = (
        hashed.join(hot_keys, "hash", "left_semi")
        .withColumn("nth", row_number)
        .filter(col("nth") <= n)
    )
    return (
        hashed.join(hot_keys, "hash", "left_anti")
        .unionByName(scratch.table(capped.drop("nth")))
        .drop("hash")
    )


def _neighbour_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )


def _collect_top_k(found: DataFrame, k: int) -> DataFrame:
    """Return one row per ``query_id``, with its top ``k`` distinct neighbours in the sorted array ``nearest``."""
    deduplicated = found.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = deduplicated.withColumn("rank", _neighbour_rank()).filter(col("rank") <= k)
    return top_k.groupBy("query_id").agg(
        sort_array(collect_list(struct("score", "vec_id"))).alias("nearest")
    )


def _scan_tiles(k: int, tiled: GroupedBatch):
    ids = tiled["vec_id"]
    points = to_matrix(tiled.table["embedding"])
    is_query = tiled["is_left"]
    results = []
    for start, end in tiled.bounds():
        split = end - int(is_query[start:end].sum())
        if start < split < end:
            results += _brute_force_knn(
                ids[split:end],
                points[split:end],
                ids[start:split],
                points[start:split],
                k,
            )
    return [], _merge_top_k(results, k)


def _brute_force_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each query's ``k`` nearest neighbours, shortlisted by matrix product and rescored from differences."""
    sq_norms = (vectors**2).sum(axis=1)
    block_size = max(1, _DIFFERENCES_PER_BLOCK // vectors.size)
    kth = min(k, len(ids)) - 1
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        block_ids = query_ids[start : start + block_size]
        approx_scores = sq_norms - 2 * block @ vectors.T
        tolerance = 1e-12 * (sq_norms.max() + (block**2).sum(axis=1))
        i, j = np.nonzero(
            approx_scores
            <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        shortlist = {
            "query_id": block_ids[i],
            "vec_id": ids[j],
            "score": np.linalg.norm(block[i] - vectors[j], axis=1),
        }
        yield shortlist if len(i) <= k * len(block) else _merge_top_k([shortlist], k)


def _merge_top_k(found: list[dict], k: int) -> dict[str, np.ndarray]:
    """Merge partial results into the top ``k`` distinct neighbours per query."""
    empty = {
        "query_id": np.empty(0, np.int64),
        "vec_id": np.empty(0, np.int64),
        "score": np.empty(0),
    }
    query_ids, vec_ids, scores = (
        np.concatenate([result[name] for result in [empty, *found]]) for name in empty
    )
    order = np.lexsort((vec_ids, scores, query_ids))
    order = np.delete(
        order,
        1
        + np.flatnonzero(
            (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        ),
    )
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return {
        "query_id": query_ids[order],
        "vec_id": vec_ids[order],
        "score": scores[order],
    }
