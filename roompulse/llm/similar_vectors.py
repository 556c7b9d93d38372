"""Detect near-duplicate embeddings by cosine similarity, with per-vector link counts and connected components.

Identical vectors are deduplicated into one node with a copy count. ``run_nn_descent`` finds the links between nodes. For
a *pool*, a dense cluster too large for neighbour lists, links are counted exactly without being materialized: core members,
within half the threshold angle of the centroid, are all linked to each other, and the rest are compared in tiles. So are the
pool's *candidates* (``is_visitor``): all other nodes, pooled or not, within its radius plus the threshold angle of its centroid.
"""

import math
import warnings
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roompulse.llm.arrays import to_matrix
from roompulse.llm.descent import (
    NNDescentSettings,
    NeighbourGraph,
    cosine_similarities,
    run_nn_descent,
)
from roompulse.llm.frames import connected_components, tiles
from roompulse.llm.vectors import most_common_dimension, is_valid_embedding
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

MIN_COSINE = 0.9

_TILE_SIZE = 1_024
_BLOCK_COLUMNS = ["left_block", "right_block"]
# In radians; well above the floating-point error of computing an angle from its cosine.
_ANGLE_MARGIN = 1e-5


class NearDuplicateResult(NamedTuple):
    """The result rows and their recall: the mean fraction of links to other vectors found per audited, unpooled vector.

    Links between identical vectors are excluded. ``recall`` is None if the audit sample had too few linked vectors.
    """

    rows: DataFrame
    recall: float | None


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    settings: NNDescentSettings = NNDescentSettings(),
) -> NearDuplicateResult:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (minimum connected id) and ``kept`` (has that id).

    Cosine similarity is computed in double precision, and pairs below the threshold are never linked. An ``embedding``
    has no links if it is null, all zeros, contains a null or non-finite value, or is not of the most common dimension.
    Every row counts as a vector, so duplicate rows link to each other. ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored. Warns if recall is below the target or could not be measured.
    """
    valid_embedding = when(
        is_valid_embedding(most_common_dimension(embeddings)), col("embedding")
    )
    vectors = embeddings.select("vec_id", valid_embedding.alias("embedding"))
    distinct = vectors.dropna(subset="embedding").groupBy("embedding")
    distinct = distinct.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with Scratch(embeddings.sparkSession) as scratch:
        # Materialize once so the generated node ids stay stable across recomputation.
        nodes = scratch.table(
            distinct.withColumns(
                {"node": monotonically_increasing_id(), "dice": xxhash64("embedding")}
            )
        )
        n_nodes = nodes.count()
        if n_nodes == 0:
            return NearDuplicateResult(
                _select_dedup_results(
                    vectors.withColumns({"n_links": lit(None), "least_id": lit(None)})
                ),
                1.0,
            )
        graph = run_nn_descent(nodes, n_nodes, threshold, settings, scratch)

        counts, pool_links = _count_links(graph, threshold, scratch)
        with_counts = nodes.join(counts, "node", "left").fillna({"found": 0})
        with_roots = scratch.table(
            _with_component_root(with_counts, graph.links.union(pool_links))
        )
        recall = graph.audit.recall(with_roots, "rows")
        with_min_ids = with_roots.join(
            scratch.table(
                with_roots.groupBy("root").agg(F.min("first_id").alias("least_id"))
            ),
            "root",
        )
        results = materialize_as_parquet(
            with_min_ids.select(
                "embedding", expr("found + copies - 1 AS n_links"), "least_id"
            )
        )
    if not graph.audit.is_conclusive:
        recall = None
        warnings.warn(
            f"Recall was not measured: only {graph.audit.n_linked} audited vectors have a link."
        )
    elif recall < settings.target_recall:
        warnings.warn(f"The audit found only {recall:.3f} of the links.")
    return NearDuplicateResult(
        _select_dedup_results(vectors.join(results, "embedding", "left")), recall
    )


def _select_dedup_results(df: DataFrame) -> DataFrame:
    component_id = coalesce("least_id", "vec_id")
    return df.select(
        "vec_id",
        coalesce("n_links", expr("0L")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_component_root(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(connected_components(links), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _count_links(
    graph: NeighbourGraph, threshold: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return, for each linked ``node``, the total row count of its neighbours as ``found``.

    Also return links from each ``node`` in or linked to a pool to that pool's root (``other``).
    """
    symmetric_links = graph.links.union(graph.links.select("other", "node")).distinct()
    neighbours = graph.nodes.select(
        col("node").alias("other"), "copies", col("pooled").alias("other_pooled")
    )
    explicit_links = scratch.table(
        symmetric_links.join(neighbours, "other").join(
            graph.nodes.select("node", "pooled"), "node"
        )
    )
    counts = explicit_links.filter("NOT (pooled OR other_pooled)").select(
        "node", "copies"
    )
    pool_links = graph.ties
    if not graph.nodes.filter("pooled").isEmpty():
        intra_pool_links = graph.ties.union(
            explicit_links.filter("pooled AND other_pooled").select("node", "other")
        )
        nodes = scratch.table(
            _with_component_root(
                graph.nodes.select("node", "embedding", "copies", "pooled"),
                intra_pool_links,
            )
        )
        pool_counts = scratch.table(_count_pool_links(nodes, threshold, scratch))
        counts = counts.union(pool_counts.select("node", "copies"))
        pool_links = pool_counts.selectExpr("node", "root AS other")
    return counts.groupBy("node").agg(F.sum("copies").alias("found")), pool_links


def _count_pool_links(
    nodes: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return partial counts (``copies``) of links with a pooled endpoint, by ``node`` and pool ``root``."""

    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    with_norms = nodes.filter("pooled").withColumn(
        "norm", sqrt(dot("embedding", "embedding"))
    )
    centroids = (
        with_norms.select(
            "root", "norm", posexplode("embedding").alias("axis", "value")
        )
        .groupBy("root", "axis")
        .agg(F.sum(col("value") / col("norm")).alias("value"))
        .groupBy("root")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    centroids = scratch.table(centroids)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    cosine = try_divide(
        dot("embedding", "centre"), col("norm") * sqrt(dot("centre", "centre"))
    )
    scored = with_norms.join(centroids, "root").withColumn(
        "cosine", coalesce(cosine, lit(-1.0))
    )
    scored = scratch.table(
        scored.select("root", "node", "embedding", "copies", "cosine")
    )
    pools = centroids.join(
        scored.groupBy("root").agg(F.min("cosine").alias("rim")), "root"
    )
    members = scored.withColumns(
        {"is_core": col("cosine") > half_angle_cosine, "is_visitor": lit(False)}
    ).drop("cosine")
    candidates = scratch.table(_find_pool_candidates(nodes, pools, threshold))
    candidates = candidates.withColumns(
        {"is_core": lit(False), "is_visitor": lit(True)}
    )

    core = members.filter("is_core")
    core_sizes = scratch.table(
        core.groupBy("root").agg(F.sum("copies").alias("in_core"))
    )
    core_counts = core.join(core_sizes, "root").select(
        "node", "root", expr("in_core - copies AS copies")
    )
    tiled = tiles(
        members.filter("NOT is_core").unionByName(candidates),
        members,
        "root",
        "node",
        _TILE_SIZE,
    )
    kernel = partial(_count_links_in_tiles, threshold)
    tile_key = ["root", *_BLOCK_COLUMNS]
    return core_counts.union(
        map_groups(
            tiled, tile_key, ["is_left"], kernel, ["node", "root"], "copies bigint"
        )
    )


def _find_pool_candidates(
    nodes: DataFrame, pools: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes outside each pool that are close enough to its centroid to link to a member, keyed by its ``root``."""
    centroids = pools.selectExpr(
        "root AS node",
        "root",
        "centre AS embedding",
        "0L AS copies",
        "true AS pooled",
        "rim",
    )
    sides = (
        side.withColumn("all", lit(0))
        for side in (centroids, nodes.withColumn("rim", lit(1.0)))
    )
    tiled = tiles(*sides, "all", "node", _TILE_SIZE)
    kernel = partial(_match_pool_centres, threshold)
    return map_groups(
        tiled,
        _BLOCK_COLUMNS,
        ["is_left"],
        kernel,
        ["node", "embedding", "copies"],
        "root bigint",
    )


def _match_pool_centres(threshold: float, tiled: GroupedBatch):
    """Match pool centroids (left) to nodes. Pool pairs are matched in one direction to avoid double-counting links."""
    roots, pooled, is_centroid = (tiled[name] for name in ("root", "pooled", "is_left"))
    max_angle = (
        np.arccos(tiled["rim"].clip(-1, 1))
        + np.arccos(np.clip(threshold, -1, 1))
        + _ANGLE_MARGIN
    )
    min_cosine = np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)
    vectors = to_matrix(tiled.table["embedding"])
    matches = []
    for start, end in tiled.bounds():
        split = end - int(is_centroid[start:end].sum())
        node_rows = slice(start, split)
        centroid_rows = slice(split, end)
        out_of_range = (
            cosine_similarities(vectors[centroid_rows], vectors[node_rows])
            < min_cosine[centroid_rows, None]
        )
        pool_indices, node_indices = np.nonzero(
            ~out_of_range
            & (~pooled[node_rows] | (roots[node_rows] > roots[centroid_rows, None]))
        )
        matches.append((start + node_indices, roots[split + pool_indices]))
    rows, matched_roots = map(np.concatenate, zip(*matches))
    return rows, {"root": matched_roots}


def _count_links_in_tiles(threshold: float, tiled: GroupedBatch):
    """Count links from candidates and non-core members (left) to all pool members (right).

    Each right-side member also counts its links to candidates and, if it is in the core, to non-core members.
    """
    nodes, copies, is_left, is_core = (
        tiled[name] for name in ("node", "copies", "is_left", "is_core")
    )
    vectors = to_matrix(tiled.table["embedding"])
    counts = np.zeros(len(nodes), dtype=np.int64)
    is_candidate = tiled["is_visitor"]
    for start, end in tiled.bounds():
        split = end - int(is_left[start:end].sum())
        right = slice(start, split)
        left = slice(split, end)
        linked = (cosine_similarities(vectors[left], vectors[right]) >= threshold) & (
            nodes[left, None] != nodes[right]
        )
        counts[left] = linked @ copies[right]
        counts[right] = copies[left] @ (
            linked & (is_candidate[left, None] | is_core[right])
        )
    return np.flatnonzero(counts), {"copies": counts[counts > 0]}
