"""Build a cosine similarity graph with NN-descent (Dong, Charikar and Li, 2011).

A link is a pair of nodes whose similarity meets the threshold. Each node keeps a list of its nearest neighbours
found so far. Initial candidates come from the leaves of random projection trees, and later passes compare each
node's neighbours and reverse neighbours with one another. A list filled entirely by links is saturated and doubles
in size. A recall audit compares a sample of nodes against all others; if recall is too low after a pass, the next
pass builds more trees.

Trees get deeper as the table grows, and separate more pairs. Regardless of the audit, enough trees are built for a
pair at the threshold to share a leaf with probability equal to the target recall. About twice as many are built if
links are too sparse to audit.

A node that saturates the maximum list size is marked *pooled*. Its links are no longer enumerated, which would be
quadratic for a cluster of near-duplicates. Only *ties*, the edges that keep the cluster connected, are stored, and
exact link counts are computed afterwards. NN-descent is therefore responsible only for links between unpooled
nodes, and only those count towards convergence. The first pass splits oversized leaves to detect dense clusters
cheaply. After that, all unpooled nodes in a leaf are compared, including those in the leaves that were split.
"""

import itertools
import math
import warnings
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    when,
    xxhash64,
)

from roompulse.llm.arrays import to_list_array, to_matrix
from roompulse.llm.vectors import collect_sample
from roompulse.operators.components import label_components
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import find_skewed_groups, with_split_count
from roompulse.sources.folders import Scratch

# Number of nearest nodes each node considers per candidate group (``meeting``), in addition to its links.
_OFFERS_PER_MEETING = 4
_OFFER_SCHEMA = "node bigint, other bigint, cosine double, is_tie boolean"
_GUEST = ["node", "dice", "embedding", "floor", "pooled"]
_LEAF = ["tree", "leaf"]


@dataclass(frozen=True)
class NNDescentSettings:
    """Tuning parameters and stopping criteria for NN-descent.

    Iteration stops once audited recall reaches ``target_recall`` and a pass adds less than ``min_gain`` of the links.
    Each pass builds up to ``n_trees`` trees. A pass does not count towards ``max_passes`` if the tree depth still
    requires more trees. The audit is conclusive only if its sample has at least ``min_linked_nodes`` linked nodes
    or covers every node.
    """

    list_size: int = 8
    max_list_size: int = 64
    n_trees: int = 12
    leaf_size: int = 128
    audited_nodes: int = 2_048
    target_recall: float = 0.98
    min_gain: float = 0.005
    max_passes: int = 16
    min_linked_nodes: int = 150


class RecallAudit:
    """Ground-truth link counts for a bounded sample of unpooled nodes, computed by brute force in blocks."""

    def __init__(
        self,
        nodes: DataFrame,
        n_unpooled: int,
        threshold: float,
        settings: NNDescentSettings,
    ):
        self.n_unpooled = n_unpooled
        self.n_linked = 0
        self.is_conclusive = True
        self.points = None
        if n_unpooled == 0:
            return
        sample = collect_sample(
            nodes.filter("NOT pooled"), n_unpooled, settings.audited_nodes, "dice"
        )
        ids = sample["node"].to_numpy()
        points = to_matrix(sample["embedding"])

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(ids), 2))
            for batch in batches:
                for block in (
                    batch[start : start + 512] for start in range(0, len(batch), 512)
                ):
                    is_link = (
                        cosine_similarities(points, to_matrix(block["embedding"]))
                        >= threshold
                    )
                    is_link &= ids[:, None] != block["node"].to_numpy()
                    unpooled = 1.0 - block["pooled"].to_numpy(zero_copy_only=False)
                    counts += is_link @ np.stack(
                        [unpooled, block["copies"].to_numpy()], axis=1
                    )
            yield pa.record_batch(
                [ids, *counts.astype(np.int64).T.copy()],
                names=["node", "nodes", "rows"],
            )

        partial_counts = nodes.mapInArrow(
            count_links, "node bigint, nodes bigint, rows bigint"
        ).filter("rows > 0")
        totals = partial_counts.groupBy("node").agg(
            F.sum("nodes").alias("nodes"), F.sum("rows").alias("rows")
        )
        ground_truth = totals.filter("nodes > 0").toArrow()
        self.points = points
        self.n_linked = len(ground_truth)
        self.is_conclusive = (
            len(ground_truth) >= settings.min_linked_nodes or len(ids) == n_unpooled
        )
        self._truth = broadcast(nodes.sparkSession.createDataFrame(ground_truth))

    def recall(self, found: DataFrame, truth_col: str) -> float | None:
        """Return mean recall per audited node, measured on its links to unpooled ``nodes`` or to all ``rows``.

        Only nodes linked to an unpooled node are included. If there are none, returns None, or 1.0 if the sample
        covered every node.
        """
        if self.n_linked == 0:
            return 1.0 if self.is_conclusive else None
        node_recall = least(col("found") / col(truth_col), lit(1.0))
        return found.join(self._truth, "node").agg(avg(node_recall)).first()[0]


@dataclass(frozen=True)
class NeighbourGraph:
    """NN-descent output: ``nodes`` with a ``pooled`` flag, and the ``links`` and ``ties`` between them.

    Both edge lists have ``node`` and ``other`` columns and may contain duplicates.
    """

    nodes: DataFrame
    links: DataFrame
    ties: DataFrame
    audit: RecallAudit


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of ``a`` and the rows of ``b``."""
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def run_nn_descent(
    nodes: DataFrame,
    n_nodes: int,
    threshold: float,
    settings: NNDescentSettings,
    scratch: Scratch,
) -> NeighbourGraph:
    """Build the graph from rows of ``node``, ``embedding``, ``copies`` and ``dice`` (a hash used for randomness)."""
    node_status = nodes.withColumns({"floor": lit(-math.inf), "pooled": lit(False)})
    sample = collect_sample(nodes, n_nodes, settings.audited_nodes, "dice")
    centre = _normalize_rows(to_matrix(sample["embedding"])).mean(axis=0)
    lists = edges = audit = None
    depth = _depth(n_nodes, settings)
    tree_history = []
    trees = range(settings.n_trees)
    passes_left = settings.max_passes
    for iteration in itertools.count():
        groups = (
            []
            if lists is None
            else [_build_neighbourhood_groups(lists, settings.list_size)]
        )
        unpooled = node_status.filter("NOT pooled")
        if iteration == 0:
            leaves = _split_oversized_leaves(
                _assign_leaves(nodes, centre, depth, trees, scratch), settings
            )
            split_leaves = leaves.filter("n_parts > 1").drop("part", "n_parts")
            groups.append(_build_candidate_groups(leaves, "part"))
        else:
            leaves = (
                [_assign_leaves(unpooled, centre, depth, trees, scratch)]
                if trees
                else []
            )
            if iteration == 1:
                leaves.append(
                    scratch.table(split_leaves.join(unpooled, "node", "left_semi"))
                )
            if leaves:
                groups.append(
                    _exhaustive_leaf_groups(
                        reduce(DataFrame.unionByName, leaves), settings
                    )
                )
        candidates = reduce(DataFrame.unionByName, groups).join(
            node_status.select(_GUEST), "node"
        )
        kernel = partial(_compare_candidates, threshold, settings.max_list_size)
        new_edges = scratch.table(
            map_groups(
                candidates,
                ["meeting"],
                ["dice", "node", "is_old"],
                kernel,
                [],
                _OFFER_SCHEMA,
            )
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        lists = scratch.table(
            _updated_lists(lists, new_edges.filter("NOT is_tie"), threshold, settings)
        )
        node_status = scratch.table(
            _with_node_status(nodes, lists, edges.filter("is_tie"), settings)
        )

        progress = scratch.table(_measure_progress(node_status, lists, threshold))
        n_unpooled, n_found, n_new = (
            progress.agg(count("*"), F.sum("found"), F.sum("gained")).fillna(0).first()
        )
        if audit is None or audit.n_unpooled != n_unpooled:
            audit = RecallAudit(node_status, n_unpooled, threshold, settings)
        tree_history.append((depth, len(trees)))
        depth = _depth(n_unpooled, settings)
        target_prob = (
            settings.target_recall
            if audit.is_conclusive
            else 1 - (1 - settings.target_recall) ** 2
        )
        trees_needed = (
            _estimate_trees_needed(
                audit.points, centre, depth, threshold, target_prob, tree_history
            )
            if n_unpooled
            else 0
        )
        recall = audit.recall(progress, "nodes") if iteration > 0 else None
        below_target = recall is not None and recall < settings.target_recall
        trees = range(
            trees.stop,
            trees.stop
            + (
                settings.n_trees
                if below_target
                else min(trees_needed, settings.n_trees)
            ),
        )
        if iteration > 0 and not trees and n_new <= settings.min_gain * n_found:
            break
        if not trees_needed and (passes_left := passes_left - 1) <= 0:
            warnings.warn(
                f"The neighbour graph had not settled after {iteration + 1} passes."
            )
            break
    links = edges.filter(~col("is_tie") & (col("cosine") >= threshold))
    ties = edges.filter("is_tie")
    return NeighbourGraph(
        node_status, links.select("node", "other"), ties.select("node", "other"), audit
    )


def _depth(n_nodes: int, settings: NNDescentSettings) -> int:
    return math.ceil(math.log2(max(n_nodes / settings.leaf_size, 1)))


def _estimate_trees_needed(
    points: np.ndarray,
    centre: np.ndarray,
    depth: int,
    threshold: float,
    target_prob: float,
    tree_history: Sequence[tuple[int, int]] = (),
) -> int:
    """Estimate how many more trees a pair at the threshold needs to share a leaf with mean probability ``target_prob``.

    ``tree_history`` holds the depth and tree count of each earlier pass. A random hyperplane separates a pair with
    probability proportional to its angle at ``centre``, which is larger for points closer to the centre.
    """
    half_chord = math.sqrt(max(1 - threshold, np.finfo(float).eps) / 2)
    distances = np.linalg.norm(_normalize_rows(points) - centre, axis=1)
    # Cap at a right angle: a point exactly at the centre is equally likely to fall on either side of a hyperplane.
    angles = 2 * np.arcsin(half_chord / distances.clip(math.sqrt(2) * half_chord))
    p_same_side = 1 - angles / math.pi
    p_missed = math.prod((1 - p_same_side**d) ** n for d, n in tree_history)
    p_split = 1 - p_same_side**depth
    return bisect_left(
        range(1 << 62),
        target_prob,
        key=lambda n_trees: 1 - (p_missed * p_split**n_trees).mean(),
    )


def _assign_leaves(
    nodes: DataFrame, centre: np.ndarray, depth: int, trees: range, scratch: Scratch
) -> DataFrame:
    """Assign each node to a ``leaf`` in each ``tree``, based on which side of each random hyperplane it falls on."""
    planes = np.random.default_rng(trees.start).normal(
        size=(len(centre), len(trees) * depth)
    )

    def compute_leaf_ids(batch: pa.Array) -> pa.Array:
        points = to_matrix(batch)
        sign_bits = (_normalize_rows(points) - centre) @ planes > 0
        leaf_ids = sign_bits.reshape(len(points), len(trees), depth) @ (
            1 << np.arange(depth)
        )
        return to_list_array(leaf_ids.ravel(), np.arange(len(points) + 1) * len(trees))

    leaf_ids = arrow_udf(compute_leaf_ids, "array<bigint>")("embedding")
    members = nodes.select(
        "node", "dice", posexplode_outer(leaf_ids).alias("tree", "leaf")
    )
    return scratch.table(members.withColumn("tree", col("tree") + trees.start))


def _split_oversized_leaves(
    members: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Salt oversized leaves, giving each member a random ``part`` out of ``n_parts``. Other leaves have one part."""
    max_leaf_size = 3 * settings.leaf_size
    oversized_df = find_skewed_groups(
        members.groupBy(*_LEAF).agg(count("*").alias("n")), max_leaf_size
    )
    salt = pmod(xxhash64("dice", "tree"), col("n_parts"))
    return with_split_count(members, oversized_df, _LEAF, max_leaf_size).withColumn(
        "part", salt
    )


def _exhaustive_leaf_groups(
    members: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Build bounded-size candidate groups that cover every pair of nodes in a leaf, one group per pair of parts."""
    parts = _split_oversized_leaves(members, settings).withColumn(
        "facing", explode(sequence(lit(0), col("n_parts") - 1))
    )
    pairs = parts.filter("facing != part OR n_parts = 1")
    return _build_candidate_groups(
        pairs, least("part", "facing"), greatest("part", "facing")
    )


def _build_candidate_groups(
    members: DataFrame, *subgroup_cols: Column | str
) -> DataFrame:
    return members.select(
        xxhash64(*_LEAF, *subgroup_cols).alias("meeting"),
        "node",
        lit(False).alias("is_old"),
    )


def _build_neighbourhood_groups(lists: DataFrame, n_reverse: int) -> DataFrame:
    """Group each node's neighbours with up to ``n_reverse`` reverse neighbours, preferring new ones, then nearest."""
    rank_window = Window.partitionBy("other").orderBy("is_old", desc("cosine"), "node")
    reverse_df = lists.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= n_reverse
    )
    combined_df = lists.select("node", "other", "is_old").union(
        reverse_df.select("other", "node", "is_old")
    )
    return combined_df.toDF("meeting", "node", "is_old")


def _updated_lists(
    lists: DataFrame | None,
    offers: DataFrame,
    threshold: float,
    settings: NNDescentSettings,
) -> DataFrame:
    """Merge the candidate edges in ``offers`` into each node's nearest-neighbour list.

    A list's ``size`` doubles until it exceeds the node's link count, up to ``max_list_size``. An entry is marked
    ``is_old`` after a full pass in the list. Pairs of old neighbours are not proposed again.
    """
    entries = offers.select("node", "other", "cosine", lit(False).alias("is_old"))
    if lists is not None:
        entries = entries.union(lists.select("node", "other", "cosine", lit(True)))
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    link_rank = when(col("cosine") >= threshold, col("rank")).otherwise(0)
    n_doublings = greatest(
        ceil(log2((col("n_links") + 1) / settings.list_size)), lit(0)
    )
    return (
        entries.groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.max("is_old").alias("is_old"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= settings.max_list_size)
        .withColumn("n_links", F.max(link_rank).over(Window.partitionBy("node")))
        .withColumn(
            "size",
            least(
                settings.list_size * F.pow(2, n_doublings), lit(settings.max_list_size)
            ),
        )
        .filter("rank <= size")
    )


def _with_node_status(
    nodes: DataFrame, lists: DataFrame, ties: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Add ``floor``, the similarity a candidate must exceed to enter the node's list, and the ``pooled`` flag."""
    list_stats = lists.select(
        "node",
        "n_links",
        when(col("rank") == col("size"), col("cosine")).alias("floor"),
    )
    tie_stats = ties.select(
        "node", lit(settings.max_list_size).alias("n_links"), lit(None).alias("floor")
    )
    summary = (
        list_stats.union(tie_stats)
        .groupBy("node")
        .agg(F.max("n_links").alias("found"), F.max("floor").alias("floor"))
    )
    return (
        nodes.join(summary, "node", "left")
        .fillna({"found": 0, "floor": -math.inf})
        .withColumn("pooled", col("found") >= settings.max_list_size)
        .drop("found")
    )


def _measure_progress(
    node_status: DataFrame, lists: DataFrame, threshold: float
) -> DataFrame:
    """Count each unpooled node's links to other unpooled nodes: in total (``found``) and new this pass (``gained``)."""
    unpooled = node_status.filter("NOT pooled").select("node")
    links = lists.filter(col("cosine") >= threshold).join(
        unpooled.toDF("other"), "other", "left_semi"
    )
    counts = count("other").alias("found"), count_if(~col("is_old")).alias("gained")
    return unpooled.join(links, "node", "left").groupBy("node").agg(*counts)


def _compare_candidates(threshold: float, max_links: int, meetings: GroupedBatch):
    """Compare all pairs in each group, emitting each node's links and the top candidates that qualify for its list."""
    node_rows = meetings.starts_within("node")
    nodes, floor, pooled, is_old = (
        meetings[name][node_rows] for name in ("node", "floor", "pooled", "is_old")
    )
    points = to_matrix(meetings.table["embedding"])[node_rows]
    ends = np.searchsorted(node_rows, meetings.ends).tolist()
    edges = [(np.empty(0, dtype=np.intp), np.empty(0, dtype=np.intp), np.empty(0))]
    for start, end in zip([0, *ends], ends):
        group = slice(start, end)
        if end - start < 2 or is_old[group].all():
            continue
        cosine = cosine_similarities(points[group], points[group])
        np.fill_diagonal(cosine, -np.inf)
        selected = cosine >= threshold
        saturated = np.flatnonzero(pooled[group] | (selected.sum(axis=1) >= max_links))
        if len(saturated):
            roots = saturated[
                label_components(
                    len(saturated), *np.nonzero(selected[np.ix_(saturated, saturated)])
                )
            ]
            needs_tie = (roots != saturated) | ~pooled[start + saturated]
            edges.append(
                (
                    start + saturated[needs_tie],
                    start + roots[needs_tie],
                    np.full(needs_tie.sum(), np.nan),
                )
            )
            selected[saturated] = False

        k = min(_OFFERS_PER_MEETING, end - start - 1)
        rows = np.arange(end - start)[:, None]
        top_k = np.argpartition(cosine, -k, axis=1)[:, -k:]
        selected[rows, top_k] |= cosine[rows, top_k] > floor[group, None]
        src, dst = np.nonzero(selected & ~(is_old[group, None] & is_old[group]))
        edges.append((start + src, start + dst, cosine[src, dst]))
    src, dst, cosine = map(np.concatenate, zip(*edges))
    return [], {
        "node": nodes[src],
        "other": nodes[dst],
        "cosine": cosine,
        "is_tie": np.isnan(cosine),
    }
