"""Connected components, computed either over an edge DataFrame or in memory within a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from roompulse.sources.folders import saved


def resolve_component_roots(
    edges_df: DataFrame, node_col: str, parent_col: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each node to its root, the smallest node in its component, given edges from nodes to smaller parents.

    Roots have no output row. Node ids are unique within ``scope_cols``. Iterations alternate the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    key = [*scope_cols, node_col]

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        # Materialise the aggregate so both join sides are plain shuffles and Spark can split a hub's skewed partition.
        return df.join(
            saved(
                df.groupBy(*key).agg(least(F.min(parent_col), node_col).alias("least"))
            ),
            key,
        )

    def select_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        return df.select(
            *scope_cols,
            col(source_col).alias(node_col),
            col(target_col).alias(parent_col),
        )

    while True:
        edges_df = saved(edges_df)
        endpoints_df = edges_df.select(key).unionByName(
            select_edges(edges_df, parent_col, node_col).select(key).distinct()
        )
        if endpoints_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
            return edges_df
        undirected_df = with_min_neighbour(
            edges_df.unionByName(select_edges(edges_df, parent_col, node_col))
        )
        large_star_df = saved(
            select_edges(
                undirected_df.filter(col(parent_col) > col(node_col)),
                parent_col,
                "least",
            ).distinct()
        )
        small_star_df = with_min_neighbour(large_star_df).withColumn(
            "member", explode(array(node_col, parent_col))
        )
        edges_df = (
            select_edges(small_star_df, "member", "least")
            .filter(col(node_col) != col(parent_col))
            .distinct()
        )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, given edges ``(src[i], dst[i])``."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels
