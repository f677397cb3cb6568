"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of the longest path, and no step collects a component or a node's adjacency list.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerlake.operators.aggregate import summarise
from tickerlake.operators.joins import join_lookup
from tickerlake.session import checkpoint_dataframe

# The number of edges a task collapses at a time, and the equivalent number of default-sized Arrow batches.
LINKS_PER_TASK = 1_000_000
BATCHES_IN_MEMORY = 100


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``pairs_df`` holds the endpoints of each edge in columns ``a`` and ``b``.
    """
    edges_df = checkpoint_dataframe(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()
    )
    # Collapsing more edges per partition leaves fewer distributed iterations.
    coalesced_df = edges_df.coalesce(edges_df.count() // LINKS_PER_TASK + 1)
    edges_df = checkpoint_dataframe(
        coalesced_df.mapInArrow(_collapse_to_stars, edges_df.schema)
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_dataframe(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "root")


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a small in-memory graph of ``(src[i], dst[i])`` edges."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs of the same connectivity, to reduce the number of iterations."""
    for chunk in batched(batches, BATCHES_IN_MEMORY):
        edges = pa.concat_batches(chunk)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        roots = local_connected_components(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in edges.columns),
        )
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
        )


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = summarise(
        edges_df, ["node"], {"lowest": "least(node, min(other))"}
    )
    return join_lookup(edges_df, min_neighbour_df, ["node"], "inner")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = _with_min_neighbour(_symmetrise_edges(edges_df))
    return (
        neighbours_df.filter("other > node")
        .selectExpr("other AS node", "lowest AS other")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours_df = _with_min_neighbour(edges_df)
    return smaller_neighbours_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = summarise(
        _symmetrise_edges(edges_df),
        ["node"],
        {"degree": "count(*)", "is_leaf": "any(other < node)"},
    )
    return degrees_df.filter("is_leaf AND degree > 1").isEmpty()
