"""Connected components of a graph with numeric node ids.

The large-star and small-star steps follow Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014). They shorten every path by a constant factor and only compute the
minimum over a node's neighbours, so they scale to long paths and high-degree nodes.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed

# Limits memory per task to about two million edges at the default Arrow batch size.
_BATCHES_AT_ONCE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum id in its component.

    Root nodes are omitted. Each iteration prunes the leaves, which link to only one other node, and
    continues with the rest. A giant component is mostly leaves, so it shrinks quickly.
    """
    links = edges.toDF("node", "root").filter("node != root").distinct()
    leaves_by_iteration = []
    while True:
        links = checkpointed(
            links.mapInArrow(_merge_components_in_partition, "node long, root long")
        )
        unconverged = checkpointed(_find_unconverged_nodes(links))
        if unconverged.isEmpty():
            break
        leaves_by_iteration.append(lookup_join(links, unconverged, ["node"], "anti"))
        links = _small_star(
            _large_star(lookup_join(links, unconverged, ["node"], "semi"))
        )

    for leaves in reversed(leaves_by_iteration):
        links = checkpointed(links.union(_propagate_roots(leaves, links)))
    return links


def _propagate_roots(links: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each link's root with that root's entry, if any, in `root_mapping` (at most one row per node)."""
    return lookup_join(links, root_mapping.toDF("root", "next"), ["root"]).selectExpr(
        "node", "coalesce(next, root) AS root"
    )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Find nodes that have multiple roots, or both have a root and are one. A converged component has none."""
    return (
        links.selectExpr(
            "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
        )
        .groupBy("node")
        .agg(expr("sum(has_root) + max(is_root) AS roles"))
        .filter("roles > 1")
        .select("node")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the minimum root of each of its roots."""
    return _propagate_roots(links, links.groupBy("node").agg(F.min("root"))).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all of its other roots, to its minimum root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked = lookup_join(links, min_roots, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return relinked.distinct()


def _merge_components_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge components locally within a partition to avoid many small iterations at the end."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        links = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            np.concatenate([links["node"], links["root"]]), return_inverse=True
        )
        root_indices = min_connected_nodes(endpoints.reshape(2, -1), len(ids))
        non_root_mask = ids != ids[root_indices]
        yield pa.record_batch(
            {"node": ids[non_root_mask], "root": ids[root_indices][non_root_mask]}
        )


def min_connected_nodes(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Compute in memory the minimum index in each node's component. `endpoints` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoint_roots = roots[endpoints]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
