"""Near-duplicate detection for embeddings, using locality-sensitive hashing (LSH) with collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (VLDB 2015). Unit vectors are projected onto many
random directions, and each projection is sorted. Two vectors collide on a projection if one lies in a window centred
on the other. A pair exactly at the threshold has a known collision probability, which gives a minimum collision count
that nearly all such pairs reach. Cosine similarity is computed only for candidate pairs that reach this count.

Each window covers a fixed fraction of all vectors, so collision counting alone would be quadratic. Large label groups
are therefore first bucketed into cells by random hyperplanes, using enough hash tables (`cuttings`) that a similar pair
is likely to share a cell. A pair is handled only in the first hash table where it shares a cell, so edges are counted
locally and never materialized as rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epitally.llm.workspace import Workspace
from epitally.operators.components import connected_components, min_connected_nodes
from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed

# Window half-width, as a multiple of the distance between two vectors exactly at the threshold.
_WINDOW = 1.75

# Number of vector components gathered at once, which limits memory use when computing cosine similarities.
_COMPONENTS_PER_BATCH = 2_000_000

_MATCHES_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class VectorDeduplicator:
    """Links vectors with the same label and dimension whose double-precision cosine similarity is at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at it is missed with probability at most `miss_rate`,
    and more similar pairs far less often. Cells hold about `cell_rows` vectors. A cell skewed beyond `tile_rows` by
    many near-duplicates is split across tasks as pairs of tiles; exact duplicates are merged beforehand.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    component. Each row counts as a separate vector regardless of its id, so duplicate rows link to each other.
    """

    threshold: float = 0.93
    miss_rate: float = 0.001
    projections: int = 32
    cell_rows: int = 1500
    tile_rows: int = 2000
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    label_column: str = "label"

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Threshold and miss rate must lie between 0 and 1, and projections between 1 and 255."
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return each row's id, `n_links` (directly linked rows), `component_id` (smallest connected id) and `kept`.

        A row is kept if its id equals the component id, or if every id in its component is null.
        """
        keyed = self._keyed(vectors)
        with Workspace(vectors.sparkSession) as workspace:
            points = workspace.store(
                keyed.filter("key IS NOT NULL")
                .groupBy("key", "label", size("vector").alias("width"))
                .agg(
                    first("vector").alias("vector"),
                    count("*").alias("copies"),
                    F.min("id").alias("id"),
                )
                .withColumn("node", monotonically_increasing_id())
            )
            tile_pairs = self._tiled(workspace.store(self._with_cells(points)))
            matches = workspace.store(
                tile_pairs.applyInArrow(lambda pair: self._links(pair), _MATCHES_SCHEMA)
            )

            nodes = (
                points.join(
                    matches.groupBy("node").agg(F.sum("links").alias("links")),
                    "node",
                    "left",
                )
                .join(
                    connected_components(matches.select("node", "root")), "node", "left"
                )
                .selectExpr(
                    "key",
                    "id",
                    "copies - 1 + nvl(links, 0) AS n_links",
                    "nvl(root, node) AS root",
                )
            )
            nodes = workspace.store(nodes)
            nodes = lookup_join(
                nodes, nodes.groupBy("root").agg(F.min("id").alias("lowest")), ["root"]
            ).drop("id")
            return checkpointed(
                lookup_join(keyed, nodes, ["key"]).select(
                    col("id").alias(self.id_column),
                    expr("nvl(n_links, 0) AS n_links"),
                    expr("nvl(lowest, id) AS component_id"),
                    expr("id <=> nvl(lowest, id) AS kept"),
                )
            )

    def required_collisions(self) -> int:
        """Return the highest collision count that a pair at the threshold misses with probability <= `miss_rate`/2."""
        n = self.projections
        p = math.erf(_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate / 2 for probability in cdf)

    def cuttings(self, n_planes: int) -> int:
        """Return the number of hash tables needed to keep bucketing misses within the other half of `miss_rate`."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            1
            if n_planes == 0
            else math.ceil(math.log(self.miss_rate / 2) / math.log1p(-p_same_cell))
        )

    def _keyed(self, vectors: DataFrame) -> DataFrame:
        """Add `key`, a 128-bit hash of the label and vector, or null if the vector cannot be linked."""
        df = vectors.select(self.id_column, self.label_column, self.vector_column).toDF(
            "id", "label", "vector"
        )
        is_valid = expr(
            "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('Infinity'))"
        )
        hash_parts = (
            xxhash64(lit(salt), "label", "vector").alias(salt)
            for salt in ("high", "low")
        )
        return df.withColumn("key", when(is_valid, struct(*hash_parts)))

    def _with_cells(self, points: DataFrame) -> DataFrame:
        """Add `cells`: each point's LSH bucket in every hash table for its label."""
        plane_count = greatest(ceil(log2(count("*") / self.cell_rows)), lit(0))
        df = lookup_join(
            points,
            points.groupBy("label", "width").agg(plane_count.alias("planes")),
            ["label", "width"],
        )
        df = df.drop("key", "id")

        def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shapes = np.stack([batch["width"], batch["planes"]], axis=1)
                for dim, n_planes in np.unique(shapes, axis=0):
                    sub_batch = batch.filter((shapes == (dim, n_planes)).all(axis=1))
                    cells = self._cells(_unit_vectors(sub_batch["vector"]), n_planes)
                    offsets = np.arange(len(sub_batch) + 1) * cells.shape[1]
                    yield sub_batch.append_column(
                        "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                    )

        schema = StructType(
            [*df.schema.toNullable(), *StructType.fromDDL("cells array<long>")]
        )
        return df.mapInArrow(add_cells, schema)

    def _cells(self, unit_vectors: np.ndarray, n_planes: int) -> np.ndarray:
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.cuttings(n_planes), unit_vectors.shape[1], n_planes)
        )
        return np.stack(
            [
                (unit_vectors @ planes > 0) @ (1 << np.arange(n_planes))
                for planes in normals
            ],
            axis=1,
        )

    def _tiled(self, points: DataFrame):
        """Group the points of each cell by tile pair. Most cells fit in a single tile."""
        cell_keys = ["label", "width", "cutting", "cell"]
        exploded = points.select("*", posexplode("cells").alias("cutting", "cell"))
        skewed_cells = (
            exploded.groupBy(*cell_keys)
            .agg(ceil(count("*") / self.tile_rows).alias("tiles"))
            .filter("tiles > 1")
        )
        return (
            lookup_join(exploded, skewed_cells, cell_keys)
            .selectExpr("*", "pmod(xxhash64(node), nvl(tiles, 1)) AS tile")
            .selectExpr("*", "explode(sequence(0, nvl(tiles, 1) - 1)) AS other")
            .selectExpr(
                "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
            )
            .groupBy(*cell_keys, "low", "high")
        )

    def _links(self, points: pa.Table) -> pa.Table:
        """Return the linked row count and spanning forest root of each linked point within a tile pair."""
        points = points.sort_by("node")
        unit_vectors = _unit_vectors(points["vector"].combine_chunks())
        low, high, table_idx = (
            points[name][0].as_py() for name in ("low", "high", "cutting")
        )
        query_idx, target_idx = (
            np.flatnonzero(points["tile"].to_numpy() == tile) for tile in (low, high)
        )

        is_candidate = (
            self._collisions(unit_vectors[query_idx], unit_vectors[target_idx])
            >= self.required_collisions()
        )
        row_idx, col_idx = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        pairs = np.stack([query_idx[row_idx], target_idx[col_idx]])
        cells = (
            points["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(points), -1)
        )
        for earlier_cells in cells.T[:table_idx]:
            pairs = pairs[:, earlier_cells[pairs[0]] != earlier_cells[pairs[1]]]
        pair_batches = np.array_split(
            pairs,
            pairs.size * unit_vectors.shape[1] // _COMPONENTS_PER_BATCH + 1,
            axis=1,
        )
        similarities = np.concatenate(
            [np.einsum("ij,ij->i", *unit_vectors[batch]) for batch in pair_batches]
        )
        pairs = pairs[:, similarities >= self.threshold]

        nodes = points["node"].to_numpy()
        copy_counts = points["copies"].to_numpy()
        link_counts = np.bincount(
            pairs.ravel(), copy_counts[pairs[::-1].ravel()], len(nodes)
        ).astype(np.int64)
        matches = pa.table(
            {
                "node": nodes,
                "root": nodes[min_connected_nodes(pairs, len(nodes))],
                "links": link_counts,
            }
        )
        return matches.filter(link_counts > 0)

    def _collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each query-target pair, count the projections on which the target falls in the query's window."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, queries.shape[1])
        )
        radius = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for query_proj, target_proj in zip(
            directions @ queries.T, directions @ targets.T
        ):
            order = np.argsort(target_proj)
            ranks = np.argsort(order).astype(rank_dtype)
            start, end = np.searchsorted(
                target_proj[order], [query_proj - radius, query_proj + radius]
            ).astype(rank_dtype)
            # Ranks are unsigned, so a rank below the window's start wraps around and fails the range check.
            counts += ranks - start[:, None] < (end - start)[:, None]
        return counts


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest absolute component first to avoid overflow and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
