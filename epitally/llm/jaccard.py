"""Exact Jaccard similarity join on word shingles using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).
Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each document is split
into one segment per fragment. Overlaps are counted per fragment and summed per pair.

These optimizations prune pairs that cannot affect the result, without losing any matches:

- shingles unique to one document are skipped, and a document with too many of them cannot match;
- identical sets form an equivalence class, and only one representative is compared;
- prefix filtering requires a common shingle early enough in the ordering that enough remain in both sets.

A document's set contains its distinct n-grams of `shingle_words` words, with ASCII letters lowercased. A shorter
text is a single shingle. A null text or one with no words has an empty set and matches nothing. Each row is a
separate document regardless of its ID, so repeated rows are duplicates of each other. Long texts are not truncated.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from epitally.llm.columns import evaluate_once, row_key
from epitally.llm.ngrams import BLOCK_BYTES, Block, WordBlocks, run_starts
from epitally.llm.workspace import Workspace
from epitally.operators.components import connected_components
from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed

# A shingle's global rank is its frequency band (the integer log2 of its document frequency), followed by
# this many bits of its hash.
_HASH_BITS = 57

# Number of shingles per band used to find a document's candidate leader. A miss affects only performance.
_ANCHORS_PER_BAND = 8


class JaccardMatches(NamedTuple):
    """Join result: `pairs` (left_id, right_id, n_common, jaccard) and `members` (ID column, n_shingles, class_id)."""

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Each frequency band is partitioned into 2 ** `fragment_bits` fragments. Neither `fragment_bits` nor `block_bytes`
    affects the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    fragment_bits: int = 1
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    def links(self, docs: DataFrame) -> JaccardMatches:
        """Return all matching pairs of distinct shingle sets, and each document's equivalence class.

        A class is identified by its smallest document ID. The number of pairs is quadratic in the size of a
        near-duplicate group; use `groups` if only group membership is needed.
        """
        with Workspace(docs.sparkSession) as workspace:
            members, sets = self._classes(workspace, docs)
            class_ids = workspace.store(
                members.groupBy("node").agg(F.min("id").alias("class_id"))
            )
            matches = self._linked(
                self._candidates(sets.withColumn("family", col("node"))), sets
            )
            pairs = matches.join(class_ids.toDF("a", "a_id"), "a").join(
                class_ids.toDF("b", "b_id"), "b"
            )
            pair_ids = least("a_id", "b_id").alias("left_id"), greatest(
                "a_id", "b_id"
            ).alias("right_id")
            doc_classes = lookup_join(members, class_ids, ["node"]).select(
                col("id").alias(self.id_column), "n_shingles", "class_id"
            )
            return JaccardMatches(
                checkpointed(pairs.select(*pair_ids, "n_common", "jaccard")),
                checkpointed(doc_classes),
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's ID, `n_shingles`, `component_id`, `component_size` and `kept` flag.

        `component_id` is the smallest ID in the connected component, and is null only if all its IDs are null. `kept`
        is true for one row per component, which has that ID. Documents already known to be connected are not
        compared, so the cost of a large near-duplicate group is roughly linear in its size.
        """
        return self._groups(docs).drop("key").withColumnRenamed("id", self.id_column)

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, returning the rows that `groups` marks as `kept`."""
        keyed_docs = docs.select(
            struct("*").alias("doc"),
            row_key(self.id_column, text=self.text_column).alias("key"),
        )
        retained_keys = self._groups(docs).filter("kept").select("key")
        return (
            keyed_docs.join(retained_keys, "key", "semi")
            .dropDuplicates(["key"])
            .select("doc.*")
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid floating-point error for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _groups(self, docs: DataFrame) -> DataFrame:
        with Workspace(docs.sparkSession) as workspace:
            members, sets = self._classes(workspace, docs)
            leader_matches = self._linked(self._likely_leaders(sets), sets).groupBy(
                col("a").alias("node")
            )
            node_leaders = workspace.store(
                leader_matches.agg(
                    max_by("b", struct("centrality", "b")).alias("leader")
                )
            )
            cross_family_matches = self._linked(
                self._candidates(_with_representative(sets, node_leaders)), sets
            )
            leader_edges = lookup_join(
                node_leaders,
                node_leaders.selectExpr("leader node").distinct(),
                ["node"],
                "semi",
            )
            edges = workspace.store(
                cross_family_matches.select("a_family", "b_family").union(leader_edges)
            )
            roots = connected_components(edges).toDF("family", "root")

            doc_roots = lookup_join(
                _with_representative(members, node_leaders), roots, ["family"]
            )
            doc_roots = workspace.store(
                doc_roots.withColumn("root", coalesce("root", "family"))
            )
            components = doc_roots.groupBy("root").agg(
                F.min("id").alias("component_id"),
                count("*").alias("component_size"),
                F.min(struct(isnull("id"), "id", "key", "row"))["row"].alias(
                    "kept_row"
                ),
            )
            return checkpointed(
                lookup_join(doc_roots, components, ["root"]).selectExpr(
                    "id",
                    "n_shingles",
                    "component_id",
                    "component_size",
                    "row = kept_row AS kept",
                    "key",
                )
            )

    def _classes(
        self, workspace: Workspace, docs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document with its equivalence class `node`, and the shingle sets of classes that could match."""
        sets = self._ordered_sets(workspace, docs)
        digests = sets.filter("digest IS NOT NULL").select("row", "digest")
        duplicates = lookup_join(
            digests,
            digests.groupBy("digest").agg(F.min("row").alias("node")),
            ["digest"],
        )
        duplicates = workspace.store(duplicates.filter("row != node").drop("digest"))
        members = sets.join(duplicates, "row", "left").selectExpr(
            "row", "id", "key", "size n_shingles", "nvl(node, row) node"
        )
        unique_sets = sets.filter("centrality > 0").join(duplicates, "row", "anti")
        return members, workspace.store(
            unique_sets.selectExpr(
                "row node", "size", "centrality", "prefix", "segments"
            )
        )

    def _ordered_sets(self, workspace: Workspace, docs: DataFrame) -> DataFrame:
        key = row_key(self.id_column, text=self.text_column)
        texts = docs.select(self.id_column, key, self.text_column).toDF(
            "id", "key", "text"
        )
        set_fields_ddl = "size long, centrality double, digest binary, prefix array<long>, segments array<array<long>>"
        schema = StructType(
            [
                *texts.drop("text").schema.toNullable(),
                *StructType.fromDDL(set_fields_ddl),
            ]
        )
        with Workspace(docs.sparkSession) as count_workspace:
            blocks = WordBlocks(count_workspace, texts, self.block_bytes)
            sets = blocks.apply(
                [blocks.count(self._document_counts)], self._segmented, schema
            )
            return workspace.store(
                sets.withColumn("row", monotonically_increasing_id())
            )

    def _shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and its distinct (document, shingle) pairs as two index arrays."""
        doc_idx = block.owners
        first_shingle_ends = (
            block.starts + np.minimum(block.lengths, self.shingle_words) - 1
        )
        is_complete = np.arange(len(doc_idx)) >= first_shingle_ends[doc_idx]
        shingles, shingle_idx = np.unique(
            block.ngrams(self.shingle_words)[is_complete], return_inverse=True
        )
        packed_pairs = np.sort(doc_idx[is_complete] << 32 | shingle_idx)
        packed_pairs = packed_pairs[run_starts(packed_pairs)]
        return shingles, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _document_counts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_idx = self._shingles(block)
        return shingles, np.bincount(shingle_idx)

    def _segmented(self, block: Block, global_counts: list[np.ndarray]) -> pa.Table:
        """Return each document's set size and, if it has enough to match, its shared shingles as ordered segments.

        `prefix` contains the shared shingles that could be a matching pair's first common shingle. `centrality` grows
        with the document frequency of the shingles, so among edited copies it is highest for the original.
        """
        numer, denom = self._ratio
        shingles, doc_idx, shingle_idx = self._shingles(block)
        n_docs = len(block.rows)
        doc_freq = global_counts[0][shingle_idx]
        sizes = np.bincount(doc_idx, minlength=n_docs)
        min_overlap = -(-sizes * numer // denom)
        can_match = np.bincount(doc_idx[doc_freq > 1], minlength=n_docs) >= min_overlap
        shared_mask = (doc_freq > 1) & can_match[doc_idx]

        doc_idx = doc_idx[shared_mask]
        log_freq = np.log2(doc_freq[shared_mask])
        hashes = (
            shingles[shingle_idx[shared_mask]] >> np.uint64(64 - _HASH_BITS)
        ).astype(np.int64)
        ranks = log_freq.astype(np.int64) << _HASH_BITS | hashes
        ranks = ranks[np.lexsort((log_freq.astype(np.int8), doc_idx))]
        doc_offsets = np.searchsorted(doc_idx, np.arange(n_docs + 1))
        segment_starts = run_starts(doc_idx, ranks >> (_HASH_BITS - self.fragment_bits))
        in_prefix = (doc_offsets[1:] - min_overlap)[doc_idx] >= np.arange(len(ranks))
        digests = [
            (
                xxhash.xxh3_128_digest(ranks[start:end])
                if 0 < size == end - start
                else None
            )
            for size, start, end in zip(sizes, doc_offsets, doc_offsets[1:])
        ]
        segments = pa.ListArray.from_arrays(np.r_[segment_starts, len(ranks)], ranks)
        columns = {
            "size": sizes,
            "centrality": np.bincount(doc_idx, log_freq, n_docs) / np.maximum(sizes, 1),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.ListArray.from_arrays(
                np.searchsorted(doc_idx[in_prefix], np.arange(n_docs + 1)),
                ranks[in_prefix],
            ),
            "segments": pa.ListArray.from_arrays(
                np.searchsorted(segment_starts, doc_offsets), segments
            ),
        }
        return pa.table({"id": block.rows["id"], "key": block.rows["key"], **columns})

    @staticmethod
    def _likely_leaders(sets: DataFrame) -> DataFrame:
        """For each set `a` and prefix band, return the most central set `b` that shares an anchor shingle with it.

        Anchors are a set's first shingles in each band. Choosing one candidate per band lets duplicates of a revised
        document match that revision, rather than only the less similar original.
        """

        def select_anchors(ranks: Column) -> Column:
            def is_anchor(rank: Column, position: Column) -> Column:
                lagged_rank = get(ranks, position - _ANCHORS_PER_BAND)
                return ~shiftright(rank, _HASH_BITS).eqNullSafe(
                    shiftright(lagged_rank, _HASH_BITS)
                )

            return F.filter(ranks, is_anchor)

        ranks = explode(evaluate_once(col("prefix"), select_anchors))
        anchors = sets.select("node", "centrality", ranks.alias("rank"))
        anchor_leaders = anchors.groupBy("rank").agg(
            F.max(struct("centrality", "node")).alias("best")
        )
        bands = lookup_join(anchors, anchor_leaders, ["rank"]).groupBy(
            "node", shiftright("rank", _HASH_BITS)
        )
        candidates = bands.agg(F.max("best").alias("best")).selectExpr(
            "node AS a", "best.node AS b", "best.centrality"
        )
        return candidates.filter("a != b").distinct()

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return candidate pairs `a`, `b` with different `family` values that pass the prefix and positional filters.

        Only a pair's first common shingle and those after it can overlap, so its position gives an upper bound
        (`reach`) on the other set's size. Sets are joined in buckets keyed by shingle, family, size and reach, so
        member pairs within a large family are never generated just to be filtered out.
        """
        numer, denom = self._ratio
        remaining = (
            f"(size * {numer} + {denom - 1}) div {denom} + n_early - 1 - position"
        )
        postings = (
            sets.withColumn("n_early", F.size("prefix"))
            .selectExpr("*", "posexplode(prefix) AS (position, rank)")
            .selectExpr(
                "rank",
                "family",
                "size",
                f"({remaining}) * {numer + denom} div {numer} - size AS reach",
                "node",
            )
        )
        buckets = postings.drop("node").distinct()
        a_keys, b_keys = (
            ["rank", f"{side}_family", f"{side}_size", f"{side}_reach"] for side in "ab"
        )
        bucket_pairs = (
            buckets.filter("reach >= size")
            .toDF(*a_keys)
            .join(buckets.toDF(*b_keys), "rank")
            .filter("a_family != b_family AND (a_size, a_family) < (b_size, b_family)")
            .filter("b_size <= a_reach AND a_size <= b_reach")
        )
        pairs = bucket_pairs.join(postings.toDF(*a_keys, "a"), a_keys).join(
            postings.toDF(*b_keys, "b"), b_keys
        )
        return pairs.select("a", "b", "a_family", "b_family").distinct()

    def _linked(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the `pairs` that meet the Jaccard threshold."""
        numer, denom = self._ratio
        segments = sets.select(
            "node", "size", explode("segments").alias("ranks")
        ).withColumn(
            "fragment", shiftright(col("ranks")[0], _HASH_BITS - self.fragment_bits)
        )
        return (
            pairs.join(segments.toDF("a", "a_size", "a_ranks", "fragment"), "a")
            .join(
                segments.toDF("b", "b_size", "b_ranks", "fragment"), ["b", "fragment"]
            )
            .groupBy(*pairs.columns, expr("a_size + b_size AS sizes"))
            .agg(F.sum(F.size(array_intersect("a_ranks", "b_ranks"))).alias("n_common"))
            .filter(f"n_common * {denom} >= (sizes - n_common) * {numer}")
            .selectExpr(
                *pairs.columns, "n_common", "n_common / (sizes - n_common) AS jaccard"
            )
        )


def _with_representative(df: DataFrame, node_leaders: DataFrame) -> DataFrame:
    """Add a `family` column with each node's representative: its matched leader, or the node itself if it has none."""
    return (
        lookup_join(df, node_leaders, ["node"])
        .withColumn("family", coalesce("leader", "node"))
        .drop("leader")
    )
