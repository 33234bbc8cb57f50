"""Fuzzy joins that find every pair of texts within edit distance two, without approximation or a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from epitally.functions.spelling import edit_distance, index_keys, search_keys
from epitally.operators.joins import lookup_join

# With at most this many texts on one side of a block, direct comparison is cheaper than generating spelling keys.
MAX_DIRECT_COMPARISONS = 64


def fuzzy_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose `text` values are at most two edits apart and add their edit `distance`.

    Both inputs must be deduplicated. The columns of `right` are prefixed with `other_`.
    """
    return _match_pairs(left, right, [], lit(True))


def blocked_fuzzy_join(
    left: DataFrame,
    right: DataFrame | None,
    blocking_keys: Sequence[str],
    max_direct: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Join like `fuzzy_join`, but only rows with equal, non-null `blocking_keys`.

    Blocks are counted first: those without candidate pairs are dropped, small ones are compared directly
    and large ones via spelling keys. If `right` is None, `left` is self-joined and each pair is returned once.
    """
    if right is None:
        block_sizes = left.groupBy(*blocking_keys).agg(
            expr("count(*) - 1 AS _partners")
        )
    else:
        tagged_keys = left.selectExpr(*blocking_keys, "true AS mine").union(
            right.selectExpr(*blocking_keys, "false")
        )
        block_sizes = tagged_keys.groupBy(*blocking_keys).agg(
            expr("least(count_if(mine), count_if(NOT mine)) AS _partners")
        )
    block_sizes = block_sizes.filter("_partners > 0")

    left_candidates = lookup_join(left, block_sizes, blocking_keys, "inner")
    right_candidates = (
        left_candidates
        if right is None
        else lookup_join(right, block_sizes, blocking_keys, "inner")
    )
    pairs = _match_pairs(
        left_candidates, right_candidates, blocking_keys, col("_partners") > max_direct
    ).drop("_partners", "other__partners")
    return pairs.filter("text < other_text") if right is None else pairs


def _match_pairs(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[str],
    use_spelling_keys: Column,
) -> DataFrame:
    def explode_keys(df: DataFrame, keys: Column) -> DataFrame:
        return df.withColumn(
            "_key", explode(when(use_spelling_keys, keys).otherwise(expr("array(0L)")))
        )

    right_aliases = {
        name: f"other_{name}" for name in right.columns if name not in blocking_keys
    }
    return (
        explode_keys(left, search_keys("text"))
        .join(
            explode_keys(right, index_keys("text")).withColumnsRenamed(right_aliases),
            [*blocking_keys, "_key"],
        )
        .withColumn("distance", edit_distance("text", "other_text"))
        .filter("distance IS NOT NULL")
        .drop("_key")
        .distinct()
    )
