"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit that also runs before the shuffle, so each task emits
    at most `limit` rows per group regardless of group size. This applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default.
    """
    # Lead with a hash: sorting is fast when the 8-byte sort prefixes differ, and names often share a prefix.
    window = Window.partitionBy(xxhash64(*keys), *keys)
    ranked = df.withColumn(rank_col, row_number().over(window.orderBy(*order_by)))
    return ranked.filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with the same pre-shuffle limit as `top_per_group`."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")
