"""Skew-safe joins for data where one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    width_bucket,
    xxhash64,
)

ROWS_PER_SALT_BUCKET = 100_000

# More salt buckets for one key would replicate more rows without improving their distribution.
_SALT_BUCKETS_PER_PARTITION = 4

# Limits the broadcast size in `salted_join`. A key beyond this limit is joined unsalted, which is
# still correct, and accounts for less than 1/10,000 of the result.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_ROWS = 10_000_000

_ID_RANGES = 32

# A Bloom filter has at most this many 64-bit words, and each key sets a few bits in one of them.
_BLOOM_FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 4


def broadcast_if_small(ids: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a table of fixed-width ids if its row count upper bound allows; otherwise leave it to a shuffle join."""
    return broadcast(ids) if row_count_bound <= MAX_BROADCAST_ROWS else ids


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed, to `lookup`, which has few rows per key, using null-safe equality.

    `how` is 'left', 'inner', 'semi' or 'anti'. Adaptive query execution (AQE) can split a skewed left
    partition only if both sides come directly from a shuffle. The null-safe condition ensures this
    even when `lookup` was just grouped by `keys`, because it partitions on different expressions than
    the aggregation.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`. Either side may have hot keys."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`. Either side may have hot keys."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "anti")


def build_bloom_filter(
    batch: DataFrame,
    keys: Sequence[str | Column],
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter that keeps every row whose key is in `batch`. Rows with the same key pass or fail together.

    Its size is bounded, so the broadcast stays within about 20 MB for any batch and the filtered table is never
    shuffled. False positives are negligible for a small batch, one in six at 8 million keys and most at 30 million.
    Every action that uses the filter recomputes it, unless `materialize` persists it.
    """
    key_hash = col("_hash")
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _BLOOM_FILTER_WORDS
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )

    def with_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*keys))

    bitset = broadcast(
        materialize(
            with_hash(batch)
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(bitmask).alias("_bits"))
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        lambda df: with_hash(df)
        .join(bitset, might_contain)
        .drop("_hash", "_word", "_bits")
    )


def observe_key_range(df: DataFrame, key: str, observation: Observation) -> DataFrame:
    """Attach `observation` to record the minimum and maximum `key` when `df` is written."""
    return df.observe(
        observation, F.min(key).alias("lowest"), F.max(key).alias("highest")
    )


def build_id_range_filter(
    batch: DataFrame, key: str, observation: Observation | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter on a numeric id, combined with range predicates that enable data skipping.

    The batch's ids are covered by several ranges, since one old id could stretch a single range over the whole table.
    Null ids never pass. An `observation` recorded while writing all or part of the batch saves a scan. It only
    sets the width of the ranges, so batch ids outside its bounds still pass.
    """
    ids = batch.select(key).dropna()
    metrics = {} if observation is None else observation.get
    min_id = metrics.get("lowest")
    max_id = metrics.get("highest")
    if min_id is None:
        min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lambda df: df.limit(0)
    bucket = width_bucket(key, lit(min_id), lit(max_id), _ID_RANGES)
    ranges = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    in_ranges = reduce(or_, (col(key).between(low, high) for _, low, high in ranges))
    bloom_filter = build_bloom_filter(ids, [key])
    return lambda df: bloom_filter(df.filter(in_ranges))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a 'left' or 'inner' join, salting keys that are hot on either or both sides. Null keys never match.

    AQE detects skew from input bytes, so it misses keys with few rows but high fan-out. The output of each
    hot key is split into a grid of salt buckets of about `rows_per_slice` rows each. Each side is salted
    along its own axis and replicated along the other, and the grid is shaped to minimize replication.
    Keys are counted eagerly; the join itself is lazy.
    """
    right = right.filter(isnotnull(key))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_arrow = (
        left.selectExpr(key, "1 AS l", "0 AS r")
        .union(right.selectExpr(key, "0", "1"))
        .groupBy(key)
        .agg(expr("double(sum(l)) AS l"), expr("greatest(sum(r), 1) AS r"))
        .filter(f"l * r > {rows_per_slice}")
        .orderBy(expr("l * r").desc(), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "*",
            f"ceil(least(l * r / {rows_per_slice}, {_SALT_BUCKETS_PER_PARTITION * n_partitions})) AS slices",
        )
        .selectExpr(
            "*", "least(ceil(sqrt(slices * r / l)), slices, r) AS _right_slices"
        )
        .selectExpr(
            key, "_right_slices", "ceil(slices / _right_slices) AS _left_slices"
        )
        .toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return left.join(right.hint("merge"), key, how)
    hot_keys = broadcast(left.sparkSession.createDataFrame(hot_keys_arrow))
    join_keys = [key, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # Salt by row position so duplicates are distributed too. Sorting keeps task retries deterministic.
        row_hash = when(
            col(f"{salt_col}_slices") > 1, xxhash64(struct(*df.columns).cast("string"))
        )
        return (
            df.join(hot_keys, key, "left")
            .sortWithinPartitions(row_hash)
            .selectExpr(
                "*",
                f"pmod(xxhash64(monotonically_increasing_id()), nvl({salt_col}_slices, 1)) AS {salt_col}",
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, nvl({other_salt_col}_slices, 1) - 1)) AS {other_salt_col}",
            )
            .repartition(n_partitions, *join_keys)
        )

    salted_right = salt_and_replicate(right, "_right", "_left").selectExpr(
        "* EXCEPT (_left_slices, _right_slices)", "true AS _matched"
    )
    # A key salted on the right always has matches, so drop its unmatched replicas, which come from empty buckets.
    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salted_right.hint("merge"), join_keys, how)
        .filter("_matched OR nvl(_right_slices, 1) = 1")
        .drop("_left", "_right", "_left_slices", "_right_slices", "_matched")
    )
