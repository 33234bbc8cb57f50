"""Collapse runs of equal values in an ordered log (gaps and islands) without sending a whole key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)


def collapse_runs(
    log: DataFrame, key: str, order_cols: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of equal `state_cols` within each key. `order_cols` must be unique within a key.

    The result has the key, the struct `state`, `n_entries`, and the structs `start` and `next_start`,
    which hold the `order_cols` values of the first entry of this run and of the next run, if any.

    The log is range-partitioned evenly and runs are collapsed within each partition. Only the first
    and last run of a partition can cross a boundary, so only those are merged per key in a second pass.
    """
    partitioned = (
        log.select(
            key, struct(*order_cols).alias("start"), struct(*state_cols).alias("state")
        )
        .repartitionByRange(key, "start")
        .withColumns(
            {"lane": spark_partition_id(), "n_entries": lit(1), "next_start": lit(None)}
        )
    )
    partial_runs = _merge_adjacent_runs(
        partitioned.withColumn("may_continue", lit(True)), key
    )
    at_boundary = col("may_continue") | isnull("next_start")
    runs = _merge_adjacent_runs(
        partial_runs.withColumn("lane", when(~at_boundary, col("lane"))), key
    )
    return runs.select(key, "state", "start", "next_start", "n_entries")


def _merge_adjacent_runs(partial_runs: DataFrame, key: str) -> DataFrame:
    """Within each key and `lane`, merge a run into the previous one if `may_continue` is set and `state` matches."""
    window = Window.partitionBy(key, "lane").orderBy("start")
    continues_previous = col("may_continue") & col("state").eqNullSafe(
        lag("state").over(window)
    )
    next_start = coalesce("next_start", lead("start").over(window))
    return (
        partial_runs.withColumns(
            {"begins": ~continues_previous, "next_start": next_start}
        )
        .withColumn("run", count_if("begins").over(window))
        .groupBy(key, "lane", "run", "state")
        .agg(
            F.min("start").alias("start"),
            max_by("next_start", "start").alias("next_start"),
            F.sum("n_entries").alias("n_entries"),
        )
        .withColumn("may_continue", col("run") == 1)
    )
