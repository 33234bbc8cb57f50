"""Timelines of results per person and of cases per address.

Rows are reduced to distinct dates before being collected per person or address. This bounds group
size by the number of calendar days, even for a skewed placeholder key with a third of all records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_set,
    count_if,
    datediff,
    element_at,
    expr,
    isnotnull,
    lag,
    sort_array,
    upper,
    when,
)

from epitally.functions.text import zip5
from epitally.operators.filters import filter_without_pushdown
from epitally.reports.daily import DAY
from epitally.rules import NEGATIVE, POSITIVE
from epitally.schemas import PERSON_KEY


def _day_if(status: str) -> Column:
    return when(col("case_status") == status, col(DAY))


def negative_to_positive(
    records: DataFrame, key_cols: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Summarize the negative dates before each case's first dated positive, to bound the time of infection."""
    cases = (
        filter_without_pushdown(records, col("case_status").isin(POSITIVE, NEGATIVE))
        .groupBy(*key_cols)
        .agg(
            F.min(_day_if(POSITIVE)).alias("first_positive"),
            collect_set(_day_if(NEGATIVE)).alias("days"),
        )
        .filter("first_positive IS NOT NULL")
        .withColumn("days", F.filter("days", lambda day: day < col("first_positive")))
    )
    return cases.selectExpr(
        *key_cols,
        "first_positive",
        "array_max(days) AS last_negative",
        "datediff(first_positive, array_max(days)) AS days_between",
        "bigint(size(days)) AS n_negative_days",
    )


def infection_episodes(
    records: DataFrame, key_cols: Sequence[str] = PERSON_KEY, episode_days: int = 90
) -> DataFrame:
    """Return one row per infection. A positive more than `episode_days` after an episode's start begins a new one.

    Each start depends on the previous one, which a window function cannot express, so this folds
    over the sorted dates with `F.aggregate`.
    """

    def append_episode_start(acc: Column, index: Column) -> Column:
        days = col("days")
        is_new_episode = datediff(days[index], days[element_at(acc, -1)]) > episode_days
        return when(is_new_episode, array_append(acc, index)).otherwise(acc)

    start_indices = aggregate(
        expr("sequence(0, size(days) - 1)"), expr("array(0)"), append_episode_start
    )
    return (
        filter_without_pushdown(
            records, (col("case_status") == POSITIVE) & isnotnull(DAY)
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_set(DAY)).alias("days"))
        .withColumn("starts", start_indices)
        .selectExpr("*", "posexplode(starts) AS (earlier_episodes, start)")
        .withColumn(
            "stop", expr("coalesce(get(starts, earlier_episodes + 1), size(days))")
        )
        .selectExpr(
            *key_cols,
            "earlier_episodes + 1 AS episode_no",
            "days[start] AS episode_start",
            "days[stop - 1] AS last_positive",
            "bigint(stop - start) AS n_positive_days",
        )
    )


def address_outbreaks(
    line_list: DataFrame, max_gap_days: int = 14, min_people: int = 2
) -> DataFrame:
    """Find clusters of cases at the same street address, with at most `max_gap_days` between consecutive cases.

    Addresses that do not start with a house number are treated as placeholders and excluded.
    """
    address_key = ("street_address", "zip5")
    address_window = Window.partitionBy(*address_key).orderBy(DAY)
    return (
        line_list.filter(
            (col("final_stat") == POSITIVE) & col("address").rlike("^[0-9]")
        )
        .dropna(subset=[DAY, "zip"])
        .groupBy(
            upper("address").alias("street_address"), zip5("zip").alias("zip5"), DAY
        )
        .count()
        .withColumn(
            "after_gap", datediff(DAY, lag(DAY).over(address_window)) > max_gap_days
        )
        .withColumn("outbreak", count_if("after_gap").over(address_window))
        .groupBy(*address_key, "outbreak")
        .agg(
            F.min(DAY).alias("first_case"),
            F.max(DAY).alias("last_case"),
            F.sum("count").alias("n_people"),
        )
        .filter(col("n_people") >= min_people)
        .drop("outbreak")
    )
