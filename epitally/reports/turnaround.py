"""Turnaround time in days from specimen collection to result.

Turnarounds are whole days, so each group reduces to a histogram with at most one bucket per day. That
makes exact quantiles as cheap as sketches, regardless of how many reports a laboratory has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr
from pyspark.sql.types import DoubleType, IntegerType, LongType

from epitally.functions.dates import month_start
from epitally.operators.filters import filter_without_pushdown
from epitally.schemas import schema

TURNAROUND_STATS = schema(
    "min_tt_result mean_tt_result median_tt_result max_tt_result count",
    min_tt_result=IntegerType(),
    mean_tt_result=DoubleType(),
    median_tt_result=DoubleType(),
    max_tt_result=IntegerType(),
    count=LongType(),
)


def _histogram(
    df: DataFrame,
    start_col: str,
    end_col: str,
    group_cols: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Count rows (`n`) by group and turnaround (`days`), excluding negative and null turnarounds."""
    days = datediff(end_col, start_col)
    count_expr = count("*") if weight is None else F.sum(weight)
    return (
        filter_without_pushdown(df, days >= 0)
        .groupBy(*group_cols, days.alias("days"))
        .agg(count_expr.alias("n"))
    )


def turnaround_stats(
    line_list: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Build the turnaround dashboard table.

    Each input row represents one person, or `weight` people. `count` is 0 if there are no valid turnarounds.
    """
    return (
        _histogram(
            line_list, "lab_collection_date", "lab_result_date", group_cols, weight
        )
        .groupBy(*group_cols)
        .agg(
            expr("min(days) AS min_tt_result"),
            expr("sum(days * n) / sum(n) AS mean_tt_result"),
            expr("percentile(days, 0.5, n) AS median_tt_result"),
            expr("max(days) AS max_tt_result"),
            expr("coalesce(sum(n), 0) AS count"),
        )
    )


def turnaround_by_lab(labs: DataFrame) -> DataFrame:
    """Summarize turnaround across all reports by laboratory and collection month, with interpolated quantiles."""
    group_cols = ["performing_lab", month_start("elr_lab_collect").alias("month_start")]
    return (
        _histogram(labs, "elr_lab_collect", "elr_result_date", group_cols)
        .groupBy("performing_lab", "month_start")
        .agg(
            expr("sum(n) AS n_reports"),
            expr("min(days) AS min_days"),
            expr("sum(days * n) / sum(n) AS mean_days"),
            expr("percentile(days, 0.5, n) AS median_days"),
            expr("percentile(days, 0.9, n) AS p90_days"),
            expr("max(days) AS max_days"),
            expr("sum(if(days <= 2, n, 0)) / sum(n) AS share_within_2_days"),
        )
    )


def turnaround_quantiles(
    labs: DataFrame,
    group_col: str = "ordering_facility",
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute turnaround percentiles per group using the nearest-rank method (no interpolation)."""
    group_window = Window.partitionBy(group_col)
    cumulative = _histogram(
        labs, "elr_lab_collect", "elr_result_date", [group_col]
    ).withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("days")),
            "total": F.sum("n").over(group_window),
        }
    )
    return cumulative.groupBy(group_col).agg(
        F.sum("n").alias("n_reports"),
        *(
            expr(f"min(if(reached * 100 >= total * {p}, days, NULL)) AS p{p}_days")
            for p in percentiles
        ),
    )
