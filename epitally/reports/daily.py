"""People per collection day and final status.

The inputs have one row per person with `lab_collection_date` and `final_stat`: a line list or the
cheaper `Caseload.people()`. Given a `weight` column, a row stands for that many people instead.
Windows only ever see the result of counting, one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from epitally.functions.ratios import rounded_ratio
from epitally.functions.status import count_status
from epitally.rules import NEGATIVE, POSITIVE, UNKNOWN

DAY = "lab_collection_date"
PER_DAY = {
    NEGATIVE: "negative_per_day",
    POSITIVE: "positive_per_day",
    UNKNOWN: "unknown_per_day",
}

_TOTALS = ("negative", "positive", "unknown", "all_test")
CASES_BY_DATE = StructType(
    [
        StructField(DAY, DateType()),
        *(StructField(f"{metric}_per_day", LongType()) for metric in _TOTALS),
        StructField("pct_pos_per_day", DoubleType()),
        *(StructField(f"{metric}_cum_sum", LongType()) for metric in _TOTALS),
        StructField("pct_pos_cum_sum", DoubleType()),
    ]
)


def daily_counts(
    people: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count people by day and status. Rows with a null date are excluded, and days with no people are omitted."""
    count_exprs = (
        count_status("final_stat", status, weight).alias(name)
        for status, name in PER_DAY.items()
    )
    return people.filter(isnotnull(DAY)).groupBy(*group_cols, DAY).agg(*count_exprs)


def apply_count_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update `daily_counts` from each changed person's `old_` and `new_` date and status."""
    deltas = changes.selectExpr(
        f"stack(2, old_{DAY}, old_final_stat, -1L, new_{DAY}, new_final_stat, 1L) AS ({DAY}, status, step)"
    ).selectExpr(
        DAY,
        *(
            f"if(status = '{status}', step, 0) AS {name}"
            for status, name in PER_DAY.items()
        ),
    )
    return (
        counts.unionByName(deltas.filter(isnotnull(DAY)))
        .groupBy(DAY)
        .agg(*(F.sum(name).alias(name) for name in PER_DAY.values()))
        .filter(" + ".join(PER_DAY.values()) + " > 0")
    )


def with_running_totals(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add daily and cumulative totals and positivity to `daily_counts`."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(DAY)
    positivity = {
        f"pct_pos_{suffix}": rounded_ratio(
            col(f"positive_{suffix}"), col(f"all_test_{suffix}")
        )
        for suffix in ("per_day", "cum_sum")
    }
    return (
        counts.withColumn("all_test_per_day", expr(" + ".join(PER_DAY.values())))
        .withColumns(
            {
                f"{metric}_cum_sum": F.sum(f"{metric}_per_day").over(cumulative_window)
                for metric in _TOTALS
            }
        )
        .withColumns(positivity)
        .selectExpr(*group_cols, *CASES_BY_DATE.names)
    )


def cases_by_date(
    people: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Build the main dashboard table. It counts people, not tests, and includes Unknown in the denominator."""
    return with_running_totals(daily_counts(people, group_cols, weight), group_cols)


def drop_latest_day(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Drop the latest day present in each group of a daily report, regardless of the current date."""
    next_day = lead(DAY).over(Window.partitionBy(*group_cols).orderBy(DAY))
    return (
        report.withColumn("_next", next_day).filter("_next IS NOT NULL").drop("_next")
    )


def report_revisions(
    old_people: DataFrame, new_people: DataFrame, cutoff: date
) -> DataFrame:
    """Return the days before `cutoff` whose counts differ between two snapshots, with the differences."""
    old_counts = daily_counts(old_people).withColumn("sign", lit(-1))
    new_counts = daily_counts(new_people).withColumn("sign", lit(1))
    change_cols = {
        f"{status.lower()}_change": count_col for status, count_col in PER_DAY.items()
    }
    return (
        old_counts.union(new_counts)
        .groupBy(DAY)
        .agg(
            expr("sum(if(sign < 0, positive_per_day, 0)) AS old_positive"),
            expr("sum(if(sign > 0, positive_per_day, 0)) AS new_positive"),
            *(
                expr(f"sum(sign * {count_col}) AS {name}")
                for name, count_col in change_cols.items()
            ),
        )
        .filter(
            (col(DAY) < cutoff)
            & expr(" OR ".join(f"{name} != 0" for name in change_cols))
        )
    )
