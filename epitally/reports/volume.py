"""Reports that count tests and lab reports rather than people."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, try_divide

from epitally.functions.dates import week_start
from epitally.functions.status import count_status
from epitally.operators.filters import filter_without_pushdown
from epitally.rules import NEGATIVE, POSITIVE


def positivity_per_test(labs: DataFrame, screening: DataFrame) -> DataFrame:
    """Compute daily test counts and positivity per feed. Identical rows are treated as resends and deduplicated."""
    tests = (
        labs.distinct()
        .selectExpr(
            "'labs' AS feed", "elr_lab_collect AS test_date", "lab_status AS status"
        )
        .union(
            screening.distinct().selectExpr(
                "'screening'", "lab_collection_date", "case_status"
            )
        )
    )
    n_positive = count_status("status", POSITIVE)
    n_negative = count_status("status", NEGATIVE)
    return (
        filter_without_pushdown(tests, isnotnull("test_date"))
        .groupBy("feed", "test_date")
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            (count("*") - n_positive - n_negative).alias("n_other"),
            try_divide(n_positive, n_positive + n_negative).alias("positivity"),
        )
    )


def arrival_delay() -> Column:
    """Return the days from specimen collection to report ingestion. Requires cleaned labs with `loaded_at`."""
    return datediff(col("loaded_at").cast("date"), "elr_lab_collect")


def reporting_delay(labs: DataFrame) -> DataFrame:
    """Count reports by collection week and delay, with the cumulative share of that week's reports received."""
    week_window = Window.partitionBy("week_start")
    cumulative_share = F.sum("n_reports").over(
        week_window.orderBy("delay_days")
    ) / F.sum("n_reports").over(week_window)
    return (
        filter_without_pushdown(labs, arrival_delay() >= 0)
        .groupBy(
            week_start("elr_lab_collect").alias("week_start"),
            arrival_delay().alias("delay_days"),
        )
        .agg(
            count("*").alias("n_reports"),
            count_status("lab_status", POSITIVE).alias("n_positive"),
        )
        .withColumn("share_arrived", cumulative_share)
    )
