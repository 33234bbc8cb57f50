"""Geographic and demographic case breakdowns, based on line list rows with a collection date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
)

from epitally.functions.dates import age_in_years, month_start
from epitally.functions.ratios import per_100k
from epitally.functions.status import count_status
from epitally.functions.text import zip5
from epitally.reports.daily import DAY
from epitally.rules import PLACEHOLDER_DOB, POSITIVE, UNKNOWN

# Minimum age of each band, in descending order.
AGE_BANDS = {"65+": 65, "50-64": 50, "18-49": 18, "0-17": 0}


def _count_people(line_list: DataFrame, *group_cols: Column | str) -> DataFrame:
    count_exprs = count("*").alias("n_people"), count_status(
        "final_stat", POSITIVE
    ).alias("n_positive")
    return line_list.filter(isnotnull(DAY)).groupBy(*group_cols).agg(*count_exprs)


def _sum_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_people", "n_positive"))
    )


def rolling_case_rates(
    line_list: DataFrame, zips: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute people, positives and rates per jurisdiction over a trailing window of `window_days` calendar days.

    Screening records have no jurisdiction, so it is looked up from their ZIP code.
    """
    zip_counts = _count_people(line_list, "lhj", "zipcode", DAY).join(
        zips.select("zipcode", col("lhj").alias("zip_lhj")), "zipcode", "left"
    )
    daily_counts = _sum_counts(zip_counts, coalesce("lhj", "zip_lhj").alias("lhj"), DAY)
    populations = zips.groupBy("lhj").agg(F.sum("population").alias("population"))

    rolling_window = (
        Window.partitionBy("lhj")
        .orderBy(unix_date(DAY))
        .rangeBetween(1 - window_days, 0)
    )
    n_people = F.sum("n_people").over(rolling_window)
    n_positive = F.sum("n_positive").over(rolling_window)
    return daily_counts.join(populations, "lhj", "left").select(
        "lhj",
        DAY,
        n_people.alias(f"people_{window_days}d"),
        n_positive.alias(f"positive_{window_days}d"),
        (n_positive / n_people).alias(f"positivity_{window_days}d"),
        per_100k(n_positive, col("population")).alias(f"rate_{window_days}d"),
    )


def zip_case_rates(line_list: DataFrame, zips: DataFrame) -> DataFrame:
    """Compute people, positives and the case rate for each ZIP code in `zips`, ranked within its jurisdiction."""
    counts = _count_people(line_list, zip5(coalesce("zip", "zipcode")).alias("zipcode"))
    rank = F.rank().over(Window.partitionBy("lhj").orderBy(desc_nulls_last("rate")))
    return (
        zips.join(counts, "zipcode", "left")
        .fillna(0, ["n_people", "n_positive"])
        .withColumn("rate", per_100k(col("n_positive"), col("population")))
        .withColumn("rate_rank", when(isnotnull("rate"), rank))
        .select("zipcode", "lhj", "n_people", "n_positive", "rate", "rate_rank")
    )


def age_band() -> Column:
    """Return the age band at collection, or null for a placeholder or future birth date."""
    age = age_in_years("dob", DAY)
    band = when(col("dob") == PLACEHOLDER_DOB, None)
    for label, min_age in AGE_BANDS.items():
        band = band.when(age >= min_age, label)
    return band


def cases_by_demographics(line_list: DataFrame) -> DataFrame:
    """Compute counts and positivity by age band, sex, race and ethnicity, per month and overall (`period` 'all')."""
    dimensions = ["age_band", "sex", "race", "ethnicity"]
    unpivoted = line_list.withColumn("age_band", age_band()).unpivot(
        [DAY, "final_stat"], dimensions, "dimension", "category"
    )
    category = coalesce("category", lit(UNKNOWN)).alias("category")
    monthly_counts = _count_people(
        unpivoted, month_start(DAY).alias("month"), "dimension", category
    )
    period_counts = monthly_counts.withColumn(
        "period", expr("explode(array(left(string(month), 7), 'all'))")
    )
    totals = _sum_counts(period_counts, "period", "dimension", "category")
    return totals.withColumn("positivity", expr("n_positive / n_people"))
