"""Nowcast the final positive counts for recent days by adjusting for reporting delays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    expr,
    greatest,
    lit,
    product,
    sequence,
)

from epitally.functions.status import count_status
from epitally.operators.filters import filter_without_pushdown
from epitally.reports.volume import arrival_delay
from epitally.rules import POSITIVE
from epitally.sources.tables import loaded_before

# Half-life for weighting observed delays. Recent data counts more because laboratories slow down during a surge.
_HALF_LIFE_DAYS = 3

# Positivity is pooled over this many days on either side.
_POSITIVITY_DAYS = 4

# Prior: at least d / (d + _PRIOR_DAYS) of a typical day's reports arrive in under d days. This floor applies only when
# the days used to estimate a delay show fewer, e.g. after a bulk load or for specimens dated in the wrong year.
_PRIOR_DAYS = 30


def positive_nowcast(labs: DataFrame, as_of: date, days: int = 14) -> DataFrame:
    """Return `reported` and estimated positives for each of the `days` specimen dates before `as_of`.

    `labs` holds cleaned reports with `loaded_at`; only those loaded before `as_of` are used. The estimate uses
    the chain-ladder method. Among reports delayed by at most d days, the fraction delayed by exactly d is
    observable for every specimen date at least d days old. Chaining these fractions gives each date's reporting
    completeness. Completeness is estimated from reports of all statuses, and outstanding reports are assumed
    to have the positivity rate of the surrounding days. All observed delays are modelled, with no maximum.
    """
    yesterday = lit(as_of - timedelta(days=1))
    age = datediff(yesterday, "elr_lab_collect")
    reporting_triangle = (
        filter_without_pushdown(labs.filter(loaded_before(as_of)), age >= 0)
        .groupBy(age.alias("age"), greatest(arrival_delay(), lit(0)).alias("delay"))
        .agg(
            count("*").alias("n"),
            count_status("lab_status", POSITIVE).alias("n_positive"),
        )
    )
    zero_fill_rows = labs.sparkSession.range(days, numPartitions=1).selectExpr(
        "int(id)", "0", "0L", "0L"
    )
    required_lags = sequence(lit(0), lit(days + _POSITIVITY_DAYS))
    lags = reporting_triangle.select(
        array_union(collect_set("delay"), required_lags)
    ).scalar()

    # One row per lag d, with statistics for both a delay of d days and the specimen date that is d days old.
    lag_stats = (
        reporting_triangle.union(zero_fill_rows)
        .withColumn("steps", lags)
        .withColumn("d", expr("explode(filter(steps, d -> d BETWEEN delay AND age))"))
        .withColumn("evidence", expr(f"n * pow(0.5, (age - d) / {_HALF_LIFE_DAYS})"))
        .groupBy("d")
        .agg(
            expr("sum(if(delay < d, evidence, 0)) AS sooner"),
            expr("sum(if(delay = d, evidence, 0)) AS exactly"),
            expr("sum(if(age = d, n, 0)) AS arrived"),
            expr("sum(if(age = d, n_positive, 0)) AS reported"),
        )
        .withColumn(
            "sooner",
            expr(
                f"greatest(sooner + 1, sum(exactly) OVER () * d / (d + {_PRIOR_DAYS}))"
            ),
        )
    )
    longer_delays = Window.orderBy("d").rangeBetween(1, Window.unboundedFollowing)
    nearby_days = Window.orderBy("d").rangeBetween(-_POSITIVITY_DAYS, _POSITIVITY_DAYS)
    completeness = coalesce(
        product(expr("sooner / (sooner + exactly)")).over(longer_delays), lit(1.0)
    )
    positivity = F.sum("reported").over(nearby_days) / greatest(
        F.sum("arrived").over(nearby_days), lit(1)
    )
    unreported_positives = col("arrived") * (1 / completeness - 1) * positivity
    return (
        lag_stats.withColumn("estimate", col("reported") + unreported_positives)
        .filter(col("d") < days)
        .select(date_sub(yesterday, "d").alias("specimen_date"), "reported", "estimate")
    )
