"""Case counts for public release, with small-cell suppression to prevent re-identification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from epitally.reports.daily import DAY
from epitally.reports.population import age_band
from epitally.rules import POSITIVE, UNKNOWN

# Columns that could identify a case in combination. They are masked from last to first.
QUASI_IDENTIFIERS = ("case_month", "lhj", "age_band", "sex", "race", "ethnicity")


def anonymous_case_counts(
    line_list: DataFrame, zips: DataFrame, min_cases: int = 11
) -> DataFrame:
    """Count cases by `QUASI_IDENTIFIERS` in groups of at least `min_cases` (k-anonymity).

    Undersized groups have one more column masked and are re-aggregated among themselves. Groups still
    too small with every column masked are suppressed. Masked values are null; missing values are Unknown.
    Only the first aggregation reads case-level rows; the rest operate on counts.
    """
    cases = line_list.filter((col("final_stat") == POSITIVE) & isnotnull(DAY))
    month = expr(f"left(string({DAY}), 7)")
    derived_cols = {
        "case_month": month,
        "lhj": coalesce("lhj", "zip_lhj"),
        "age_band": age_band(),
    }
    enriched = cases.join(
        zips.selectExpr("zipcode", "lhj AS zip_lhj"), "zipcode", "left"
    ).withColumns(derived_cols)
    counts = (
        enriched.fillna(UNKNOWN, list(QUASI_IDENTIFIERS))
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(count("*").alias("n_cases"))
    )
    meets_threshold = col("n_cases") >= min_cases
    for col_name in reversed(QUASI_IDENTIFIERS):
        masked = counts.withColumn(col_name, when(meets_threshold, col(col_name)))
        counts = masked.groupBy(*QUASI_IDENTIFIERS).agg(
            F.sum("n_cases").alias("n_cases")
        )
    return counts.filter(meets_threshold)
