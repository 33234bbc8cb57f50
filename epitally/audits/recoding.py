"""Audits of how the classification rules recoded the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, xxhash64

from epitally.operators.cleaning import normalize_labs
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import lookup_join
from epitally.operators.linkage import WEIGHT
from epitally.operators.ranking import top_per_group
from epitally.rules import DEFAULT_RULES, POSITIVE, UNKNOWN, CaseRules


def distinct_values(registry: DataFrame, screening: DataFrame | None) -> DataFrame:
    """Return the distinct diseases, jurisdictions and screening statuses, including nulls."""
    values = registry.unpivot([], ["disease", "lhj"], "check_name", "seen_value")
    if screening is not None:
        values = values.union(screening.selectExpr("'screening_status'", "case_status"))
    return values.distinct()


def lab_recode_audit(labs: DataFrame) -> DataFrame:
    """Count lab reports by result text and assigned status."""
    return labs.groupBy("lab_status", "resulted_org", "results").agg(
        count("*").alias("n_rows")
    )


def case_recode_audit(incident_rows: DataFrame) -> DataFrame:
    """Count records by registry, lab and case status from pre-aggregated incident rows."""
    return incident_rows.groupBy("r_status", "lab_status", "case_status").agg(
        F.sum(WEIGHT).alias("n_rows")
    )


def serology_filter_audit(
    labs_raw: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize, per test name, what the two serology filters drop and how many positives pass them."""
    return (
        normalize_labs(labs_raw, rules)
        .groupBy("resulted_test", "serology")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("disease") == rules.serology_disease).alias(
                "n_serology_disease"
            ),
            count_if("kept").alias("n_kept"),
            count_if(col("kept") & (col("lab_status") == POSITIVE)).alias(
                "n_kept_positive"
            ),
        )
    )


def frequent_unknown_wordings(labs: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the unclassified result texts that make up at least `min_percent` of all unclassified reports."""
    result_text = coalesce("resulted_org", "results")
    unclassified = filter_without_pushdown(
        labs, (col("lab_status") == UNKNOWN) & result_text.isNotNull()
    )
    counts = unclassified.groupBy(result_text.alias("wording")).agg(
        count("*").alias("est_rows")
    )
    with_total = counts.withColumn(
        "n_unknown", counts.select(F.sum("est_rows")).scalar()
    )
    return with_total.filter(col("est_rows") * 100 >= col("n_unknown") * min_percent)


def lab_review_sample(
    labs: DataFrame, rows_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of distinct reports for manual review, stratified by laboratory and status.

    Selects the reports with the lowest seeded content hash. Every report in a stratum is equally
    likely to be selected, and the sample is deterministic regardless of row order or task retries.
    """
    stratum_cols = ["performing_lab", "lab_status"]
    population = labs.distinct()
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(lit(seed), *labs.columns, *map(isnull, labs.columns))
    sample = top_per_group(
        population, stratum_cols, [row_hash, *labs.columns], rows_per_stratum, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_rows")
    )
    return lookup_join(sample, stratum_sizes, stratum_cols, "inner").selectExpr(
        *stratum_cols,
        "draw_no",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {rows_per_stratum}) AS weight",
        *"incident_id elr_lab_collect resulted_org results".split(),
    )
