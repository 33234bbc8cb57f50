"""Row and person counts at each stage from the raw feeds to the report, with a reason for every exclusion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from epitally.functions.text import is_one_of
from epitally.operators.cleaning import (
    normalize_labs,
    normalize_registry,
    normalize_screening,
)
from epitally.operators.joins import lookup_join
from epitally.operators.linkage import WEIGHT
from epitally.operators.residency import Area, flag_residency, is_resident
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import PERSON_KEY


def people_by_status(
    incident_rows: DataFrame, records: DataFrame, key: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Count distinct people per case status before and after merging feeds. A person may have several statuses."""
    before, after = (
        df.select("case_status", *key)
        .distinct()
        .groupBy(lit(stage).alias("stage"), "case_status")
        .agg(count("*").alias("n_people"))
        for stage, df in (("incident_labs", incident_rows), ("all_records", records))
    )
    return before.union(after)


def status_funnel(people: DataFrame) -> DataFrame:
    """Count people by final status at each stage: all people, the line list, and its undated and dated subsets."""
    stage_filters = {
        "people": "true",
        "line_list": "listed",
        "undated": "listed AND lab_collection_date IS NULL",
        "dated": "lab_collection_date IS NOT NULL",
    }
    return (
        people.groupBy("final_stat")
        .agg(
            *(
                expr(f"count_if({condition}) AS {stage}")
                for stage, condition in stage_filters.items()
            )
        )
        .unpivot("final_stat", list(stage_filters), "stage", "n_people")
        .filter("n_people > 0")
        .select("stage", "final_stat", "n_people")
    )


def unreported_people(people: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Return people not counted on any report date, with the reason and their earliest record date."""
    return people.filter("lab_collection_date IS NULL").selectExpr(
        *key,
        "final_stat",
        "if(listed, 'no_date', 'no_matching_record') AS reason",
        "n_records",
        "earliest_any_date",
    )


def duplicate_checks(
    records: DataFrame, line_list: DataFrame, key: Sequence[str] = PERSON_KEY
) -> DataFrame:
    """Count duplicate rows by person, and by person and status. The dated line list must have none."""
    reported = line_list.filter("lab_collection_date IS NOT NULL").selectExpr(
        *key, "final_stat AS case_status", f"1L AS {WEIGHT}"
    )
    return _count_duplicates("all_records", records, key).union(
        _count_duplicates("dated_line_list", reported, key)
    )


def _count_duplicates(stage: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    person_counts = (
        df.groupBy(*key, "case_status")
        .agg(F.sum(WEIGHT).alias("n"))
        .groupBy(*key)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(if(n > 1, n, 0)) AS status_rows"),
            expr("count_if(n > 1) AS status_groups"),
        )
    )
    totals = person_counts.selectExpr(
        "coalesce(sum(if(n > 1, n, 0)), 0) AS person_rows",
        "count_if(n > 1) AS person_groups",
        "coalesce(sum(status_rows), 0) AS status_rows",
        "coalesce(sum(status_groups), 0) AS status_groups",
    )
    return totals.selectExpr(
        f"'{stage}' AS stage",
        """stack(2, 'person', person_rows, person_groups, 'person_and_status', status_rows, status_groups)
        AS (grouped_by, n_rows, n_groups)""",
    )


def row_reconciliation(
    registry_raw: DataFrame,
    labs_raw: DataFrame,
    screening_raw: DataFrame,
    area: Area,
    rules: CaseRules = DEFAULT_RULES,
) -> DataFrame:
    """Count raw rows by feed and outcome (`fate`): 'used', or the first rule that dropped them."""
    status = coalesce("r_status", lit(rules.missing_status_as))
    registry = normalize_registry(registry_raw, rules).withColumn("count", lit(1))
    registry_drop_reason = (
        when(~col("kept"), "other_disease")
        .when(status.isNull(), "no_status")
        .when(is_one_of(status, rules.excluded_statuses), "out_of_state")
        .when(isnull("first_name"), "no_first_name")
    )

    # Pre-aggregate the other feeds by key before joining to the registry to avoid skew from hot keys.
    used_ids = (
        registry.filter(registry_drop_reason.isNull())
        .selectExpr("incident_id", "true AS known")
        .distinct()
    )
    labs = normalize_labs(labs_raw, rules).groupBy("incident_id", "kept").count()
    labs = labs.join(used_ids, "incident_id", "left")
    labs_drop_reason = when(~col("kept"), "serology").when(
        isnull("known"), "no_incident"
    )

    registry_people = (
        registry.filter("kept").selectExpr(*PERSON_KEY, "true AS known").distinct()
    )
    screening = flag_residency(normalize_screening(screening_raw), area)
    screening = screening.groupBy(*PERSON_KEY, is_resident().alias("resident")).count()
    screening = lookup_join(screening, registry_people, PERSON_KEY)
    screening_drop_reason = (
        when(~col("resident"), "address_review")
        .when(col("known") & rules.registry_suppresses_screening, "in_registry")
        .when(isnull("first_name"), "no_first_name")
    )

    return (
        _label_row_outcomes("registry", registry, registry_drop_reason)
        .union(_label_row_outcomes("labs", labs, labs_drop_reason))
        .union(_label_row_outcomes("screening", screening, screening_drop_reason))
        .groupBy("feed", "fate")
        .agg(F.sum("count").alias("n_rows"))
    )


def _label_row_outcomes(
    feed_name: str, df: DataFrame, drop_reason: Column
) -> DataFrame:
    return df.select(
        lit(feed_name).alias("feed"),
        drop_reason.otherwise("used").alias("fate"),
        "count",
    )
