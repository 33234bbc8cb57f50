"""Worklists for manual review: uncounted results and likely misspelled names of people or places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    when,
    xxhash64,
)

from epitally.functions.dates import date_to_yyyymmdd
from epitally.functions.status import count_status
from epitally.functions.text import is_one_of
from epitally.operators.cleaning import normalize_registry
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import semi_join, anti_join, lookup_join
from epitally.operators.near import blocked_fuzzy_join
from epitally.operators.people import has_complete_key
from epitally.operators.residency import suggest_cities
from epitally.plans.caseload import Caseload
from epitally.rules import DEFAULT_RULES, NEGATIVE, POSITIVE, CaseRules
from epitally.schemas import PERSON_KEY


def orphan_labs(
    registry_raw: DataFrame, labs: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize, per incident id, the lab reports that match no incident of a tracked disease."""
    incidents = (
        normalize_registry(registry_raw, rules)
        .groupBy("incident_id")
        .agg(F.max("kept").alias("kept"))
    )
    reason = (
        when(isnull("incident_id"), "no_id")
        .when(isnull("kept"), "not_in_registry")
        .otherwise("other_disease")
    )
    reports = labs.groupBy("incident_id").agg(
        count("*").alias("n_labs"),
        count_status("lab_status", POSITIVE).alias("n_positive"),
        F.min("elr_lab_collect").alias("first_received"),
        F.max("elr_lab_collect").alias("last_received"),
    )
    orphans = reports.join(incidents, "incident_id", "left").filter("kept IS NOT TRUE")
    return orphans.select("incident_id", reason.alias("reason"), *reports.columns[1:])


def unconfirmed_positives(caseload: Caseload) -> DataFrame:
    """Find incidents with a positive report that have not been confirmed or excluded.

    `overruled` flags incidents that an investigator marked as not a case despite the report.
    """
    rules = caseload.rules
    status_flags = caseload.registry.groupBy("incident_id").agg(
        F.max(
            is_one_of("r_status", rules.confirmed_statuses + rules.excluded_statuses)
        ).alias("settled"),
        F.max(is_one_of("r_status", rules.not_a_case_statuses)).alias("overruled"),
    )
    reports = caseload.labs.groupBy("incident_id").agg(
        count_status("lab_status", POSITIVE).alias("n_positive"),
        count_status("lab_status", NEGATIVE).alias("n_negative"),
        _first_positive_date(),
    )
    return (
        reports.join(status_flags, "incident_id")
        .filter("n_positive > 0 AND NOT settled")
        .drop("settled")
    )


def suppressed_screening_positives(caseload: Caseload) -> DataFrame:
    """Find people with a positive screening test who are in the registry, but not as a positive case."""
    screening_positives = (
        filter_without_pushdown(
            caseload.screening,
            (col("case_status") == POSITIVE) & isnotnull("first_name"),
        )
        .groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("n_positive_tests"),
            F.min("lab_collection_date").alias("first_positive"),
        )
    )
    registry_people = caseload.registry.groupBy(*PERSON_KEY).agg(
        count_distinct("incident_id").alias("n_incidents")
    )
    cases = filter_without_pushdown(
        caseload.incident_tally(), col("case_status") == POSITIVE
    )
    return lookup_join(
        anti_join(screening_positives, cases, PERSON_KEY),
        registry_people,
        PERSON_KEY,
        "inner",
    )


def conflicting_incidents(registry: DataFrame) -> DataFrame:
    """Find duplicate incidents with conflicting fields. Every version is counted, so conflicts affect the totals."""
    compare_cols = [
        *PERSON_KEY,
        "lhj",
        "disease",
        "r_status",
        "lab_collection_date",
        "lab_result_date",
    ]
    diff_sql = ", ".join(
        f"if(min(xxhash64({name})) < max(xxhash64({name})), '{name}', NULL)"
        for name in compare_cols
    )
    return (
        registry.groupBy("incident_id")
        .agg(
            count("*").alias("n_rows"),
            expr(f"concat_ws(',', {diff_sql}) AS differs_in"),
        )
        .filter("differs_in != ''")
    )


def backdated_cases(caseload: Caseload) -> DataFrame:
    """Find confirmed incidents with no collection date that are dated by a report preceding the first positive.

    Every report of a confirmed incident counts as Positive, so an earlier negative test backdates the
    incident to its `earliest_report`. The person may still be counted on another incident's date.
    """
    is_undated_case = is_one_of("r_status", caseload.rules.confirmed_statuses) & isnull(
        "lab_collection_date"
    )
    reports = caseload.labs.groupBy("incident_id").agg(
        F.min("elr_lab_collect").alias("earliest_report"), _first_positive_date()
    )
    backdated = reports.withColumn(
        "days_early", datediff("first_positive", "earliest_report")
    ).filter("days_early > 0")
    return semi_join(
        backdated,
        filter_without_pushdown(caseload.registry, is_undated_case),
        ["incident_id"],
    )


def _first_positive_date() -> Column:
    return F.min(when(col("lab_status") == POSITIVE, col("elr_lab_collect"))).alias(
        "first_positive"
    )


def city_spelling_suggestions(review_queue: DataFrame, cities: DataFrame) -> DataFrame:
    """For each unlisted city, suggest the closest listed spelling and count the tests that listing it would add."""
    unlisted_cities = (
        review_queue.filter("county_city = 0 AND city IS NOT NULL")
        .groupBy("city")
        .agg(count("*").alias("n_rows"), F.sum("county_zip").alias("n_with_listed_zip"))
    )
    return unlisted_cities.join(suggest_cities(unlisted_cities, cities), "city", "left")


def screening_near_matches(registry: DataFrame, screening: DataFrame) -> DataFrame:
    """Match screening-only people to registry people exactly on two key columns and fuzzily on the third."""
    keys = registry.selectExpr(*PERSON_KEY, "true AS known").union(
        screening.selectExpr(*PERSON_KEY, "false")
    )
    people = (
        filter_without_pushdown(keys, has_complete_key())
        .groupBy(*PERSON_KEY)
        .agg(F.max("known").alias("known"))
    )
    key_exprs = {name: col(name) for name in PERSON_KEY} | {
        "dob": lpad(date_to_yyyymmdd("dob"), 8, "0")
    }
    blocking_structs = [
        struct(
            lit(fuzzy_col).alias("differs_in"),
            key_exprs[fuzzy_col].alias("text"),
            xxhash64(
                lit(fuzzy_col), *(name for name in PERSON_KEY if name != fuzzy_col)
            ).alias("block"),
        )
        for fuzzy_col in PERSON_KEY
    ]
    candidates = people.select("*", inline(array(*blocking_structs)))
    pairs = blocked_fuzzy_join(
        candidates.filter("NOT known"), candidates.filter("known"), ["block"]
    )
    # Blocking keys are hashes, so recheck the underlying columns to rule out collisions.
    exact_match_sql = " AND ".join(
        f"(differs_in = '{name}' OR {name} = other_{name})" for name in PERSON_KEY
    )
    registry_cols = (f"other_{name} AS registry_{name}" for name in PERSON_KEY)
    return pairs.filter(
        f"differs_in = other_differs_in AND {exact_match_sql}"
    ).selectExpr(*PERSON_KEY, *registry_cols, "differs_in", "distance")
