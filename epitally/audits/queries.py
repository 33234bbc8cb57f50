"""Named audit queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from epitally.audits import feeds, recoding, rule_trial, stages, worklists
from epitally.operators.people import DETAILS, build_line_list
from epitally.plans.caseload import Caseload
from epitally.plans.queries import (
    address_review,
    clean_labs,
    clean_registry,
    clean_screening,
)
from epitally.schemas import FEEDS
from epitally.sources.storage import checkpointed
from epitally.sources.tables import Tables


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct diseases, jurisdictions and screening statuses to help spot unexpected values."""
    caseload = Caseload.read(spark, folder)
    return recoding.distinct_values(caseload.registry, caseload.screening_only())


def lab_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count lab reports by result text and assigned status."""
    return recoding.lab_recode_audit(clean_labs(spark, folder))


def case_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count records by registry status, lab status and the resulting case status."""
    return recoding.case_recode_audit(
        Caseload.read(spark, folder, screening=False).incident_tally()
    )


def serology_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Show which test names the serology filters drop and which they keep."""
    return recoding.serology_filter_audit(Tables(spark, folder)["labs_raw"])


def frequent_unknown_lab_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent result texts that no keyword rule classifies."""
    return recoding.frequent_unknown_wordings(clean_labs(spark, folder))


def lab_review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of up to five reports per laboratory and status."""
    return recoding.lab_review_sample(clean_labs(spark, folder), seed=seed)


def lab_rule_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each candidate keyword rule set would reclassify lab reports."""
    return rule_trial.lab_rule_trial(
        clean_labs(spark, folder), Tables(spark, folder)["lab_rules"]
    )


def people_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct people per case status, before and after adding screening records."""
    caseload = Caseload.read(spark, folder)
    # Both audit stages reuse this shuffle, so incidents and labs are joined only once.
    incident_rows = (
        caseload.incident_tally().select("case_status", *caseload.person_key).distinct()
    )
    return stages.people_by_status(incident_rows, caseload.records(incident_rows))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count people by final status at each stage of the reporting pipeline."""
    return stages.status_funnel(Caseload.read(spark, folder).people())


def missing_date_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count people on the line list excluded from reports for a missing collection date, by final status."""
    return status_funnel(spark, folder).filter("stage = 'undated'").drop("stage")


def unreported_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find people who have records but are not counted on any report date."""
    return stages.unreported_people(Caseload.read(spark, folder).people())


def duplicate_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates before and after deduplication to verify that each person is reported once."""
    caseload = Caseload.read(spark, folder)
    candidates = caseload.records(caseload.incident_candidates(details=False))
    records = checkpointed(candidates.drop(*DETAILS))
    return stages.duplicate_checks(records, build_line_list(records, details=()))


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile input row counts by outcome: used, or dropped by a named rule."""
    tables = Tables(spark, folder)
    return stages.row_reconciliation(
        *(tables[f"{feed.name}_raw"] for feed in FEEDS), tables.area()
    )


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable and future values in each date field of the three feeds."""
    tables = Tables(spark, folder)
    return feeds.date_parse_audit(
        {feed.name: tables[f"{feed.name}_raw"] for feed in FEEDS}
    )


def lab_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each laboratory's reporting gaps and the backlog that followed."""
    return feeds.lab_feed_gaps(Tables(spark, folder)["labs_raw"])


def orphan_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Find lab reports that are never counted because they match no coronavirus incident."""
    return worklists.orphan_labs(
        Tables(spark, folder)["registry_raw"], clean_labs(spark, folder)
    )


def unconfirmed_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Find incidents with a positive report that investigators have not confirmed or excluded."""
    return worklists.unconfirmed_positives(
        Caseload.read(spark, folder, screening=False)
    )


def suppressed_screening_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Find people whose positive screening test is suppressed because they are already in the registry."""
    return worklists.suppressed_screening_positives(Caseload.read(spark, folder))


def conflicting_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find incidents whose duplicate rows conflict on a field that affects the counts."""
    return worklists.conflicting_incidents(clean_registry(spark, folder))


def backdated_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Find confirmed incidents dated by a report that precedes their first positive report."""
    return worklists.backdated_cases(Caseload.read(spark, folder, screening=False))


def city_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest listed city for each unrecognized city name."""
    cities = Tables(spark, folder)["area_cities"]
    return worklists.city_spelling_suggestions(address_review(spark, folder), cities)


def screening_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find screening-only people who fuzzy-match a registry person and are likely double-counted."""
    return worklists.screening_near_matches(
        clean_registry(spark, folder), clean_screening(spark, folder)
    )
