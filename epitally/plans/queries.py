"""Queries for each pipeline stage from raw feeds to line list, run against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import cleaning, residency
from epitally.plans.caseload import Caseload
from epitally.schemas import PERSON_KEY
from epitally.sources.tables import Tables


def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return coronavirus incidents with uppercase names and parsed dates."""
    return cleaning.clean_registry(Tables(spark, folder)["registry_raw"])


def clean_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return lab reports with their free-text results classified, excluding antibody tests."""
    return cleaning.clean_labs(Tables(spark, folder)["labs_raw"])


def arrived_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return `clean_labs` with each report's ingestion timestamp, `loaded_at`."""
    return cleaning.clean_labs(Tables(spark, folder)["labs_raw"], carry=["loaded_at"])


def clean_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Return residents' screening tests with recoded results."""
    tables = Tables(spark, folder)
    return residency.clean_screening(tables["screening_raw"], tables.area())


def address_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return screening tests with an unmatched city or ZIP code, for manual review."""
    tables = Tables(spark, folder)
    return residency.address_review(tables["screening_raw"], tables.area())


def screening_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the screening tests of residents with no match in the registry."""
    return Caseload.read(spark, folder).screening_only()


def incident_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Join incidents to their lab reports, with dates and case status for each pair."""
    joined = Caseload.read(spark, folder, screening=False).incident_labs()
    incident_cols = (
        "incident_id",
        "person_id",
        *PERSON_KEY,
        "lhj",
        "disease",
        "r_status",
    )
    outcome_cols = (
        "lab_status",
        "performing_lab",
        "lab_collection_date",
        "lab_result_date",
        "case_status",
    )
    return joined.select(*incident_cols, *outcome_cols)


def all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of incident-lab pairs and screening-only tests."""
    return Caseload.read(spark, folder).all_records()


def person_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's record counts by status and the resulting final status."""
    people = Caseload.read(spark, folder).people()
    return people.select(
        *PERSON_KEY, "n_positive", "n_negative", "n_unknown", "n_other", "final_stat"
    )


def line_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return one representative record per person."""
    return Caseload.read(spark, folder).line_list()


def dated_line_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line list rows with a collection date, which the published figures are based on."""
    return line_list(spark, folder).filter("lab_collection_date IS NOT NULL")
