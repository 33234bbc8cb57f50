"""Identity resolution queries over a folder of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from epitally.identity import clusters, probabilistic
from epitally.models import person_match
from epitally.plans.caseload import Caseload
from epitally.plans.queries import clean_registry
from epitally.reports.daily import cases_by_date
from epitally.rules import DEFAULT_RULES
from epitally.sources.tables import Tables


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster incidents into people by transitively linking on person id, or on name and birth date."""
    return clusters.identity_clusters(clean_registry(spark, folder))


def cases_by_date_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard table, counting each cluster of incidents as one person."""
    return cases_by_date(clusters.linked_people(Caseload.read(spark, folder)))


def probabilistic_line_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build the line list from identities resolved by a model trained on all clerical review labels.

    All screening tests are included. If tests under a name found in the registry were suppressed, a
    person's positive test would count only when the name was misspelled.
    """
    caseload = Caseload.read(
        spark, folder, replace(DEFAULT_RULES, registry_suppresses_screening=False)
    )
    screening_with_address = caseload.screening.selectExpr(
        "*", "customer_address_line AS address", "zipcode AS zip"
    )
    records = replace(caseload, screening=screening_with_address).records(
        caseload.incident_candidates()
    )
    model = person_match.train(Tables(spark, folder)["match_labels"])
    return probabilistic.probabilistic_line_list(records, model)
