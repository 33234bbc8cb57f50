"""Run the screening intake and dashboard jobs end to end from landed files."""

from datetime import datetime

from pyspark.sql import DataFrame

from epitally.jobs.dashboard import publish_dashboard
from epitally.jobs.publishing import Dashboard
from epitally.jobs.screening_intake import ScreeningOutputs, stage_screening
from epitally.operators.residency import Area
from epitally.plans.caseload import Caseload
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import LABS, REGISTRY, SCREENING
from epitally.sources.landing import FeedStore


def run_landed_files(
    files: DataFrame,
    area: Area,
    output: str,
    run_at: datetime,
    rules: CaseRules = DEFAULT_RULES,
    audits: bool = False,
) -> Dashboard:
    """Load the new files, then stage screening records and publish the reports from all data loaded so far.

    Under `output`, `feeds` holds the manifest, records and quarantine, `screening` holds the staged table
    and review queue, and `dashboard` holds the reports.
    """
    spark = files.sparkSession
    store = FeedStore(spark, f"{output}/feeds")
    store.load(files)

    screening = ScreeningOutputs(spark, f"{output}/screening")
    stage_screening(store.records(SCREENING), area, screening)

    caseload = Caseload.from_raw(
        store.records(REGISTRY), store.records(LABS), screening.staged(), rules
    )
    dashboard = Dashboard(spark, f"{output}/dashboard")
    publish_dashboard(caseload, dashboard, run_at, audits)
    return dashboard
