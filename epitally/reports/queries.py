"""Queries for each report, run against a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.functions.dates import month_start
from epitally.plans.caseload import Caseload
from epitally.plans.queries import arrived_labs, clean_labs, clean_screening, line_list
from epitally.reports import daily, population, sketches, timelines, turnaround, volume
from epitally.rules import INCLUSIVE_RULES
from epitally.sources.storage import new_work_folder, save_and_reload
from epitally.sources.tables import Tables, loaded_before


def cases_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """People per collection day and status, with running totals and positivity."""
    return daily.cases_by_date(Caseload.read(spark, folder).people())


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return `cases_by_date` without the latest day, which is still incomplete during an evening run."""
    return daily.drop_latest_day(cases_by_date(spark, folder))


def cases_by_date_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Return `cases_by_date` under `INCLUSIVE_RULES`, which retain every person and positive screening test."""
    return daily.cases_by_date(Caseload.read(spark, folder, INCLUSIVE_RULES).people())


def report_revisions(
    spark: SparkSession, folder: str, cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Report how rows loaded on or after `cutoff` changed previously published daily counts."""
    snapshot = Caseload.read(spark, folder, where=loaded_before(cutoff))
    return daily.report_revisions(
        snapshot.people(), Caseload.read(spark, folder).people(), cutoff
    )


def turnaround_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from collection to result, using one record per person."""
    return turnaround.turnaround_stats(
        Caseload.read(spark, folder).line_list(details=False)
    )


def turnaround_by_lab(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize turnaround across all reports by laboratory and month."""
    return turnaround.turnaround_by_lab(clean_labs(spark, folder))


def approx_turnaround_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p50, p90 and p99 turnaround for each ordering facility, in whole days."""
    return turnaround.turnaround_quantiles(clean_labs(spark, folder))


def rolling_case_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day cases, positivity and cases per 100,000 residents for each jurisdiction."""
    return population.rolling_case_rates(
        line_list(spark, folder), Tables(spark, folder)["area_zips"]
    )


def zip_case_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cases per 100,000 residents for each ZIP code in the area."""
    return population.zip_case_rates(
        line_list(spark, folder), Tables(spark, folder)["area_zips"]
    )


def cases_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute person counts and positivity by age band, sex, race and ethnicity."""
    return population.cases_by_demographics(line_list(spark, folder))


def positivity_per_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume and positivity, counting tests rather than people."""
    return volume.positivity_per_test(
        clean_labs(spark, folder), clean_screening(spark, folder)
    )


def reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of lab reporting delays for each collection week."""
    return volume.reporting_delay(arrived_labs(spark, folder))


def _records_by_day(spark: SparkSession, folder: str) -> DataFrame:
    caseload = Caseload.read(spark, folder)
    return caseload.records(caseload.incident_tally(col("elr_lab_collect")))


def negative_to_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Find each case's last negative result before the first positive one."""
    return timelines.negative_to_positive(_records_by_day(spark, folder))


def infection_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's infection episodes, so that reinfections can be counted."""
    return timelines.infection_episodes(_records_by_day(spark, folder))


def address_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find households and care homes with multiple cases clustered in time."""
    return timelines.address_outbreaks(line_list(spark, folder))


def approx_people_tested(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct people tested per jurisdiction, writing monthly HyperLogLog sketches to `output/sketches`."""
    output = output or new_work_folder(spark, "people-tested")
    caseload = Caseload.read(spark, folder, screening=False)
    monthly_sketches = sketches.monthly_sketches(
        caseload.incident_tally(month_start("elr_lab_collect"))
    )
    return sketches.people_tested(
        save_and_reload(monthly_sketches, f"{output}/sketches")
    )
