"""Jobs that run on a folder of input tables and return the data they stored or published.

Each job writes under `output`, which defaults to a new subfolder of the shared work folder. Merge jobs replay
their input in arrival order, with one batch before each cutoff and a final batch for the remaining rows.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.jobs.dashboard import publish_jurisdictions
from epitally.jobs.landed_files import run_landed_files
from epitally.jobs.line_list_history import line_list_history
from epitally.jobs.line_list_store import StoredLineList
from epitally.jobs.lineage import build_line_list_with_lineage
from epitally.jobs.registry_changes import StoredRegistry, status_history
from epitally.jobs.review_worklists import get_pending_reviews, write_worklists
from epitally.jobs.screening_intake import ScreeningOutputs, merge_address_corrections
from epitally.jobs.screening_results import StoredScreeningResults
from epitally.operators.residency import address_review
from epitally.plans.caseload import Caseload
from epitally.reports.release import QUASI_IDENTIFIERS, anonymous_case_counts
from epitally.reports.turnaround import turnaround_stats
from epitally.sources.delimited import read_text, write_text
from epitally.sources.landing import FeedStore
from epitally.sources.storage import new_work_folder, save_and_reload, replace_output
from epitally.sources.tables import Tables, loaded_before

RUN_AT = datetime(2021, 4, 1, 6, 30)


def arrival_batches(cutoffs: Sequence[date]) -> Iterator[tuple[str, Column]]:
    """Yield a batch name and filter condition for each arrival-time interval defined by ascending `cutoffs`."""
    start, already_processed = "start", lit(False)
    for cutoff in cutoffs:
        end = f"{cutoff:%Y%m%dT%H%M%S}"
        yield f"{start}_to_{end}", ~already_processed & loaded_before(cutoff)
        start = end
        already_processed = loaded_before(cutoff)
    yield f"{start}_to_end", ~already_processed


def files_to_dashboard_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load all landed files, stage the screening data, publish, and return the current reports."""
    tables = Tables(spark, folder)
    output = output or new_work_folder(spark, "landed-files")
    return run_landed_files(
        tables["feed_files"], tables.area(), output, run_at
    ).overview()


def jurisdiction_dashboards_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish a dashboard for every jurisdiction and return the current reports."""
    output = output or new_work_folder(spark, "jurisdictions")
    area = Tables(spark, folder).area()
    return publish_jurisdictions(
        Caseload.read(spark, folder), area, output, run_at
    ).overview()


def registry_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2020, 12, 15),),
) -> DataFrame:
    """Store the registry export, merge its change log, and return the stored registry."""
    tables = Tables(spark, folder)
    registry = StoredRegistry(spark, output or new_work_folder(spark, "registry"))
    registry.start_from(tables["registry_raw"])
    for batch_name, batch_filter in arrival_batches(cutoffs):
        registry.merge(batch_name, tables["registry_changes"].filter(batch_filter))
    return registry.read()


def registry_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the status history of each incident in the change log."""
    output = output or new_work_folder(spark, "status-history")
    return save_and_reload(
        status_history(Tables(spark, folder)["registry_changes"]),
        f"{output}/status_history",
    )


def screening_result_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2020, 12, 15),),
) -> DataFrame:
    """Upsert the screening feed into a table of the latest result per test, and return that table."""
    store = StoredScreeningResults(
        spark, output or new_work_folder(spark, "screening-results")
    )
    for batch_name, batch_filter in arrival_batches(cutoffs):
        store.merge(
            batch_name, Tables(spark, folder)["screening_raw"].filter(batch_filter)
        )
    return store.results.read()


def address_corrections_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage screening data with corrected addresses, and return each test's residency before and after."""
    tables = Tables(spark, folder)
    outputs = ScreeningOutputs(spark, output or new_work_folder(spark, "screening"))
    return merge_address_corrections(
        tables["screening_raw"], tables["address_reviews"], tables.area(), outputs
    )


def line_list_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2021, 2, 1),),
) -> DataFrame:
    """Build a stored line list incrementally, and return the people whose entries changed in the last batch."""
    store = StoredLineList(spark, output or new_work_folder(spark, "line-list"))
    for batch_name, batch_filter in arrival_batches(cutoffs):
        batch = Caseload.read(spark, folder, where=batch_filter)
        store.refresh(batch_name, batch.registry, batch.labs, batch.screening)
    return store.changes(batch_name)


def review_worklists_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Write each jurisdiction's pending address reviews as spreadsheet-friendly files, and return the rows."""
    tables = Tables(spark, folder)
    output = output or new_work_folder(spark, "worklists")
    review_queue = address_review(tables["screening_raw"], tables.area())
    pending_reviews = get_pending_reviews(
        review_queue, tables["address_reviews"], tables.area()
    )
    return write_worklists(pending_reviews, f"{output}/worklists", records_per_file)


def line_list_history_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each person's line list history, from which any past dashboard can be rebuilt."""
    output = output or new_work_folder(spark, "line-list-history")
    return save_and_reload(
        line_list_history(Caseload.read(spark, folder, carry=["loaded_at"])),
        f"{output}/history",
    )


def public_release_job(
    spark: SparkSession, folder: str, output: str | None = None, min_cases: int = 11
) -> DataFrame:
    """Publish and return case counts by month, location and demographics, masked to meet the minimum group size."""
    output = output or new_work_folder(spark, "release")
    line_list = Caseload.read(spark, folder).line_list()
    path = f"{output}/cases"
    counts = anonymous_case_counts(
        line_list, Tables(spark, folder)["area_zips"], min_cases
    )
    replace_output(
        spark,
        path,
        partial(write_text, counts.orderBy(*QUASI_IDENTIFIERS)),
        f"{output}/_replaced",
    )
    return read_text(spark, path, counts.schema)


def line_list_lineage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the landed files, then write and return each entry's source records. Also write turnaround statistics."""
    tables = Tables(spark, folder)
    output = output or new_work_folder(spark, "lineage")
    store = FeedStore(spark, f"{output}/feeds")
    store.load(tables["feed_files"])
    lineage = save_and_reload(
        build_line_list_with_lineage(store, tables.area()), f"{output}/lineage"
    )
    write_text(turnaround_stats(lineage), f"{output}/lab_tt_result_stats")
    return lineage
