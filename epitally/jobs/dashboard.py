"""Daily job that builds and publishes the reports from the exports and the staged screening table."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from epitally.audits import recoding, stages
from epitally.jobs.publishing import CASES_REPORT, TURNAROUND_REPORT, Dashboard
from epitally.jobs.screening_intake import read_staged
from epitally.operators.linkage import LAB_DATES, with_person_key_columns
from epitally.operators.people import build_line_list, summarize_people
from epitally.operators.residency import Area, Jurisdiction
from epitally.plans.caseload import Caseload
from epitally.reports.daily import cases_by_date, drop_latest_day
from epitally.reports.turnaround import turnaround_stats
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import LABS, PERSON_KEY, REGISTRY, Feed
from epitally.sources.delimited import TSV, TextFormat, read_export, write_text
from epitally.sources.storage import ScratchSpace, run_concurrently

# The columns that the reports and audits of a run depend on.
_REQUIRED_REGISTRY_COLUMNS = (
    "incident_id",
    *PERSON_KEY,
    "disease",
    "lhj",
    "r_status",
    "lab_collection_date",
    "lab_result_date",
)
_REQUIRED_LAB_COLUMNS = (
    "incident_id",
    "lab_status",
    *LAB_DATES,
    "resulted_org",
    "results",
)


def run_dashboard(
    spark: SparkSession,
    registry_export: str,
    labs_export: str,
    output: str,
    run_at: datetime,
    staged_screening: str | None = None,
    rules: CaseRules = DEFAULT_RULES,
    text_format: TextFormat = TSV,
    audits: bool = True,
    drop_last_day: bool = False,
    on_published: Callable[[str], None] | None = None,
    jurisdiction: Jurisdiction | None = None,
    quarantine: bool = False,
) -> Dashboard:
    """Read both exports, and the screening table if a path is given, and publish the reports under `output`.

    `rules` holds a department's keyword rules, person key and status precedence, and `jurisdiction`
    filters the run to that jurisdiction's rows. An export with a missing required column is rejected before
    anything is published. So is one with a bad record, unless `quarantine` is set: bad records are then written
    to `quarantine/registry` and `quarantine/labs`, and the reports are built from the valid records.
    """

    def read_feed(feed: Feed, path: str) -> DataFrame:
        return read_export(
            spark,
            path,
            feed,
            text_format,
            f"{output}/quarantine/{feed.name}" if quarantine else None,
        )

    registry, labs = run_concurrently(
        spark,
        partial(read_feed, REGISTRY, registry_export),
        partial(read_feed, LABS, labs_export),
    )
    screening = (
        None if staged_screening is None else read_staged(spark, staged_screening)
    )
    caseload = Caseload.from_raw(registry, labs, screening, rules)
    if jurisdiction is not None:
        caseload = caseload.of(jurisdiction)
    dashboard = Dashboard(spark, output, on_published=on_published)
    publish_dashboard(caseload, dashboard, run_at, audits, drop_last_day)
    return dashboard


def publish_dashboard(
    caseload: Caseload,
    dashboard: Dashboard,
    run_at: datetime,
    audits: bool = True,
    drop_last_day: bool = False,
) -> None:
    """Publish both reports from one line list and, if `audits` is set, overwrite the tables in `audits/`.

    Use `drop_last_day` for an evening run, when the latest day is still incomplete.
    """
    spark = dashboard.spark
    with ScratchSpace(spark) as scratch:
        if audits:
            line_list, audit_tables = _build_line_list_with_audits(caseload, scratch)
        else:
            if caseload.screening is not None:
                # The registry is read twice, for incidents and for people, so materialize it to parse it only once.
                caseload = replace(
                    caseload, registry=scratch.keep(_select_registry_columns(caseload))
                )
            line_list, audit_tables = _select_report_columns(caseload), {}
        # Both reports need only person counts per status and date pair, so the date range bounds this table's size.
        outcome_counts = scratch.keep(
            line_list.groupBy(
                "final_stat", "lab_collection_date", "lab_result_date"
            ).count()
        )
        daily_cases = cases_by_date(outcome_counts, weight="count")
        daily_cases, turnaround, *_ = run_concurrently(
            spark,
            partial(
                scratch.keep,
                drop_latest_day(daily_cases) if drop_last_day else daily_cases,
            ),
            partial(scratch.keep, turnaround_stats(outcome_counts, weight="count")),
            *(
                partial(write_text, df, f"{dashboard.path}/audits/{name}")
                for name, df in audit_tables.items()
            ),
        )
        dashboard.publish(
            {CASES_REPORT: daily_cases, TURNAROUND_REPORT: turnaround}, run_at
        )


def publish_jurisdictions(
    caseload: Caseload, area: Area, output: str, run_at: datetime
) -> Dashboard:
    """Publish both reports for every jurisdiction in the ZIP list, in a single pass over the feeds.

    Incidents outside those jurisdictions are counted per `lhj` in `audits/unlisted_incidents`.
    """
    spark = caseload.registry.sparkSession
    dashboard = Dashboard(spark, output, by_jurisdiction=True)
    unlisted_counts = (
        caseload.registry.join(area.zips, "lhj", "anti")
        .groupBy("lhj")
        .agg(count_distinct("incident_id").alias("n_incidents"))
    )
    with ScratchSpace(spark) as scratch:
        line_list, _ = run_concurrently(
            spark,
            partial(
                scratch.keep, _select_report_columns(caseload.by_jurisdiction(area))
            ),
            partial(write_text, unlisted_counts, f"{output}/audits/unlisted_incidents"),
        )
        jurisdictions = area.zips.select("lhj").distinct()
        turnaround = jurisdictions.join(
            turnaround_stats(line_list, ["lhj"]), "lhj", "left"
        ).fillna({"count": 0})
        daily_cases, turnaround = scratch.keep_all(
            cases_by_date(line_list, ["lhj"]), turnaround
        )
        dashboard.publish(
            {CASES_REPORT: daily_cases, TURNAROUND_REPORT: turnaround}, run_at
        )
    return dashboard


def _select_report_columns(caseload: Caseload) -> DataFrame:
    """Select the line list columns that the two reports need, which excludes all personal names."""
    line_list = caseload.line_list(details=False)
    return line_list.select(
        *caseload.within, "final_stat", "lab_collection_date", "lab_result_date"
    )


def _select_registry_columns(caseload: Caseload) -> DataFrame:
    key_columns = ("zip" if name == "zip5" else name for name in caseload.person_key)
    return caseload.registry.select(
        *dict.fromkeys([*_REQUIRED_REGISTRY_COLUMNS, *key_columns])
    )


def _build_line_list_with_audits(
    caseload: Caseload, scratch: ScratchSpace
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the line list and audit tables, materializing shared stages so each export is parsed and joined once."""
    rules, key = caseload.rules, caseload.person_key
    registry, labs = scratch.keep_all(
        _select_registry_columns(caseload), caseload.labs.select(*_REQUIRED_LAB_COLUMNS)
    )
    caseload = replace(caseload, registry=registry, labs=labs)
    incident_rows, screening_only = scratch.keep_all(
        caseload.incident_candidates(details=False), caseload.screening_only()
    )
    records = caseload.records(incident_rows, screening_only)
    line_list = scratch.keep(build_line_list(records, key, (), rules.status_precedence))
    return line_list, {
        "distinct_values": recoding.distinct_values(registry, screening_only),
        "lab_recode_audit": recoding.lab_recode_audit(labs),
        "case_recode_audit": recoding.case_recode_audit(incident_rows),
        "people_by_status": stages.people_by_status(
            with_person_key_columns(incident_rows, rules), records, key
        ),
        "status_funnel": stages.status_funnel(
            summarize_people(records, key, rules.status_precedence)
        ),
        "duplicate_checks": stages.duplicate_checks(records, line_list, key),
    }
