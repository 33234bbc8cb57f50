"""Run the batch jobs, the streaming jobs and the named queries."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from operator import itemgetter

from pyspark.sql import SparkSession

from epitally.audits.rule_trial import load_keyword_rules
from epitally.catalog import get_named_queries
from epitally.jobs import queries as jobs
from epitally.jobs.dashboard import run_dashboard
from epitally.jobs.landed_files import run_landed_files
from epitally.jobs.screening_intake import run_screening_intake, run_workbook_intake
from epitally.operators.residency import Area, Jurisdiction
from epitally.rules import (
    DEFAULT_RULES,
    FINAL_STATUSES,
    INCLUSIVE_RULES,
    KEY_PARTS,
    CaseRules,
)
from epitally.schemas import LABS, REGISTRY, SCREENING
from epitally.session import start_session
from epitally.sources.delimited import DELIMITERS, MissingColumnsError, TextFormat
from epitally.sources.landing import read_landing_folder
from epitally.sources.tables import Tables
from epitally.streaming.base import read_feed_stream
from epitally.streaming.cases import IncidentLabPairs, LiveDashboard
from epitally.streaming.labs import (
    CleanLabs,
    DistinctLabReports,
    LabDailyCounts,
    PositiveAlerts,
)
from epitally.streaming.screening import ScreeningIntake

_RULES = {"default": DEFAULT_RULES, "inclusive": INCLUSIVE_RULES}

# Streaming job name -> (job class, input feeds, optional loader for a static table).
_STREAMS = {
    "clean-labs": (CleanLabs, [LABS], None),
    "distinct-lab-reports": (DistinctLabReports, [LABS], None),
    "lab-daily-counts": (LabDailyCounts, [LABS], None),
    "positive-alerts": (PositiveAlerts, [LABS], itemgetter("registry_raw")),
    "screening-intake": (ScreeningIntake, [SCREENING], Tables.area),
    "incident-lab-pairs": (IncidentLabPairs, [REGISTRY, LABS], None),
    "dashboard": (LiveDashboard, [REGISTRY, LABS, SCREENING], Tables.area),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if options.command == "stream" and _STREAMS[options.job][-1] and not options.tables:
        parser.error(f"the stream {options.job} needs --tables")
    if (
        options.command == "dashboard"
        and (options.jurisdiction or options.rule_set)
        and not options.tables
    ):
        parser.error("--jurisdiction and --rule-set need --tables")
    try:
        options.run(
            SparkSession.getActiveSession()
            or start_session(f"epitally {options.command}"),
            options,
        )
    except MissingColumnsError as error:
        parser.exit(1, f"{error}\n")


def _run_dashboard_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_dashboard(
        spark,
        options.registry,
        options.labs,
        options.output,
        options.run_at,
        staged_screening=options.screening,
        rules=_load_department_rules(spark, options),
        text_format=TextFormat("\t", not options.no_line_breaks),
        audits=not options.no_audits,
        drop_last_day=options.drop_last_day,
        on_published=print,
        jurisdiction=(
            _load_jurisdiction(spark, options) if options.jurisdiction else None
        ),
        quarantine=options.quarantine,
    )


def _load_department_rules(
    spark: SparkSession, options: argparse.Namespace
) -> CaseRules:
    overrides = {
        "person_key": options.person_key,
        "status_precedence": options.precedence,
    }
    if options.rule_set:
        overrides["lab_keywords"] = load_keyword_rules(
            Tables(spark, options.tables)["lab_rules"], options.rule_set
        )
        if not overrides["lab_keywords"]:
            raise SystemExit(f"lab_rules has no set called {options.rule_set}")
    return replace(
        _RULES[options.rules],
        **{name: tuple(value) for name, value in overrides.items() if value},
    )


def _load_jurisdiction(
    spark: SparkSession, options: argparse.Namespace
) -> Jurisdiction:
    jurisdiction = Jurisdiction(
        options.jurisdiction, Tables(spark, options.tables).area()
    )
    if jurisdiction.own(jurisdiction.area.zips).isEmpty():
        raise SystemExit(f"area_zips has no jurisdiction called {options.jurisdiction}")
    return jurisdiction


def _run_screening_intake_command(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    area = _load_area(spark, options)
    if options.format == "xlsx":
        run_workbook_intake(spark, options.feed, options.output, area)
    else:
        text_format = TextFormat(DELIMITERS[options.format], not options.no_line_breaks)
        run_screening_intake(
            spark, options.feed, options.output, area, text_format, options.quarantine
        )


def _run_landed_files_command(spark: SparkSession, options: argparse.Namespace) -> None:
    files = read_landing_folder(spark, options.landing)
    area = _load_area(spark, options)
    run_landed_files(
        files,
        area,
        options.output,
        options.run_at,
        _RULES[options.rules],
        not options.no_audits,
    )


def _run_jurisdictions_command(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    jobs.jurisdiction_dashboards_job(
        spark, options.tables, options.output, options.run_at
    )


def _run_worklists_command(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs.review_worklists_job(
        spark, options.tables, options.output, options.records_per_file
    )


def _run_release_command(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs.public_release_job(spark, options.tables, options.output, options.min_cases)


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, feeds, load_static_table = _STREAMS[options.job]
    inputs = [
        read_feed_stream(
            spark, f"{options.arrivals}/{feed.name}", feed, options.batch_bytes
        )
        for feed in feeds
    ]
    if load_static_table:
        inputs.append(load_static_table(Tables(spark, options.tables)))
    job = job_class(
        spark,
        options.output,
        _RULES[options.rules],
        options.every,
        options.state_partitions,
    )
    job.start(*inputs).awaitTermination()


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    get_named_queries()[options.name](spark, options.tables).write.parquet(
        options.output
    )


def _load_area(spark: SparkSession, options: argparse.Namespace) -> Area:
    cities, zips = (
        spark.read.text(path).filter("trim(value) != ''")
        for path in (options.cities, options.zips)
    )
    return Area(
        cities.selectExpr("upper(trim(value)) AS city"),
        zips.selectExpr("trim(value) AS zipcode"),
    )


def _build_parser() -> argparse.ArgumentParser:
    output, area, timing, rules, audits, text, tables = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    output.add_argument("--output", required=True, help="folder to write below")
    area.add_argument(
        "--cities", required=True, help="text file of residents' cities, one per line"
    )
    area.add_argument(
        "--zips", required=True, help="text file of residents' ZIP codes, one per line"
    )
    timing.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="stamps the archive; default: now",
    )
    rules.add_argument(
        "--rules", choices=_RULES, default="default", help="the case definition"
    )
    audits.add_argument(
        "--no-audits", action="store_true", help="publish the reports only"
    )
    text.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field holds one, so every line is a record",
    )
    text.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of failing",
    )
    tables.add_argument(
        "--tables", required=True, help="folder of Parquet input tables"
    )

    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[output, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    intake = add_command(
        "screening-intake",
        _run_screening_intake_command,
        "stage residents' tests, queue the rest",
        area,
        text,
    )
    intake.add_argument("--feed", required=True, help="screening file or folder")
    intake.add_argument("--format", choices=[*DELIMITERS, "xlsx"], default="comma")

    dashboard = add_command(
        "dashboard",
        _run_dashboard_command,
        "publish the daily reports",
        timing,
        rules,
        audits,
        text,
    )
    dashboard.add_argument(
        "--registry", required=True, help="tab-separated registry export"
    )
    dashboard.add_argument("--labs", required=True, help="tab-separated lab export")
    dashboard.add_argument(
        "--screening",
        help="the table that screening-intake staged, if there is that feed",
    )
    dashboard.add_argument(
        "--drop-last-day",
        action="store_true",
        help="leave out the latest, incomplete day",
    )
    dashboard.add_argument(
        "--tables",
        help="folder with the Parquet tables area_cities, area_zips and lab_rules",
    )
    dashboard.add_argument(
        "--jurisdiction", help="count only this jurisdiction's incidents and residents"
    )
    dashboard.add_argument(
        "--rule-set", help="classify lab reports by this set of lab_rules"
    )
    dashboard.add_argument(
        "--person-key",
        nargs="+",
        choices=KEY_PARTS,
        help="what makes records one person",
    )
    dashboard.add_argument(
        "--precedence",
        nargs=3,
        choices=FINAL_STATUSES,
        help="final statuses, strongest first",
    )

    landed = add_command(
        "landed-files",
        _run_landed_files_command,
        "do both runs on delivered files",
        area,
        timing,
        rules,
        audits,
    )
    landed.add_argument(
        "--landing",
        required=True,
        help="folder with the subfolders registry, labs and screening",
    )

    add_command(
        "jurisdictions",
        _run_jurisdictions_command,
        "publish the daily reports of every jurisdiction",
        tables,
        timing,
    )

    worklists = add_command(
        "worklists",
        _run_worklists_command,
        "hand undecided doubtful addresses to each jurisdiction",
        tables,
    )
    worklists.add_argument("--records-per-file", type=int, default=10_000)

    release = add_command(
        "release",
        _run_release_command,
        "publish masked case counts as open data",
        tables,
    )
    release.add_argument(
        "--min-cases", type=int, default=11, help="the smallest group that is released"
    )

    stream = add_command(
        "stream", _run_stream_command, "start or resume a streaming job", rules
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--arrivals",
        required=True,
        help="folder where Parquet files land, in a subfolder per feed",
    )
    stream.add_argument(
        "--tables",
        help="folder of Parquet input tables, for the lists or the standing registry",
    )
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="how much of each feed one batch takes at most"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: shuffle partitions",
    )

    query = add_command(
        "query",
        _run_query_command,
        "write the result of a named query to a new Parquet folder",
        tables,
    )
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    subparsers.add_parser("list", help="list the named queries")
    return parser
