"""End-to-end tests for the batch jobs, with inputs and outputs on disk."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import month

from epitally import Area, Caseload
from epitally.cli import main
from epitally.jobs import publishing, queries
from epitally.jobs.dashboard import publish_dashboard, run_dashboard
from epitally.jobs.line_list_store import StoredLineList
from epitally.jobs.publishing import CASES_REPORT, TURNAROUND_REPORT, Dashboard
from epitally.jobs.registry_changes import StoredRegistry
from epitally.jobs.screening_intake import (
    ScreeningOutputs,
    run_screening_intake,
    run_workbook_intake,
)
from epitally.jobs.screening_results import StoredScreeningResults
from epitally.schemas import CLEAN_LABS, CLEAN_REGISTRY, FEEDS, LABS, SCREENING
from epitally.sources import stored
from epitally.sources.delimited import MissingColumnsError, TextFormat, write_text
from epitally.sources.tables import Tables
from epitally.sql import build_statement
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    to_delimited_bytes,
    connect_duckdb,
    make_df,
    count_rows_read,
    inject_crash,
)
from tests.workbooks import table_workbook
from tests.worked_example import CASES_BY_DATE, CITIES, TABLES, TURNAROUND, ZIPS

MORNING = datetime(2020, 4, 1, 6, 30)
NEXT_MORNING = datetime(2020, 4, 2, 6, 5)
OVERVIEW = [day + TURNAROUND for day in CASES_BY_DATE]


@pytest.fixture
def exports(tmp_path):
    """Write the worked example as one TSV file per feed, each in a directory named after the feed."""
    for feed in FEEDS:
        (feed_dir := tmp_path / "exports" / feed.name).mkdir(parents=True)
        (feed_dir / "all.tsv").write_bytes(
            to_delimited_bytes(feed.columns, *TABLES[f"{feed.name}_raw"])
        )
    return tmp_path / "exports"


def read_report_text(report_dir: str) -> str:
    (part_file,) = Path(report_dir).glob("*.csv")
    return part_file.read_text()


def test_screening_intake_then_dashboard_publishes_reports_and_audits(
    spark, example, exports, tmp_path
):
    area = Area.from_lists(spark, CITIES, ZIPS)
    screening = run_screening_intake(
        spark, f"{exports}/screening", f"{tmp_path}/screening", area, TextFormat("\t")
    )
    dashboard = run_dashboard(
        spark,
        f"{exports}/registry",
        f"{exports}/labs",
        f"{tmp_path}/out",
        MORNING,
        screening.staged_path,
    )

    assert_same_rows(dashboard.overview(), OVERVIEW)
    lines = read_report_text(f"{tmp_path}/out/cases_by_date").splitlines()
    assert lines[0].startswith("lab_collection_date,negative_per_day,")
    assert lines[1:] == [",".join(map(str, day)) for day in CASES_BY_DATE]
    for report in ("cases_by_date", "lab_tt_result_stats"):
        assert read_report_text(
            f"{tmp_path}/out/archive/{report}_20200401_0630"
        ) == read_report_text(f"{tmp_path}/out/{report}")

    audit_dirs = list((tmp_path / "out" / "audits").iterdir())
    assert len(audit_dirs) == 6
    with connect_duckdb(example) as connection:
        for audit_dir in audit_dirs:
            expected = (
                connection.sql(build_statement(audit_dir.name))
                .select("COLUMNS(*)::VARCHAR")
                .fetchall()
            )
            assert_same_rows(spark.read.csv(str(audit_dir), header=True), expected)


@pytest.mark.parametrize("stop_at_write", [2, 4])
def test_retry_after_crash_publishes_and_preserves_older_archives(
    spark, exports, tmp_path, stop_at_write
):
    def run_job(run_at):
        return run_dashboard(
            spark,
            f"{exports}/registry",
            f"{exports}/labs",
            f"{tmp_path}/out",
            run_at,
            audits=False,
        )

    dashboard = run_job(MORNING)
    first_report = read_report_text(dashboard.location(CASES_REPORT))
    (exports / "labs" / "all.tsv").write_bytes(to_delimited_bytes(LABS.columns))
    with pytest.raises(SimulatedCrash), inject_crash(
        publishing, "write_text", stop_at_write
    ):
        run_job(NEXT_MORNING)
    run_job(NEXT_MORNING)

    assert (
        dashboard.stamps(CASES_REPORT)
        == dashboard.stamps(TURNAROUND_REPORT)
        == ["20200401_0630", "20200402_0605"]
    )
    assert (
        read_report_text(dashboard.location(CASES_REPORT, "20200401_0630"))
        == first_report
    )
    assert read_report_text(dashboard.location(CASES_REPORT)) != first_report
    assert_same_rows(dashboard.overview(), dashboard.overview("20200402_0605"))


def test_partial_write_failure_preserves_published_reports(spark, exports, tmp_path):
    dashboard = run_dashboard(
        spark,
        f"{exports}/registry",
        f"{exports}/labs",
        f"{tmp_path}/out",
        MORNING,
        audits=False,
    )
    published = read_report_text(dashboard.location(CASES_REPORT))
    failing_df = spark.range(3).selectExpr(
        "if(id < 2, id, raise_error('stopped')) AS n"
    )
    for run_at in (MORNING, None):
        with pytest.raises(Exception, match="stopped"):
            dashboard.publish({CASES_REPORT: failing_df}, run_at)
    assert {
        read_report_text(dashboard.location(CASES_REPORT, timestamp))
        for timestamp in (None, "20200401_0630")
    } == {published}


def test_export_with_missing_column_publishes_nothing(spark, exports, tmp_path):
    (exports / "labs" / "all.tsv").write_bytes(to_delimited_bytes(LABS.columns[:-1]))
    with pytest.raises(MissingColumnsError, match="facility_name"):
        run_dashboard(
            spark, f"{exports}/registry", f"{exports}/labs", f"{tmp_path}/out", MORNING
        )
    assert not (tmp_path / "out").exists()


def test_screening_intake_splits_feed_and_overwrites_previous_outputs(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward)
    pipe_format = TextFormat("|")
    write_text(
        tables["screening_raw"].select(*SCREENING.columns),
        f"{tmp_path}/feed",
        pipe_format,
    )
    for _ in range(2):
        outputs = run_screening_intake(
            spark, f"{tmp_path}/feed", f"{tmp_path}/out", tables.area(), pipe_format
        )
    assert_matches_sql(outputs.staged(), build_statement("clean_screening"), awkward)
    assert_matches_sql(outputs.export(), build_statement("clean_screening"), awkward)
    assert_matches_sql(outputs.review(), build_statement("address_review"), awkward)


def test_workbook_intake_preserves_outputs_when_a_file_is_rejected(
    spark, example, tmp_path
):
    area = Area.from_lists(spark, CITIES, ZIPS)
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    feed_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        run_workbook_intake(spark, str(feed_dir), output_dir, area)

    content = table_workbook(SCREENING.columns, TABLES["screening_raw"])
    for name in ("today.xlsx", "copy.xlsx"):
        (feed_dir / name).write_bytes(content)
    outputs = run_workbook_intake(spark, str(feed_dir), output_dir, area)

    (feed_dir / "short.xlsx").write_bytes(table_workbook(SCREENING.columns[1:], []))
    with pytest.raises(
        PySparkException, match="Refused short.xlsx: missing_columns: participant_id"
    ):
        run_workbook_intake(spark, str(feed_dir), output_dir, area)
    assert_matches_sql(outputs.staged(), build_statement("clean_screening"), example)


def test_address_corrections_move_records_between_staging_and_review(
    spark, awkward, tmp_path
):
    for _ in range(2):
        merged_df = queries.address_corrections_merge(spark, awkward, str(tmp_path))
    outputs = ScreeningOutputs(spark, str(tmp_path))
    columns = ("screening_id", "city", "zipcode")
    assert merged_df.select("resident_before", "resident_after").distinct().count() == 4
    assert_same_rows(
        outputs.staged().select(*columns),
        merged_df.filter("resident_after").select(*columns),
    )
    assert_same_rows(
        outputs.review().select(*columns),
        merged_df.filter("NOT resident_after").select(*columns),
    )


def test_reports_are_partitioned_by_jurisdiction(spark, awkward, tmp_path):
    queries.jurisdiction_dashboards_job(spark, awkward, str(tmp_path), MORNING)
    for report in ("lab_tt_result_stats", "archive/lab_tt_result_stats_20200401_0630"):
        assert len(list((tmp_path / report).glob("jurisdiction=*"))) == 4
    assert (
        read_report_text(
            f"{tmp_path}/lab_tt_result_stats/jurisdiction=Quiet"
        ).splitlines()[1]
        == "Quiet,,,,,0"
    )
    lines = read_report_text(
        f"{tmp_path}/cases_by_date/jurisdiction=North"
    ).splitlines()[1:]
    assert lines == sorted(lines)

    with connect_duckdb(awkward) as connection:
        incidents = connection.sql(build_statement("clean_registry")).filter(
            "lhj IS NULL OR lhj = 'north'"
        )
        expected = incidents.aggregate(
            "lhj, count(DISTINCT incident_id)::VARCHAR"
        ).fetchall()
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/audits/unlisted_incidents", header=True), expected
    )


def test_registry_upsert_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    registry = StoredRegistry(spark, str(tmp_path))
    registry.table.compact_after = 2
    registry.start_from(tables["registry_raw"])
    for batch_id, bucket in (("c", 2), ("a", 0), ("b", 1), ("a", 0), ("a-resent", 0)):
        registry.merge(
            batch_id,
            tables["registry_changes"].filter(month("changed_at") % 3 == bucket),
        )
    assert registry.table.written_by("a-resent").isEmpty()
    assert_matches_sql(registry.read(), build_statement("registry_upsert"), awkward)


def test_screening_result_upsert_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    raw_df = Tables(spark, awkward)["screening_raw"]
    store = StoredScreeningResults(spark, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        store.merge(f"part{bucket}", raw_df.filter(month("loaded_at") % 3 == bucket))
    assert_matches_sql(
        store.results.read(), build_statement("screening_result_upsert"), awkward
    )
    with connect_duckdb(awkward) as connection:
        screening_rows = connection.sql(build_statement("screening_fields"))
        null_key_rows = screening_rows.filter(
            "participant_id || sample_collection_time IS NULL"
        )
        assert store.quarantine.read().count() == len(null_key_rows) > 0


def test_incremental_line_list_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    line_list = StoredLineList(spark, str(tmp_path))
    first, second, third, last = queries.arrival_batches(
        [date(2020, 11, 1), date(2020, 12, 15), date(2021, 2, 1)]
    )

    def refresh(batch_id, arrival_filter):
        batch = Caseload.read(spark, awkward, where=arrival_filter)
        line_list.refresh(batch_id, batch.registry, batch.labs, batch.screening)

    refresh(*first)
    # This batch crashes just before its entries are committed and is never retried.
    with pytest.raises(SimulatedCrash), inject_crash(
        stored, "create_marker", at_call=4
    ):
        refresh(*second)
    refresh(*third)
    with pytest.raises(SimulatedCrash), inject_crash(
        stored, "create_marker", at_call=2
    ):
        refresh(*last)
    refresh(*last)
    refresh(*last)

    assert_matches_sql(line_list.read(), build_statement("line_list"), awkward)
    changes = line_list.changes(last[0])
    assert_matches_sql(changes, build_statement("line_list_refresh"), awkward)
    assert {row.change_kind for row in changes.collect()} == {
        "added",
        "changed",
        "removed",
    }


def test_cli_subcommands(spark, example, exports, tmp_path, capsys):
    (tmp_path / "cities.txt").write_text("Alder\n\n brook\n")
    (tmp_path / "zips.txt").write_text("\n".join(ZIPS))
    area_args = f"--cities {tmp_path}/cities.txt --zips {tmp_path}/zips.txt"
    input_args = f"--registry {exports}/registry --labs {exports}/labs --screening {tmp_path}/screening/staged"
    for command in (
        f"screening-intake --feed {exports}/screening --format tab {area_args} --output {tmp_path}/screening",
        f"dashboard {input_args} --run-at 2020-04-01T18:00 --drop-last-day --no-audits --output {tmp_path}/evening",
        f"landed-files --landing {exports} {area_args} --no-audits --output {tmp_path}/landed",
        f"jurisdictions --tables {example} --output {tmp_path}/each",
        f"query turnaround_stats --tables {example} --output {tmp_path}/turnaround",
        "list",
    ):
        main(command.split())

    assert_same_rows(
        Dashboard(spark, f"{tmp_path}/evening").overview("20200401_1800"), OVERVIEW[:-1]
    )
    assert_same_rows(
        Dashboard(spark, f"{tmp_path}/landed/dashboard").overview(), OVERVIEW
    )
    assert_same_rows(
        Dashboard(spark, f"{tmp_path}/each", by_jurisdiction=True)
        .overview()
        .drop("lhj"),
        OVERVIEW,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/turnaround"), [TURNAROUND])
    assert "cases_by_date: People per collection day" in capsys.readouterr().out


def test_cli_reports_missing_column(spark, exports, tmp_path, capsys):
    (exports / "labs" / "all.tsv").write_bytes(to_delimited_bytes(LABS.columns[1:]))
    with pytest.raises(SystemExit, match="1"):
        main(
            f"dashboard --registry {exports}/registry --labs {exports}/labs --output {tmp_path}/out".split()
        )
    assert capsys.readouterr().err.endswith("lacks: incident_id\n")


def test_line_list_is_correct_after_lab_compaction(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MERGED_AT_ONCE", 2)
    queries.line_list_refresh(
        spark,
        awkward,
        str(tmp_path),
        [date(2020, 11, 1), date(2021, 1, 1), date(2021, 2, 15)],
    )
    assert len(list((tmp_path / "labs").glob("*merged"))) == 3
    assert_matches_sql(
        StoredLineList(spark, str(tmp_path)).read(),
        build_statement("line_list"),
        awkward,
    )


def test_compaction_drops_redundant_lab_reports_for_an_incident(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MERGED_AT_ONCE", 2)
    line_list = StoredLineList(spark, str(tmp_path))
    incident = {"incident_id": 1, "first_name": "A", "r_status": "Suspect"}
    for day, incidents in ((9, [incident]), (3, [])):
        report = {
            "incident_id": 1,
            "lab_status": "Positive",
            "elr_lab_collect": date(2020, 4, day),
        }
        labs = make_df(spark, CLEAN_LABS, [report | {"performing_lab": f"LAB-{day}"}])
        line_list.refresh(
            f"day{day}", make_df(spark, CLEAN_REGISTRY, incidents), labs, None
        )
    assert_same_rows(
        line_list.read().select("final_stat", "lab_collection_date"),
        [("Positive", date(2020, 4, 3))],
    )
    (compacted_dir,) = (tmp_path / "labs").glob("*merged")
    assert_same_rows(
        spark.read.parquet(str(compacted_dir)).select("elr_lab_collect"),
        [(date(2020, 4, 3),)],
    )


def test_reports_count_every_person_without_rereading_line_list(spark, tmp_path):
    april_1 = date(2020, 4, 1)
    april_3 = date(2020, 4, 3)
    date_pairs = [
        (april_1, april_3),
        (april_1, april_1),
        (april_1, None),
        (None, april_3),
        (april_3, april_1),
    ] * 200
    incidents = [
        {
            "first_name": f"P{n}",
            "r_status": "Confirmed",
            "lab_collection_date": collection_date,
            "lab_result_date": result_date,
        }
        for n, (collection_date, result_date) in enumerate(date_pairs)
    ]
    caseload = Caseload(
        make_df(spark, CLEAN_REGISTRY, incidents * 2), make_df(spark, CLEAN_LABS, [])
    )
    dashboard = Dashboard(spark, str(tmp_path))
    assert count_rows_read(
        spark, lambda: publish_dashboard(caseload, dashboard, MORNING, audits=False)
    ) < len(incidents)
    daily_counts = dashboard.read(CASES_REPORT).select(
        "lab_collection_date", "positive_per_day", "negative_per_day"
    )
    assert_same_rows(daily_counts, [(april_1, 600, 0), (april_3, 200, 0)])
    assert_same_rows(dashboard.read(TURNAROUND_REPORT), [(0, 1.0, 1.0, 2, 400)])


def test_refresh_limits_scans_and_handles_edge_case_batches(spark, tmp_path):
    line_list = StoredLineList(spark, str(tmp_path))

    def refresh(batch_id, incident_ids, lab_incident_ids):
        incidents = [
            {
                "incident_id": n,
                "first_name": batch_id,
                "r_status": "Suspect",
                "disease": "",
            }
            for n in incident_ids
        ]
        labs = [{"incident_id": n, "lab_status": "Positive"} for n in lab_incident_ids]
        line_list.refresh(
            batch_id,
            make_df(spark, CLEAN_REGISTRY, incidents),
            make_df(spark, CLEAN_LABS, labs),
            None,
        )

    refresh("early", [-1, -1], [])
    # Allow six scans of the 1,000 incidents and three scans of their lab reports.
    assert (
        count_rows_read(spark, lambda: refresh("many", range(1000), range(1000)))
        < 10_000
    )
    refresh("nothing", [], [])
    refresh("keyless", [None], [None])
    # This batch crashes after its source records are stored and is then retried.
    with pytest.raises(SimulatedCrash), inject_crash(
        stored, "create_marker", at_call=3
    ):
        refresh("late", [], [-1, -1])
    refresh("late", [], [-1, -1])
    statuses = {"early": "Positive", "many": "Positive", "keyless": "Unknown"}
    assert_same_rows(
        line_list.read().select("first_name", "final_stat"), statuses.items()
    )
