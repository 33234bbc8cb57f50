"""Test department settings, worklists, open data, and line list history and lineage. All rows are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from epitally import CaseRules
from epitally.jobs import queries
from epitally.plans.queries import clean_screening
from epitally.reports.release import anonymous_case_counts
from epitally.schemas import LABS, LINE_LIST, REGISTRY, SCREENING
from epitally.sql import build_statement
from tests import worked_example
from tests.support import (
    assert_same_rows,
    to_delimited_bytes,
    connect_duckdb,
    make_df,
    read_tables,
    write_tables,
)

AREA = {name: worked_example.TABLES[name] for name in ("area_cities", "area_zips")}
ADA = {
    "dis_short": "NCOV2019",
    "disease": "Novel",
    "first_name": "Ada",
    "last_name": "Ash",
    "r_status": "Suspect",
}
ADA_SCREENED = {
    "customer_first_name": "Ada",
    "customer_last_name": "Ash",
    "customer_address_city": "Alder",
    "zipcode": "01001",
    "cov2_result": "POSITIVE",
    "sample_collection_time": "2020-03-01",
}


@pytest.mark.parametrize(
    "settings",
    [
        {"person_key": ()},
        {"person_key": ("dob", "dob")},
        {"status_precedence": ("Positive",)},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError, match="once"):
        CaseRules(**settings)


def test_worklists_respect_records_per_file_and_are_fully_replaced(
    spark, awkward, empty, tmp_path
):
    n_open = queries.review_worklists_job(
        spark, awkward, str(tmp_path), records_per_file=5
    ).count()
    worklists_df = spark.read.csv(
        f"{tmp_path}/worklists", header=True, multiLine=True, escape='"'
    )
    rows_per_file = [
        row[1] for row in worklists_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert (max(rows_per_file), sum(rows_per_file)) == (5, n_open)
    assert worklists_df.filter("lhj != jurisdiction").isEmpty()
    original_contents = sorted(file.read_bytes() for file in tmp_path.rglob("*.csv"))
    assert queries.review_worklists_job(spark, empty, str(tmp_path)).isEmpty()
    assert not list((tmp_path / "worklists").rglob("*.csv"))
    assert (
        sorted(file.read_bytes() for file in (tmp_path / "_replaced").rglob("*.csv"))
        == original_contents
    )


def test_small_groups_are_masked_and_merged_or_suppressed(spark):
    def make_cases(count, sex, ethnicity, month=3):
        dates = {"lab_collection_date": date(2020, month, 9), "dob": date(2002, 3, 10)}
        return [
            {
                "final_stat": "Positive",
                "lhj": "North",
                "sex": sex,
                "ethnicity": ethnicity,
                **dates,
            }
        ] * count

    march_cases = [
        *make_cases(3, "F", "A"),
        *make_cases(2, "F", "B"),
        *make_cases(1, "F", None),
        *make_cases(2, "M", "A"),
        *make_cases(1, "X", "A"),
    ]
    line_list_df = make_df(
        spark, LINE_LIST, [*march_cases, *make_cases(2, "F", "A", month=4)]
    )
    assert_same_rows(
        anonymous_case_counts(
            line_list_df, make_df(spark, "area_zips", []), min_cases=3
        ),
        [
            ("2020-03", "North", "0-17", "F", "Unknown", "A", 3),
            ("2020-03", "North", "0-17", "F", "Unknown", None, 3),
            ("2020-03", "North", "0-17", None, None, None, 3),
        ],
    )


def test_history_tracks_removed_and_reinstated_entry(spark, tmp_path):
    def make_lab_report(load_day, result, specimen_date):
        report = {"resulted_organism": result, "specimen_received_date": specimen_date}
        return {
            "incident_id": 2,
            "loaded_at": datetime(2020, 4, load_day, 23, 59),
            **report,
        }

    data_dir = write_tables(
        tmp_path,
        screening_raw=[ADA_SCREENED | {"loaded_at": datetime(2020, 4, 1)}],
        registry_raw=[
            ADA
            | {
                "incident_id": 1,
                "r_status": "Out of State",
                "loaded_at": datetime(2020, 4, 3),
            },
            ADA | {"incident_id": 2, "loaded_at": datetime(2020, 4, 5)},
        ],
        labs_raw=[
            make_lab_report(7, "Negative", "03-09-2020"),
            make_lab_report(8, "Negative", "03-20-2020"),
            make_lab_report(9, "Positive", "03-01-2020"),
        ],
        **AREA,
    )
    history_df = queries.line_list_history_job(spark, data_dir)
    assert_same_rows(
        history_df.selectExpr(
            "day(known_from)", "day(known_to)", "final_stat", "day(lab_collection_date)"
        ),
        [
            (1, 3, "Positive", 1),
            (5, 7, "Unknown", None),
            (7, 9, "Negative", 9),
            (9, None, "Positive", 1),
        ],
    )


def test_history_reproduces_line_list_as_of_each_day(spark, awkward):
    history = queries.line_list_history_job(spark, awkward).collect()
    version_ends = {(*row[:3], row.known_to, *row[5:]) for row in history}
    assert not version_ends & {(*row[:3], row.known_from, *row[5:]) for row in history}
    load_dates = {row["loaded_at"].date() for row in read_tables(awkward)["labs_raw"]}
    line_list_sql = f"SELECT first_name, last_name, dob, final_stat, lab_collection_date FROM ({build_statement('line_list')})"
    with connect_duckdb(awkward) as connection:
        for as_of in [*load_dates, min(load_dates) - timedelta(days=1)]:
            snapshot_ctes = ", ".join(
                f"{feed}_raw AS (FROM {feed}_raw WHERE loaded_at::DATE <= '{as_of}')"
                for feed in ("registry", "labs", "screening")
            )
            snapshot_rows = [
                row[:3] + row[5:]
                for row in history
                if row.known_from <= as_of < (row.known_to or date.max)
            ]
            assert_same_rows(
                snapshot_rows,
                connection.sql(f"WITH {snapshot_ctes} {line_list_sql}").fetchall(),
            )


def test_lineage_breaks_ties_by_file_order(spark, tmp_path):
    def make_lab_report(incident_id, specimen_day, result_day):
        dates = {
            "specimen_received_date": f"03-{specimen_day}-2020",
            "result_date": f"03-{result_day}-2020",
        }
        return {"incident_id": incident_id, "resulted_organism": "Positive", **dates}

    dated_incident = ADA | {
        "incident_id": 5,
        "first_name": "Bo",
        "dt_lab_collect": "03/01/2020",
    }
    files = [
        (
            REGISTRY,
            [["ragged"], ADA | {"incident_id": 9}, dated_incident, dated_incident],
        ),
        (REGISTRY, [ADA | {"incident_id": 1}]),
        (
            LABS,
            [
                make_lab_report(1, 2, 3),
                make_lab_report(9, 4, 5),
                make_lab_report(9, 2, 9),
                make_lab_report(9, 2, 4),
                make_lab_report(5, 7, 8),
                make_lab_report(5, 1, 2),
            ],
        ),
        (SCREENING, [ADA_SCREENED, ADA_SCREENED | {"customer_first_name": "Cy"}]),
    ]
    feed_files = [
        {
            "file_id": n,
            "feed": feed.name,
            "file_name": "a.tsv",
            "file_bytes": to_delimited_bytes(feed.columns, *records),
        }
        for n, (feed, records) in enumerate(files)
    ]
    lineage_df = queries.line_list_lineage(
        spark, write_tables(tmp_path, feed_files=feed_files, **AREA), f"{tmp_path}/out"
    )
    assert_same_rows(
        lineage_df.selectExpr(
            "first_name", "feed", "day(lab_result_date)", *lineage_df.columns[-4:]
        ),
        [
            ("ADA", "registry", 9, 0, 2, 2, 3),
            ("BO", "registry", 8, 0, 3, 2, 5),
            ("CY", "screening", None, 3, 2, None, None),
        ],
    )
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/out/lab_tt_result_stats", header=True),
        [("7", "7.0", "7.0", "7", "2")],
    )
