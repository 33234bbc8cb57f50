"""Test the pipeline from source feeds to reports, using a worked example and generated rows."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally import INCLUSIVE_RULES, Caseload, CaseRules
from epitally.audits.stages import duplicate_checks
from epitally.operators.people import build_line_list, summarize_people
from epitally.plans import queries as stages
from epitally.reports import queries as reports
from epitally.schemas import CLEAN_LABS, CLEAN_REGISTRY
from epitally.sources.storage import run_concurrently
from tests.support import assert_same_rows, make_df
from tests.worked_example import CASES_BY_DATE, TURNAROUND


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (stages.clean_registry, 12),
        (stages.clean_labs, 7),
        (stages.clean_screening, 5),
        (stages.address_review, 3),
        (stages.screening_only, 3),
        (stages.incident_labs, 12),
        (stages.all_records, 14),
        (stages.line_list, 9),
    ],
)
def test_row_count_at_each_stage(spark, example, stage, n_rows):
    assert stage(spark, example).count() == n_rows


def test_final_statuses(spark, example):
    names_by_status = {
        "Positive": "ADA HAL JO LU QUIN",
        "Negative": "BO FLO KIT",
        "Unknown": "CY IO MAX",
    }
    expected = [
        (name, status)
        for status, names in names_by_status.items()
        for name in names.split()
    ]
    assert_same_rows(
        stages.person_status(spark, example).select("first_name", "final_stat"),
        expected,
    )


def test_reports_match_worked_example(spark, example):
    assert_same_rows(reports.cases_by_date(spark, example), CASES_BY_DATE)
    assert_same_rows(reports.complete_days(spark, example), CASES_BY_DATE[:-1])
    assert_same_rows(reports.turnaround_stats(spark, example), [TURNAROUND])


def test_inclusive_rules_retain_otherwise_excluded_people(spark, example):
    status_by_name = dict(
        Caseload.read(spark, example, INCLUSIVE_RULES)
        .line_list()["first_name", "final_stat"]
        .collect()
    )
    expected_subset = {
        "CY": "Positive",
        "DI": "Positive",
        "ED": "Unknown",
        "IO": "Negative",
        "MAX": "Unknown",
    }
    assert expected_subset.items() <= status_by_name.items()


def test_rules_support_custom_disease_codes(spark, example):
    flu_caseload = Caseload.read(
        spark, example, CaseRules(disease_codes=("FLU",), serology_markers=())
    )
    assert_same_rows(
        flu_caseload.incident_labs().select("first_name", "case_status"),
        [("FLO", "Positive")],
    )
    assert flu_caseload.labs.count() == 8


def test_duplicate_check_detects_duplicate_line_list_rows(spark, example):
    caseload = Caseload.read(spark, example)
    line_list_df = caseload.line_list(details=False)
    checks_df = duplicate_checks(
        caseload.records(caseload.incident_tally()), line_list_df.union(line_list_df)
    )
    assert_same_rows(
        checks_df.filter("stage = 'dated_line_list'").select("n_rows", "n_groups"),
        [(16, 8)] * 2,
    )


DAYS = st.sampled_from(
    [None, date(202, 3, 1), date(1969, 12, 31), date(2020, 3, 1), date(9999, 12, 31)]
)
INCIDENTS = st.fixed_dictionaries(
    {
        "incident_id": st.integers(0, 3),
        "first_name": st.sampled_from("ABCDEFGH"),
        "r_status": st.sampled_from(["Confirmed", "Not a Case", "Suspect"]),
        "disease": st.sampled_from([None, "Novel Coronavirus"]),
        "race": st.sampled_from([None, "A", "B"]),
        "lab_collection_date": st.none() | DAYS,
        "lab_result_date": st.none() | DAYS,
    }
)
REPORTS = st.fixed_dictionaries(
    {
        "incident_id": st.sampled_from([None, 0, 0, 1, 2]),
        "lab_status": st.sampled_from(
            ["Positive", "Negative", "Unknown", "Invalid or Pending"]
        ),
        "elr_lab_collect": DAYS,
        "elr_result_date": DAYS,
        "performing_lab": st.sampled_from([None, "A", "B", "a"]),
    }
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(INCIDENTS, min_size=10, max_size=14),
    st.lists(REPORTS, min_size=40, max_size=50),
)
def test_preaggregating_labs_preserves_person_level_results(spark, incidents, labs):
    caseload = Caseload(
        make_df(spark, CLEAN_REGISTRY, incidents), make_df(spark, CLEAN_LABS, labs)
    )
    reversed_caseload = Caseload(
        make_df(spark, CLEAN_REGISTRY, incidents[::-1]),
        make_df(spark, CLEAN_LABS, labs[::-1]),
    )
    records_df = reversed_caseload.records(reversed_caseload.incident_labs())

    summary_df = caseload.line_list(details=False)
    dfs = (
        caseload.line_list(),
        summary_df,
        caseload.people(),
        build_line_list(records_df),
        summarize_people(records_df),
    )
    line_list, summary_rows, people, expected_line_list, expected_people = (
        run_concurrently(spark, *(df.collect for df in dfs))
    )
    assert_same_rows(line_list, expected_line_list)
    assert_same_rows(
        summary_rows,
        [[row[name] for name in summary_df.columns] for row in expected_line_list],
    )
    assert_same_rows(people, expected_people)
