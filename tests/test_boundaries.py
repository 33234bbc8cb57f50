"""Boundary tests for reports and audits, using synthetic rows and hand-calculated expected results."""

from datetime import date, datetime, time, timedelta
from itertools import count

from epitally.audits import queries as audits
from epitally.identity import queries as identity
from epitally.reports import queries as reports
from tests.support import assert_same_rows, write_tables

_IDS = count(1000)


def day(offset: int) -> date:
    """Return the date `offset` days after Sunday, 1 March 2020."""
    return date(2020, 3, 1) + timedelta(days=offset)


def end_of_day(offset: int) -> datetime:
    return datetime.combine(day(offset), time(23, 59))


def make_incident(
    name: str, collection_day: int | None, status: str = "Confirmed", **overrides
) -> dict:
    collection_date = (
        None if collection_day is None else f"{day(collection_day):%m/%d/%Y}"
    )
    defaults = {
        "incident_id": next(_IDS),
        "dis_short": "NCOV2019",
        "last_name": "Ash",
        "dob": "1/2/1980",
    }
    fields = {
        "first_name": name,
        "dt_lab_collect": collection_date,
        "r_status": status,
        "loaded_at": end_of_day(0),
    }
    return defaults | fields | overrides


def make_lab_report(
    specimen_day: int,
    result: str = "Negative",
    takes: int = 0,
    came: int = 0,
    **overrides,
) -> dict:
    dates = {
        "specimen_received_date": f"{day(specimen_day):%m-%d-%Y}",
        "result_date": f"{day(specimen_day + takes):%m-%d-%Y}",
    }
    return (
        dates
        | {
            "resulted_organism": result,
            "performing_facility_id": "L",
            "loaded_at": end_of_day(came),
        }
        | overrides
    )


def test_new_episode_starts_more_than_90_days_after_previous_start(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        registry_raw=[
            make_incident("Ada", offset) for offset in (0, 0, 90, 91, 181, 182, None)
        ],
    )
    expected = [
        (1, day(0), day(90), 2),
        (2, day(91), day(181), 2),
        (3, day(182), day(182), 1),
    ]
    episodes_df = reports.infection_episodes(spark, data_dir)
    assert_same_rows(
        episodes_df.select(
            "episode_no", "episode_start", "last_positive", "n_positive_days"
        ),
        expected,
    )


def test_outbreak_continues_after_14_day_gap_but_not_15(spark, tmp_path):
    same_address_rows = [
        make_incident(f"A{n}", offset, address="1 Elm", zip=f"01001-{n}")
        for n, offset in enumerate((0, 14, 28, 43, 58, 58))
    ]
    unknown_address_rows = [
        make_incident(name, 0, address="Unknown", zip="01001") for name in ("Bo", "Cy")
    ]
    outbreaks_df = reports.address_outbreaks(
        spark,
        write_tables(tmp_path, registry_raw=same_address_rows + unknown_address_rows),
    )
    assert_same_rows(
        outbreaks_df.select("first_case", "last_case", "n_people"),
        [(day(0), day(28), 3), (day(58), day(58), 2)],
    )


def test_rolling_window_includes_seventh_day_but_not_eighth(spark, tmp_path):
    incidents = [
        make_incident("Ada", 0, lhj="N"),
        make_incident("Bo", 6, "Not A Case", lhj="N"),
        make_incident("Cy", 7, "Not A Case", lhj="N"),
    ]
    zips = [
        {"zipcode": "1", "lhj": "N", "population": 500},
        {"zipcode": "2", "lhj": "N"},
    ]
    rates_df = reports.rolling_case_rates(
        spark, write_tables(tmp_path, registry_raw=incidents, area_zips=zips)
    )
    assert_same_rows(
        rates_df.drop("lhj"),
        [
            (day(0), 1, 1, 1.0, 200.0),
            (day(6), 2, 1, 0.5, 200.0),
            (day(7), 2, 0, 0.0, 0.0),
        ],
    )


def test_tied_rates_share_a_rank_and_the_next_rank_is_skipped(spark, tmp_path):
    incidents = [
        make_incident(f"A{n}", 0, zip=f"0100{last_digit}-0001")
        for n, last_digit in enumerate((1, 2, 2, 4))
    ]
    zips = [
        {"zipcode": f"0100{n}", "lhj": "N", "population": population}
        for n, population in enumerate((100, 200, 50, 0), 1)
    ]
    rates_df = reports.zip_case_rates(
        spark, write_tables(tmp_path, registry_raw=incidents, area_zips=zips)
    )
    expected = [
        ("01001", 1000.0, 1),
        ("01002", 1000.0, 1),
        ("01003", 0.0, 3),
        ("01004", None, None),
    ]
    assert_same_rows(rates_df.select("zipcode", "rate", "rate_rank"), expected)


def test_counts_only_negatives_strictly_before_the_positive(spark, tmp_path):
    negatives = [
        make_incident("Ada", offset, "Not A Case") for offset in (2, 7, 7, 10, 11, None)
    ]
    data_dir = write_tables(
        tmp_path,
        registry_raw=[*negatives, make_incident("Ada", 10), make_incident("Bo", 10)],
    )
    actual_df = reports.negative_to_positive(spark, data_dir).select(
        "first_name", "last_negative", "days_between", "n_negative_days"
    )
    assert_same_rows(actual_df, [("ADA", day(7), 3, 2), ("BO", None, None, 0)])


def test_feed_gap_requires_three_days_without_data(spark, tmp_path):
    gaps_df = audits.lab_feed_gaps(
        spark,
        write_tables(
            tmp_path,
            labs_raw=[
                make_lab_report(0, came=load_day) for load_day in (0, 3, 7, 7, 8)
            ],
        ),
    )
    assert_same_rows(
        gaps_df.select("last_sent", "resumed", "silent_days", "backlog_rows"),
        [(day(3), day(7), 3, 2)],
    )


def test_turnaround_quantiles_interpolate_and_two_day_threshold_is_inclusive(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        labs_raw=[
            *(
                make_lab_report(30, takes=turnaround)
                for turnaround in (-1, 0, 2, 3, 13)
            ),
            make_lab_report(31, takes=1),
        ],
    )
    columns = "month_start n_reports min_days mean_days median_days p90_days max_days share_within_2_days".split()
    expected = [
        (day(0), 4, 0, 4.5, 2.5, 10.0, 13, 0.5),
        (day(31), 1, 1, 1.0, 1.0, 1.0, 1, 1.0),
    ]
    assert_same_rows(
        reports.turnaround_by_lab(spark, data_dir).select(*columns), expected
    )


def test_delays_are_grouped_by_week_starting_sunday(spark, tmp_path):
    labs = [
        make_lab_report(0, came=0),
        make_lab_report(6, "Positive", came=8),
        make_lab_report(1, came=3),
        make_lab_report(2, came=4),
        make_lab_report(5, came=4),
        make_lab_report(7, came=7),
    ]
    delays_df = reports.reporting_delay(spark, write_tables(tmp_path, labs_raw=labs))
    expected = [(day(0), 0, 1, 0, 0.25), (day(0), 2, 3, 1, 1.0), (day(7), 0, 1, 0, 1.0)]
    assert_same_rows(
        delays_df.select(
            "week_start", "delay_days", "n_reports", "n_positive", "share_arrived"
        ),
        expected,
    )


def test_positive_loaded_at_cutoff_revises_two_days(spark, tmp_path):
    incidents = [
        make_incident("Ada", 0, "Not A Case"),
        make_incident("Ada", 5, loaded_at=datetime(2021, 1, 1)),
        make_incident("Bo", 9, loaded_at=datetime(2020, 12, 31, 23, 59, 59)),
        make_incident("Cy", 306, loaded_at=datetime(2021, 1, 2)),
    ]
    revisions_df = reports.report_revisions(
        spark, write_tables(tmp_path, registry_raw=incidents)
    )
    assert_same_rows(revisions_df, [(day(0), 0, 0, -1, 0, 0), (day(5), 0, 1, 0, 1, 0)])


def test_reconciliation_accounts_for_every_row_of_worked_example(spark, example):
    outcome_counts = {
        "registry": {
            "other_disease": 1,
            "no_status": 1,
            "out_of_state": 1,
            "no_first_name": 1,
            "used": 9,
        },
        "labs": {"serology": 2, "no_incident": 1, "used": 6},
        "screening": {"address_review": 3, "in_registry": 2, "used": 3},
    }
    assert_same_rows(
        audits.row_reconciliation(spark, example),
        [
            (feed, *item)
            for feed in outcome_counts
            for item in outcome_counts[feed].items()
        ],
    )


def test_links_records_transitively_by_id_and_name_but_not_by_placeholder(
    spark, tmp_path
):
    linked_rows = [
        make_incident("Ada", 0, "Not A Case", person_id=1),
        *(make_incident("Adah", n, person_id=n) for n in (1, 2)),
    ]
    placeholder_rows = [
        make_incident("Unknown", 3, dob=None, person_id=n) for n in (3, 4)
    ]
    daily_counts_df = identity.cases_by_date_linked(
        spark, write_tables(tmp_path, registry_raw=linked_rows + placeholder_rows)
    )
    assert_same_rows(
        daily_counts_df.select(
            "lab_collection_date", "positive_per_day", "all_test_per_day"
        ),
        [(day(1), 1, 1), (day(3), 2, 2)],
    )


def test_incident_versions_conflict_only_on_fields_that_differ_after_cleaning(
    spark, tmp_path
):
    versions = [
        (1, "Ada", 0),
        (1, " ADA", 0),
        (2, "Bo", 0),
        (2, "Bob", None),
        (2, "Bo", 0),
    ]
    data_dir = write_tables(
        tmp_path,
        registry_raw=[
            make_incident(name, offset, incident_id=n) for n, name, offset in versions
        ],
    )
    assert_same_rows(
        audits.conflicting_incidents(spark, data_dir),
        [(2, 3, "first_name,lab_collection_date")],
    )


def test_only_undated_confirmed_incidents_are_backdated_by_earlier_reports(
    spark, tmp_path
):
    scenarios = [
        (None, "Confirmed", 3),
        (None, "Confirmed", 5),
        (4, "Confirmed", 3),
        (None, "Suspect", 3),
    ]
    incidents = [
        make_incident(f"A{n}", offset, status, incident_id=n)
        for n, (offset, status, _) in enumerate(scenarios)
    ]
    labs = [
        make_lab_report(*report, incident_id=n)
        for n, scenario in enumerate(scenarios)
        for report in ((scenario[2],), (5, "Positive"))
    ]
    backdated_df = audits.backdated_cases(
        spark, write_tables(tmp_path, registry_raw=incidents, labs_raw=labs)
    )
    assert_same_rows(backdated_df, [(0, day(3), day(5), 2)])
