"""Tests for approximate and sampling queries, checked against exact results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from epitally.audits import queries as audits
from epitally.audits.recoding import lab_review_sample
from epitally.audits.rule_trial import load_keyword_rules, lab_rule_trial
from epitally.models.nowcast import positive_nowcast
from epitally.operators import cleaning
from epitally.plans.queries import arrived_labs, clean_labs
from epitally.reports import sketches
from epitally.reports.queries import approx_people_tested
from epitally.rules import CaseRules
from epitally.sources.tables import Tables, loaded_before
from epitally.sql import build_statement
from tests.support import assert_same_rows, connect_duckdb, make_df

AS_OF = date(2021, 1, 1)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_people_tested_is_within_five_percent(spark, request, tmp_path, tables):
    tables_dir = request.getfixturevalue(tables)
    estimates = {
        tuple(row[:3]): row[3:]
        for row in approx_people_tested(spark, tables_dir, str(tmp_path)).collect()
    }
    with connect_duckdb(tables_dir) as connection:
        exact = {
            row[:3]: row[3:]
            for row in connection.sql(build_statement("exact_people_tested")).fetchall()
        }
    assert estimates.keys() == exact.keys()
    for group_key, exact_counts in exact.items():
        assert estimates[group_key] == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert spark.read.parquet(f"{tmp_path}/sketches").columns == [
        "lhj",
        "month_start",
        "n_records",
        "sketch",
    ]


def test_large_sketches_merge_without_double_counting(spark):
    def build_sketches(start, stop):
        person_exprs = (
            "string(id) AS first_name",
            "string(NULL) AS last_name",
            "date(NULL) AS dob",
        )
        other_exprs = (
            "'North' AS lhj",
            "DATE '2020-03-05' AS lab_collection_date",
            "1L AS n_records",
        )
        return sketches.monthly_sketches(
            spark.range(start, stop).selectExpr(*person_exprs, *other_exprs)
        )

    merged = sketches.people_tested(
        build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    ).first()
    assert merged.n_records == 400_000
    assert merged.people_in_month == pytest.approx(300_000, rel=0.03)


def test_review_sample_draws_up_to_five_rows_per_stratum(spark, awkward):
    labs = clean_labs(spark, awkward)
    columns = (
        "performing_lab",
        "lab_status",
        "incident_id",
        "elr_lab_collect",
        "resulted_org",
        "results",
    )
    population = Counter(
        tuple(row[name] for name in columns) for row in set(labs.collect())
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())

    sampled_rows = audits.lab_review_sample(spark, awkward).collect()
    expected = [
        (*stratum, i + 1, n, n / min(n, 5))
        for stratum, n in stratum_sizes.items()
        for i in range(min(n, 5))
    ]
    assert_same_rows([row[:5] for row in sampled_rows], expected)
    assert (
        Counter(tuple(row[name] for name in columns) for row in sampled_rows)
        <= population
    )
    assert_same_rows(lab_review_sample(labs.union(labs).repartition(5)), sampled_rows)
    assert set(audits.lab_review_sample(spark, awkward, seed=1).collect()) != set(
        sampled_rows
    )


def test_review_sample_is_uniform_within_strata(spark):
    stratum_exprs = ("string(id div 20) AS performing_lab", "'Positive' AS lab_status")
    other_exprs = (
        "date_from_unix_date(id) AS elr_lab_collect",
        "'POS' AS resulted_org",
        "string(NULL) AS results",
    )
    sampled_df = lab_review_sample(
        spark.range(40_000).selectExpr(
            *stratum_exprs, "id AS incident_id", *other_exprs
        )
    )
    position_counts = Counter(row.incident_id % 20 for row in sampled_df.collect())
    assert [position_counts[position] for position in range(20)] == pytest.approx(
        [500] * 20, abs=80
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_applied_rule_set_matches_trial_counts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rules = Tables(spark, tables_dir)["lab_rules"]
    raw_df = Tables(spark, tables_dir)["labs_raw"]
    trial = (
        lab_rule_trial(clean_labs(spark, tables_dir), rules)
        .groupBy("rule_set", "trial_status")
        .sum("n_rows")
        .collect()
    )
    for name in {row.rule_set for row in trial}:
        cleaned_df = cleaning.clean_labs(
            raw_df, CaseRules(lab_keywords=load_keyword_rules(rules, name))
        )
        assert_same_rows(
            cleaned_df.groupBy("lab_status").count(),
            [row[1:] for row in trial if row.rule_set == name],
        )


def test_nowcast_improves_on_reported_counts_without_data_leakage(spark, sample):
    labs = arrived_labs(spark, sample)
    actual = Counter(
        row.elr_lab_collect for row in labs.collect() if row.lab_status == "Positive"
    )
    days = positive_nowcast(labs, AS_OF).collect()
    assert sorted(day.specimen_date for day in days) == [
        AS_OF - timedelta(days=n) for n in range(14, 0, -1)
    ]
    assert all(day.estimate >= day.reported for day in days)
    error, baseline_error = (
        sum(abs(actual[day[0]] - day[name]) for day in days)
        for name in ("estimate", "reported")
    )
    assert error < baseline_error / 2
    assert_same_rows(positive_nowcast(labs.filter(loaded_before(AS_OF)), AS_OF), days)


def test_nowcast_recovers_true_counts_with_stationary_delays(spark):
    reports = [
        {
            "specimen_received_date": f"{AS_OF - timedelta(days=days_ago):%m-%d-%Y}",
            "resulted_organism": result,
            "loaded_at": datetime(2021, 1, 1) + timedelta(days=delay - days_ago),
        }
        for days_ago in range(1, 31)
        for delay in (-1, 1, 1, 4)
        for result in ["Positive", "Negative", None] * 25
    ]
    labs = cleaning.clean_labs(make_df(spark, "labs_raw", reports), carry=["loaded_at"])
    days = sorted(positive_nowcast(labs, AS_OF, days=6).collect())
    assert [day.reported for day in days] == [100, 100, 75, 75, 75, 25]
    assert [day.estimate for day in days] == pytest.approx([100] * 6, rel=0.01)


def test_nowcast_models_long_delays_and_tolerates_mistyped_year(spark):
    def compute_estimates(late_per_day, *outliers):
        days = [AS_OF - timedelta(days=days_ago) for days_ago in range(1, 200)]
        arrivals = [
            (day, day + timedelta(days=delay))
            for day in days
            for delay in [0] * 20 + [120] * late_per_day
        ]
        labs = spark.createDataFrame(
            [*arrivals, *outliers], "elr_lab_collect date, came date"
        )
        labs = labs.selectExpr(
            "*", "came::TIMESTAMP_NTZ AS loaded_at", "'Positive' AS lab_status"
        )
        return [day.estimate for day in positive_nowcast(labs, AS_OF).collect()]

    assert compute_estimates(0) == pytest.approx([20] * 14)
    assert compute_estimates(4) == pytest.approx([24] * 14, rel=0.01)
    assert compute_estimates(
        0, (date(202, 12, 30), date(2020, 12, 31))
    ) == pytest.approx([20] * 14, rel=0.02)


def test_nowcast_stays_bounded_after_bulk_load(spark):
    labs = spark.range(3_000_000).selectExpr(
        "date_sub(DATE '2020-12-31', int(id % 85)) AS elr_lab_collect",
        "'Positive' AS lab_status",
        "TIMESTAMP_NTZ '2020-12-31 12:00:00' AS loaded_at",
    )
    assert all(
        day.reported <= day.estimate <= 50 * day.reported
        for day in positive_nowcast(labs, AS_OF).collect()
    )


def test_nowcast_returns_zeros_for_empty_input(spark, empty):
    assert [
        day[1:] for day in positive_nowcast(arrived_labs(spark, empty), AS_OF).collect()
    ] == [(0, 0.0)] * 14
