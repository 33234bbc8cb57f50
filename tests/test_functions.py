"""Unit tests for column expressions."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, to_date

from epitally.functions.dates import (
    age_in_years,
    month_first_date,
    week_start,
    year_first_date,
)
from epitally.functions.ratios import rounded_ratio
from epitally.functions.status import assay_kind, case_status
from epitally.functions.text import clean_field, strip_and_uppercase
from epitally.operators.cleaning import classify_lab_text
from epitally.rules import DEFAULT_RULES
from epitally.schemas import schema
from tests.awkward import NON_POSITIVE
from tests.support import make_df


def assert_maps(spark, expression, expected, input_column="text"):
    input_df = make_df(
        spark, schema(input_column), [{input_column: text} for text in expected]
    )
    assert dict(input_df.select(input_column, expression).collect()) == expected


def test_clean_field_trims_only_spaces_and_tabs(spark):
    null_cases = dict.fromkeys([None, "", " \t ", "NA", "\t NA "])
    non_null_cases = {
        " a b\t": "a b",
        "\t \ta\tb \t": "a\tb",
        "na": "na",
        "N": "N",
        " \xa0a\n ": "\xa0a\n",
        "NA\n": "NA\n",
    }
    assert_maps(spark, clean_field("text"), null_cases | non_null_cases)


def test_strip_and_uppercase_handles_unicode(spark):
    cases = {
        "\xa0é ß\u3000\n": "É SS",
        "\xa0": "",
        "a\x1f": "A\x1f",
        "~x~": "~X~",
        "a\x85": "A",
        "": "",
        None: None,
    }
    assert_maps(spark, strip_and_uppercase("text"), cases)


def test_parses_month_first_dates(spark):
    valid = dict.fromkeys(
        ["03/05/2020", "3/5/2020", "\t 3/05/2020 10:15", "3/5/2020x\ny"],
        date(2020, 3, 5),
    )
    valid_edge_cases = {
        "2/29/2020": date(2020, 2, 29),
        "1/1/0202": date(202, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "2/30/2020",
        "2/29/2021",
        "13/1/2020",
        "0/1/2020",
        "3/5/20",
        "003/5/2020",
        "3-5-2020",
        "2020-03-05",
    ]
    invalid_edge_cases = [
        "on 3/5/2020",
        "\xa03/5/2020",
        "٣/٥/٢٠٢٠",
        "1/1/0000",
        "",
        "NA",
        None,
    ]
    assert_maps(
        spark,
        month_first_date("text", "/"),
        valid | valid_edge_cases | dict.fromkeys(invalid + invalid_edge_cases),
    )


def test_parses_year_first_dates(spark):
    valid = dict.fromkeys(
        ["2020-03-05", "2020-3-5", "2020-03-05T23:59:59-08:00", "2020-3-5 0:00Z"],
        date(2020, 3, 5),
    )
    invalid = dict.fromkeys(
        [
            "2020/03/05",
            "2020-03",
            "2020",
            "20-03-05",
            "+2020-03-05",
            "2020-02-30",
            "3/5/2020",
        ]
    )
    assert_maps(spark, year_first_date("text", "-"), valid | invalid)
    assert_maps(spark, year_first_date("text", "-/"), {"2020/3/5": date(2020, 3, 5)})


def test_week_starts_on_sunday(spark):
    sunday = date(2020, 3, 1)
    assert_maps(
        spark, week_start(to_date("text")), {"2020-03-01": sunday, "2020-03-07": sunday}
    )


def test_leap_day_birthday_falls_on_first_of_march(spark):
    ages = {
        "2022-02-28": 17,
        "2022-03-01": 18,
        "2024-02-29": 20,
        "2004-02-29": 0,
        "2004-02-28": -1,
    }
    assert_maps(spark, age_in_years(lit(date(2004, 2, 29)), to_date("text")), ages)


def test_rounded_ratio_matches_exact_half_even_rounding(spark):
    operands_df = spark.range(1, 241).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for denominator, numerator, ratio in operands_df.select(
        "*", rounded_ratio(col("part"), col("whole"))
    ).collect():
        assert ratio == round(Fraction(100 * numerator, denominator)) / 100


def test_antibody_markers_are_case_sensitive(spark):
    expected = dict.fromkeys(["IgG Ab", "xIGGx", "IgM"], "serology") | dict.fromkeys(
        ["IGM", "igg", "IgA", None], "PCR"
    )
    assert_maps(spark, assay_kind(DEFAULT_RULES), expected, "resulted_test")


def test_classifies_lab_result_text(spark):
    cases = [
        ("presumptive pos", None, "Positive"),
        ("Negative after exposure", None, "Positive"),
        ("Detected", "Negative", "Positive"),
        ("RNA detected", "Positive", "Unknown"),
        ("none detected", None, "Negative"),
        ("NA", "pos-see report", "Positive"),
        ("\xa0", "Positive", "Unknown"),
        (None, "Negative", "Negative"),
        (None, "Neg", "Unknown"),
        (None, "x" * 100_000 + " RNA not detected", "Negative"),
        ("Indeterminate", None, "Invalid or Pending"),
        (None, "Inconclusive", "Unknown"),
        (None, None, "Unknown"),
    ]
    columns = ("resulted_organism", "results", "reviewed_status")
    classified_df = classify_lab_text(
        make_df(spark, "lab_text_labels", [dict(zip(columns, row)) for row in cases])
    )
    assert [row.lab_status for row in classified_df.collect()] == [
        status for *_, status in cases
    ]


@pytest.mark.parametrize(
    ("r_status", "lab_status", "disease", "expected"),
    [
        ("Confirmed", "Negative", NON_POSITIVE, "Positive"),
        ("Not A Case", "Positive", None, "Negative"),
        ("Not a Case", None, NON_POSITIVE, None),
        ("Suspect", "Positive", NON_POSITIVE, "Positive"),
        ("Suspect", "Invalid or Pending", NON_POSITIVE, "Negative"),
        ("Suspect", "Invalid or Pending", None, "Invalid or Pending"),
        ("confirmed", None, "Other", "Unknown"),
    ],
)
def test_case_status(spark, r_status, lab_status, disease, expected):
    row = {"r_status": r_status, "lab_status": lab_status, "disease": disease}
    assert (
        make_df(spark, schema(" ".join(row)), [row])
        .select(case_status(DEFAULT_RULES))
        .first()[0]
        == expected
    )
