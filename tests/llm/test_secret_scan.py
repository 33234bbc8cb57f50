"""Tests for secret scanning. All keys and passwords in this file are fake."""

import random
import string

import pytest
from pyspark.sql.functions import col, expr

from epitally.llm.secret_scan import SecretForest, find_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FAKE_SECRET = "q7Zr2LmX9vTb4KcW8nHs3DfY"
_FINDINGS = "value string, before string, after string, path string, is_secret boolean"


def findings(spark, seed, n_pairs):
    """Generate labelled secret/false-positive pairs that differ in only one field: context, path or value."""
    rng, rows = random.Random(seed), []
    for _ in range(n_pairs):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        placeholder = "".join(
            rng.choices(["Your", "Api", "Key", "Here", "Default", "Value"], k=6)
        )
        secret_row = [
            key,
            rng.choice(['apiKey = "', "password: '"]),
            '"',
            rng.choice(["app/main.py", None]),
            True,
        ]
        field_index, replacement = rng.choice(
            [(0, placeholder), (1, 'checksum = "'), (3, "tests/fixtures.py")]
        )
        rows += [
            secret_row,
            [
                *secret_row[:field_index],
                replacement,
                *secret_row[field_index + 1 : 4],
                False,
            ],
        ]
    return spark.createDataFrame(rows, _FINDINGS)


@pytest.fixture(scope="module")
def forest(spark):
    invalid_df = spark.createDataFrame(
        [(None, "", "", "", True), (FAKE_SECRET, None, None, None, None)], _FINDINGS
    )
    return SecretForest.train(
        with_conflicting_columns(findings(spark, 1, 400).union(invalid_df)),
        max_findings=500,
    )


def test_classifies_held_out_findings_accurately(spark, forest):
    predictions_df = forest.judge(
        with_conflicting_columns(
            findings(spark, 2, 300).withColumn("truth", col("is_secret"))
        )
    )
    assert predictions_df.select(expr("avg(int(is_secret = truth))")).first()[0] > 0.98


def test_candidates_use_code_point_offsets_and_are_classified_by_context(spark, forest):
    text = (
        f'😀 Donaudampfschifffahrt apiKey = "{FAKE_SECRET}"\n'
        + "and so on " * 50_000
        + f'checksum = "{FAKE_SECRET}"'
    )
    rows = [
        (1, text),
        (1, text),
        (2, text, "en", "tests/fixtures.py"),
        (None, text, None, None),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    predictions_df = forest.judge(
        find_candidates(documents(spark, rows), path_column="source")
    )
    first = text.index(FAKE_SECRET)
    last = text.rindex(FAKE_SECRET)
    expected = [
        (n, start, start + len(FAKE_SECRET), start == first and n != 2)
        for n in (1, 2, None)
        for start in (first, last)
    ]
    assert_same_rows(
        predictions_df.select("doc_id", "start", "end", "is_secret"), expected
    )
    assert not uses_python_udf(predictions_df)


def test_short_passwords_and_padded_keys_are_extracted_in_full(spark):
    values = ["hunter2!x", "s3cr3t-pw", f"{FAKE_SECRET}==", FAKE_SECRET * 20_000]
    text = "pwd: '{}' DB_PASSWORD={}&x basic {} {}".format(*values)
    candidates = (
        find_candidates(documents(spark, [(1, text)]), path_column="source")
        .orderBy("start")
        .collect()
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )


def test_untrained_model_flags_all_findings_and_empty_input_returns_no_rows(spark):
    untrained_model = SecretForest.train(findings(spark, 1, 0))
    assert untrained_model.judge(findings(spark, 1, 3)).filter("is_secret").count() == 6
    assert (
        untrained_model.judge(
            find_candidates(documents(spark, []), path_column="source")
        ).collect()
        == []
    )
