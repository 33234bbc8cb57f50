"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.identifiers import mentions
from epitally.llm.personal_data import PersonalDataFinder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows


def find_valid_spans_by_regex(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..+-_ ()a1é٣\n",
                "b.c",
                "255.",
                "256",
                "0007.",
                "4111111111111111",
                "+1555010",
            ]
        )
    )
)
def test_linear_scan_matches_reference_regexes(parts):
    text = "".join(parts)
    assert [
        tuple(mention) for mention in mentions(text) if mention.kind
    ] == find_valid_spans_by_regex(text)


def test_scan_handles_long_repetitive_input():
    text = " x ".join(
        [
            "a" * 500_000,
            "7" * 500_000,
            "a@" * 200_000,
            "1" * 9000 + ".1.1.1",
            "me@example.org",
        ]
    )
    assert [text[start:end] for start, end, kind in mentions(text) if kind] == [
        "me@example.org"
    ]


def learned_values(spark, texts, **finder_options):
    rows = (
        PersonalDataFinder(**finder_options)
        .spans(documents(spark, enumerate(texts)))
        .collect()
    )
    assert len(rows) == len(texts)
    return {
        (texts[doc_id][s.start : s.end], s.kind)
        for doc_id, spans in rows
        for s in spans
        if s.learned
    }


def test_bootstrapping_finds_unseen_values_and_learns_new_patterns(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(30)]
    texts = [f"Please call me on +1 202 555 {n:04d} today" for n in range(200)]
    texts += [f"Or call me on {number}. Fax: {number}" for number in local_numbers]
    texts += [
        "Fax: (020) 7946 0000",
        "Invoice 2020-11-17 is due",
        "call me on Monday",
        *EDGE_CASE_TEXTS,
    ]
    first_pass = {(number, "phone") for number in local_numbers}
    assert learned_values(spark, texts, passes=1) == first_pass
    assert learned_values(spark, texts) == first_pass | {("(020) 7946 0000", "phone")}


def test_does_not_learn_from_ambiguous_contexts_or_duplicate_mentions(spark):
    texts = [
        f"see the {value} there"
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}", f"A{n:05d}")
    ]
    assert (
        learned_values(spark, [*texts, *["ring +1 202 555 0100"] * 50, "ring 20201117"])
        == set()
    )


def test_learns_new_identifier_kind_from_seeds(spark):
    seeds = spark.createDataFrame(
        [(f"MR-{n:05d}", "patient") for n in range(12)] + [(None, None)],
        "value string, kind string",
    )
    actual = learned_values(
        spark, [f"Chart no. MR-{n:05d} was opened" for n in range(13)], seeds=seeds
    )
    assert actual == {(f"MR-{n:05d}", "patient") for n in range(13)}


def test_redaction_replaces_only_detected_spans(spark):
    padding = "word " * 100_000
    redactions = {
        "😀 a@example.org, 10.0.0.1 and 4111 1111 1111 1111.": "😀 [EMAIL], [IP] and [CARD].",
        "overlap +1 10.20.30.40 55 end": "overlap [PHONE] end",
        padding + "+44 20 7946 0000": padding + "[PHONE]",
    }
    rows = [
        *enumerate([*redactions, *EDGE_CASE_TEXTS, "999.1.1.1 4111 1111 1111 1112"]),
        (None, next(iter(redactions))),
        (0, "x"),
    ]
    docs = documents(spark, rows * 2)
    redacted = PersonalDataFinder().redacted(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [(n, redactions.get(text, text)) for n, text in rows * 2],
    )


def test_empty_input(spark):
    assert PersonalDataFinder().spans(documents(spark, [])).collect() == []
