import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from epitally.llm.quality import QualityRules, jensen_shannon_divergence
from epitally.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows

GERMAN_COMMON_WORDS = "der die und in den von zu das mit sich"


def measures_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def good_rows():
    rng = random.Random(5)
    english_rows = [
        (n, generate_prose(rng, rng.randrange(50, 400)), "en") for n in range(40)
    ]
    return english_rows + [
        (n, generate_prose(rng, rng.randrange(50, 400), GERMAN_COMMON_WORDS), "de")
        for n in range(40, 70)
    ]


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices([*"aAb#<😀   \n\n\r\t"], k=rng.randrange(400)))
        for _ in range(60)
    ]
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    texts = [
        *random_texts,
        *map(" ".join, boundary_cases),
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 60_000),
        "la " * 60_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1], None, None)]
    verdicts_df = QualityRules().verdicts(documents(spark, rows))
    assert not uses_python_udf(verdicts_df)
    assert_same_rows(
        (row[:7] for row in verdicts_df.collect()),
        [(row[0], *measures_by_brute_force(row[1])) for row in rows],
    )
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_filter_drops_language_outliers_and_keeps_texts_without_reference(spark):
    rng = random.Random(7)
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [
        generate_prose(rng, 200).upper(),
        generate_prose(rng, 200).replace(" ", "### "),
        " | ".join(word for word in generate_prose(rng, 400).split() if len(word) > 5),
        generate_prose(rng, 400, GERMAN_COMMON_WORDS),
    ]
    no_reference_rows = [
        (80, generate_prose(rng, 200, "je tu il nous"), None),
        (81, generate_prose(rng, 200, "ja ty on my"), "rare"),
    ]
    docs_df = documents(
        spark,
        [
            *good_rows(),
            *no_reference_rows * 2,
            *enumerate(corrupted_texts, 100),
            (0, corrupted_texts[0]),
            (None, None),
        ],
    )
    filtered_df = QualityRules().filtered(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang"),
        good_rows() + no_reference_rows * 2,
    )


def test_trusted_references_reject_fully_corrupted_corpus(spark):
    uppercase_df = documents(
        spark, [(n, text.upper(), lang) for n, text, lang in good_rows()]
    )
    assert (
        QualityRules()
        .filtered(
            uppercase_df, QualityRules().references(documents(spark, good_rows()))
        )
        .isEmpty()
    )


def test_references_override_common_words_setting(spark):
    docs_df = documents(spark, good_rows())
    reference_rules = QualityRules(common_words=20)
    references = reference_rules.references(docs_df)
    assert_same_rows(
        QualityRules(common_words=4).verdicts(docs_df, references),
        reference_rules.verdicts(docs_df, references),
    )


def test_distances_match_brute_force(spark):
    def compute_distributions(text):
        predicates = (
            str.isspace,
            str.islower,
            str.isupper,
            str.isdigit,
            ".".__eq__,
            "#".__eq__,
        )
        words = text.lower().split()
        word_counts = [
            *map(words.count, common_words),
            sum(word not in common_words for word in words),
        ]
        return np.array([sum(map(predicate, text)) for predicate in predicates]) / len(
            text
        ), np.array(word_counts) / len(words)

    def compute_distance(p, q, sample_size):
        divergence = (
            sum(
                x * math.log2(2 * x / (a + b))
                for a, b in zip(p, q)
                for x in (a, b)
                if x
            )
            / 2
        )
        return math.sqrt(
            max(divergence - (len(p) - 1) / (8 * math.log(2) * sample_size), 0)
        )

    texts = [text for _, text, lang in good_rows() if lang == "en"] + [
        generate_prose(random.Random(8), 300) + " #12" * 12
    ]
    doc_frequencies = Counter(
        word for text in texts for word in set(text.lower().split())
    )
    common_words = sorted(
        doc_frequencies, key=lambda word: (-doc_frequencies[word], word)
    )[:16]
    references = [
        np.mean(histograms, axis=0)
        for histograms in zip(*map(compute_distributions, texts))
    ]
    for row in QualityRules().verdicts(documents(spark, enumerate(texts))).collect():
        expected = map(
            compute_distance,
            compute_distributions(texts[row.doc_id]),
            references,
            (row.word_chars, row.n_words),
        )
        assert [row.character_distance, row.word_distance] == pytest.approx(
            list(expected)
        )


def test_divergence_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(*(jensen_shannon_divergence(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert tuple(actual) == pytest.approx((0, 1, 0.311278), abs=1e-6)


def test_verdicts_agree_with_the_quality_labels(spark, sample):
    labelled_df = (
        quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().verdicts(documents(spark, [])).collect() == []
