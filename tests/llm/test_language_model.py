import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from epitally.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_words

HELD_OUT = "doc_id % 7 = 2"


def trigrams(text):
    tokens = [" start", " start", *lower_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    """Count n-grams and, under separate keys, their contexts."""
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams) + Counter(("context", ngram[:-1]) for ngram in ngrams)


def bucket_and_estimates(ngram, get_count, vocab_size):
    bucket, estimates = (0, 0), [1 / (vocab_size + 1)]
    for n in (1, 2, 3):
        context_count = get_count(("context", ngram[3 - n : 2]))
        estimates.append(
            get_count(ngram[3 - n :]) / context_count if context_count else 0.0
        )
        bucket = (n, context_count.bit_length() - 1) if context_count else bucket
    return bucket, estimates


def log_probability(text, get_count, vocab_size, weights):
    token_estimates = (
        bucket_and_estimates(ngram, get_count, vocab_size) for ngram in trigrams(text)
    )
    uniform_weights = {n: [1 / (n + 1)] * (n + 1) + [0] * (3 - n) for n in range(4)}
    return sum(
        math.log10(np.dot(weights.get(bucket, uniform_weights[bucket[0]]), probs))
        for bucket, probs in token_estimates
    )


@pytest.fixture(scope="module")
def corpus():
    """Texts from a noisy second-order Markov chain, including one very long text, plus edge-case rows."""
    rng = random.Random(3)

    def generate_text(n_words):
        word_ids = [rng.randrange(40), rng.randrange(40)]
        while len(word_ids) < n_words:
            likely_id = (word_ids[-1] * 7 + word_ids[-2] % 3) % 40
            word_ids.append(
                likely_id if rng.random() < 0.7 else int(rng.paretovariate(0.5))
            )
        return " ".join(f"W{word_id}" for word_id in word_ids)

    rows = list(
        enumerate(
            [
                generate_text(20_000),
                *(generate_text(rng.randrange(2, 120)) for _ in range(200)),
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    return [*rows, rows[5], (None, generate_text(9))]


@pytest.fixture(scope="module")
def training(corpus):
    return [text for doc_id, text in corpus if doc_id is None or doc_id % 7 != 2]


@pytest.fixture(scope="module")
def scored(spark, corpus):
    return score_documents(documents(spark, corpus), expr(HELD_OUT), block_bytes=5_000)


def test_scores_match_brute_force(corpus, training, scored):
    counts = count_ngrams(training)
    n_tokens = counts["context", ()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    actual = scored.documents.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in corpus
    )
    for row in actual:
        ngrams = trigrams(dict(corpus)[row.doc_id])
        unigram_counts = [counts[ngram[2:]] for ngram in ngrams]
        expected_score = log_probability(
            dict(corpus)[row.doc_id], counts.__getitem__, vocab_size, scored.weights
        )
        assert row[1:5] == (
            (row.doc_id or 0) % 7 == 2,
            len(ngrams),
            np.count_nonzero(unigram_counts),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (n_tokens + vocab_size + 1))
                for c in unigram_counts
            )
        )
        assert row.score == pytest.approx(expected_score)


def test_interpolation_weights_match_exact_leave_one_out_em(training, scored):
    counts = count_ngrams(training)
    estimates_by_bucket = defaultdict(list)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for text in training:
        doc_counts = count_ngrams([text])
        for ngram in trigrams(text):
            bucket, estimates = bucket_and_estimates(
                ngram, lambda key: counts[key] - doc_counts[key], vocab_size
            )
            estimates_by_bucket[bucket].append(estimates)
    assert set(scored.weights) == set(estimates_by_bucket)
    for bucket, estimates in estimates_by_bucket.items():
        assert sum(scored.weights[bucket]) == pytest.approx(1)
        assert not any(scored.weights[bucket][bucket[0] + 1 :])
        if len(estimates) >= 1000:
            weights = np.full(4, 0.25)
            estimates = np.array(estimates)
            for _ in range(200):
                weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                    axis=0
                )
            log_likelihood_gap = (
                np.log(estimates @ weights).mean()
                - np.log(estimates @ scored.weights[bucket]).mean()
            )
            assert log_likelihood_gap < 0.01


def test_leave_one_out_excludes_scored_document_from_counts(spark, corpus, training):
    scored = score_documents(
        documents(spark, corpus), expr(HELD_OUT), leave_one_out=True
    )
    counts = count_ngrams(training)
    texts = dict(corpus)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for row in scored.documents.collect():
        doc_counts = count_ngrams([] if row.held_out else [texts[row.doc_id]])
        expected = log_probability(
            texts[row.doc_id],
            lambda key: counts[key] - doc_counts[key],
            vocab_size,
            scored.weights,
        )
        assert row.score == pytest.approx(expected)


def test_model_outperforms_unigram_baseline_on_held_out_texts(scored):
    model_score, unigram_score = (
        scored.documents.filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert model_score > 0.8 * unigram_score


def test_scores_are_zero_without_training_data(spark):
    scored = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    )
    assert sorted(row[2:7] for row in scored.documents.collect()) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_empty_input(spark):
    assert score_documents(documents(spark, []), lit(False)).documents.collect() == []
