import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.llm import ngrams
from epitally.llm.workspace import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_words, generate_prose


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 5, 2**40, 2**40 + 1, 2**63, 2**64 - 2, 2**64 - 1])
    )
)
def test_key_runs_distinguish_hashes_differing_only_in_low_bits(hashes):
    runs = ngrams.KeyRuns(np.array(hashes, np.uint64))
    group_ids = np.arange(len(hashes)) // 4
    hash_group_pairs = list(zip(hashes, group_ids))
    assert runs.keys.tolist() == sorted(set(hashes))
    assert runs.spread(runs.sums(np.ones(len(hashes), bool))).tolist() == list(
        map(hashes.count, hashes)
    )
    assert runs.counts_within(group_ids).tolist() == list(
        map(hash_group_pairs.count, hash_group_pairs)
    )


@pytest.mark.parametrize("askers_per_shard", [ngrams.ASKERS_PER_SHARD, 8])
def test_computes_corpus_word_counts_with_bounded_shard_fan_in(
    spark, monkeypatch, askers_per_shard
):
    original_aggregate = ngrams._added_up

    def aggregate_with_fan_in_limit(requests):
        if len(requests) > 3 * askers_per_shard:
            raise MemoryError(f"A shard heard from {len(requests)} askers.")
        return original_aggregate(requests)

    def count_tokens(block):
        return np.unique(block.tokens, return_counts=True)

    def append_word_counts(block, totals):
        counts = totals[0][np.unique(block.tokens, return_inverse=True)[1]]
        return block.rows.append_column(
            "counts", pa.ListArray.from_arrays(np.r_[0, block.ends], counts)
        )

    monkeypatch.setattr(ngrams, "ASKERS_PER_SHARD", askers_per_shard)
    monkeypatch.setattr(ngrams, "_added_up", aggregate_with_fan_in_limit)
    rng = random.Random(5)
    texts = [
        *(f"everywhere {generate_prose(rng, 30)}" for _ in range(100)),
        "everywhere " * 300,
        *EDGE_CASE_TEXTS * 2,
    ]
    with Workspace(spark) as workspace:
        blocks = ngrams.WordBlocks(
            workspace, documents(spark, enumerate(texts)).select("doc_id", "text"), 1
        )
        counts_df = blocks.count(count_tokens)
        sums = counts_df.agg(F.sum("n_counted"), F.sum("n_distinct")).first()
        actual = blocks.apply(
            [counts_df], append_word_counts, "doc_id long, counts array<long>"
        ).collect()

    counts = Counter(word for text in texts for word in lower_words(text))
    assert sorted(actual) == [
        (n, [counts[word] for word in lower_words(text)])
        for n, text in enumerate(texts)
    ]
    assert sums == (counts.total(), len(counts))
