import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col

from epitally.llm.mixing import SourceMix, with_prefix_sums
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows

MIX = SourceMix((3, 1, 2), scale=1.5, max_epochs=2)


def corpus():
    rng = random.Random(4)
    sources = rng.choices(
        ["big", "Zeta", "été", "😀", "￮", None], [10, 5, 1, 6, 3, 4], k=300
    )
    texts = [
        *(
            generate_prose(rng, rng.randrange(1, 200)).replace(". ", ".\n")
            for _ in sources[8:]
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, "en", source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    return [
        *rows,
        (900, generate_prose(rng, 20_000), "en", "big"),
        (901, "", "en", "wordless"),
        (None, "no id", "en", "big"),
    ]


def targets_by_redistribution(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: words_per_weight * weights[source] for source in sizes
            } | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def allocation(spark):
    return MIX.allocation(documents(spark, corpus())).collect()


def test_allocation_matches_target_word_count_per_source(allocation):
    sizes = Counter()
    for _, text, _, source in corpus():
        sizes[source] += len(split_words(text))
    targets = targets_by_redistribution(sizes)
    expected = [
        (n, len(split_words(text)), sizes[source], float(targets[source]))
        for n, text, _, source in corpus()
    ]
    assert_same_rows((row[:4] for row in allocation), expected)
    for source, target in targets.items():
        rows = [row for row in allocation if row.source == source and row.size]
        assert sum(row.taken for row in rows) == int(target + 0.5)
        assert sum(row.taken % row.size > 0 for row in rows) <= 1
        assert all(
            abs(row.taken / row.size - target / sizes[source]) < 1
            and row.taken <= 2 * row.size
            for row in rows
        )


def test_mixed_texts_match_allocation_regardless_of_partitioning(
    spark, allocation, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    docs = documents(spark, corpus()[::-1])
    mixed = MIX.mixed(docs)
    texts = {row[0]: row[1] for row in corpus()}
    word_counts = Counter()
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {row.doc_id: row.taken for row in allocation if row.taken}
    assert mixed.columns == docs.columns and not uses_python_udf(mixed)


def test_named_weights_with_duplicate_rows_at_cutoff(spark):
    rows = [(1, "a b c d", "en", None)] * 3 + [(2, "a b", "en", "unweighted")]
    allocation = SourceMix({None: 1}, scale=0.5).allocation(documents(spark, rows))
    assert_same_rows(
        allocation.select("doc_id", "target", "taken"),
        [(1, 7.0, 2)] * 3 + [(2, 0.0, 0)],
    )


def test_prefix_sums_accumulate_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    actual = with_prefix_sums(
        spark.range(500).withColumn("n", col("id")), [], [col("id")], ["n"]
    )
    assert_same_rows(
        actual, zip(range(500), range(500), accumulate(range(500), initial=0))
    )


def test_empty_input(spark):
    assert MIX.allocation(documents(spark, [])).collect() == []
