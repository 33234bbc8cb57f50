import random
from itertools import combinations

import pytest

from epitally.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    apply_random_edits,
    lower_words,
    generate_prose,
)
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = lower_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def links_by_brute_force(shingle_sets, percent=75):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def groups_by_brute_force(rows, width=5, percent=75):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = find_components(len(rows), links_by_brute_force(shingle_sets, percent))
    min_ids = (
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    )
    return [
        (row[0], len(shingle_set), min_id, len(group))
        for row, shingle_set, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate clusters, a chain of successive edits, a shared passage, a very long pair and edge cases."""
    rng, texts = random.Random(1), []
    for n_words in (30, 80, 200):
        original = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(n_words // 12))
            for _ in range(50)
        ]
    texts.append(generate_prose(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    passage = generate_prose(rng, 90)
    long_text = generate_prose(rng, 30_000)
    texts += [
        f"{generate_prose(rng, rng.randrange(1, 60))} {passage}" for _ in range(50)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ÉÉ",
        "éé",
    ]
    rows = list(zip(rng.sample(range(-50, 2000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, "all alone"),
        (rows[2][0], "an id used twice"),
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 60)])
def test_groups_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_corpus()
    actual = (
        JaccardJoin(percent / 100, width, block_bytes=20_000)
        .groups(documents(spark, rows))
        .collect()
    )
    assert_same_rows(
        (row[:4] for row in actual), groups_by_brute_force(rows, width, percent)
    )
    assert sum(row.component_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_links_include_all_similar_pairs_of_distinct_sets_with_overlap(spark):
    rows = make_near_duplicate_corpus()[:-4]
    id_by_set = {
        frozenset(shingles(text)): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if shingles(text)
    }
    shingle_sets = sorted(id_by_set, key=id_by_set.get)
    similar_pairs = (
        (shingle_sets[i], shingle_sets[j])
        for i, j in links_by_brute_force(shingle_sets)
    )
    actual = JaccardJoin(fragment_bits=3).links(documents(spark, rows))
    assert_same_rows(
        actual.pairs,
        [
            (id_by_set[a], id_by_set[b], len(a & b), len(a & b) / len(a | b))
            for a, b in similar_pairs
        ],
    )
    expected_members = [
        (doc_id, len(shingles(text)), id_by_set.get(frozenset(shingles(text)), doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(actual.members, expected_members)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    at_threshold = [(4, "a b c d e f g"), (2, "A B C D E F G H")]
    below_threshold = [(5, "1 2 3 4 5 6 7 8 9"), (6, "1 2 3 4 5 6 7 8 9 10 11")]
    docs = documents(
        spark,
        [
            *at_threshold,
            *below_threshold,
            (7, "same"),
            (7, "same"),
            (8, None),
            (9, None),
        ],
    )
    deduplicated = JaccardJoin().deduplicated(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 5, 6, 7, 8, 9]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each overlap-counting pass."""
    pair_counts = []
    original_linked = JaccardJoin._linked

    def spy_linked(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_linked(self, pairs, sets)

    monkeypatch.setattr(JaccardJoin, "_linked", spy_linked)
    return pair_counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(2)
    original = generate_prose(rng, 200)
    rows = list(
        enumerate(
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(2000)
        )
    )
    assert JaccardJoin().groups(documents(spark, rows)).filter(
        "component_id = 0"
    ).count() == len(rows)
    assert sum(compared) < 2 * len(rows)


def test_groups_near_duplicates_by_version_with_few_comparisons(spark, compared):
    rng = random.Random(3)
    body = generate_prose(rng, 160)
    versions = [f"{body} {generate_prose(rng, 40)}"] * 3 + [
        f"{body} {generate_prose(rng, 40)}"
    ]
    rows = list(
        enumerate(
            apply_random_edits(rng, version, rng.randrange(3))
            for version in versions * 400
        )
    )
    groups = JaccardJoin().groups(documents(spark, rows)).filter("kept")
    assert_same_rows(
        groups.select("component_id", "component_size"), [(0, 1200), (3, 400)]
    )
    assert sum(compared) < 3 * len(rows)


def test_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []
