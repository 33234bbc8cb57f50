"""Test the generic operators against brute-force reference implementations."""

from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.types import LongType

from epitally.operators.components import connected_components
from epitally.operators.joins import semi_join, anti_join, salted_join
from epitally.operators.near import fuzzy_join, blocked_fuzzy_join
from epitally.operators.runs import collapse_runs
from epitally.schemas import schema
from tests.support import assert_same_rows, make_df

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.mark.parametrize(
    ("how", "rows_per_slice"), [("left", 10), ("left", 1), ("inner", 3)]
)
def test_salted_join_equals_plain_join(spark, how, rows_per_slice):
    left = spark.range(40).selectExpr("nullif(id % 13, 5) AS key", "id % 2 AS a")
    right = spark.range(300, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 9, 5)) AS key", "7 AS b"
    )
    assert_same_rows(
        salted_join(left, right, "key", how, rows_per_slice),
        left.join(right, "key", how),
    )


def test_null_join_keys_match_nulls_but_not_empty_strings(spark):
    df = make_df(
        spark, schema("a b"), [{"a": "x"}, {"b": "x"}, {"a": "x", "b": ""}, {}]
    )
    lookup_df = make_df(spark, schema("a b"), [{"a": "x"}, {"a": "x"}, {}])
    assert_same_rows(semi_join(df, lookup_df, ["a", "b"]), [("x", None), (None, None)])
    assert_same_rows(anti_join(df, lookup_df, ["a", "b"]), [(None, "x"), ("x", "")])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def spellings():
    """Return randomly edited strings and their fuzzy matches, with lengths around the algorithm switch threshold."""
    rng, texts = Random(3), {""}
    for length in (1, 2, 3, 6, 22, 23, 24, 25, 26, 27, 28, 70):
        original = rng.choices("ABÉ😀", k=length)
        for _ in range(12):
            chars = original.copy()
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(chars), rng.randrange(len(chars) + 1)])
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    "ABÉ😀", k=rng.randrange(2)
                )
            texts.add("".join(chars))
    matches = [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    return texts, matches


def test_fuzzy_join_finds_every_pair_once(spark, spellings):
    texts, matches = spellings
    df = make_df(spark, schema("text"), [{"text": text} for text in texts])
    expected = (
        matches
        + [(b, a, distance) for a, b, distance in matches]
        + [(text, text, 0) for text in texts]
    )
    assert_same_rows(fuzzy_join(df, df), expected)


@pytest.mark.parametrize("direct", [0, 1_000])
def test_blocked_fuzzy_join_returns_same_pairs_with_either_strategy(
    spark, spellings, direct
):
    texts, matches = spellings
    df = make_df(
        spark,
        schema("block text"),
        [{"block": text[:1], "text": text} for text in texts],
    )
    expected = [(a[:1], a, b, distance) for a, b, distance in matches if a[:1] == b[:1]]
    assert_same_rows(blocked_fuzzy_join(df, None, ["block"], direct), expected)
    assert_same_rows(
        blocked_fuzzy_join(df, df, ["block"], direct).filter("text < other_text"),
        expected,
    )


def roots_by_search(edges):
    neighbours, roots = {}, {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS], ids=["one task", "many tasks"]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, settings
):
    configure(settings)
    rng = Random(5)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(2000, 2100)),
        *((3500, node) for node in range(3000, 3400)),
        *((rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)),
        (9000, 9000),
    ]
    edges_df = make_df(
        spark,
        schema("a b", a=LongType(), b=LongType()),
        [{"a": a, "b": b} for a, b in edges * 2],
    )
    assert_same_rows(connected_components(edges_df), roots_by_search(edges))


@pytest.mark.parametrize("stickiness", [0.0, 0.8, 0.995])
def test_collapse_runs_merges_across_partitions(spark, configure, stickiness):
    configure(MANY_PARTITIONS)
    rng, log, state = Random(7), [], None
    for position in range(400):
        state = state if rng.random() < stickiness else rng.choice(["a", "b", None])
        log.append(
            {
                "key": rng.choice(["hot"] * 8 + ["cold", f"k{position}"]),
                "at": position,
                "value": state,
            }
        )

    expected = []
    for key in {entry["key"] for entry in log}:
        runs = [
            list(run)
            for _, run in groupby(
                (e for e in log if e["key"] == key), lambda e: e["value"]
            )
        ]
        ends = [run[0]["at"] for run in runs[1:]] + [None]
        expected += [
            (key, run[0]["value"], run[0]["at"], end, len(run))
            for run, end in zip(runs, ends)
        ]

    runs = collapse_runs(
        make_df(spark, schema("key at value", at=LongType()), log),
        "key",
        ["at"],
        ["value"],
    )
    assert_same_rows(
        runs.select("key", "state.value", "start.at", "next_start.at", "n_entries"),
        expected,
    )
