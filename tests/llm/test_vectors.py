import math

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm.vectors import VectorDeduplicator
from tests.llm.corpus import find_components, with_conflicting_columns
from tests.support import assert_same_rows

_COLUMNS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS.names, row)) for row in rows], _COLUMNS
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


@pytest.mark.parametrize("layout", [{}, {"cell_rows": 60, "tile_rows": 40}])
def test_links_and_groups_match_brute_force(spark, layout):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((30, 24))[
        rng.choice(30, 450, p=[0.42] + [0.02] * 29)
    ]
    vectors = centroids + rng.standard_normal(centroids.shape) * rng.choice(
        [0, 0.1, 0.3, 0.5], (450, 1)
    )
    labels = rng.integers(2, size=450)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    component_ids = [
        min(component)
        for component in find_components(450, np.argwhere(adjacency).tolist())
    ]

    input_df = embeddings(spark, zip(range(450), vectors.tolist(), labels.tolist()))
    actual_df = VectorDeduplicator(miss_rate=1e-6, **layout).groups(input_df)
    assert_same_rows(
        actual_df,
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
            for n in range(450)
        ],
    )


def test_recall_meets_target_just_above_threshold_with_no_links_below(spark):
    rng, vectors = np.random.default_rng(9), []
    for cosine in [0.930001] * 1000 + [0.929999] * 200:
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        vectors += [
            base.tolist(),
            (3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)).tolist(),
        ]
    input_df = embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
    linked_rows = (
        VectorDeduplicator(miss_rate=0.02, cell_rows=100)
        .groups(input_df)
        .filter("n_links > 0")
        .collect()
    )
    assert (
        len(linked_rows) >= 0.97 * 2000
        and max(row.vec_id for row in linked_rows) < 2000
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unlinked_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in unlinked_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in linked_rows
    ]
    assert_same_rows(
        VectorDeduplicator().groups(embeddings(spark, unlinked_rows + linked_rows)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert VectorDeduplicator().groups(embeddings(spark, [])).collect() == []
