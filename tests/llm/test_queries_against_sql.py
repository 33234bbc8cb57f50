"""Compare the corpus queries with brute-force reference SQL on the full sample tables."""

import zlib

import duckdb
import pytest

from epitally.llm import queries
from epitally.sql import build_statement


@pytest.fixture
def tables(sample):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_texts, "near_duplicate_texts"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.source_mix, "mix_targets"),
        (queries.quality_verdicts, "base_quality_measures"),
        (queries.near_duplicate_vectors, "near_duplicate_vectors"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, sample, tables, query, sql
):
    expected = tables.sql(build_statement(sql))
    actual_df = query(spark, sample).select(*expected.columns)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        str(dtype).lower() for dtype in expected.types
    ]
    for actual_row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected.fetchall()), strict=True
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, rel=1e-10)
