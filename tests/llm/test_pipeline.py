import hashlib
import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from epitally.llm.queries import TOKENIZER_FILE, personal_data_spans
from epitally.llm.tokenizing import PieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    split_words,
)


def write_corpus_folder(spark, tmp_path, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    # The email address is synthetic.
    valid_texts = [
        generate_prose(rng, 150) + " Write to kim@example.org",
        generate_prose(rng, 5000),
        *(generate_prose(rng, 200) for _ in range(28)),
    ]
    rejected_texts = [
        valid_texts[0],
        apply_random_edits(rng, valid_texts[1], 20),
        generate_prose(rng, 200).upper(),
        "spam " * 200,
        *EDGE_CASE_TEXTS,
    ]
    tokens = corpus_pipeline.run(
        spark,
        write_corpus_folder(
            spark,
            tmp_path,
            [*enumerate(valid_texts + rejected_texts), (5, valid_texts[5])],
        ),
    )

    decoded = PieceTokenizer.from_file(TOKENIZER_FILE).decode(tokens).collect()
    assert {row.doc_id for row in decoded} == set(range(len(valid_texts)))
    assert all(
        valid_texts[row.doc_id]
        .replace("kim@example.org", "[EMAIL]")
        .startswith(row.text)
        for row in decoded
    )
    assert sum(len(split_words(row.text)) for row in decoded) == int(
        1.5 * len(split_words(" ".join(valid_texts))) + 0.5
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("quality", 2),
        ("near_duplicates", 3),
        ("personal_data", 5),
        ("mixing", 4),
        ("tokenizing", 5),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows(spark, stage, n_rows):
    rows = [
        (None, generate_prose(random.Random(13), 60), None, None),
        (1, None, None, None),
    ] * 2 + [(2, "", "", "")]
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert len(result.collect()) == n_rows
    assert stage == "tokenizing" or result.dtypes == docs.dtypes


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_folder(spark, tmp_path, [(None, None, None, None)])
        ).collect()
        == []
    )


def test_personal_data_report_sorts_spans_by_start_and_kind(spark, tmp_path):
    # Synthetic identifiers, two of which start at the same offset.
    report = personal_data_spans(
        spark,
        write_corpus_folder(
            spark, tmp_path, [(1, "+1 202 555 0100 é 1.2.3.4@example.org")]
        ),
    )
    expected_spans = "phone:0:15,email:18:37,ip:18:25"
    assert tuple(report.first()) == (
        1,
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
        0,
    )
