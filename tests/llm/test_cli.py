"""End-to-end CLI tests with Parquet input and output. All addresses and keys here are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.llm.cli import main
from epitally.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows

FAKE_SECRET = "q7Zr2LmX9vTb4KcW8nHs3DfY"
NOTE = (
    f'Ask kim@example.org for token = "{FAKE_SECRET}"\nReleased under the MIT License.'
)
ESSAY = generate_prose(random.Random(6), 60)
TEXTS = [(0, ESSAY), (1, ESSAY), (2, NOTE), (3, None)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, by default on a table with document, page and embedding columns."""
    ids, texts = zip(*TEXTS)
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": ["en"] * 4,
        "source": ["books", "books", "web", None],
        "url": [
            "http://a.example/1",
            "http://a.example/2",
            "http://b.example/ads/1",
            "http://b.example/news",
        ],
        "vec_id": ids,
        "embedding": [[1.0, 0.0], [1.0, 0.5], [0.0, 1.0], None],
        "label": [1] * 4,
    }
    pq.write_table(pa.table(columns), tmp_path / "input")

    def run_command(command, *options, source="input"):
        main(
            [
                command,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        ("quality --min-words 5", "doc_id", [(0,), (1,), (2,)]),
        ("deduplicate", "doc_id", [(0,), (2,), (3,)]),
        (
            "vectors --threshold 0.8",
            "vec_id component_id",
            [(0, 0), (1, 0), (2, 2), (3, 3)],
        ),
        (
            "redact",
            "doc_id text",
            [
                (n, text and text.replace("kim@example.org", "[EMAIL]"))
                for n, text in TEXTS
            ],
        ),
        ("secrets --path-column source", "doc_id value", [(2, FAKE_SECRET)]),
        ("licenses", "doc_id explode(licenses)", [(2, "MIT")]),
        (
            "score --order 2",
            "doc_id perplexity<10",
            [(0, True), (1, True), (2, False), (3, False)],
        ),
        ("mix --weight web 1 --max-epochs 3", "doc_id", [(2,)] * 3),
    ],
)
def test_command_writes_operator_output(run, command, columns, expected):
    assert_same_rows(run(*command.split()).selectExpr(*columns.split()), expected)


def test_url_rules_override_block_list(run, tmp_path):
    (tmp_path / "listed.txt").write_text("https://a.example/1 \nhttps://a.example/2\n")
    filtered = run(
        "urls",
        "--block-list",
        f"{tmp_path}/listed.txt",
        "--allow",
        "a.example/2",
        "--block",
        "b.example/ads/",
    )
    assert_same_rows(filtered.select("doc_id"), [(1,), (3,)])


def test_encode_decode_round_trip(run):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    run("encode", "--model", model_path)
    assert_same_rows(run("decode", "--model", model_path, source="encode"), TEXTS)
