"""Helpers for building small test corpora. All texts, identifiers and keys in this folder are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    a b block doc id key kept label language node page rank row size score spans value words target digest token_ids
    host component_id n_words finding
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "a b c \x0bd\x0ce",
    "İ ẞ 😀 \x00 ÉÉ éé",
]

_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples, plus all conflicting columns."""
    records = [
        dict(zip(_DOCUMENTS.names, row + ("en", "web")[len(row) - 2 :])) for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def generate_prose(
    rng: random.Random,
    n_words: int,
    stop_words: str = "the of and to a in is it that for",
) -> str:
    """Generate random sentences in which about 40% of the words are stop words."""
    syllables = ["ba", "ko", "mi", "ter", "ul", "sen", "ra", "pho"]
    words = [
        (
            rng.choice(stop_words.split())
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [["the"], [f"w{rng.random()}"], [], [words[i]] * 2]
        )
    return " ".join(words)


def find_components(n_rows: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each row index."""
    components = [{row} for row in range(n_rows)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return components


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
