"""Detect licenses by the digest of their normalized text.

Normalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers, list
numbering, copyright lines and spelling variants. The full text is looked up to detect license files, and each
paragraph and line is looked up to detect headers and notices. Matching is exact after normalization: a license with
one word changed is treated as a different license.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from epitally.llm.columns import row_key, text_or_empty
from epitally.llm.license_texts import iter_license_texts
from epitally.llm.workspace import materialize
from epitally.operators.joins import broadcast_if_small

# Substring replacements that normalize equivalent spellings, applied to both the catalogue and the documents.
_SPELLING_VARIANTS = {
    "artefact": "artifact",
    "centre": "center",
    "dgement": "dgment",
    "fence": "fense",
    "https": "http",
    "isation": "ization",
    "ise": "ize",
    "licenc": "licens",
    "ll": "l",
    "non ": "non",
    "ogue": "og",
    "our": "or",
    "owner": "holder",
    "per cent": "percent",
    "programme": "program",
    "sub ": "sub",
    "whilst": "while",
    "yse": "yze",
}

# Match copyright lines such as '# Copyright (c) 2020 A. Person', optionally followed by 'All rights reserved.'
# Lines that merely start with the word, such as 'copyright notice, this list', do not match.
_LEADING_PUNCTUATION = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = rf"(?:copyright[ :]*+(?:\(c\)|[©\d<\[{{])|\(c\) *+\d|©)[^\n]*+(?:\n{_LEADING_PUNCTUATION}all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d\d?|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_IGNORED_LINE_STARTS = rf"\n{_LEADING_PUNCTUATION}(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of short licenses, file headers and notices, with columns `license` and `text`."""
    entries_json = json.dumps(
        [{"license": name, "text": text} for name, text in iter_license_texts()]
    )
    parsed = from_json(
        lit(entries_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per license, named by identifier as in the SPDX list."""
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, sorted `licenses`, `is_license_text` (whether the full text matches) and `digest`.

    A null or empty text has no licenses and a null digest, and null or empty catalogue entries never match. Text
    listed under several licenses matches all of them. Rows are deduplicated by id and text.
    """
    digests = catalogue.select(
        "license", _digest(_canonical_lines(col("text"))).alias("digest")
    ).distinct()
    digests = materialize(digests, "license-digests").dropna()

    texts = docs.select(
        id_column,
        row_key(id_column, text=text_column),
        _canonical_lines(col(text_column)),
    )
    paragraphs = F.filter(
        split("lines", "\n\n+"),
        lambda part: part.contains("\n") & (part != col("lines")),
    )
    segments = posexplode(concat(array("lines"), paragraphs, split("lines", "\n")))
    return (
        texts.toDF("id", "key", "lines")
        .select("id", "key", segments.alias("number", "unit"))
        .select(
            "id",
            "key",
            (col("number") == 0).alias("whole"),
            _digest(col("unit")).alias("digest"),
        )
        .join(broadcast_if_small(digests, digests.count()), "digest", "left")
        .filter("whole OR license IS NOT NULL")
        .groupBy("id", "key")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            expr("bool_or(whole AND license IS NOT NULL) AS is_license_text"),
            expr("max(digest) FILTER (WHERE whole) AS digest"),
        )
        .select(col("id").alias(id_column), "licenses", "is_license_text", "digest")
    )


def _canonical_lines(text: Column) -> Column:
    """Normalize text to the words used for matching, separated by a single space or by line breaks."""
    lines = concat(
        lit("\n"), replace(lower(text_or_empty(text)), lit("&"), lit(" and "))
    )
    lines = regexp_replace(lines, _IGNORED_LINE_STARTS, "\n")
    lines = regexp_replace(
        regexp_replace(lines, r"[^a-z \n\p{L}\p{N}]+", " "), "  +", " "
    )
    for variant, canonical in {" \n": "\n", "\n ": "\n", **_SPELLING_VARIANTS}.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return btrim(lines, lit(" \n"))


def _digest(lines: Column) -> Column:
    return when(
        lines != "", sha2(array_join(array_remove(split(lines, "\n"), ""), " "), 256)
    )
