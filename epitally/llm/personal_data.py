"""Detect personal data (PII) by bootstrapping from context patterns.

Based on Agichtein and Gravano, "Snowball" (DL 2000). Well-formed email addresses, IP addresses, card and phone numbers
are the seeds. The words around each mention are its patterns, forming a bipartite graph of patterns and distinct values.
A pattern is trusted for a kind when most of its values are known to be of that kind. Its other values then inherit
that kind and the pattern's confidence, and may make more patterns trusted in the next pass. For example, 'call me on',
learned from well-formed numbers, finds a number that is written without its country code.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from epitally.llm.columns import row_key
from epitally.llm.identifiers import IDENTIFIER_KINDS, context_patterns, mentions
from epitally.llm.workspace import Workspace
from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed

_MENTIONS_SCHEMA = "array<struct<start: long, end: long, kind: string, value: string, patterns: array<string>>>"

# Discount a pattern's fraction of known values by this many standard errors, so a few chance matches are not enough.
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class PersonalDataFinder:
    """Finds identifiers in up to `passes` bootstrapping passes, using patterns that score at least `min_confidence`.

    `seeds`, with the columns `value` and `kind`, adds known values of any kind, such as patient numbers. Values are
    compared in lowercase, and a value learned in one document is matched across the whole corpus.

    Null or empty text has no spans, and long text is scanned in full. Duplicate rows get the same spans and do not
    increase a pattern's confidence. Confidence ties between kinds are resolved in favour of the kind that sorts last.
    """

    min_confidence: float = 0.5
    passes: int = 3
    seeds: DataFrame | None = None
    id_column: str = "doc_id"
    text_column: str = "text"

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each row's id and `spans`, with `start`, `end` (code points), `kind`, `confidence` and `learned`.

        Spans are sorted by start, then in `IDENTIFIER_KINDS` order. Well-formed spans of different kinds may overlap.
        """
        return self._spans(docs).select(col("id").alias(self.id_column), "spans")

    def redacted(self, docs: DataFrame) -> DataFrame:
        """Replace each span in `docs` with its kind, such as [EMAIL]. Overlapping spans merge into one placeholder."""
        doc_spans = (
            self._spans(docs)
            .where(size("spans") > 0)
            .select("key", "spans")
            .dropDuplicates(["key"])
        )
        keyed_docs = docs.select(
            struct("*").alias("doc"),
            row_key(self.id_column, text=self.text_column).alias("key"),
        )
        text = col("doc")[self.text_column]
        redacted_text = arrow_udf(_redact_batch, "string")(
            when(isnotnull("spans"), text), col("spans")
        )
        doc = col("doc").withField(
            f"`{self.text_column}`", coalesce(redacted_text, text)
        )
        return (
            lookup_join(keyed_docs, doc_spans, ["key"])
            .select(doc.alias("doc"))
            .select("doc.*")
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        with Workspace(docs.sparkSession) as workspace:
            scanned = workspace.store(self._scanned(docs))
            all_mentions = scanned.select("key", inline("mentions"))
            known_values = self._known_values(workspace, all_mentions)
            candidates = all_mentions.where("kind IS NULL").select(
                "key", "start", "end", "value"
            )
            learned_spans = (
                lookup_join(candidates, known_values, ["value"], "inner")
                .groupBy("key")
                .agg(
                    expr(
                        "collect_set(struct(start, end, kind, confidence, true AS learned)) AS learned"
                    )
                )
            )
            well_formed = expr(
                "transform(filter(mentions, m -> m.kind IS NOT NULL),"
                " m -> struct(m.start AS start, m.end AS end, m.kind AS kind, 1D AS confidence, false AS learned))"
            )
            spans = _sort_spans(concat(well_formed, coalesce("learned", array())))
            return checkpointed(
                lookup_join(scanned, learned_spans, ["key"]).select(
                    "id", "key", spans.alias("spans")
                )
            )

    def _scanned(self, docs: DataFrame) -> DataFrame:
        key = row_key(self.id_column, text=self.text_column)
        texts = docs.select(self.id_column, key, self.text_column).toDF(
            "id", "key", "text"
        )
        schema = StructType([*texts.drop("text").schema.toNullable()]).add(
            "mentions", DataType.fromDDL(_MENTIONS_SCHEMA)
        )
        arrow_type = to_arrow_type(schema["mentions"].dataType)

        def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_mentions = pa.array(
                    (
                        _extract_mentions_with_context(text.as_py() or "")
                        for text in batch["text"]
                    ),
                    arrow_type,
                )
                yield batch.drop_columns("text").append_column(
                    "mentions", batch_mentions
                )

        return texts.mapInArrow(scan_batches, schema)

    def _known_values(self, workspace: Workspace, all_mentions: DataFrame) -> DataFrame:
        """Return seed and learned values with `kind` and `confidence`. Later passes never update a known value."""
        seeds = all_mentions.select("value", "kind")
        if self.seeds is not None:
            seeds = seeds.union(self.seeds.select(lower("value"), "kind"))
        seeds = (
            seeds.dropna()
            .groupBy("value")
            .agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
        )
        known_values = workspace.store(seeds)

        edges = all_mentions.select(
            explode("patterns").alias("pattern"), "value"
        ).distinct()
        value_counts = edges.groupBy("pattern").agg(count("*").alias("n_values"))
        has_min_support = (
            _wilson_lower_bound(col("n_values"), col("n_values")) >= self.min_confidence
        )
        edges = workspace.store(
            lookup_join(
                edges, value_counts.where(has_min_support), ["pattern"], "inner"
            )
        )

        for _ in range(self.passes):
            trusted_patterns = (
                lookup_join(edges, known_values, ["value"], "inner")
                .groupBy("pattern", "kind")
                .agg(
                    _wilson_lower_bound(F.sum("confidence"), F.max("n_values")).alias(
                        "confidence"
                    )
                )
                .where(col("confidence") >= self.min_confidence)
            )
            candidates = lookup_join(
                lookup_join(edges, known_values, ["value"], "anti"),
                trusted_patterns,
                ["pattern"],
                "inner",
            )
            best_matches = candidates.groupBy("value").agg(
                F.max(struct("confidence", "kind")).alias("best")
            )
            new_values = workspace.store(
                best_matches.select("value", "best.kind", "best.confidence")
            )
            if new_values.isEmpty():
                break
            known_values = known_values.union(new_values)
        return known_values


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score interval's lower bound, rounded so that summation order cannot affect comparisons."""
    margin = _WILSON_Z_SCORE * sqrt(
        greatest(successes * (1 - successes / trials), lit(0.0))
        + _WILSON_Z_SCORE**2 / 4
    )
    return F.round(
        (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2), 6
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(IDENTIFIER_KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def _extract_mentions_with_context(text: str) -> list[tuple]:
    return [
        (
            *mention,
            text[mention.start : mention.end].lower(),
            context_patterns(text, mention),
        )
        for mention in mentions(text)
    ]


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted = (
        _redact(text.as_py(), doc_spans.as_py()) if text.is_valid else None
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(redacted, texts.type)


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
