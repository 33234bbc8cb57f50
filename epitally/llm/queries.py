"""Run the corpus operators with their production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    xxhash64,
)

from epitally.llm.identifiers import IDENTIFIER_KINDS
from epitally.llm.jaccard import JaccardJoin
from epitally.llm.language_model import score_documents
from epitally.llm.licenses import known_licenses, scan_licenses
from epitally.llm.mixing import SourceMix
from epitally.llm.personal_data import PersonalDataFinder
from epitally.llm.quality import QualityRules
from epitally.llm.secret_scan import SecretForest, find_candidates
from epitally.llm.tokenizing import PieceTokenizer
from epitally.llm.urls import UrlFilter, UrlRule
from epitally.llm.vectors import VectorDeduplicator

TRAINING_MIX = SourceMix(weights=(3, 1, 2), scale=1.5, max_epochs=2)

TOKENIZER_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin().groups(read_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder), is_held_out).documents


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIX` takes from each document."""
    return TRAINING_MIX.allocation(read_table(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's well-formed identifier counts by kind, a digest of those spans, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(well_formed, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    well_formed = F.filter("spans", lambda span: ~span.learned)
    return (
        PersonalDataFinder()
        .spans(read_table(spark, folder))
        .select(
            "doc_id",
            *map(count_spans, IDENTIFIER_KINDS),
            sha2(format_spans(well_formed), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
            (size("spans") - size(well_formed)).cast("long").alias("n_learned"),
        )
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Evaluate each page against `URL_RULES` and a blocklist."""
    return UrlFilter(blocklist, URL_RULES).verdicts(pages)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its distances from the language reference, and whether it passes."""
    return QualityRules().verdicts(read_table(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return VectorDeduplicator().groups(read_table(spark, folder, "embeddings"))


def secret_findings(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each candidate's offsets and verdict, with a digest instead of its value. Uses `source` as the path."""
    scored = SecretForest.train(labelled).judge(
        find_candidates(docs, path_column="source")
    )
    return scored.select(
        "doc_id",
        "start",
        "end",
        "score",
        "is_secret",
        sha2("value", 256).alias("value_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text.

    Each task runs two Python workers, so this lowers the session's Arrow batch size limit.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    tokenizer = PieceTokenizer.from_file(TOKENIZER_FILE)
    docs = read_table(spark, folder).select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    return tokenizer.decode(
        tokenizer.encode(docs, keep=("doc_id", "text_hash"))
    ).select(
        "doc_id",
        "token_ids",
        array_size("token_ids").cast("long").alias("n_tokens"),
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for the built-in licences and notices."""
    return scan_licenses(read_table(spark, folder), known_licenses(spark))
