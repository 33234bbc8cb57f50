"""Validate and ingest the files in the `feed_files` input table.

Loads write their records, manifest and quarantine table under `output_dir`, which defaults to a new
subdirectory of the shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from epitally.schemas import REGISTRY, SCREENING, Feed
from epitally.sources.landing import FeedStore, inspect_files, build_manifest
from epitally.sources.storage import new_work_folder, save_and_reload
from epitally.sources.tables import Tables


def validate_feed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a manifest with each file's validation verdict, without ingesting any records."""
    output_dir = output_dir or new_work_folder(spark, "validation")
    manifest = build_manifest(inspect_files(Tables(spark, input_dir)["feed_files"]))
    return save_and_reload(manifest, f"{output_dir}/manifest").drop("digest")


def _ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    feed: Feed,
    *skip_endings: str,
) -> DataFrame:
    store = FeedStore(
        spark, output_dir or new_work_folder(spark, feed.name), [feed], skip_endings
    )
    store.load(Tables(spark, input_dir)["feed_files"])
    return store.records(feed)


def ingest_registry_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest registry files and return the valid records from accepted files."""
    return _ingest(spark, input_dir, output_dir, REGISTRY)


def ingest_screening_delimited(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest comma-, tab- and pipe-delimited screening files and return the valid records from accepted files."""
    return _ingest(spark, input_dir, output_dir, SCREENING, ".xlsx")


def ingest_screening_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest screening workbooks and return the rows from accepted files."""
    return _ingest(spark, input_dir, output_dir, SCREENING, ".csv", ".tsv", ".txt")


def feed_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds and summarize the quarantine by file and reason, so redelivery can be requested."""
    store = FeedStore(spark, output_dir or new_work_folder(spark, "feeds"))
    store.load(Tables(spark, input_dir)["feed_files"])
    agg_exprs = count("record_no").alias("n_bad_records"), F.min("record_no").alias(
        "first_bad_record"
    )
    return (
        store.quarantine()
        .groupBy("file_id", "feed", "file_name", "reason")
        .agg(*agg_exprs)
    )
