"""Maintain the latest result per screening test as pending results are updated and rows are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import DateType, TimestampNTZType

from epitally.functions.text import clean_field
from epitally.operators.cleaning import parse_date_field, clean_text_columns
from epitally.schemas import SCREENING, extend_schema, schema
from epitally.sources.storage import run_concurrently
from epitally.sources.stored import AppendTable, KeyedTable

TEST_KEY = ("participant_id", "sample_collection_time")
_RESULTS_SCHEMA = schema(
    "participant_id sample_collection_time cov2_result lab_result_date loaded_at",
    lab_result_date=DateType(),
    loaded_at=TimestampNTZType(),
)


class StoredScreeningResults:
    """The `results` and `quarantine` tables under one path. Rows are not filtered by residency."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.results = KeyedTable(spark, f"{path}/results", _RESULTS_SCHEMA, TEST_KEY)
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            extend_schema(SCREENING.arrival_schema, "reason"),
        )

    def merge(self, batch_name: str, raw: DataFrame) -> None:
        """Upsert a batch of raw rows, keeping the latest per test by result date, then by arrival time.

        Rows with an incomplete test key are quarantined with their raw values.
        """
        reason = coalesce(
            *(when(clean_field(column).isNull(), f"no_{column}") for column in TEST_KEY)
        )
        valid_rows = clean_text_columns(raw.filter(reason.isNull()))
        results = valid_rows.withColumn(
            "lab_result_date", parse_date_field("result_updated_time")
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                batch_name, raw.withColumn("reason", reason).dropna(subset="reason")
            ),
            lambda: self.results.merge_latest(
                batch_name, results, ["lab_result_date", "loaded_at", "cov2_result"]
            ),
        )
