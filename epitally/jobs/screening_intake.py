"""Screening intake: stage and export residents' tests, and queue unconfirmed addresses for review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.cleaning import normalize_screening
from epitally.operators.residency import (
    Area,
    correct_addresses,
    flag_residency,
    is_resident,
)
from epitally.schemas import ADDRESS_REVIEW, CLEAN_SCREENING, SCREENING
from epitally.sources.delimited import (
    CSV,
    TextFormat,
    read_export,
    read_text,
    write_text,
)
from epitally.sources.landing import read_screening_workbooks
from epitally.sources.storage import ScratchSpace, run_concurrently, save_and_reload


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read the residents' tests staged by a screening run."""
    return spark.read.schema(CLEAN_SCREENING).parquet(path)


@dataclass(frozen=True)
class ScreeningOutputs:
    """The three output tables under `path`: `staged` for the daily run, its delimited `export`, and `review`."""

    spark: SparkSession
    path: str
    text_format: TextFormat = CSV

    @property
    def staged_path(self) -> str:
        return f"{self.path}/staged"

    def replace(self, flagged_tests: DataFrame) -> None:
        """Overwrite all three outputs from tests with residency flags. The input is evaluated once per output."""
        resident_tests = flagged_tests.filter(is_resident()).selectExpr(
            *CLEAN_SCREENING.names
        )
        review_queue = flagged_tests.filter(~is_resident()).selectExpr(
            *ADDRESS_REVIEW.names
        )
        run_concurrently(
            self.spark,
            lambda: save_and_reload(resident_tests, self.staged_path),
            lambda: write_text(resident_tests, f"{self.path}/export", self.text_format),
            lambda: save_and_reload(review_queue, f"{self.path}/review"),
        )

    def staged(self) -> DataFrame:
        return read_staged(self.spark, self.staged_path)

    def export(self) -> DataFrame:
        return read_text(
            self.spark, f"{self.path}/export", CLEAN_SCREENING, self.text_format
        )

    def review(self) -> DataFrame:
        return self.spark.read.schema(ADDRESS_REVIEW).parquet(f"{self.path}/review")


def run_screening_intake(
    spark: SparkSession,
    feed: str,
    output: str,
    area: Area,
    text_format: TextFormat = CSV,
    quarantine: bool = False,
) -> ScreeningOutputs:
    """Read the delimited `feed` and overwrite the three outputs. A feed with a missing column is rejected.

    Malformed records also fail the run, unless `quarantine` is set, which routes them to a `quarantine` table.
    """
    outputs = ScreeningOutputs(spark, output, text_format)
    raw = read_export(
        spark,
        feed,
        SCREENING,
        text_format,
        f"{output}/quarantine" if quarantine else None,
    )
    stage_screening(raw, area, outputs)
    return outputs


def run_workbook_intake(
    spark: SparkSession, workbooks_path: str, output: str, area: Area
) -> ScreeningOutputs:
    """Run the equivalent of `run_screening_intake` on a feed delivered as one or more .xlsx workbooks."""
    outputs = ScreeningOutputs(spark, output)
    stage_screening(read_screening_workbooks(spark, workbooks_path), area, outputs)
    return outputs


def stage_screening(raw: DataFrame, area: Area, outputs: ScreeningOutputs) -> None:
    """Clean the raw screening rows once and overwrite the three outputs from the result."""
    with ScratchSpace(outputs.spark) as scratch:
        outputs.replace(scratch.keep(flag_residency(normalize_screening(raw), area)))


def merge_address_corrections(
    raw: DataFrame, reviews: DataFrame, area: Area, outputs: ScreeningOutputs
) -> DataFrame:
    """Apply address corrections, overwrite the outputs, and return each test's residency before and after.

    The merge always starts from the raw feed, so it is idempotent and a newer review fully supersedes
    an older one. The result is saved to `corrected`, alongside the outputs.
    """
    corrected = save_and_reload(
        correct_addresses(raw, reviews, area), f"{outputs.path}/corrected"
    )
    outputs.replace(corrected)
    test_columns = (
        "screening_id",
        "lab_collection_date",
        "case_status",
        "city",
        "zipcode",
    )
    return corrected.select(
        *test_columns, "resident_before", is_resident().alias("resident_after")
    )
