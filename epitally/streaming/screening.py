"""Streaming ingestion of screening tests."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epitally.operators.cleaning import normalize_screening
from epitally.operators.residency import Area, flag_residency, is_resident
from epitally.schemas import ADDRESS_REVIEW, CLEAN_SCREENING
from epitally.sources.stored import AppendTable
from epitally.streaming.base import StreamJob


class ScreeningIntake(StreamJob):
    """Routes each incoming test to exactly one table: `staged` for residents, `review` otherwise."""

    @cached_property
    def staged(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/staged", CLEAN_SCREENING)

    @cached_property
    def review(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/review", ADDRESS_REVIEW)

    def start(self, screening_raw: DataFrame, area: Area) -> StreamingQuery:
        return self._for_each_batch(
            flag_residency(normalize_screening(screening_raw), area), self._route
        )

    def _route(self, batch_name: str, batch_df: DataFrame) -> None:
        self.staged.append(batch_name, batch_df.filter(is_resident()))
        self.review.append(batch_name, batch_df.filter(~is_resident()))
