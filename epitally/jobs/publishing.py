"""Publish reports as CSV, with one current copy of each report and an archive copy per run."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from epitally.reports.daily import CASES_BY_DATE, DAY
from epitally.reports.turnaround import TURNAROUND_STATS
from epitally.schemas import schema
from epitally.sources.delimited import read_text, write_text
from epitally.sources.storage import list_names, replace_output

CASES_REPORT = "cases_by_date"
TURNAROUND_REPORT = "lab_tt_result_stats"
_SCHEMAS = {CASES_REPORT: CASES_BY_DATE, TURNAROUND_REPORT: TURNAROUND_STATS}


def format_run_timestamp(run_at: datetime) -> str:
    return f"{run_at:%Y%m%d_%H%M}"


class Dashboard:
    """The reports published under one path, as `NAME` and `archive/NAME_yyyyMMdd_HHmm`.

    With `by_jurisdiction`, each copy is partitioned into `jurisdiction=LHJ` folders.
    `on_published` is called with each path once it is fully written, e.g. to refresh a cache or notify a team.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_jurisdiction: bool = False,
        on_published: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.by_jurisdiction = by_jurisdiction
        self._on_published = on_published

    def location(self, report: str, timestamp: str | None = None) -> str:
        return (
            f"{self.path}/{report}"
            if timestamp is None
            else f"{self.path}/archive/{report}_{timestamp}"
        )

    def publish(
        self, reports: Mapping[str, DataFrame], run_at: datetime | None = None
    ) -> None:
        """Replace the current reports and, if `run_at` is given, archive them.

        Archives are written first, so every current copy has been archived. Each copy is staged and then
        swapped in whole, so an interrupted run leaves the previous copy intact and is safe to retry. Replaced
        copies are moved to `_replaced`. Each report is evaluated once per copy, so pass materialized DataFrames.
        """
        for timestamp in (
            [None] if run_at is None else [format_run_timestamp(run_at), None]
        ):
            for name, df in reports.items():
                path = self.location(name, timestamp)
                replace_output(
                    self.spark, path, partial(self._write, df), f"{self.path}/_replaced"
                )
                if self._on_published:
                    self._on_published(path)

    def _write(self, df: DataFrame, path: str) -> None:
        sort_columns = [DAY] if DAY in df.columns else []
        if self.by_jurisdiction:
            df = df.withColumn("jurisdiction", col("lhj")).repartition("jurisdiction")
            write_text(
                df.sortWithinPartitions("jurisdiction", *sort_columns),
                path,
                partition_by=["jurisdiction"],
            )
        else:
            # There is at most one row per calendar day, so write a single file.
            write_text(
                df.coalesce(1).sortWithinPartitions(*sort_columns or df.columns), path
            )

    def read(self, report: str, timestamp: str | None = None) -> DataFrame:
        """Read the current copy of a report, or the one archived under `timestamp`."""
        report_schema = StructType(
            [*schema("lhj" if self.by_jurisdiction else ""), *_SCHEMAS[report]]
        )
        return read_text(self.spark, self.location(report, timestamp), report_schema)

    def stamps(self, report: str) -> list[str]:
        """Return the timestamps of the report's archive copies, oldest first."""
        names = list_names(self.spark, f"{self.path}/archive")
        return [
            name.removeprefix(f"{report}_")
            for name in names
            if name.startswith(f"{report}_")
        ]

    def overview(self, timestamp: str | None = None) -> DataFrame:
        """Return the daily report with the turnaround statistics of the same version added to each row."""
        daily_cases = self.read(CASES_REPORT, timestamp)
        turnaround = self.read(TURNAROUND_REPORT, timestamp)
        if self.by_jurisdiction:
            return daily_cases.join(turnaround, "lhj")
        stats = turnaround.select(struct("*")).scalar()
        return daily_cases.withColumn("figures", stats).select(
            *daily_cases.columns, "figures.*"
        )
