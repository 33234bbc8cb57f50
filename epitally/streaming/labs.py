"""Streaming jobs that consume raw lab reports."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampNTZType

from epitally.functions.status import count_status
from epitally.operators.cleaning import clean_labs, clean_registry, clean_text_columns
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import broadcast_if_small
from epitally.reports.volume import arrival_delay
from epitally.rules import NEGATIVE, POSITIVE
from epitally.schemas import CLEAN_LABS, LABS, extend_schema, schema
from epitally.sources.stored import AppendTable, KeyedTable
from epitally.streaming.base import StreamJob, deduplicate_stream

_DAILY_COUNTS = schema(
    "performing_lab elr_lab_collect n_reports n_positive n_negative n_late",
    elr_lab_collect=DateType(),
    **dict.fromkeys(["n_reports", "n_positive", "n_negative", "n_late"], LongType()),
)
_ALERTS = schema(
    "incident_id lhj in_registry performing_lab elr_lab_collect",
    incident_id=LongType(),
    in_registry=BooleanType(),
    elr_lab_collect=DateType(),
)


class CleanLabs(StreamJob):
    """Cleans and classifies incoming reports and appends them with their arrival time."""

    def start(self, labs_raw: DataFrame) -> StreamingQuery:
        return self._append_to_table(
            clean_labs(labs_raw, self.rules, carry=["loaded_at"])
        )

    def read(self) -> DataFrame:
        return self._read_table(
            extend_schema(CLEAN_LABS, "loaded_at", loaded_at=TimestampNTZType())
        )


class DistinctLabReports(StreamJob):
    """Deduplicates the stream, appending only the first occurrence of each report.

    The state store holds a digest of each report rather than its text, which can be thousands of characters long.
    """

    remembers_every_key = True

    def start(self, labs_raw: DataFrame) -> StreamingQuery:
        reports = clean_text_columns(labs_raw.select(*LABS.columns))
        digest = unhex(sha2(to_json(struct(*LABS.columns)), 256))
        return self._append_to_table(
            deduplicate_stream(reports.withColumn("digest", digest), ["digest"]).drop(
                "digest"
            )
        )

    def read(self) -> DataFrame:
        return self._read_table(LABS.schema)


class LabDailyCounts(StreamJob):
    """Maintains counts per laboratory and specimen date. Each micro-batch upserts only the counts that changed."""

    @cached_property
    def counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/counts",
            _DAILY_COUNTS,
            ["performing_lab", "elr_lab_collect"],
        )

    def start(self, labs_raw: DataFrame, late_after_days: int = 14) -> StreamingQuery:
        labs = clean_labs(labs_raw, self.rules, carry=["loaded_at"])
        counts = (
            filter_without_pushdown(labs, isnotnull("elr_lab_collect"))
            .groupBy(*self.counts.key)
            .agg(
                count("*").alias("n_reports"),
                count_status("lab_status", POSITIVE).alias("n_positive"),
                count_status("lab_status", NEGATIVE).alias("n_negative"),
                count_if(arrival_delay() > late_after_days).alias("n_late"),
            )
        )
        return self._for_each_batch(counts, self.counts.upsert, "update")

    def read(self) -> DataFrame:
        return self.counts.read()


class PositiveAlerts(StreamJob):
    """Appends one alert per incident, in the micro-batch that contains its first positive report."""

    remembers_every_key = True

    @cached_property
    def alerts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/alerts", _ALERTS)

    def start(self, labs_raw: DataFrame, registry_raw: DataFrame) -> StreamingQuery:
        """Start the query. `registry_raw` is a static table used to look up the jurisdiction of known incidents."""
        registry = clean_registry(registry_raw, self.rules).select("incident_id", "lhj")

        def append_alerts(batch_name: str, first_positives: DataFrame) -> None:
            incident_ids = broadcast_if_small(
                first_positives.select("incident_id"), first_positives.count()
            )
            matched = (
                registry.join(incident_ids, "incident_id", "semi")
                .groupBy("incident_id")
                .agg(F.min("lhj").alias("lhj"), lit(True).alias("in_registry"))
            )
            self.alerts.append(
                batch_name,
                matched.join(first_positives, "incident_id", "right").fillna(
                    {"in_registry": False}
                ),
            )

        labs = clean_labs(labs_raw, self.rules).filter("incident_id IS NOT NULL")
        positives = filter_without_pushdown(labs, col("lab_status") == POSITIVE).select(
            "incident_id", "performing_lab", "elr_lab_collect"
        )
        return self._for_each_batch(
            deduplicate_stream(positives, ["incident_id"]), append_alerts
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
