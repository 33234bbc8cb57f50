"""Jobs that combine multiple streams: incident-to-lab linkage and the live dashboard."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epitally.jobs.line_list_store import (
    REGISTRY_EVIDENCE,
    SCREENING_EVIDENCE,
    StoredLineList,
)
from epitally.jobs.publishing import CASES_REPORT, Dashboard
from epitally.operators.cleaning import clean_labs, clean_registry
from epitally.operators.joins import build_id_range_filter, salted_join
from epitally.operators.linkage import (
    LAB_EVIDENCE,
    filter_countable_incidents,
    classify_cases,
)
from epitally.operators.residency import Area, clean_screening
from epitally.reports.daily import (
    CASES_BY_DATE,
    DAY,
    PER_DAY,
    apply_count_changes,
    with_running_totals,
)
from epitally.schemas import (
    CLEAN_LABS,
    CLEAN_REGISTRY,
    PERSON_KEY,
    RECORDS,
    select_fields,
)
from epitally.sources.storage import run_concurrently
from epitally.sources.stored import AppendTable, KeyedTable
from epitally.streaming.base import StreamJob, multiplex_streams, demultiplex_batch

_DATES = ("lab_collection_date", "lab_result_date")
_INCIDENTS = select_fields(
    CLEAN_REGISTRY, ("incident_id", *PERSON_KEY, "r_status", "disease", *_DATES)
)
_LABS = select_fields(CLEAN_LABS, LAB_EVIDENCE)
_PAIRS = StructType(
    [
        *select_fields(CLEAN_REGISTRY, ("incident_id", *PERSON_KEY, "r_status")),
        *select_fields(CLEAN_LABS, ("lab_status", "performing_lab")),
        *select_fields(RECORDS, (*_DATES, "case_status")),
    ]
)


class IncidentLabPairs(StreamJob):
    """Appends each matching pair of incident and lab report once both have arrived, in either order.

    Either side can be arbitrarily late, and a catch-all incident would skew a stream-stream join by putting
    a large share of all reports in one state partition. Both sides are therefore stored as Parquet, and
    each micro-batch is matched to the stored rows with the same incident ids using a salted join.
    """

    @cached_property
    def pairs(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/pairs", _PAIRS)

    def start(self, registry_raw: DataFrame, labs_raw: DataFrame) -> StreamingQuery:
        incidents = filter_countable_incidents(
            clean_registry(registry_raw, self.rules), self.rules
        )
        labs = clean_labs(labs_raw, self.rules).filter("incident_id IS NOT NULL")
        combined = multiplex_streams(
            incidents=incidents.select(*_INCIDENTS.names),
            labs=labs.select(*_LABS.names),
        )
        return self._for_each_batch(combined, self._pair)

    def _pair(self, batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in self.pairs.names():
            return
        incidents = AppendTable(self.spark, f"{self.path}/incidents", _INCIDENTS)
        labs = AppendTable(self.spark, f"{self.path}/labs", _LABS)
        run_concurrently(
            self.spark,
            partial(
                incidents.append, batch_name, demultiplex_batch(batch_df, "incidents")
            ),
            partial(labs.append, batch_name, demultiplex_batch(batch_df, "labs")),
        )
        new_incidents = incidents.read([batch_name])
        new_labs = labs.read([batch_name])
        candidate_incidents = build_id_range_filter(new_labs, "incident_id")(
            incidents.read()
        )
        candidate_labs = build_id_range_filter(new_incidents, "incident_id")(
            labs.read_without(batch_name)
        )
        new_lab_pairs = salted_join(
            candidate_incidents, new_labs, "incident_id", "inner"
        )
        new_incident_pairs = salted_join(
            new_incidents, candidate_labs, "incident_id", "inner"
        )
        self.pairs.append(
            batch_name,
            classify_cases(new_lab_pairs.union(new_incident_pairs), self.rules),
        )
        incidents.compact("incident_id")
        labs.compact("incident_id")

    def read(self) -> DataFrame:
        return self.pairs.read()


class LiveDashboard(StreamJob):
    """Republishes the daily report after every micro-batch of the three feeds.

    New rows can change a person's date or status, so a streaming aggregation cannot maintain the report.
    Instead, each batch refreshes a stored line list and applies the resulting changes to the daily counts.
    """

    @cached_property
    def line_list(self) -> StoredLineList:
        return StoredLineList(self.spark, f"{self.path}/people", self.rules)

    @cached_property
    def counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/counts",
            select_fields(CASES_BY_DATE, (DAY, *PER_DAY.values())),
            [DAY],
        )

    @cached_property
    def dashboard(self) -> Dashboard:
        return Dashboard(self.spark, f"{self.path}/dashboard")

    def start(
        self,
        registry_raw: DataFrame,
        labs_raw: DataFrame,
        screening_raw: DataFrame,
        area: Area,
    ) -> StreamingQuery:
        combined = multiplex_streams(
            registry=clean_registry(registry_raw, self.rules).selectExpr(
                *REGISTRY_EVIDENCE.names
            ),
            labs=clean_labs(labs_raw, self.rules).selectExpr(*LAB_EVIDENCE),
            screening=clean_screening(screening_raw, area).selectExpr(
                *SCREENING_EVIDENCE.names
            ),
        )
        return self._for_each_batch(combined, self._refresh)

    def _refresh(self, batch_name: str, batch_df: DataFrame) -> None:
        self.line_list.refresh(
            batch_name,
            *(demultiplex_batch(batch_df, feed) for feed in batch_df.columns),
        )
        self.counts.replace_all(
            batch_name,
            apply_count_changes(self.counts.read(), self.line_list.changes(batch_name)),
        )
        self.dashboard.publish({CASES_REPORT: with_running_totals(self.counts.read())})

    def read(self) -> DataFrame:
        """Return the published report, or an empty DataFrame before the first batch."""
        return (
            self.dashboard.read(CASES_REPORT)
            if self.counts.names()
            else self.counts.scan([], CASES_BY_DATE)
        )
