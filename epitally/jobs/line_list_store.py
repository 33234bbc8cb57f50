"""A persisted line list that is updated incrementally from new rows, without a full recompute."""

from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64
from pyspark.sql.types import DateType

from epitally.operators.joins import (
    build_id_range_filter,
    observe_key_range,
    build_bloom_filter,
)
from epitally.operators.linkage import (
    LAB_DETAILS,
    LAB_EVIDENCE,
    WEIGHT,
    join_aggregated_labs,
    deciding_labs,
)
from epitally.operators.people import build_line_list
from epitally.plans.caseload import Caseload
from epitally.rules import DEFAULT_RULES, PLACEHOLDER_DOB, CaseRules
from epitally.schemas import (
    CLEAN_LABS,
    CLEAN_REGISTRY,
    CLEAN_SCREENING,
    LINE_LIST,
    PERSON_KEY,
    RECORDS,
    extend_schema,
    select_fields,
)
from epitally.sources.storage import ScratchSpace, run_concurrently
from epitally.sources.stored import AppendTable, KeyedTable

# The line list columns that the reports depend on.
OUTCOME_COLUMNS = ("final_stat", "lab_collection_date", "lab_result_date")

_EVIDENCE_COLUMNS = {*RECORDS.names, "disease", "r_status"}
REGISTRY_EVIDENCE = select_fields(
    CLEAN_REGISTRY, [name for name in CLEAN_REGISTRY.names if name in _EVIDENCE_COLUMNS]
)
SCREENING_EVIDENCE = select_fields(
    CLEAN_SCREENING,
    [name for name in CLEAN_SCREENING.names if name in _EVIDENCE_COLUMNS],
)

# Each entry also stores its previous outcome, so a batch doubles as a change log.
_ENTRY_SCHEMA = extend_schema(
    LINE_LIST,
    "old_final_stat old_lab_collection_date old_lab_result_date",
    old_lab_collection_date=DateType(),
    old_lab_result_date=DateType(),
)


class StoredLineList:
    """A line list stored under `path`, with evidence tables holding its source rows from all three feeds.

    A refresh appends the new rows to the evidence tables, finds the people they can affect, recomputes
    only those people and upserts only the entries that changed. The evidence tables are scanned, but only
    rows that pass a Bloom filter of the affected people are shuffled.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CaseRules = DEFAULT_RULES
    ):
        if rules.person_key != PERSON_KEY:
            raise ValueError(
                "A stored line list is keyed by name and birth date, and takes no other person key."
            )
        self.spark = spark
        self.rules = rules
        self.entries = KeyedTable(spark, f"{path}/line_list", _ENTRY_SCHEMA, PERSON_KEY)
        self._registry = AppendTable(spark, f"{path}/registry", REGISTRY_EVIDENCE)
        self._labs = AppendTable(
            spark, f"{path}/labs", select_fields(CLEAN_LABS, LAB_EVIDENCE)
        )
        self._screening = AppendTable(spark, f"{path}/screening", SCREENING_EVIDENCE)

    def read(self) -> DataFrame:
        return self.entries.read().selectExpr(*LINE_LIST.names)

    def refresh(
        self,
        batch_name: str,
        registry: DataFrame,
        labs: DataFrame,
        screening: DataFrame | None,
    ) -> None:
        """Ingest a batch of new, cleaned rows. Idempotent for a given `batch_name`.

        Rows left in the evidence tables by an interrupted refresh are processed by the next batch, whatever its name.
        """
        committed_batches = self.entries.names()
        if batch_name in committed_batches:
            return
        # A catch-all incident is affected by every batch, so aggregate lab reports to keep its history small.
        aggregate_labs = partial(deciding_labs, details=LAB_DETAILS)
        labs, lab_range = aggregate_labs(labs), None
        # If an interrupted refresh already stored these reports, the write is skipped and nothing would be observed.
        if committed_batches and batch_name not in self._labs.names():
            lab_range = Observation()
            labs = observe_key_range(labs, "incident_id", lab_range)
        new_rows = {
            self._registry: registry,
            self._labs: labs,
            self._screening: screening,
        }
        run_concurrently(
            self.spark,
            *(
                partial(table.append, batch_name, df)
                for table, df in new_rows.items()
                if df is not None
            ),
        )
        if not committed_batches:
            all_entries = self._resolve(
                self._registry.read(), self._labs.read(), self._screening.read()
            )
            null_old_columns = {
                f"old_{name}": lit(None).cast(LINE_LIST[name].dataType)
                for name in OUTCOME_COLUMNS
            }
            self.entries.replace_all(
                batch_name, all_entries.withColumns(null_old_columns)
            )
            return

        with ScratchSpace(self.spark) as scratch:
            # A Bloom filter false positive only causes an unaffected person to be recomputed.
            filter_affected = build_bloom_filter(
                self._affected_people(committed_batches, lab_range),
                _person_key_columns(),
                scratch.keep,
            )
            incident_range = Observation()
            incidents = scratch.keep(
                observe_key_range(
                    filter_affected(self._registry.read()),
                    "incident_id",
                    incident_range,
                )
            )
            affected_labs = build_id_range_filter(
                incidents, "incident_id", incident_range
            )(self._labs.read())
            new_entries = self._resolve(
                incidents, affected_labs, filter_affected(self._screening.read())
            )
            self.entries.upsert(
                batch_name,
                _diff_entries(self.entries.read(filter_affected), new_entries),
            )
        self._registry.compact("incident_id")
        self._labs.compact("incident_id", aggregate_labs)
        self._screening.compact("screening_id")

    def _resolve(
        self, registry: DataFrame, labs: DataFrame, screening: DataFrame
    ) -> DataFrame:
        """Build the line list from stored evidence. Lab reports were already aggregated on write and compaction."""
        pairs = join_aggregated_labs(
            registry, labs.withColumn(WEIGHT, lit(1)), self.rules
        )
        records = Caseload(registry, labs, screening, self.rules).records(pairs)
        return build_line_list(records, precedence=self.rules.status_precedence)

    def _affected_people(
        self, committed_batches: list[str], lab_range: Observation | None
    ) -> DataFrame:
        """Return the keys of people with a new registry row, screening row or lab report. May contain duplicates."""

        def list_pending_batches(table: AppendTable) -> list[str]:
            return list(
                takewhile(
                    lambda name: name not in committed_batches, reversed(table.names())
                )
            )

        evidence_tables = (self._registry, self._labs, self._screening)
        registry, labs, screening = (
            table.read(list_pending_batches(table)) for table in evidence_tables
        )
        # New incidents are affected with or without a report, so only previously ingested ones are scanned.
        retested = build_id_range_filter(labs, "incident_id", lab_range)(
            self._registry.read_without(*list_pending_batches(self._registry))
        )
        person_keys = (df.select(*PERSON_KEY) for df in (registry, screening, retested))
        return reduce(DataFrame.union, person_keys)

    def changes(self, batch_name: str) -> DataFrame:
        """Return the people that the batch added or removed, or whose status or dates it changed."""
        kind = "CASE WHEN old_final_stat IS NULL THEN 'added' WHEN final_stat IS NULL THEN 'removed' ELSE 'changed' END"
        return (
            self.entries.written_by(batch_name)
            .filter(
                " OR ".join(f"NOT old_{name} <=> {name}" for name in OUTCOME_COLUMNS)
            )
            .selectExpr(
                *PERSON_KEY,
                f"{kind} AS change_kind",
                *(
                    column
                    for name in OUTCOME_COLUMNS
                    for column in (f"old_{name}", f"{name} AS new_{name}")
                ),
            )
        )


def _person_key_columns() -> list[Column | str]:
    """Return the person key columns, filling null birth dates so that feed rows match line list entries."""
    return ["first_name", "last_name", coalesce("dob", lit(PLACEHOLDER_DOB))]


def _diff_entries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_df` into `new_df`."""
    values = struct(*(name for name in LINE_LIST.names if name not in PERSON_KEY))
    person_key = struct(*PERSON_KEY).alias("person")
    # Sorting by a hash first avoids nearly all name comparisons in the join.
    key_hash = xxhash64(*PERSON_KEY).alias("digest")
    return (
        old_df.select(key_hash, person_key, values.alias("old"))
        .join(
            new_df.select(key_hash, person_key, values.alias("new")),
            ["digest", "person"],
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "person.*",
            "new.*",
            *(f"old.{name} AS old_{name}" for name in OUTCOME_COLUMNS),
            f"new IS NULL AS {KeyedTable.REMOVED}",
        )
    )
