"""Derive the current registry state and each incident's status history from the registry change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.types import BooleanType, LongType, TimestampNTZType

from epitally.functions.text import clean_field
from epitally.operators.runs import collapse_runs
from epitally.schemas import REGISTRY, extend_schema
from epitally.sources.stored import KeyedTable

_IS_DELETE = "change_kind = 'delete'"
_STORED_SCHEMA = extend_schema(
    REGISTRY.schema,
    "changed_at last_change_id deleted",
    changed_at=TimestampNTZType(),
    last_change_id=LongType(),
    deleted=BooleanType(),
)


class StoredRegistry:
    """A raw registry export updated incrementally from the change log. A merge writes only changed incidents.

    A deleted incident is retained as a tombstone with its deletion timestamp, so that an older,
    late-arriving change cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["incident_id"])

    def start_from(self, export: DataFrame, batch_name: str = "export") -> None:
        """Store a full export, including duplicate rows, as `batch_name`, replacing all earlier batches."""
        metadata_exprs = (
            "NULL::TIMESTAMP_NTZ AS changed_at",
            "NULL::BIGINT AS last_change_id",
            "false AS deleted",
        )
        self.table.replace_all(batch_name, export.selectExpr("*", *metadata_exprs))

    def merge(self, batch_name: str, changes: DataFrame) -> None:
        """Upsert a batch of changes, keeping the latest per incident by `changed_at`, then by highest change ID."""
        updates = changes.selectExpr(
            "*", "change_id AS last_change_id", f"{_IS_DELETE} AS deleted"
        )
        self.table.merge_latest(batch_name, updates, ["changed_at", "last_change_id"])

    def read(self) -> DataFrame:
        """Return the current raw registry, with the `last_change_id` of each changed incident."""
        return self.table.read().filter("NOT deleted").drop("changed_at", "deleted")


def status_history(changes: DataFrame) -> DataFrame:
    """Return one row per period of unchanged status for each incident in `changes`. Deletions leave gaps."""
    is_deleted = expr(_IS_DELETE)
    change_log = changes.select(
        "incident_id",
        "changed_at",
        "change_id",
        is_deleted.alias("deleted"),
        when(~is_deleted, clean_field("r_status")).alias("r_status"),
    ).distinct()
    runs = collapse_runs(
        change_log, "incident_id", ["changed_at", "change_id"], ["deleted", "r_status"]
    )
    return runs.filter("NOT state.deleted").selectExpr(
        "start.change_id AS first_change_id",
        "incident_id",
        "state.r_status",
        "start.changed_at AS valid_from",
        "next_start.changed_at AS valid_to",
        "n_entries AS n_changes",
    )
