"""Reduce records to one row per person. Each step uses a single shuffle with map-side reduction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, asc_nulls_last, col, expr, lit

from epitally.operators.linkage import WEIGHT
from epitally.operators.ranking import first_per_group
from epitally.rules import FINAL_STATUSES, PLACEHOLDER_DOB, UNKNOWN
from epitally.schemas import LINE_LIST, PERSON_KEY

# Sort order for choosing among a person's records with the same status: ascending, nulls last.
RECORD_ORDER = (
    "lab_collection_date",
    "feed",
    "incident_id",
    "screening_id",
    "lab_result_date",
)

# The remaining columns act as tie-breakers, so that the selected record never depends on row order.
DETAILS = (
    "address",
    "age",
    "ethnicity",
    "lhj",
    "performing_lab",
    "race",
    "sex",
    "zip",
    "zipcode",
)


def has_complete_key() -> Column:
    """Check that both names and a non-placeholder birth date are present, so that the key identifies a person."""
    return expr(
        f"first_name IS NOT NULL AND last_name IS NOT NULL AND (dob != DATE '{PLACEHOLDER_DOB}') IS TRUE"
    )


def summarize_people(
    records: DataFrame,
    keys: Sequence[str] = PERSON_KEY,
    precedence: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """Aggregate records to one row per person, with counts by status and the final status and date.

    `final_stat` is the first status in `precedence` found in the person's records, defaulting to
    Unknown. `listed` indicates whether any record has that status, and `lab_collection_date` is the
    earliest date among those records: the day on which the dashboard counts the person.
    """
    status_aggs = [
        expr(agg_sql)
        for status in FINAL_STATUSES
        for agg_sql in (
            f"sum(if(case_status = '{status}', {WEIGHT}, 0)) AS n_{status.lower()}",
            f"min(if(case_status = '{status}', lab_collection_date, NULL)) AS first_{status.lower()}",
        )
    ]
    overall_aggs = [
        F.sum(WEIGHT).alias("n_records"),
        F.min("lab_collection_date").alias("earliest_any_date"),
    ]
    status_clauses = " ".join(
        f"WHEN n_{status.lower()} > 0 THEN '{status}'" for status in precedence
    )
    date_clauses = " ".join(
        f"WHEN n_{status.lower()} > 0 THEN first_{status.lower()}"
        for status in precedence
    )
    return (
        records.groupBy(*keys)
        .agg(*status_aggs, *overall_aggs)
        .selectExpr(
            "*",
            "n_records - n_positive - n_negative - n_unknown AS n_other",
            "n_positive + n_negative + n_unknown > 0 AS listed",
            f"CASE {status_clauses} ELSE '{UNKNOWN}' END AS final_stat",
            f"CASE {date_clauses} END AS lab_collection_date",
        )
    )


def select_final_status_records(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    precedence: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """Select each person's first record with their final status, sorted by `order_by` with nulls last.

    Ranking by status first finds the final status and its record in a single pass. People with
    only invalid, pending or missing results are omitted.
    """
    status_rank = array_position(lit(list(precedence)), col("case_status"))
    return first_per_group(
        records.filter(status_rank > 0),
        keys,
        [status_rank, *map(asc_nulls_last, order_by)],
    )


def build_line_list(
    records: DataFrame,
    keys: Sequence[str] = PERSON_KEY,
    details: Sequence[str] = DETAILS,
    precedence: Sequence[str] = FINAL_STATUSES,
) -> DataFrame:
    """Deduplicate to one full record per person, keeping the earliest with the person's final status."""
    order_by = [name for name in (*RECORD_ORDER, *details) if name not in keys]
    final_records = select_final_status_records(
        records.selectExpr(*keys, *order_by, "case_status"), keys, order_by, precedence
    )
    extra_keys = [name for name in keys if name not in LINE_LIST.names]
    line_list_cols = [name for name in LINE_LIST.names if name in (*keys, *order_by)]
    return final_records.selectExpr(
        *extra_keys, *line_list_cols, "case_status AS final_stat"
    )
