"""Record-level lineage: trace each line list entry to the source records that determined it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators.cleaning import clean_labs, clean_registry
from epitally.operators.linkage import join_aggregated_labs, deciding_labs
from epitally.operators.people import select_final_status_records
from epitally.operators.residency import Area, clean_screening
from epitally.plans.caseload import Caseload
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import LABS, REGISTRY, SCREENING
from epitally.sources.landing import FeedStore

_POSITION_COLUMNS = ("file_id", "record_no")
_LAB_POSITION_COLUMNS = ("lab_file_id", "lab_record_no")


def build_line_list_with_lineage(
    store: FeedStore, area: Area, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Return each entry's status and dates, with the file and record number of its source record and lab report.

    Ties are broken by file order, as in a sequential read, rather than by value as in the standard line list. The
    people, statuses and collection dates are the same, but result dates, and therefore turnaround times, can differ.
    """
    labs = store.records(LABS).withColumnsRenamed(
        dict(zip(_POSITION_COLUMNS, _LAB_POSITION_COLUMNS))
    )
    caseload = Caseload(
        clean_registry(store.records(REGISTRY), rules, _POSITION_COLUMNS),
        clean_labs(labs, rules, _LAB_POSITION_COLUMNS),
        clean_screening(store.records(SCREENING), area, _POSITION_COLUMNS),
        rules,
    )
    pairs = join_aggregated_labs(
        caseload.registry, deciding_labs(caseload.labs, _LAB_POSITION_COLUMNS), rules
    )
    lineage_columns = (*_POSITION_COLUMNS, *_LAB_POSITION_COLUMNS)
    records = caseload.records(pairs, carry=lineage_columns)
    order_by = ("lab_collection_date", "feed", *lineage_columns)
    final_records = select_final_status_records(
        records, caseload.person_key, order_by, rules.status_precedence
    )
    outcome_columns = (
        col("case_status").alias("final_stat"),
        "feed",
        "lab_collection_date",
        "lab_result_date",
    )
    return final_records.select(
        *caseload.person_key, *outcome_columns, *lineage_columns
    )
