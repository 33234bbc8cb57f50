"""Point-in-time history of each person's line list entry, computed without rebuilding the list for every day.

Each record has one validity interval. An incident and lab report pair is valid from the later of their arrival dates.
An incident without labs is valid until its first report arrives, and a screening test until the person appears in the
registry. A person's entry can only change on a day when one of these intervals starts or ends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    element_at,
    expr,
    greatest,
    isnull,
    lit,
    nullif,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from epitally.operators.joins import lookup_join
from epitally.operators.linkage import (
    filter_countable_incidents,
    classify_cases,
    union_feeds,
)
from epitally.plans.caseload import Caseload

# A record's rank packs its status precedence into the high bits and its date into this many low bits, nulls last.
_DATE_BITS = 32
_DATE_OFFSET = 1 << 30
_UNDATED = (1 << _DATE_BITS) - 1


def line_list_history(caseload: Caseload) -> DataFrame:
    """One row per person and run of days with one `final_stat` and `lab_collection_date`.

    The caseload's feeds need `loaded_at`. A run lasts from `known_from` until before `known_to`, which is null for the
    current entry. Days on which a person was not on the list have no row.
    """
    key = caseload.person_key
    precedence = lit(list(caseload.rules.status_precedence))
    records = union_feeds(
        _incident_spans(caseload),
        _screening_spans(caseload),
        caseload.rules,
        ["since", "until"],
    )
    status_rank = array_position(precedence, col("case_status"))
    date_rank = coalesce(unix_date("lab_collection_date") + _DATE_OFFSET, lit(_UNDATED))
    # Keep the best rank per person and interval, and drop intervals outranked by an earlier open-ended record.
    best_open_rank = F.min(when(isnull("until"), col("rank"))).over(
        Window.partitionBy(*key).orderBy("since")
    )
    person_spans = (
        records.filter((status_rank > 0) & expr("until IS NULL OR since < until"))
        .groupBy(*key, "since", "until")
        .agg(F.min(shiftleft(status_rank, _DATE_BITS) + date_rank).alias("rank"))
        .withColumn("lasting", best_open_rank)
        .filter("lasting IS NULL OR rank <= lasting")
        .groupBy(*key)
        .agg(collect_list(struct("since", "until", "rank")).alias("spans"))
    )
    state_changes = (
        person_spans.withColumn(
            "states", transform(_span_boundary_dates(), _state_as_of)
        )
        .selectExpr(
            *key,
            "filter(states, (state, n) -> NOT state.rank <=> get(states, n - 1).rank) AS changes",
        )
        .selectExpr(*key, "changes", "posexplode(changes) AS (n, change)")
        .filter("change.rank IS NOT NULL")
    )
    rank = col("change.rank")
    epoch_day = nullif(rank.bitwiseAND(_UNDATED), lit(_UNDATED)) - _DATE_OFFSET
    return state_changes.select(
        *key,
        col("change.day").alias("known_from"),
        expr("get(changes, n + 1).day AS known_to"),
        element_at(precedence, shiftright(rank, _DATE_BITS).cast("int")).alias(
            "final_stat"
        ),
        date_from_unix_date(epoch_day.cast("int")).alias("lab_collection_date"),
    )


def _span_boundary_dates() -> Column:
    return sort_array(array_compact(array_union("spans.since", "spans.until")))


def _state_as_of(day: Column) -> Column:
    active_spans = F.filter(
        "spans",
        lambda span: (span.since <= day) & (span.until.isNull() | (day < span.until)),
    )
    return struct(day.alias("day"), array_min(active_spans["rank"]).alias("rank"))


def _arrival_date() -> Column:
    return col("loaded_at").cast("date")


def _incident_spans(caseload: Caseload) -> DataFrame:
    """Return incident rows with their validity intervals.

    Each incident is joined to every lab report that had the earliest collection date for its status on arrival.
    It also gets a row without a report, valid until the first report arrives.
    """
    incident_window = Window.partitionBy("incident_id")
    prior_rows = (
        Window.partitionBy("incident_id", "lab_status")
        .orderBy("came")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reports = (
        caseload.labs.dropna(subset="incident_id")
        .groupBy("incident_id", "lab_status", _arrival_date().alias("came"))
        .agg(F.min("elr_lab_collect").alias("collected"))
        .withColumn(
            "number", row_number().over(incident_window.orderBy("came", "lab_status"))
        )
        .withColumns(
            {
                "n_before": count("*").over(prior_rows),
                "earliest_before": F.min("collected").over(prior_rows),
            }
        )
        .filter(
            "n_before = 0 OR nvl(collected < earliest_before, collected IS NOT NULL)"
        )
        .selectExpr(
            "incident_id",
            """stack(2, lab_status, collected, came, NULL, NULL, NULL, NULL, if(number = 1, came, NULL))
            AS (lab_status, elr_lab_collect, came, until)""",
            "date(NULL) AS elr_result_date",
        )
        .filter("came IS NOT NULL OR until IS NOT NULL")
    )
    pairs = lookup_join(
        filter_countable_incidents(caseload.registry, caseload.rules),
        reports.hint("merge"),
        ["incident_id"],
    )
    return classify_cases(pairs, caseload.rules).withColumn(
        "since", greatest(_arrival_date(), "came")
    )


def _screening_spans(caseload: Caseload) -> DataFrame | None:
    if caseload.screening is None:
        return None
    suppressing_rows = caseload.registry.filter(
        lit(caseload.rules.registry_suppresses_screening)
    )
    first_seen = suppressing_rows.groupBy(*caseload.feed_key).agg(
        F.min(_arrival_date()).alias("until")
    )
    return lookup_join(
        caseload.screening.withColumn("since", _arrival_date()),
        first_seen,
        caseload.feed_key,
    )
