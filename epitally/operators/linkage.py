"""Join incidents to their lab reports and union them with the screening feed.

The full row-level join of registry and labs only runs when that table is explicitly requested.
Downstream steps pre-aggregate each incident's reports to a few rows, so that a catch-all
incident shrinks before the shuffle and duplicate keys on both sides do not explode the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from epitally.functions.status import case_status
from epitally.functions.text import is_one_of, zip5
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import salted_join
from epitally.rules import (
    DEFAULT_RULES,
    NEGATIVE,
    PLACEHOLDER_DOB,
    POSITIVE,
    UNKNOWN,
    CaseRules,
)
from epitally.schemas import RECORDS

# Columns that a lab report contributes to a record.
LAB_DATES = ("elr_lab_collect", "elr_result_date")
LAB_DETAILS = ("performing_lab",)
LAB_EVIDENCE = ("incident_id", "lab_status", *LAB_DATES, *LAB_DETAILS)

# Column holding the number of records that an aggregated row represents.
WEIGHT = "n_records"


def filter_countable_incidents(
    registry: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Keep clean registry rows whose `r_status`, after any configured default, is neither null nor excluded."""
    if rules.missing_status_as is not None:
        registry = registry.fillna({"r_status": rules.missing_status_as})
    return filter_without_pushdown(
        registry,
        isnotnull("r_status") & ~is_one_of("r_status", rules.excluded_statuses),
    )


def classify_cases(joined: DataFrame, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Fill missing registry dates from the lab report and add `case_status` to joined incident and lab rows."""
    return joined.withColumns(
        {
            "lab_collection_date": coalesce("lab_collection_date", "elr_lab_collect"),
            "lab_result_date": coalesce("lab_result_date", "elr_result_date"),
            "case_status": case_status(rules),
        }
    )


def join_labs(
    registry: DataFrame, labs: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Left join countable registry rows to their incident's lab reports and classify each resulting row."""
    joined = salted_join(
        filter_countable_incidents(registry, rules),
        labs.select(*LAB_EVIDENCE),
        "incident_id",
        "left",
    )
    return classify_cases(joined, rules)


def join_aggregated_labs(
    registry: DataFrame, aggregated_labs: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Join and classify like `join_labs`, using the output of `aggregate_labs` or `deciding_labs`.

    Spark estimates the size of aggregated labs from their compressed source columns and would broadcast
    millions of rows, hence the merge hint. AQE splits incidents that are skewed in the registry.
    """
    joined = filter_countable_incidents(registry, rules).join(
        aggregated_labs.hint("merge"), "incident_id", "left"
    )
    return classify_cases(joined, rules).fillna({WEIGHT: 1})


def aggregate_labs(labs: DataFrame, period: Column | None = None) -> DataFrame:
    """Aggregate reports to one row per incident and status, with their count and earliest dates.

    This is sufficient for downstream counts and first dates. `period` adds a grouping key, such as day or month.
    """
    group_keys = ["incident_id", "lab_status"] + (
        [] if period is None else [period.alias("_period")]
    )
    earliest_dates = [F.min(name).alias(name) for name in LAB_DATES]
    return (
        labs.dropna(subset="incident_id")
        .groupBy(*group_keys)
        .agg(count("*").alias(WEIGHT), *earliest_dates)
    )


def deciding_labs(labs: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Reduce reports to the candidates for a person's line list record, up to four per incident and status.

    Records are ranked by collection date, result date and then `details`. Registry dates override lab
    dates, so the top-ranked report is kept for each combination of overridden dates. The first candidate
    carries the weight of the whole group.
    """
    collection_col, result_col = LAB_DATES
    if details:
        sort_orders = [
            (collection_col, result_col),
            (result_col,),
            (collection_col,),
            (),
        ]
        candidate_exprs = [
            _best_report_sql(date_cols, details) for date_cols in sort_orders
        ]
    else:
        candidate_exprs = [
            _best_dates_sql(date_cols)
            for date_cols in (
                (collection_col, result_col),
                (result_col, collection_col),
            )
        ]
    return (
        labs.dropna(subset="incident_id")
        .groupBy("incident_id", "lab_status")
        .agg(
            count("*").alias(WEIGHT),
            expr(f"array({', '.join(candidate_exprs)}) AS best"),
        )
        .selectExpr("*", "posexplode(array_distinct(best)) AS (place, report)")
        .selectExpr(
            "incident_id",
            "lab_status",
            "report.*",
            f"if(place = 0, {WEIGHT}, 0) AS {WEIGHT}",
        )
    )


def _best_report_sql(date_cols: Sequence[str], details: Sequence[str]) -> str:
    sort_key = ", ".join(
        [_date_rank_sql(date_cols), *(f"{name} IS NULL, {name}" for name in details)]
    )
    return f"min_by(struct({', '.join([*LAB_DATES, *details])}), struct({sort_key}))"


def _best_dates_sql(date_cols: Sequence[str]) -> str:
    """Build a dates-only `_best_report_sql` from fixed-width aggregates, so Spark uses hash instead of sort aggregation."""
    return f"struct({', '.join(f'min_by({name}, {_date_rank_sql(date_cols)}) AS {name}' for name in LAB_DATES)})"


def _date_rank_sql(date_cols: Sequence[str]) -> str:
    """Build SQL that packs up to two dates into one numeric sort key, nulls last."""
    sort_key = "0L"
    for name in date_cols:
        sort_key = f"shiftleft({sort_key}, 32) + coalesce(unix_date({name}), {1 << 30})"
    return sort_key


def union_feeds(
    incident_rows: DataFrame,
    screening: DataFrame | None,
    rules: CaseRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Union incident rows and screening tests into records that can be keyed by person.

    Rows without a first name are dropped and missing birth dates are set to the placeholder. `carry`
    lists extra columns to pass through, which are null for a feed that lacks them.
    """
    records = _as_records(incident_rows, "registry", carry)
    if screening is not None:
        records = records.unionByName(
            _as_records(screening, "screening", carry), allowMissingColumns=True
        )
    if rules.undecided_as_unknown:
        conclusive_status = when(
            is_one_of("case_status", (POSITIVE, NEGATIVE)), col("case_status")
        )
        records = records.withColumn(
            "case_status", conclusive_status.otherwise(UNKNOWN)
        )
    named_records = filter_without_pushdown(records, isnotnull("first_name"))
    return with_person_key_columns(
        named_records.withColumn("dob", coalesce("dob", lit(PLACEHOLDER_DOB))), rules
    )


def with_person_key_columns(df: DataFrame, rules: CaseRules) -> DataFrame:
    """Add the derived `zip5` column to incident rows or records if the person key requires it."""
    if "zip5" not in rules.person_key:
        return df
    return df.withColumn(
        "zip5",
        zip5(coalesce(*(name for name in ("zip", "zipcode") if name in df.columns))),
    )


def _as_records(df: DataFrame, feed: str, carry: Sequence[str]) -> DataFrame:
    defaults = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in RECORDS
    }
    defaults |= {"feed": f"'{feed}'", WEIGHT: "1L"}
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_cols else f"{default} AS {name}"
            for name, default in defaults.items()
        ),
        *(name for name in carry if name in existing_cols),
    )
