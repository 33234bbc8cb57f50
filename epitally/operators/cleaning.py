"""Row-level cleaning of the three feeds. All transformations are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from epitally.functions.dates import month_first_date, year_first_date
from epitally.functions.status import assay_kind, lab_status, screening_status
from epitally.functions.text import (
    clean_field_sql,
    is_one_of,
    trimmed,
    strip_and_uppercase,
)
from epitally.rules import DEFAULT_RULES, CaseRules
from epitally.schemas import CLEAN_LABS, CLEAN_REGISTRY, CLEAN_SCREENING

# Maps each date field to its parser and allowed separators.
DATE_FIELDS = {
    "dob": (month_first_date, "/"),
    "dt_lab_collect": (month_first_date, "/"),
    "dt_lab_result": (month_first_date, "/"),
    "specimen_received_date": (month_first_date, "-"),
    "result_date": (month_first_date, "-"),
    "customer_birth_date": (year_first_date, "-/"),
    "sample_collection_time": (year_first_date, "-"),
    "result_updated_time": (year_first_date, "-"),
}


def parse_date_field(field: str) -> Column:
    """Parse a date column using its format in `DATE_FIELDS`."""
    parser, separators = DATE_FIELDS[field]
    return parser(field, separators)


def clean_text_columns(raw: DataFrame) -> DataFrame:
    """Trim spaces and tabs from every string column, then convert empty values and NA to null."""
    return raw.selectExpr(
        *(
            f"{clean_field_sql(name)} AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in raw.dtypes
        )
    )


def normalize_registry(raw: DataFrame, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Uppercase names and parse dates in all registry rows. `kept` flags rows with an in-scope disease code."""
    derived_cols = {
        "dob": parse_date_field("dob"),
        "lab_collection_date": parse_date_field("dt_lab_collect"),
        "lab_result_date": parse_date_field("dt_lab_result"),
        "kept": is_one_of(trimmed("dis_short"), rules.disease_codes),
    }
    name_cols = {"first_name": upper("first_name"), "last_name": upper("last_name")}
    return clean_text_columns(raw.withColumns(derived_cols)).withColumns(name_cols)


def clean_registry(
    raw: DataFrame, rules: CaseRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return incidents for in-scope diseases, plus the raw columns in `carry`. Rows and ids are not deduplicated."""
    return (
        normalize_registry(raw, rules)
        .filter("kept")
        .selectExpr(*CLEAN_REGISTRY.names, *carry)
    )


def classify_lab_text(raw: DataFrame, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Clean `results` and `resulted_organism` (as `resulted_org`) and derive `lab_status` from them."""
    text_cols = {
        "results": strip_and_uppercase("results"),
        "resulted_org": strip_and_uppercase("resulted_organism"),
    }
    return (
        clean_text_columns(raw)
        .withColumns(text_cols)
        .withColumn("lab_status", lab_status(rules.lab_keywords))
    )


def normalize_labs(raw: DataFrame, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Classify all lab reports and parse their dates. `kept` flags reports that are not antibody tests."""
    assay = assay_kind(rules)
    derived_cols = {
        "elr_lab_collect": parse_date_field("specimen_received_date"),
        "elr_result_date": parse_date_field("result_date"),
        "performing_lab": col("performing_facility_id"),
        "referring_physician": col("provider_name"),
        "ordering_facility": col("facility_name"),
        "serology": assay,
        "kept": ~trimmed("disease").eqNullSafe(rules.serology_disease)
        & (assay == "PCR"),
    }
    return classify_lab_text(raw.withColumns(derived_cols), rules)


def clean_labs(
    raw: DataFrame, rules: CaseRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return classified lab reports, excluding antibody tests. `carry` lists extra raw columns to pass through."""
    return (
        normalize_labs(raw, rules).filter("kept").selectExpr(*CLEAN_LABS.names, *carry)
    )


def normalize_screening(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Recode results and normalize names and dates for all screening tests, regardless of residency."""
    derived_cols = {
        "screening_id": col("participant_id"),
        "first_name": upper("customer_first_name"),
        "last_name": upper("customer_last_name"),
        "dob": parse_date_field("customer_birth_date"),
        "city": strip_and_uppercase("customer_address_city"),
        "state": col("customer_address_state"),
        "lab_collection_date": parse_date_field("sample_collection_time"),
        "lab_result_date": parse_date_field("result_updated_time"),
        "case_status": screening_status(),
    }
    return (
        clean_text_columns(raw)
        .withColumns(derived_cols)
        .selectExpr(*CLEAN_SCREENING.names, *carry)
    )
