"""Column expressions for the classification rules.

`lab_status` and `case_status` take a thousand JVM calls to build, so they are cached per rule set.
"""

from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from epitally.functions.text import is_one_of
from epitally.rules import INVALID, NEGATIVE, POSITIVE, UNKNOWN, CaseRules, KeywordRule

# The cleaned lab report text columns that keyword rules can match against.
LAB_TEXT_COLUMNS = ("resulted_org", "results")


@lru_cache
def lab_status(keywords: tuple[KeywordRule, ...]) -> Column:
    """Return the status of the first matching rule, or Unknown. Only rules on `LAB_TEXT_COLUMNS` can match."""
    text_cols = {name: col(name) for name in LAB_TEXT_COLUMNS}
    no_organism = text_cols["resulted_org"].isNull()
    status = when(lit(False), UNKNOWN)
    for rule in keywords:
        if rule.lab_field in text_cols:
            text = text_cols[rule.lab_field]
            is_match = (
                text == rule.phrase if rule.whole_value else text.contains(rule.phrase)
            )
            status = status.when(
                no_organism & is_match if rule.only_without_organism else is_match,
                rule.gives_status,
            )
    return status.otherwise(UNKNOWN)


def assay_kind(rules: CaseRules) -> Column:
    """Return 'serology' if `resulted_test` names an antibody test, otherwise 'PCR' (including when it is null)."""
    is_serology = reduce(
        or_, map(col("resulted_test").contains, rules.serology_markers), lit(False)
    )
    return when(is_serology, "serology").otherwise("PCR")


def screening_status() -> Column:
    """Map the screening `cov2_result` to a case status. Anything but exactly NEGATIVE or POSITIVE is invalid."""
    result = col("cov2_result")
    return (
        when(result == "NEGATIVE", NEGATIVE)
        .when(result == "POSITIVE", POSITIVE)
        .otherwise(INVALID)
    )


@lru_cache
def case_status(rules: CaseRules) -> Column:
    """Derive the case status from `r_status`, `lab_status` and `disease`.

    An investigator's determination takes precedence, followed by a conclusive lab result. Otherwise,
    the disease the incident was filed under determines whether it is Negative or Unknown.
    """
    use_lab_status = (
        is_one_of("lab_status", (POSITIVE, NEGATIVE))
        | is_one_of("r_status", rules.lab_only_statuses)
        | isnull("disease")
    )
    return (
        when(is_one_of("r_status", rules.confirmed_statuses), POSITIVE)
        .when(is_one_of("r_status", rules.not_a_case_statuses), NEGATIVE)
        .when(use_lab_status, col("lab_status"))
        .when(col("disease") == rules.non_positive_disease, NEGATIVE)
        .otherwise(UNKNOWN)
    )


def count_status(column: str, status: str, weight: str | None = None) -> Column:
    """Return an aggregate that counts the rows with `status`, or sums their `weight`. It is 0 if no rows match."""
    has_status = col(column) == status
    return (
        count_if(has_status)
        if weight is None
        else coalesce(F.sum(when(has_status, col(weight))), lit(0))
    )
