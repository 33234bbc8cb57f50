"""The case definition: inclusion criteria and status classification rules."""

from dataclasses import dataclass
from datetime import date

from epitally.schemas import PERSON_KEY

POSITIVE = "Positive"
NEGATIVE = "Negative"
UNKNOWN = "Unknown"
INVALID = "Invalid"
INVALID_OR_PENDING = "Invalid or Pending"

# A person's possible final statuses, highest precedence first.
FINAL_STATUSES = (POSITIVE, NEGATIVE, UNKNOWN)

# Columns allowed in a person key. `zip5` is the ZIP code from either feed without its +4 suffix.
KEY_PARTS = (*PERSON_KEY, "zip5", "address", "sex", "race", "ethnicity")

# Sentinel for a missing birth date, so that the column can be part of the person key.
PLACEHOLDER_DOB = date(1900, 1, 1)


@dataclass(frozen=True)
class KeywordRule:
    """Assigns a status to lab reports whose cleaned `lab_field` contains or equals a literal phrase."""

    lab_field: str
    phrase: str
    gives_status: str
    whole_value: bool = False
    only_without_organism: bool = False


# Keyword rules for classifying lab reports. The first matching rule applies.
LAB_KEYWORDS = (
    KeywordRule("resulted_org", "POS", POSITIVE),
    KeywordRule("resulted_org", "DETECTED", POSITIVE, whole_value=True),
    KeywordRule("resulted_org", "NEG", NEGATIVE),
    KeywordRule("resulted_org", "NOT DET", NEGATIVE),
    KeywordRule("resulted_org", "UNDETECTED", NEGATIVE),
    KeywordRule("resulted_org", "NONE DET", NEGATIVE),
    KeywordRule(
        "results",
        "POS-SEE REPORT",
        POSITIVE,
        whole_value=True,
        only_without_organism=True,
    ),
    KeywordRule(
        "results", "POSITIVE", POSITIVE, whole_value=True, only_without_organism=True
    ),
    KeywordRule(
        "results", "DETECTED", POSITIVE, whole_value=True, only_without_organism=True
    ),
    KeywordRule(
        "results",
        "NEG-SEE REPORT",
        NEGATIVE,
        whole_value=True,
        only_without_organism=True,
    ),
    KeywordRule(
        "results", "NEGATIVE", NEGATIVE, whole_value=True, only_without_organism=True
    ),
    KeywordRule("results", "NOT DETECTED", NEGATIVE, only_without_organism=True),
    KeywordRule("resulted_org", "INCONCLUSIVE", INVALID_OR_PENDING),
    KeywordRule("resulted_org", "INVALID", INVALID_OR_PENDING),
    KeywordRule("resulted_org", "INDETERMINATE", INVALID_OR_PENDING),
    KeywordRule("resulted_org", "PENDING", INVALID_OR_PENDING),
)


@dataclass(frozen=True)
class CaseRules:
    """All settings that affect the counts. String comparisons are exact and case-sensitive.

    Attributes:
        disease_codes: Registry incidents with any other `dis_short` are excluded.
        serology_disease: Lab reports filed under this disease are antibody tests and are excluded.
        serology_markers: Lab reports whose test name contains one of these are also excluded as antibody tests.
        lab_keywords: Rules that map a report's free text to `lab_status`.
        excluded_statuses: Incidents with one of these `r_status` values are excluded.
        confirmed_statuses: Statuses that make an incident Positive regardless of lab results.
        not_a_case_statuses: Statuses that make an incident Negative regardless of lab results.
        lab_only_statuses: Statuses that defer to the lab result, even if it is missing or inconclusive.
        non_positive_disease: Incidents under this disease are Negative unless a lab result overrides that.
        missing_status_as: Default for a null `r_status`. If None, those incidents are dropped.
        registry_suppresses_screening: Exclude the screening tests of anyone with a match in the registry.
        undecided_as_unknown: Count invalid, pending and missing results as Unknown. Otherwise a person
            with only such results is excluded from the line list.
        person_key: The `KEY_PARTS` columns used to deduplicate records into people. The registry still
            suppresses screening tests by name and birth date.
        status_precedence: A person's final status is the first of these found in any of their records.
    """

    disease_codes: tuple[str, ...] = ("E-NCOV2019NP", "NCOV2019")
    serology_disease: str = "Coronavirus Disease 2019 - Serology Result"
    serology_markers: tuple[str, ...] = ("IGG", "IgG", "IgM")
    lab_keywords: tuple[KeywordRule, ...] = LAB_KEYWORDS
    excluded_statuses: tuple[str, ...] = ("Out of State",)
    confirmed_statuses: tuple[str, ...] = ("Confirmed",)
    not_a_case_statuses: tuple[str, ...] = ("Not A Case",)
    lab_only_statuses: tuple[str, ...] = ("Not a Case",)
    non_positive_disease: str = "Coronavirus Disease 2019 - Non-positive ELR"
    missing_status_as: str | None = None
    registry_suppresses_screening: bool = True
    undecided_as_unknown: bool = False
    person_key: tuple[str, ...] = PERSON_KEY
    status_precedence: tuple[str, ...] = FINAL_STATUSES

    def __post_init__(self):
        if not self.person_key or len(set(self.person_key) & set(KEY_PARTS)) < len(
            self.person_key
        ):
            raise ValueError(
                f"A person key takes one or more of these, each once: {', '.join(KEY_PARTS)}."
            )
        if sorted(self.status_precedence) != sorted(FINAL_STATUSES):
            raise ValueError(
                f"A status precedence names each of these once: {', '.join(FINAL_STATUSES)}."
            )


DEFAULT_RULES = CaseRules()

# Rules that retain every person with a record and never suppress a positive screening test.
INCLUSIVE_RULES = CaseRules(
    not_a_case_statuses=("Not A Case", "Not a Case"),
    lab_only_statuses=(),
    missing_status_as="Suspect",
    registry_suppresses_screening=False,
    undecided_as_unknown=True,
)
