"""Explicit schemas for every input and stored table. Schemas are never inferred from data."""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def schema(names: str, **types) -> StructType:
    """Build a schema from space-separated column names. Columns are strings unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


def extend_schema(base: StructType, names: str, **types) -> StructType:
    """Return `base` with extra columns appended, specified as in `schema`."""
    return StructType(base.fields + schema(names, **types).fields)


def select_fields(base: StructType, names) -> StructType:
    """Return a schema with the named fields of `base`, in the order given."""
    return StructType([base[name] for name in names])


# Characters ignored when matching header names. Matching is also case-insensitive.
HEADER_IGNORED_CHARS = "[ \t_]"


def header_key(name: str) -> str:
    """Normalize a header name for comparison, so that 'Resulted Organism' matches `resulted_organism`."""
    return re.sub(HEADER_IGNORED_CHARS, "", name).lower()


@dataclass(frozen=True)
class Feed:
    """A source feed's schema, supported file extensions and required ID columns."""

    name: str
    schema: StructType
    endings: tuple[str, ...] = (".tsv",)
    required_ids: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def ids(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == _LONG]

    @property
    def arrival_schema(self) -> StructType:
        """The feed's schema plus `loaded_at`, the time the department received the row."""
        return extend_schema(self.schema, "loaded_at", loaded_at=_TIME)


REGISTRY = Feed(
    "registry",
    schema(
        """incident_id person_id dis_short disease dt_episode dt_create dt_received last_name first_name
        dob age sex ethnicity race address apt_no city state zip cnty_of_resid lhj investigator r_status
        dt_onset dt_lab_collect dt_lab_result laboratory""",
        incident_id=_LONG,
        person_id=_LONG,
    ),
    required_ids=("incident_id",),
)
LABS = Feed(
    "labs",
    schema(
        """incident_id dt_create disease results resulted_organism specimen_received_date result_date
        resulted_test local_organism_description abnormal_flag performing_facility_id provider_name
        facility_name""",
        incident_id=_LONG,
    ),
)
SCREENING = Feed(
    "screening",
    schema(
        """participant_id customer_first_name customer_last_name customer_birth_date age
        customer_address_line customer_address_line2 customer_address_city customer_address_state zipcode
        cov2_result sample_collection_time result_updated_time"""
    ),
    endings=(".csv", ".tsv", ".txt", ".xlsx"),
)
FEEDS = (REGISTRY, LABS, SCREENING)

INPUT_TABLES = {
    "registry_raw": REGISTRY.arrival_schema,
    "labs_raw": LABS.arrival_schema,
    "screening_raw": SCREENING.arrival_schema,
    "registry_changes": extend_schema(
        REGISTRY.arrival_schema,
        "change_id change_kind changed_at",
        change_id=_LONG,
        changed_at=_TIME,
    ),
    "feed_files": schema(
        "file_id feed file_name file_bytes loaded_at",
        file_id=_LONG,
        file_bytes=BinaryType(),
        loaded_at=_TIME,
    ),
    "address_reviews": schema(
        "review_id participant_id reviewed_at fixed_city fixed_zipcode is_resident",
        review_id=_LONG,
        reviewed_at=_TIME,
        is_resident=_FLAG,
    ),
    "lab_text_labels": schema(
        "label_id resulted_organism results abnormal_flag reviewed_status",
        label_id=_LONG,
    ),
    "match_labels": schema(
        """pair_id first_name_a last_name_a dob_a address_a zip_a first_name_b last_name_b dob_b address_b
        zip_b same_person""",
        pair_id=_LONG,
        dob_a=_DATE,
        dob_b=_DATE,
        same_person=_FLAG,
    ),
    "area_cities": schema("city lhj"),
    "area_zips": schema("zipcode lhj population", population=_LONG),
    "lab_rules": schema(
        "rule_id rule_set lab_field whole_value phrase only_without_organism gives_status",
        rule_id=_LONG,
        whole_value=_FLAG,
        only_without_organism=_FLAG,
    ),
}

# The feeds share no identifier, so a person is identified by this composite key, using null-safe equality.
PERSON_KEY = ("first_name", "last_name", "dob")

_RECORD_DATES = {"dob": _DATE, "lab_collection_date": _DATE, "lab_result_date": _DATE}

CLEAN_REGISTRY = schema(
    """incident_id person_id disease dt_episode dt_create dt_received last_name first_name dob age sex
    ethnicity race address apt_no city state zip cnty_of_resid lhj investigator r_status dt_onset
    lab_collection_date dt_lab_result lab_result_date laboratory""",
    incident_id=_LONG,
    person_id=_LONG,
    **_RECORD_DATES,
)
CLEAN_LABS = schema(
    """incident_id dt_create elr_lab_collect elr_result_date results resulted_org lab_status performing_lab
    serology referring_physician ordering_facility""",
    incident_id=_LONG,
    elr_lab_collect=_DATE,
    elr_result_date=_DATE,
)
CLEAN_SCREENING = schema(
    """screening_id last_name first_name dob age customer_address_line customer_address_line2 city state
    zipcode lab_result_date lab_collection_date case_status""",
    **_RECORD_DATES,
)
ADDRESS_REVIEW = extend_schema(
    CLEAN_SCREENING,
    "county_city county_zip",
    county_city=IntegerType(),
    county_zip=IntegerType(),
)

_RECORD = schema(
    """first_name last_name dob feed incident_id screening_id age sex ethnicity race address zip zipcode lhj
    performing_lab lab_collection_date lab_result_date""",
    incident_id=_LONG,
    **_RECORD_DATES,
)
RECORDS = extend_schema(_RECORD, "case_status")
LINE_LIST = extend_schema(_RECORD, "final_stat")
