"""Thirty synthetic source rows, each covering one business rule, with hand-calculated expected results."""

from datetime import date, datetime

from tests.awkward import NON_POSITIVE, SEROLOGY

NOVEL_CORONAVIRUS = "Novel Coronavirus"
CASE = ("NCOV2019", NOVEL_CORONAVIRUS)
NON_CASE = ("E-NCOV2019NP", NON_POSITIVE)
CITIES = ["ALDER", "BROOK"]
ZIPS = ["01001", "01002"]


def _rows(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        dict(
            zip(columns.split(), row, strict=True),
            loaded_at=datetime(2020, 4, 1),
            **common_fields
        )
        for row in rows
    ]


TABLES = {
    "registry_raw": _rows(
        "incident_id dis_short disease first_name last_name dob r_status dt_lab_collect dt_lab_result",
        # Duplicate person: the positive result takes precedence over the earlier negative.
        (1, *CASE, "Ada", "Ash", "01/02/1980", "Confirmed", "03/03/2020", "03/05/2020"),
        (
            2,
            *NON_CASE,
            "ADA",
            "ash",
            "1/2/1980",
            "Not A Case",
            "03/01/2020",
            "03/02/2020",
        ),
        # Dates come from the earlier of two lab records.
        (3, *NON_CASE, "Bo", "Birch", "02/03/1975", "Suspect", None, None),
        # Has only antibody tests.
        (4, *CASE, "Cy", "Cedar", None, "Suspect", "03/01/2020", None),
        # Filtered out: out of state, null status, different disease, null first name.
        (
            5,
            *CASE,
            "Di",
            "Dogwood",
            "04/05/1990",
            "Out of State",
            "03/01/2020",
            "03/02/2020",
        ),
        (6, *CASE, "Ed", "Elm", "05/06/1965", None, "03/01/2020", "03/02/2020"),
        (
            7,
            "FLU",
            "Influenza",
            "Flo",
            "Fir",
            "06/07/1970",
            "Confirmed",
            "03/01/2020",
            "03/02/2020",
        ),
        (8, *CASE, None, "Gum", "07/08/1985", "Confirmed", "03/01/2020", "03/02/2020"),
        # Null last name, and a result date before the specimen collection date.
        (
            9,
            *CASE,
            "Hal",
            None,
            "08/09/1955",
            "Suspect",
            "03/03/2020 10:15",
            "03/02/2020",
        ),
        # Requires a matching lab record but has none, so it is excluded from the line list.
        (
            10,
            *CASE,
            "Io",
            "Ivy",
            "09/10/2000",
            "Not a Case",
            "03/03/2020",
            "03/04/2020",
        ),
        # Invalid collection date: included in the line list but excluded from daily counts.
        (11, *CASE, "Jo", "Juniper", "10/11/1945", "Confirmed", "02/30/2020", None),
        # Classified as negative based on its disease category.
        (12, *NON_CASE, "Kit", "Kauri", "11/12/1999", "Suspect", None, None),
        # Classified as positive, but its dates come from a negative lab record.
        (13, *CASE, "Lu", "Larch", "12/13/1960", "Confirmed", None, None),
        lhj="North",
    ),
    "labs_raw": _rows(
        "incident_id disease results resulted_organism resulted_test specimen_received_date result_date",
        (3, NON_POSITIVE, None, "Not Detected", "RNA", "03-02-2020", "03-05-2020"),
        (3, NON_POSITIVE, "neg-see report", None, None, "03-01-2020", "03-02-2020"),
        (4, SEROLOGY, None, "POSITIVE", "Antibody", "03-01-2020", "03-02-2020"),
        (4, NOVEL_CORONAVIRUS, None, "POSITIVE", "IgG Ab", "03-01-2020", "03-02-2020"),
        (9, None, "detected", None, "RNA", "03-03-2020", "03-04-2020"),
        (12, NON_POSITIVE, None, "Inconclusive", "RNA", "03-06-2020", "03-06-2020"),
        (13, NOVEL_CORONAVIRUS, None, "Negative", "RNA", "03-01-2020", "03-08-2020"),
        (13, NOVEL_CORONAVIRUS, None, "Detected", "RNA", "03-06-2020", "03-07-2020"),
        (99, NOVEL_CORONAVIRUS, None, "Positive", "RNA", "03-01-2020", "03-02-2020"),
    ),
    "screening_raw": _rows(
        """participant_id customer_first_name customer_last_name customer_birth_date customer_address_city zipcode
        cov2_result sample_collection_time result_updated_time""",
        # Both match the registry: one on a null birth date, the other to an excluded incident.
        (
            "s1",
            "Cy",
            "Cedar",
            None,
            "Alder",
            "01001",
            "POSITIVE",
            "2020-03-01T09:00:00Z",
            "2020-03-02",
        ),
        (
            "s2",
            "Di",
            "Dogwood",
            "1990-04-05",
            "Alder",
            "01001",
            "POSITIVE",
            "2020-03-01T09:00:00Z",
            "2020-03-02",
        ),
        # The UTC offset must not shift the collection date.
        (
            "s3",
            "Flo",
            "Fir",
            "1970-06-07",
            "brook",
            "01002",
            "NEGATIVE",
            "2020-03-03T23:30:00-08:00",
            "2020-03-06",
        ),
        # Result matching is case-sensitive, so a lowercase value is not a valid result.
        (
            "s4",
            "Max",
            "Maple",
            "1988-01-14",
            "Alder",
            "01001",
            "positive",
            "2020-03-03T09:00:00Z",
            "2020-03-04",
        ),
        # Addresses with an unrecognized or null city or ZIP code.
        (
            "s5",
            "Nia",
            "Nutmeg",
            "1992-02-15",
            "Alder",
            "99999",
            "NEGATIVE",
            "2020-03-03T09:00:00Z",
            "2020-03-04",
        ),
        (
            "s6",
            "Oz",
            "Oak",
            "1993-03-16",
            "Faraway",
            "01001",
            "NEGATIVE",
            "2020-03-03T09:00:00Z",
            "2020-03-04",
        ),
        (
            "s7",
            "Pat",
            "Pine",
            "1994-04-17",
            None,
            None,
            "NEGATIVE",
            "2020-03-03T09:00:00Z",
            "2020-03-04",
        ),
        # A case present only in the screening data.
        (
            "s8",
            "Quin",
            "Quince",
            "1995-05-18",
            "Alder",
            "01002",
            "POSITIVE",
            "2020-03-06T09:00:00Z",
            "2020-03-11",
        ),
    ),
    "area_cities": [{"city": city, "lhj": "North"} for city in CITIES],
    "area_zips": [{"zipcode": zipcode, "lhj": "North"} for zipcode in ZIPS],
}

CASES_BY_DATE = [
    (date(2020, 3, 1), 1, 1, 1, 3, 0.33, 1, 1, 1, 3, 0.33),
    (date(2020, 3, 3), 1, 2, 0, 3, 0.67, 2, 3, 1, 6, 0.5),
    (date(2020, 3, 6), 1, 1, 0, 2, 0.5, 3, 4, 1, 8, 0.5),
]

# The turnaround times are 0, 1, 2, 3, 5 and 7 days.
TURNAROUND = (0, 3.0, 2.5, 7, 6)
