"""Synthetic, deliberately dirty input tables with low-cardinality values, so that keys and dates often tie."""

from datetime import date, datetime, timedelta
from random import Random

MISSING = (None, "", " ", "NA", "\tNA ")
FIRST_NAMES = (
    "Ada",
    " ada\t",
    "ADE",
    "Adá",
    "Bo",
    "na",
    "Cy\xa0",
    "Di",
    "Ed",
    "Flo",
    "Gus",
    "Hal",
    None,
    "NA",
)
LAST_NAMES = (
    "Ash",
    "ASH",
    "Ashe",
    "Ahs",
    "Bïrch",
    "Birch",
    'O"Elm',
    "Fir, Jr.",
    None,
    "",
)
BIRTH_DATES = (
    date(1980, 1, 2),
    date(1980, 2, 1),
    date(2004, 2, 29),
    date(1900, 1, 1),
    date(2021, 6, 1),
)
NON_POSITIVE = "Coronavirus Disease 2019 - Non-positive ELR"
SEROLOGY = "Coronavirus Disease 2019 - Serology Result"
STATUSES = (
    "Confirmed",
    "Not A Case",
    "Not a Case",
    "Suspect",
    "Suspect",
    "Probable",
    "Out of State",
    "confirmed",
)
LAB_TEXTS = (
    *(
        "Positive",
        " detected\xa0",
        "Not Detected",
        "NEG-SEE REPORT",
        "pos-see report",
        "negative\n",
        "Pending",
    ),
    *(
        "known exposure",
        "RNA detected",
        "NOT DET.",
        "not  detected",
        "\xa0",
        "na",
        '250 µl, "cold"\r\n| a\\b\t.',
    ),
    *MISSING,
)
CITIES = (
    "Alder",
    "alder\xa0",
    "\tBROOK ",
    "Brook",
    "Cañon",
    "Canon",
    "Adler",
    "Faraway",
    "\xa0",
    None,
)
ZIPS = (
    "01001",
    "01001",
    " 01002",
    "01002",
    "01003",
    "1001",
    "01001-1234",
    "99999",
    None,
)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2020, 9, 20, 6, 30) + timedelta(
            days=11 * rng.randrange(18), hours=pick((0, 17))
        )

    def random_date() -> date:
        return date(2020, 4, 1) + timedelta(
            days=pick((0, 14, 29, 90, 91, 182, 266, 273, 300)) + rng.randrange(2)
        )

    def format_dirty_date(value: date, date_format: str) -> str | None:
        text = date_format.format(y=value.year, m=value.month, d=value.day)
        invalid_dates = (
            *MISSING,
            "unk",
            date_format.format(y=2020, m=2, d=30),
            date_format.format(y=20, m=3, d=1),
        )
        return (
            pick(invalid_dates)
            if rng.random() < 0.25
            else pick((text, f" {text}", f"{text} 10:15"))
        )

    def make_incident() -> dict:
        return {
            "incident_id": rng.randrange(220),
            "person_id": pick((None, rng.randrange(400))),
            "dis_short": pick(
                ("NCOV2019",) * 6 + ("E-NCOV2019NP ",) * 4 + ("FLU", "ncov2019", None)
            ),
            "disease": pick(
                ("Novel Coronavirus", "Novel Coronavirus", NON_POSITIVE, None)
            ),
            "first_name": pick(FIRST_NAMES),
            "last_name": pick(LAST_NAMES),
            "dob": format_dirty_date(pick(BIRTH_DATES), "{m}/{d:02}/{y}"),
            "age": pick(("40", "6 months", None)),
            "sex": pick(("F", "M", "Unknown", None)),
            "race": pick(("A", "b", None)),
            "address": pick(("1 Oak St", "1 OAK ST", "22 Yew Rd", "Unknown", None)),
            "zip": pick(ZIPS),
            "lhj": pick(("North", "North ", "South/East", "north", None)),
            "r_status": pick((*STATUSES, None)),
            "dt_lab_collect": pick(
                (None, format_dirty_date(random_date(), "{m:02}/{d:02}/{y}"))
            ),
            "dt_lab_result": pick(
                (None, format_dirty_date(random_date(), "{m}/{d}/{y}"))
            ),
            "loaded_at": random_timestamp(),
        }

    def make_lab_report() -> dict:
        return {
            "incident_id": pick((7, 7, None, *(rng.randrange(240) for _ in range(6)))),
            "disease": pick(("Novel Coronavirus",) * 6 + (f" {SEROLOGY}", None)),
            "results": pick(LAB_TEXTS),
            "resulted_organism": pick(LAB_TEXTS),
            "resulted_test": pick(("RNA",) * 6 + ("IgG Ab", "IGM AB", None)),
            "specimen_received_date": format_dirty_date(
                random_date(), "{m:02}-{d:02}-{y}"
            ),
            "result_date": format_dirty_date(random_date(), "{m}-{d}-{y}"),
            "performing_facility_id": pick(("LAB-1", " LAB-1", "LAB-2", "lab-3", "NA")),
            "facility_name": pick(("Clinic", "Ward", None)),
            "loaded_at": random_timestamp(),
        }

    def make_screening_test() -> dict:
        return {
            "participant_id": pick(
                (None, *(f"{pick(('', ' '))}S{rng.randrange(30)}" for _ in range(9)))
            ),
            "customer_first_name": pick(FIRST_NAMES),
            "customer_last_name": pick(LAST_NAMES),
            "customer_birth_date": format_dirty_date(
                pick(BIRTH_DATES), pick(("{y}-{m:02}-{d:02}", "{y}/{m}/{d}"))
            ),
            "age": pick(("07", None)),
            "customer_address_line": pick(
                ("1 Oak St", 'Rear, "blue" door\r\nthen|left\\', None)
            ),
            "customer_address_city": pick(CITIES[:5] + CITIES),
            "zipcode": pick(ZIPS[:5] + ZIPS),
            "cov2_result": pick(
                ("NEGATIVE", "NEGATIVE", " POSITIVE", "positive", "PENDING", None)
            ),
            "sample_collection_time": format_dirty_date(
                random_date(), "{y}-{m:02}-{d:02}T23:30:00-08:00"
            ),
            "result_updated_time": format_dirty_date(random_date(), "{y}-{m}-{d}"),
            "loaded_at": random_timestamp(),
        }

    def make_change(change_id: int) -> dict:
        change = {
            "change_id": change_id,
            "change_kind": pick(("upsert", "upsert", "Delete", "delete")),
        }
        status = {"r_status": pick(("Suspect", " Suspect", "Confirmed", None, "NA"))}
        incident_id = pick((7, rng.randrange(190, 230)))
        return (
            make_incident()
            | change
            | status
            | {"changed_at": random_timestamp(), "incident_id": incident_id}
        )

    def make_review(review_id: int) -> dict:
        return {
            "review_id": review_id,
            "participant_id": f"S{rng.randrange(35)}",
            "reviewed_at": datetime(2021, 1, pick((1, 2))),
            "fixed_city": pick((None, None, " alder", "Faraway", "")),
            "fixed_zipcode": pick((None, None, "01001 ", "99999", "NA")),
            "is_resident": pick((True, False, None)),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    rule_fields = (
        "rule_set",
        "lab_field",
        "phrase",
        "whole_value",
        "only_without_organism",
        "gives_status",
    )
    rules = [
        ("a", "resulted_org", "NOT DET.", False, False, "Negative"),
        ("b", "other_field", "", False, False, "Positive"),
        ("a", "results", "POSITIVE", True, True, "Positive"),
        ("a", "resulted_org", "NOT ", False, False, "Invalid or Pending"),
        ("c", "results", "\\", False, False, "Odd"),
        ("c", "resulted_org", "", True, False, "Blank"),
        ("c", "results", "", False, True, "Any"),
        ("a", "results", "detected", False, False, "Positive"),
    ]
    return {
        "registry_raw": add_duplicates([make_incident() for _ in range(260)]),
        "labs_raw": add_duplicates([make_lab_report() for _ in range(900)]),
        "screening_raw": add_duplicates([make_screening_test() for _ in range(300)]),
        "registry_changes": add_duplicates(
            [make_change(change_id) for change_id in rng.sample(range(500), 150)]
        ),
        "address_reviews": [make_review(review_id) for review_id in range(50)],
        "area_cities": [
            {"city": city, "lhj": lhj}
            for city, lhj in (("ALDER", "North"),) * 2
            + (("ALDER", "South/East"), ("BROOK", "North"), ("CAÑON", "007"))
        ],
        "area_zips": [
            {"zipcode": f"0100{i}", "lhj": lhj, "population": population}
            for i, (lhj, population) in enumerate(
                (
                    ("North", 900),
                    ("South/East", 0),
                    ("007", None),
                    ("North", 50),
                    ("North", 70),
                    ("Quiet", 5),
                ),
                1,
            )
        ],
        "lab_rules": [
            {"rule_id": rule_id, **dict(zip(rule_fields, rule))}
            for rule_id, rule in enumerate(rules)
        ],
    }
