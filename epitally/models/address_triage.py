"""Estimate the probability that a participant in the address review queue is a resident."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from epitally.functions.text import mended_zip
from epitally.models.logistic import LogisticModel
from epitally.operators.joins import lookup_join
from epitally.operators.residency import (
    Area,
    suggest_cities,
    get_latest_reviews,
    flag_listed,
)

# A feature is true for a participant if it is true for any of their queued tests.
_FEATURE_EXPRESSIONS = {
    "city_listed": "county_city = 1",
    "city_nearly_listed": "suggestion IS NOT NULL",
    "city_missing": "city IS NULL",
    "zip_listed": "county_zip = 1",
    "zip_nearly_listed": "mended_zip = 1",
    "zip_missing": "zipcode IS NULL",
    "either_fits": "county_city = 1 OR mended_zip = 1",
    "both_nearly_fit": "suggestion IS NOT NULL AND mended_zip = 1",
}


def build_participant_features(
    review_queue: DataFrame, area: Area, reviews: DataFrame
) -> DataFrame:
    """Return one row per queued participant, with their address features and latest review, if any.

    Reviewer corrections are excluded to avoid data leakage, as they are not available for new participants.
    """
    addresses = review_queue.select(
        "screening_id", "city", "zipcode", "county_city", "county_zip"
    ).distinct()
    flagged_addresses = flag_listed(
        addresses, mended_zip("zipcode"), area.zips.select("zipcode"), "mended_zip"
    )
    return (
        lookup_join(flagged_addresses, suggest_cities(addresses, area.cities), ["city"])
        .filter("screening_id IS NOT NULL")
        .groupBy("screening_id")
        .agg(
            *(
                expr(f"any({condition}) AS {name}")
                for name, condition in _FEATURE_EXPRESSIONS.items()
            )
        )
        .join(
            get_latest_reviews(reviews).select(
                "screening_id", "review_id", "is_resident"
            ),
            "screening_id",
            "left",
        )
    )


def train(reviewed_participants: DataFrame) -> LogisticModel:
    return LogisticModel.fit(
        reviewed_participants, list(_FEATURE_EXPRESSIONS), "is_resident"
    )
