"""Record linkage model, trained on clerical reviews, that predicts whether two records are the same person.

A pair has two columns for each of `MATCH_FIELDS`, suffixed `_a` and `_b`. All features are symmetric and
ignore case, whitespace and punctuation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    struct,
    upper,
    when,
)

from epitally.functions.text import mended_zip
from epitally.models.logistic import LogisticModel
from epitally.rules import PLACEHOLDER_DOB

MATCH_FIELDS = ("first_name", "last_name", "dob", "address", "zip")

MATCH_THRESHOLD = 0.5


def normalize_match_field(field: str, column: str) -> Column:
    """Normalize a match field for comparison, returning null for empty or placeholder values."""
    if field == "dob":
        return nullif(col(column), lit(PLACEHOLDER_DOB))
    if field == "zip":
        return mended_zip(column)
    normalized = nullif(regexp_replace(upper(column), r"[^\p{L}\p{N}]", ""), lit(""))
    # An address without a number is a placeholder, such as 'Unknown'.
    return (
        when(col(column).rlike("[0-9]"), normalized)
        if field == "address"
        else normalized
    )


def _is_typo_sql(a: str, b: str) -> str:
    """Build a SQL predicate for an edit distance of at most two, and at most one edit per three characters."""
    return (
        f"levenshtein({a}, {b}, 2) BETWEEN 0 AND greatest(length({a}), length({b})) / 3"
    )


_SIMILARITY_FEATURES = {
    **{f"same_{field}": f"{field}_a = {field}_b" for field in MATCH_FIELDS},
    **{
        f"lacks_{field}": f"{field}_a IS NULL OR {field}_b IS NULL"
        for field in MATCH_FIELDS
    },
    "swapped_names": f"{_is_typo_sql('first_name_a', 'last_name_b')} AND {_is_typo_sql('last_name_a', 'first_name_b')}",
    "like_first_name": _is_typo_sql("first_name_a", "first_name_b"),
    "like_last_name": f"""{_is_typo_sql("last_name_a", "last_name_b")}
        OR contains(last_name_a, last_name_b) OR contains(last_name_b, last_name_a)""",
    "like_dob": """levenshtein(string(dob_a), string(dob_b)) <= 1 OR abs(datediff(dob_a, dob_b)) <= 31
        OR (year(dob_a) = year(dob_b) AND month(dob_a) = day(dob_b) AND day(dob_a) = month(dob_b))""",
    "like_address": _is_typo_sql("address_a", "address_b"),
}

# Interaction features: twins and relatives can differ only in first name, so other fields count mainly when it matches.
_COMBINED_FEATURES = {
    "named_alike": "like_first_name OR swapped_names",
    "name_and_address": "(like_first_name OR swapped_names) AND like_address",
    "name_and_zip": "(like_first_name OR swapped_names) AND same_zip",
    "name_and_dob": "(like_first_name OR swapped_names) AND same_dob",
    "whole_key_alike": "(like_first_name AND like_last_name OR swapped_names) AND like_dob",
}


def with_similarity_features(normalized_pairs: DataFrame) -> DataFrame:
    """Add the model's features to pairs already normalized with `normalize_match_field`."""
    base_features = normalized_pairs.selectExpr(
        "*",
        *(f"{condition} AS {name}" for name, condition in _SIMILARITY_FEATURES.items()),
    )
    return base_features.selectExpr(
        "*",
        *(f"{condition} AS {name}" for name, condition in _COMBINED_FEATURES.items()),
    )


def _build_pair_features(pairs: DataFrame) -> DataFrame:
    """Compute features for raw pairs, preserving the original columns in the `pair` struct."""
    normalized_cols = (
        normalize_match_field(field, f"{field}_{side}").alias(f"{field}_{side}")
        for field in MATCH_FIELDS
        for side in "ab"
    )
    return with_similarity_features(
        pairs.select(struct("*").alias("pair"), *normalized_cols)
    )


def train(labelled_pairs: DataFrame) -> LogisticModel:
    """Train a model to predict `same_person`."""
    return LogisticModel.fit(
        _build_pair_features(labelled_pairs),
        [*_SIMILARITY_FEATURES, *_COMBINED_FEATURES],
        "pair.same_person",
    )


def score(model: LogisticModel, pairs: DataFrame) -> DataFrame:
    """Add `match_probability` and `predicted_same` to pairs."""
    scored = _build_pair_features(pairs).select(
        "pair.*", model.probability().alias("match_probability")
    )
    return scored.withColumn(
        "predicted_same", col("match_probability") >= MATCH_THRESHOLD
    )


def exact_match() -> Column:
    """Return the line list's matching rule: null-safe equality of uppercased names and birth dates."""
    return expr(
        """upper(first_name_a) <=> upper(first_name_b) AND upper(last_name_a) <=> upper(last_name_b)
        AND dob_a <=> dob_b"""
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the precision and recall of `predicted_same` and `exact_match` against `same_person`."""
    return (
        scored.unpivot(
            "same_person", ["predicted_same", "exact_match"], "method", "says_same"
        )
        .groupBy("method")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count_if(says_same != same_person) AS n_errors"),
            expr(
                "try_divide(count_if(says_same AND same_person), count_if(says_same)) AS precision"
            ),
            expr(
                "try_divide(count_if(says_same AND same_person), count_if(same_person)) AS recall"
            ),
        )
    )
