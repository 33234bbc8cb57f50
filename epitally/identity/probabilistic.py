"""Probabilistic identity resolution across both feeds, using a model of name, birth date and address similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from epitally.models import person_match
from epitally.models.logistic import LogisticModel
from epitally.models.person_match import MATCH_FIELDS, normalize_match_field
from epitally.operators.components import connected_components
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import lookup_join
from epitally.operators.linkage import WEIGHT
from epitally.operators.near import blocked_fuzzy_join
from epitally.operators.people import DETAILS, has_complete_key, build_line_list
from epitally.schemas import PERSON_KEY
from epitally.sources.storage import checkpointed

# Each rule lists two fields that must match exactly, and a third that allows an edit distance of up to two.
BLOCKING_RULES = (
    ("last_name", "dob", "first_name"),
    ("first_name", "dob", "last_name"),
    ("lesser_name", "greater_name", "dob"),
    ("dob", "address", "first_name"),
    ("last_name", "address", "first_name"),
)

# Set well above 0.5, because a single false match merges two people.
MERGE_THRESHOLD = 0.8


def person_node_id() -> Column:
    """Return a record's `node` id. Records with the same complete key share a node without being scored.

    An incomplete key, such as a placeholder name without a birth date, also requires a matching address
    or, if the address is missing, a matching id.
    """
    extra_key = coalesce(
        normalize_match_field("address", "address"),
        "screening_id",
        col("incident_id").cast("string"),
    )
    return xxhash64(*PERSON_KEY, when(~has_complete_key(), extra_key))


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return the candidate pairs (`profile_a`, `profile_b`) to score.

    Profiles that match on all three fields of a blocking rule are paired with one representative rather
    than with each other, and only representatives are fuzzy matched. This keeps the pair count linear
    in the number of profiles and their fuzzy matches.
    """
    sorted_names = {
        "lesser_name": least("first_name", "last_name"),
        "greater_name": greatest("first_name", "last_name"),
    }
    blocking_sql = ", ".join(
        f"""if({a} IS NOT NULL AND {b} IS NOT NULL,
            struct(xxhash64({rule_index}, {a}, {b}) AS block, string({fuzzy_field}) AS text), NULL)"""
        for rule_index, (a, b, fuzzy_field) in enumerate(BLOCKING_RULES)
    )
    blocked = (
        profiles.withColumns(sorted_names)
        .selectExpr("profile", f"inline(array({blocking_sql}))")
        .dropna()
    )
    variants = checkpointed(
        blocked.groupBy("block", "text").agg(
            F.min("profile").alias("leader"), count("*").alias("size")
        )
    )
    exact_pairs = lookup_join(
        blocked, variants.filter("size > 1"), ["block", "text"], "inner"
    ).select("profile", "leader")
    fuzzy_pairs = blocked_fuzzy_join(variants.drop("size"), None, ["block"]).select(
        "leader", "other_leader"
    )
    return (
        exact_pairs.union(fuzzy_pairs)
        .filter("profile != leader")
        .selectExpr(
            "least(profile, leader) AS profile_a",
            "greatest(profile, leader) AS profile_b",
        )
        .distinct()
    )


def match_nodes(
    records: DataFrame, model: LogisticModel, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Map each matched `node` to its `root`, the lowest node in its connected component. Roots have no row."""
    profiles = checkpointed(
        records.select(
            "node",
            *(
                normalize_match_field(field, field).alias(field)
                for field in MATCH_FIELDS
            ),
        )
        .distinct()
        .withColumn("profile", xxhash64("node", *MATCH_FIELDS))
    )
    pairs = candidate_pairs(profiles)
    for side in "ab":
        side_profiles = profiles.toDF(*(f"{name}_{side}" for name in profiles.columns))
        pairs = lookup_join(pairs, side_profiles, [f"profile_{side}"], "inner")
    features = person_match.with_similarity_features(pairs.filter("node_a != node_b"))
    return connected_components(
        filter_without_pushdown(features, model.probability() >= threshold).select(
            "node_a", "node_b"
        )
    )


def probabilistic_line_list(
    records: DataFrame, model: LogisticModel, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Build a line list with one row per `identity_id`, its `n_records` and `n_spellings` (distinct person keys)."""
    records = checkpointed(records.withColumn("node", person_node_id()))
    roots = match_nodes(records, model, threshold)

    def with_identity_id(df: DataFrame) -> DataFrame:
        return df.join(roots, "node", "left").withColumn(
            "identity_id", coalesce("root", "node")
        )

    # Aggregate to one row per node before joining to the roots, to avoid key skew in that join.
    details = (*DETAILS, *PERSON_KEY)
    node_entries = build_line_list(records, ["node"], details).withColumnRenamed(
        "final_stat", "case_status"
    )
    counts = (
        with_identity_id(
            records.groupBy("node", *PERSON_KEY).agg(F.sum(WEIGHT).alias(WEIGHT))
        )
        .groupBy("identity_id")
        .agg(
            F.sum(WEIGHT).alias("n_records"),
            count_distinct(struct(*PERSON_KEY)).alias("n_spellings"),
        )
    )
    return build_line_list(
        with_identity_id(node_entries), ["identity_id"], details
    ).join(counts, "identity_id")
