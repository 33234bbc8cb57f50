"""Queries that train and apply the models on a folder of input tables.

Models and their holdout metrics are saved under `output`, which defaults to a new folder in the shared work folder.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, when

from epitally.functions.status import LAB_TEXT_COLUMNS
from epitally.models import (
    address_triage,
    lab_text,
    nowcast,
    person_match,
    wording_families,
)
from epitally.operators.cleaning import classify_lab_text
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import lookup_join
from epitally.plans.queries import address_review, arrived_labs, clean_labs
from epitally.rules import UNKNOWN
from epitally.sources.delimited import write_text
from epitally.sources.storage import (
    checkpointed,
    run_concurrently,
    new_work_folder,
    save_and_reload,
)
from epitally.sources.tables import Tables


def held_out(id_column: str) -> Column:
    """Return a predicate for the holdout set: every fifth id is reserved for evaluation."""
    return col(id_column) % 5 == 0


def lab_text_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the lab text model and predict statuses for the holdout set and all texts the rules leave Unknown."""
    output = output or new_work_folder(spark, "lab-text-model")
    labels = classify_lab_text(Tables(spark, folder)["lab_text_labels"])
    model = lab_text.LabTextModel.fit(
        labels.filter(~held_out("label_id")).dropna(subset="reviewed_status")
    )
    unknown_texts = (
        filter_without_pushdown(clean_labs(spark, folder), col("lab_status") == UNKNOWN)
        .select(*LAB_TEXT_COLUMNS)
        .distinct()
    )
    holdout = labels.filter(held_out("label_id"))
    holdout = checkpointed(
        lookup_join(
            holdout,
            model.predict(holdout.select(*LAB_TEXT_COLUMNS).distinct()),
            LAB_TEXT_COLUMNS,
        )
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: write_text(lab_text.evaluate(holdout), f"{output}/held_out_scores"),
    )

    prediction_cols = (*LAB_TEXT_COLUMNS, "predicted_status", "confidence")
    suggestions = model.predict(unknown_texts).selectExpr(
        "'unknown_lab'", "NULL", *prediction_cols
    )
    return holdout.selectExpr(
        "'held_out' AS row_kind", "label_id", *prediction_cols
    ).union(suggestions)


def person_match_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the person match model and return holdout pairs with their label, exact-match result and prediction."""
    output = output or new_work_folder(spark, "person-match-model")
    pairs = Tables(spark, folder)["match_labels"]
    model = person_match.train(pairs.filter(~held_out("pair_id")))
    result_cols = (
        "same_person",
        person_match.exact_match().alias("exact_match"),
        "match_probability",
        "predicted_same",
    )
    holdout = checkpointed(
        person_match.score(model, pairs.filter(held_out("pair_id"))).select(
            "pair_id", *result_cols
        )
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: write_text(person_match.evaluate(holdout), f"{output}/held_out_scores"),
    )
    return holdout


def address_triage_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each queued participant's residency probability and write the unlabelled ones to `output/queue`."""
    output = output or new_work_folder(spark, "address-triage")
    tables = Tables(spark, folder)
    dataset_split = (
        when(isnull("is_resident"), "unlabelled")
        .when(held_out("review_id"), "held_out")
        .otherwise("training")
    )
    features = address_triage.build_participant_features(
        address_review(spark, folder), tables.area(), tables["address_reviews"]
    )
    features = checkpointed(features.withColumn("used_for", dataset_split))
    model = address_triage.train(features.filter("used_for = 'training'"))
    scored = features.select(
        "screening_id",
        "used_for",
        "is_resident",
        model.probability().alias("resident_probability"),
    )
    unlabelled = scored.filter("used_for = 'unlabelled'").select(
        "screening_id", "resident_probability"
    )
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: save_and_reload(
            unlabelled.orderBy(desc("resident_probability"), "screening_id"),
            f"{output}/queue",
        ),
    )
    return scored


def positive_nowcast(
    spark: SparkSession, folder: str, as_of: date = date(2021, 1, 1)
) -> DataFrame:
    """Estimate final positive counts for the two weeks before `as_of` from the reports received by then."""
    return nowcast.positive_nowcast(arrived_labs(spark, folder), as_of)


def unknown_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all unclassified wordings into families with similar meaning."""
    return wording_families.unknown_wording_families(clean_labs(spark, folder))
