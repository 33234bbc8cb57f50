"""Evaluate the ML models on held-out labels. All people and lab texts here are synthetic, including the typos."""

from datetime import date
from functools import reduce
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, lit, lower

from epitally.identity import queries as identity
from epitally.identity.probabilistic import (
    match_nodes,
    person_node_id,
    probabilistic_line_list,
)
from epitally.models import person_match, queries
from epitally.models.lab_text import LabTextModel
from epitally.models.logistic import LogisticModel
from epitally.models.wording_families import unknown_wording_families
from epitally.operators.cleaning import classify_lab_text, clean_labs
from epitally.plans.queries import clean_registry, line_list
from epitally.schemas import RECORDS, schema
from epitally.sources.storage import run_concurrently
from epitally.sources.tables import Tables
from tests.support import assert_same_rows, make_df, read_tables, write_tables


def test_lab_text_model_halves_keyword_rule_error_rate(spark, sample, tmp_path):
    predictions_df = queries.lab_text_model(spark, sample, str(tmp_path))
    rows = predictions_df.collect()
    labels = {
        row["label_id"]: row["reviewed_status"]
        for row in read_tables(sample)["lab_text_labels"]
    }
    holdout = [row for row in rows if row.row_kind == "held_out"]
    assert sorted(row.label_id for row in holdout) == sorted(
        label_id for label_id in labels if label_id % 5 == 0
    )
    assert all(
        row.predicted_status in labels.values() and 0 <= row.confidence <= 1
        for row in rows
    )
    assert len({row[2:] for row in rows}) == len({row[2:4] for row in rows})

    scores = spark.read.csv(
        f"{tmp_path}/held_out_scores", header=True, inferSchema=True
    ).first()
    assert scores.model_accuracy == pytest.approx(
        mean(labels[row.label_id] == row.predicted_status for row in holdout)
    )
    assert 1 - scores.model_accuracy <= (1 - scores.keyword_accuracy) / 2
    reloaded_model = LabTextModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        reloaded_model.predict(predictions_df.drop("predicted_status", "confidence")),
        rows,
    )


@pytest.mark.parametrize("statuses", [["Negative"], ["Negative", "Positive"]])
def test_lab_text_model_handles_few_classes_and_edge_case_text(spark, statuses):
    text_schema = schema("resulted_org results reviewed_status")
    train_rows = [
        {"resulted_org": status.upper(), "reviewed_status": status}
        for status in statuses * 5
    ]
    edge_cases = [
        {},
        {"resulted_org": ""},
        {"results": "😀\n" * 5000 + statuses[-1].upper()},
    ]
    predictions = (
        LabTextModel.fit(make_df(spark, text_schema, train_rows))
        .predict(make_df(spark, text_schema, edge_cases))
        .collect()
    )
    assert all(
        row.predicted_status in statuses and 0.5 <= row.confidence <= 1
        for row in predictions
    )
    assert predictions[-1].predicted_status == statuses[-1]


def test_match_model_halves_exact_match_error_rate(spark, sample, tmp_path):
    pairs = queries.person_match_model(spark, sample, str(tmp_path)).collect()
    errors = {
        name: sum(pair[name] != pair.same_person for pair in pairs)
        for name in ("predicted_same", "exact_match")
    }
    assert errors["predicted_same"] <= errors["exact_match"] / 2
    assert all(pair.predicted_same == (pair.match_probability >= 0.5) for pair in pairs)
    scores_df = spark.read.csv(
        f"{tmp_path}/held_out_scores", header=True, inferSchema=True
    )
    assert dict(scores_df.select("method", "n_errors").collect()) == errors

    labels_df = Tables(spark, sample)["match_labels"].filter(
        queries.held_out("pair_id")
    )
    swapped_cols = {
        f"{field}_{side}": (
            col(f"{field}_{other}") if field == "dob" else lower(f"{field}_{other}")
        )
        for field in person_match.MATCH_FIELDS
        for side, other in ("ab", "ba")
    }
    rescored_df = person_match.score(
        LogisticModel.load(spark, f"{tmp_path}/model"),
        labels_df.withColumns(swapped_cols),
    )
    assert_same_rows(
        rescored_df.select("pair_id", "match_probability"),
        [(p.pair_id, p.match_probability) for p in pairs],
    )


def test_triage_model_beats_the_base_rate(spark, sample, tmp_path):
    rows = queries.address_triage_model(spark, sample, str(tmp_path)).collect()
    base_rate = mean(row.is_resident for row in rows if row.used_for == "training")
    holdout = [row for row in rows if row.used_for == "held_out"]
    brier_score = mean(
        (row.resident_probability - row.is_resident) ** 2 for row in holdout
    )
    assert brier_score < mean((base_rate - row.is_resident) ** 2 for row in holdout) / 2
    unlabelled = [
        (row.screening_id, row.resident_probability)
        for row in rows
        if row.is_resident is None
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/queue"), unlabelled)


@pytest.mark.parametrize(
    ("query", "table", "id_column", "spoiled", "prediction"),
    [
        (
            queries.lab_text_model,
            "lab_text_labels",
            "label_id",
            {"reviewed_status": "Spoiled"},
            "confidence",
        ),
        (
            queries.person_match_model,
            "match_labels",
            "pair_id",
            {"same_person": True},
            "match_probability",
        ),
        (
            queries.address_triage_model,
            "address_reviews",
            "review_id",
            {"is_resident": True},
            "resident_probability",
        ),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, sample, tmp_path, query, table, id_column, spoiled, prediction
):
    tables = read_tables(sample)
    tables[table] = [
        row | spoiled if row[id_column] % 5 == 0 else row for row in tables[table]
    ]

    def get_predictions(tables_dir):
        return sorted(row[prediction] for row in query(spark, tables_dir).collect())

    corrupted_dir = write_tables(tmp_path, **tables)
    before, after = run_concurrently(
        spark, lambda: get_predictions(sample), lambda: get_predictions(corrupted_dir)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_clusters_unknown_wordings_into_families(spark):
    classified = {
        "Target 1 positive": 30,
        "N gene positive": 30,
        "Target 2 negative": 40,
        "N gene negative": 40,
    }
    families = {
        "ABSENT": {
            "TARGET 1 ABSENT": 20,
            "N GENE ABSENT": 20,
            "N GENE ABSNET": 1,
            "TARGET 2 ABSENT (RUN 77)": 1,
        },
        "REACTIVE": {
            "REACTIVE": 50,
            "REACTIV": 2,
            "THE TUBE WAS COLD. REACTIVE.\nWARD TOLD BY PHONE": 1,
        },
        "NON REACTIVE": {"NON-REACTIVE": 6, "NON  REACTIVE": 1},
        "UNREACTIVE": {"UNREACTIVE": 1},
        "(NO WORDS)": {"---": 1, "12": 1},
    }
    counts = classified | {
        wording: n for members in families.values() for wording, n in members.items()
    }
    reports = [{}] + [
        {"resulted_organism": wording}
        for wording, n in counts.items()
        for _ in range(n)
    ]
    families_df = unknown_wording_families(
        clean_labs(make_df(spark, "labs_raw", reports))
    )
    expected = [
        (family, wording, n, len(members), sum(members.values()))
        for family, members in families.items()
        for wording, n in members.items()
    ]
    assert_same_rows(
        families_df.select(
            "family", "wording", "n_rows", "family_wordings", "family_rows"
        ),
        expected,
    )


def test_opposite_results_never_share_a_family(spark):
    opposites = [
        ("SARS-COV-2 (+)", "SARS-COV-2 (-)"),
        ("RESULT (SEEN IN 2 RUNS)", "RESULT (NOT SEEN IN 2 RUNS)"),
        ("REACTIVE", "N/REACTIVE"),
    ]
    counts = {"N gene positive": 30, "N gene negative": 30} | {
        w: n for pair in opposites for w, n in zip(pair, (20, 1))
    }
    reports = [
        {"resulted_organism": wording}
        for wording, n in counts.items()
        for _ in range(n)
    ]
    families_df = unknown_wording_families(
        clean_labs(make_df(spark, "labs_raw", reports))
    )
    assert len({row.family for row in families_df.collect()}) == 6


def test_family_status_is_inferred_from_name_or_cooccurring_text(spark):
    texts = [("Absent", "Negative")] * 2 + [
        ("Absent", "Pos"),
        ("See note", "Final"),
        (None, "Neg"),
        ("Other", None),
    ]
    labs_df = make_df(
        spark,
        "labs_raw",
        [{"resulted_organism": organism, "results": text} for organism, text in texts],
    )
    suggested = dict(
        unknown_wording_families(clean_labs(labs_df))
        .select("family", "suggested_status")
        .collect()
    )
    assert suggested == {
        "ABSENT": "Negative",
        "SEE NOTE": "Unknown",
        "NEG": "Negative",
        "OTHER": "Unknown",
    }


def test_family_statuses_match_unseen_labels(spark, sample):
    members = queries.unknown_text_groups(spark, sample).collect()
    assert len({row.family for row in members}) < len(members) / 4
    suggested = {row.wording: row.suggested_status for row in members}
    labels = classify_lab_text(Tables(spark, sample)["lab_text_labels"]).collect()
    eval_labels = [
        label
        for label in labels
        if label.lab_status == "Unknown" and label.resulted_org in suggested
    ]
    assert (
        mean(
            suggested[label.resulted_org] == label.reviewed_status
            for label in eval_labels
        )
        > 0.9
    )


def test_identity_resolution_merges_variants_but_not_relatives(spark, sample):
    dob = date(1980, 1, 2)
    unknown_dob = date(1900, 1, 1)
    columns = (
        "incident_id",
        "first_name",
        "last_name",
        "dob",
        "address",
        "zip",
        "case_status",
    )
    rows = [
        (1, "MARILDA", "ASHWORTH", dob, "12 Oak St", "01001", "Negative"),
        (2, "MARLIDA", "ASHWORTH", dob, "12 OAK ST", "01001", "Positive"),
        (3, "MARILDA", "BIRCHLEY", dob, "12 Oak St.", "01001-1234", "Negative"),
        (4, "MARILDA", "ASHWORTH", unknown_dob, "12 Oak St", "1001", "Invalid"),
        (5, "TOBIAS", "ASHWORTH", dob, "12 Oak St", "01001", "Negative"),
        (6, "MARILDA", "ASHWORTH", date(1951, 7, 19), "9 Elm Rd", "01002", "Negative"),
        (7, "UNKNOWN", "PATIENT", unknown_dob, "Unknown", None, "Positive"),
        (8, "UNKNOWN", "PATIENT", unknown_dob, None, None, "Positive"),
        (9, "?", None, unknown_dob, None, None, "Unknown"),
    ]
    records_df = make_df(
        spark, RECORDS, [dict(zip(columns, row)) for row in rows]
    ).withColumn("n_records", lit(1))
    line_list_df = probabilistic_line_list(
        records_df, person_match.train(Tables(spark, sample)["match_labels"])
    )
    assert dict(line_list_df.select("incident_id", "n_spellings").collect()) == {
        2: 4,
        5: 1,
        6: 1,
        7: 1,
        8: 1,
        9: 1,
    }


def test_positive_screening_is_linked_despite_name_typo(spark, sample, tmp_path):
    people = [
        ("Marilda", "Marilda", "Ashworth", 1980, "12 Oak St"),
        ("Tobias", "Tobais", "Birchley", 1951, "9 Elm Rd"),
    ]
    registry, screening = [], []
    for incident_id, (first, screening_first, last, year, street) in enumerate(people):
        person = {
            "first_name": first,
            "last_name": last,
            "dob": f"1/2/{year}",
            "address": street,
            "zip": "01001",
        }
        registry.append(
            {
                "incident_id": incident_id,
                "dis_short": "NCOV2019",
                "r_status": "Not A Case",
                **person,
            }
        )
        customer = {
            "first_name": screening_first,
            "last_name": last,
            "birth_date": f"{year}-01-02",
            "address_line": street,
        }
        test_result = {
            "customer_address_city": "Alder",
            "zipcode": "01001",
            "cov2_result": "POSITIVE",
        }
        screening.append(
            test_result
            | {f"customer_{name}": value for name, value in customer.items()}
        )
    tables_dir = write_tables(
        tmp_path,
        registry_raw=registry,
        screening_raw=screening,
        area_cities=[{"city": "ALDER"}],
        area_zips=[{"zipcode": "01001"}],
        match_labels=read_tables(sample)["match_labels"],
    )
    assert_same_rows(
        identity.probabilistic_line_list(spark, tables_dir).select("final_stat"),
        [("Positive",)] * 2,
    )


def test_identity_resolution_has_high_precision_on_held_out_pairs(spark, sample):
    pairs_df = Tables(spark, sample)["match_labels"]
    side_dfs = (
        pairs_df.filter(queries.held_out("pair_id")).selectExpr(
            *(
                "pair_id",
                "same_person",
                f"2 * pair_id + {offset} AS incident_id",
                "string(NULL) AS screening_id",
            ),
            *(
                f"upper({name}_{side}) AS {name}"
                for name in ("first_name", "last_name", "address", "zip")
            ),
            f"coalesce(dob_{side}, DATE '1900-01-01') AS dob",
        )
        for offset, side in enumerate("ab")
    )
    records_df = reduce(DataFrame.union, side_dfs).withColumn("node", person_node_id())
    roots = dict(
        match_nodes(
            records_df,
            person_match.train(pairs_df.filter(~queries.held_out("pair_id"))),
        ).collect()
    )
    labelled_pairs = (
        records_df.groupBy("pair_id", "same_person").agg(collect_list("node")).collect()
    )
    merged_labels = [
        same_person
        for _, same_person, (a, b) in labelled_pairs
        if roots.get(a, a) == roots.get(b, b)
    ]
    assert len(merged_labels) > 30 and mean(merged_labels) > 0.9


def test_identity_resolution_has_high_recall_on_unseen_person_ids(spark, sample):
    registry_df = clean_registry(spark, sample).dropna(
        subset=["first_name", "person_id"]
    )
    records_df = registry_df.withColumn(
        "screening_id", lit(None).cast("string")
    ).withColumn("node", person_node_id())
    roots = dict(
        match_nodes(
            records_df, person_match.train(Tables(spark, sample)["match_labels"])
        ).collect()
    )
    aliases = [
        row[1]
        for row in records_df.groupBy("person_id").agg(collect_set("node")).collect()
    ]
    match_flags = [
        roots.get(a, a) == roots.get(b, b)
        for nodes in aliases
        for a, b in combinations(nodes, 2)
    ]
    assert len(match_flags) > 100
    assert mean(match_flags) > 0.85


def test_probabilistic_line_list_merge_rate_is_within_bounds(spark, sample):
    resolved = identity.probabilistic_line_list(spark, sample).collect()
    assert len({row.identity_id for row in resolved}) == len(resolved)
    assert 0.85 < len(resolved) / line_list(spark, sample).count() < 0.99
    assert max(row.n_spellings for row in resolved) < 15
