"""Evaluate candidate keyword rules against all lab reports before adopting them."""

from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    substring,
)

from epitally.audits.recoding import lab_recode_audit
from epitally.functions.status import LAB_TEXT_COLUMNS
from epitally.rules import UNKNOWN, KeywordRule

_ANCHOR_LENGTH = 3


def lab_rule_trial(labs: DataFrame, rules: DataFrame) -> DataFrame:
    """Count reports by rule set, current `lab_status` and the `trial_status` that the set would assign.

    `rules` has the fields of `KeywordRule` plus `rule_set` and `rule_id`. Within a set, the matching rule
    with the lowest id takes precedence. Rules are evaluated once per distinct result text, not per report.
    """
    matches = _match_trial_rules(lab_recode_audit(labs), rules)
    return matches.groupBy("rule_set", "lab_status", "trial_status").agg(
        F.sum("n_rows").alias("n_rows")
    )


def load_keyword_rules(
    rules: DataFrame, rule_set: str, max_rules: int = 5_000
) -> tuple[KeywordRule, ...]:
    """Load a rule set for `CaseRules.lab_keywords`.

    The rules compile into a single expression, so a set larger than `max_rules` raises `ValueError`.
    """
    rule_rows = (
        rules.filter(col("rule_set") == rule_set).orderBy("rule_id").take(max_rules + 1)
    )
    if len(rule_rows) > max_rules:
        raise ValueError(f"The set {rule_set} has more than {max_rules} rules.")
    return tuple(
        KeywordRule(*(row[field.name] for field in fields(KeywordRule)))
        for row in rule_rows
    )


def _match_trial_rules(result_texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify result texts with each rule set, testing a rule only on texts that contain its phrase's prefix."""
    # Add a fallback rule to each set so unmatched texts get Unknown. Its empty phrase matches a constant empty field.
    fallback_rules = (
        rules.select("rule_set")
        .distinct()
        .selectExpr(
            "*", "'none' AS lab_field", "'' AS phrase", f"'{UNKNOWN}' AS gives_status"
        )
    )
    anchored_rules = (
        rules.filter(col("lab_field").isin(*LAB_TEXT_COLUMNS))
        .unionByName(fallback_rules, allowMissingColumns=True)
        .withColumn("anchor", substring("phrase", 1, _ANCHOR_LENGTH))
    )
    ngrams = (
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{n}}}))"))
        for n in range(_ANCHOR_LENGTH + 1)
    )
    return (
        result_texts.selectExpr(
            "*",
            "stack(3, 'resulted_org', resulted_org, 'results', results, 'none', '') AS (lab_field, text)",
        )
        .withColumn("anchor", explode(array_distinct(concat(*ngrams))))
        .join(anchored_rules, ["lab_field", "anchor"])
        .filter("if(whole_value, text = phrase, contains(text, phrase))")
        .filter("resulted_org IS NULL OR only_without_organism IS NOT TRUE")
        .groupBy("rule_set", *result_texts.columns)
        .agg(
            expr(
                "min_by(gives_status, struct(rule_id IS NULL, rule_id)) AS trial_status"
            )
        )
    )
