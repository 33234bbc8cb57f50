"""Group equivalent unclassified lab wordings into families, so that one new rule covers each family.

No labels or dictionary are required. Three kinds of variation are inferred from the reports and
removed in order: remarks around the finding, typos, and neutral words that only
name the assay.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from epitally.audits.recoding import lab_recode_audit
from epitally.functions.status import LAB_TEXT_COLUMNS, lab_status
from epitally.functions.text import normalize_result_text
from epitally.operators.joins import lookup_join
from epitally.operators.near import fuzzy_join
from epitally.operators.ranking import first_per_group
from epitally.rules import DEFAULT_RULES, NEGATIVE, POSITIVE, UNKNOWN, CaseRules
from epitally.sources.storage import checkpointed

# These invert a finding, so the words are never dropped and the prefixes are never treated as typos.
NEGATIONS = ("NO", "NOT", "NON", "NONE")
SIGNS = ("+", "-")
NEGATING_PREFIXES = ("UN", "IN", "AB", "NO")

# A typo correction must be at least this many times as frequent as the phrase it replaces.
_TYPO_RATIO = 5

# A word is neutral if its relative frequencies in positive and negative reports are within this ratio.
_NEUTRAL_RATIO = 8

# Match a parenthesised number after at most one word, such as '(RUN 12)', and the 'N/' in 'N/REACTIVE'.
_NUMBERED_TAG = r"\(\s*\p{L}*[\s#:.=]*[0-9][0-9A-Z.-]*\s*\)"
_SHORT_NEGATION = r"(?<!\p{L})N/(?=\p{L}{2})"


def _normalize_phrase(text: Column | str) -> Column:
    """Normalize text to words and signs, removing numbered tags and expanding 'N/' to 'NON'."""
    return normalize_result_text(
        regexp_replace(
            regexp_replace(text, _NUMBERED_TAG, " "), _SHORT_NEGATION, "NON "
        )
    )


def unknown_wording_families(
    labs: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unclassified wording, with its `family` and that family's size.

    The family name consists of the informative words and is the phrase to write a rule for.
    `suggested_status` is the status for that rule, where it can be inferred from the reports.
    """
    reports = lab_recode_audit(labs).withColumn(
        "wording", coalesce("resulted_org", "results")
    )
    reports = checkpointed(
        reports.withColumn("phrase", _normalize_phrase("wording"))
    ).filter("wording IS NOT NULL")
    phrase_counts = reports.groupBy("phrase").agg(F.sum("n_rows").alias("uses"))
    unknown = reports.filter(col("lab_status") == UNKNOWN)

    findings = checkpointed(
        _extract_findings(
            unknown.groupBy("wording").agg(F.sum("n_rows").alias("n_rows")),
            phrase_counts,
        )
    )
    family_names = _assign_family_names(
        checkpointed(_correct_typos(findings, phrase_counts)),
        _find_neutral_words(reports, rules),
    )
    members = checkpointed(
        lookup_join(findings, family_names, ["phrase"]).select(
            "family", "wording", "n_rows"
        )
    )

    size_aggs = count("*").alias("family_wordings"), F.sum("n_rows").alias(
        "family_rows"
    )
    families = members.groupBy("family").agg(*size_aggs)
    family_reports = lookup_join(
        unknown, members.select("wording", "family"), ["wording"]
    )
    return lookup_join(
        members, _with_suggestions(families, family_reports, rules), ["family"]
    )


def _with_suggestions(
    families: DataFrame, reports: DataFrame, rules: CaseRules
) -> DataFrame:
    """Add `suggested_status` by classifying the family name, falling back to the most common status of its `results`."""

    def classify_as_organism(
        df: DataFrame, text_col: str, status_col: str
    ) -> DataFrame:
        lab_text_cols = {
            "resulted_org": col(text_col),
            "results": lit(None).cast("string"),
        }
        return (
            df.withColumns(lab_text_cols)
            .withColumn(status_col, lab_status(rules.lab_keywords))
            .drop(*lab_text_cols)
        )

    classified_results = classify_as_organism(
        reports.dropna(subset=LAB_TEXT_COLUMNS), "results", "by_results"
    )
    votes = classified_results.groupBy("family", "by_results").agg(
        F.sum("n_rows").alias("votes")
    )
    top_statuses = first_per_group(votes, ["family"], [desc("votes"), "by_results"])
    suggestion = coalesce(
        nullif(col("by_name"), lit(UNKNOWN)), "by_results", lit(UNKNOWN)
    )
    classified_families = classify_as_organism(families, "family", "by_name").join(
        top_statuses, "family", "left"
    )
    return classified_families.select(
        *families.columns, suggestion.alias("suggested_status")
    )


def _extract_findings(wordings: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Extract as `phrase` the sentence of each wording that occurs most often as a complete report."""
    wordings = _with_text_id(wordings.select("wording", "n_rows"), "wording")
    sentences = wordings.select(
        "text_id", posexplode(split("wording", r"\.\s+|\n")).alias("place", "sentence")
    )
    scored = lookup_join(
        sentences.withColumn("phrase", _normalize_phrase("sentence")),
        phrase_counts,
        ["phrase"],
    )
    top_sentences = first_per_group(
        scored, ["text_id"], [col("phrase") == "", desc_nulls_last("uses"), "place"]
    )
    return wordings.join(top_sentences, "text_id").selectExpr(
        "wording", "n_rows", "phrase", "coalesce(uses, 1) AS uses"
    )


def _with_text_id(df: DataFrame, text_col: str) -> DataFrame:
    """Add a hash key, `text_id`, to avoid copying a long text to every exploded row."""
    return df.withColumn("text_id", md5(text_col))


def _correct_typos(findings: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Map each distinct `phrase` to `meant`: the closest much more frequent phrase, or itself if there is none."""
    phrases = findings.selectExpr("phrase AS text", "uses").distinct()
    frequent_phrases = phrase_counts.filter(col("uses") >= _TYPO_RATIO).selectExpr(
        "phrase AS text", "uses"
    )
    prefix_pattern = rf"\b(?:{'|'.join(NEGATING_PREFIXES)})"
    is_negation = (regexp_replace("text", prefix_pattern, "") == col("other_text")) | (
        regexp_replace("other_text", prefix_pattern, "") == col("text")
    )
    words = split("text", " ")
    other_words = split("other_text", " ")
    left_only = array_except(words, other_words)
    right_only = array_except(other_words, words)
    word_added = least(size(left_only), size(right_only)) == 0
    sign_changed = arrays_overlap(concat(left_only, right_only), lit(list(SIGNS)))
    candidates = (
        fuzzy_join(phrases, frequent_phrases)
        .filter(
            f"other_uses >= {_TYPO_RATIO} * uses AND distance * 2 < length(other_text)"
        )
        .filter(~(is_negation | word_added | sign_changed))
    )
    closest = first_per_group(
        candidates, ["text"], ["distance", desc("other_uses"), "other_text"]
    )
    return phrases.join(
        closest.select("text", "other_text"), "text", "left"
    ).selectExpr("text AS phrase", "coalesce(other_text, text) AS meant")


def _find_neutral_words(wordings: DataFrame, rules: CaseRules) -> DataFrame:
    """Find words common to positive and negative reports, excluding negations, signs and rule keywords."""
    rule_words = {
        word for rule in rules.lab_keywords for word in re.findall(r"\w+", rule.phrase)
    }

    def relative_frequency(status: str) -> Column:
        report_count = F.sum(when(col("lab_status") == status, col("n_rows")))
        return report_count / wordings.select(report_count).scalar()

    return (
        wordings.withColumn("word", explode(array_distinct(split("phrase", " "))))
        .filter(~col("word").isin(*rule_words, *NEGATIONS, *SIGNS))
        .groupBy("word")
        .agg(
            (relative_frequency(POSITIVE) / relative_frequency(NEGATIVE)).alias(
                "leaning"
            )
        )
        .filter(col("leaning").between(1 / _NEUTRAL_RATIO, _NEUTRAL_RATIO))
        .select("word")
    )


def _assign_family_names(phrases: DataFrame, neutral_words: DataFrame) -> DataFrame:
    """Map each `phrase` to a `family`: its corrected text, with neutral words removed unless no others remain."""
    phrases = _with_text_id(phrases, "phrase")
    words = phrases.select(
        "text_id", posexplode(split("meant", " ")).alias("place", "word")
    )
    core_phrases = (
        lookup_join(words, neutral_words, ["word"], "anti")
        .groupBy("text_id")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], " "
            ).alias("core")
        )
    )
    return phrases.join(core_phrases, "text_id", "left").selectExpr(
        "phrase",
        "coalesce(nullif(core, ''), nullif(meant, ''), '(NO WORDS)') AS family",
    )
