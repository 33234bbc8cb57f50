"""Scan texts for credentials, using a random forest to filter out false positives.

Anything that could be a key or a password is a candidate. The forest is trained on manually labelled findings to
distinguish real secrets from checksums, placeholders and long identifiers. Its features include a candidate's length,
character class transitions, dictionary coverage, file path and surrounding words. The trees are compiled to SQL, so
scanning uses only built-in Spark expressions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from epitally.llm.columns import row_key, text_or_empty
from epitally.sources.storage import checkpointed

# Words that are common in identifiers and placeholders but unlikely in random keys.
DICTIONARY = """
    abstract access account admin api app application auth base buffer build cache change class client code config
    connection content context controller create data database default demo dummy enter error event example factory
    fake field file format function goes handler header here http index info insert instance item key length list
    local login manager message method model module name none null number object options pass password path
    placeholder private project provider public redacted replace request resource response result sample secret
    server service session settings source store string system table test text time token type update user util
    value version word xxx your
""".split()

# Context keywords that indicate a credential, and those that indicate a benign value with a similar format.
_SECRET_KEYWORDS = "api apikey auth authorization bearer credential key pass passwd password pwd secret token".split()
_BENIGN_KEYWORDS = "checksum commit digest etag example hash id integrity md public revision sha uuid version".split()

# Path keywords for files that tend to contain real credentials, and for those with dummy or generated strings.
_CONFIG_PATH_KEYWORDS = "cfg conf config credentials deploy env ini prod production properties secrets settings".split()
_BENIGN_PATH_KEYWORDS = "doc docs example examples fixtures lock mock readme sample spec sum test tests vendor".split()

# Match a quoted value in an assignment, the value of a password setting, or a long token that is not a plain word.
_TOKEN = "[A-Za-z0-9_+/-]"
_CANDIDATE = "|".join(
    [
        r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
        r"""(?<==)(?<=(?i:password|passwd|pwd|secret)=)[^\s"'&;]{8,}+""",
        rf"(?<!{_TOKEN})(?![A-Z]?[a-z]++(?!{_TOKEN})|[A-Z]++(?!{_TOKEN})){_TOKEN}{{16,}}+(?:==?(?![^\s,;]))?",
    ]
)
_CONTEXT_CHARS = 60


def find_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
) -> DataFrame:
    """Return one row per candidate: id, `path`, `start` and `end` (code points), `value`, and `before`/`after` context.

    Label these rows to train a `SecretForest`. Null or empty text has no candidates, and long text is scanned in full.
    Rows with the same id, path and text are deduplicated.
    """
    key = row_key(id_column, path_column, text=text_column)
    texts = docs.select(key, id_column, path_column, text_column).toDF(
        "key", "id", "path", "text"
    )
    with_values = texts.withColumn(
        "values", regexp_extract_all("text", lit(_CANDIDATE), 0)
    )
    with_gaps = with_values.withColumn(
        "gaps", explode(when(size("values") > 0, array(split("text", _CANDIDATE))))
    )
    candidates = with_gaps.select(
        "key", "id", "path", "gaps", posexplode("values").alias("number", "value")
    ).selectExpr(
        "* EXCEPT (gaps)",
        "length(gaps[number]) + length(value) AS advance",
        f"right(gaps[number], {_CONTEXT_CHARS}) AS before",
        f"left(gaps[number + 1], {_CONTEXT_CHARS}) AS after",
    )
    end = F.sum("advance").over(Window.partitionBy("key").orderBy("number"))
    with_offsets = (
        candidates.repartition("key")
        .dropDuplicates(["key", "number"])
        .withColumn("end", end)
    )
    start = (col("end") - F.length("value")).alias("start")
    return with_offsets.select(
        col("id").alias(id_column), "path", start, "end", "value", "before", "after"
    )


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as SQL expressions that each vote 1 for a secret, plus the dictionary used in training."""

    trees: Sequence[str]
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        max_findings: int = 20_000,
        n_trees: int = 21,
        max_depth: int = 8,
        dictionary: Sequence[str] = DICTIONARY,
        seed: int = 0,
    ) -> Self:
        """Train on rows with `value`, `before`, `after`, `path` and the label `is_secret`.

        At most `max_findings` distinct rows are used, sampled by hash. Rows with a null label or value are dropped.
        If no rows remain, the forest classifies every candidate as a secret.
        """
        labelled = findings.select("value", "before", "after", "path", "is_secret")
        labelled = labelled.dropna(subset=["value", "is_secret"]).distinct()
        sample = labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(
            max_findings
        )
        features = array_to_vector(array(*_build_features(dictionary).values()))
        sample = checkpointed(
            sample.select(
                features.alias("features"), expr("double(is_secret) AS label")
            )
        )
        if sample.isEmpty():
            return cls(("1.0",), dictionary)
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(sample)
        feature_names = list(_build_features(dictionary))
        trees = (
            _tree_as_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
            for tree in forest.trees
        )
        return cls(tuple(trees), dictionary)

    def judge(self, candidates: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add or replace `score` (the fraction of trees that predict a secret) and `is_secret` (`score >= min_score`)."""
        with_features = candidates.select(
            struct("*").alias("finding"),
            inline(array(struct(*_build_features(self.dictionary).values()))),
        )
        votes = aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda acc, vote: acc + vote
        )
        scored = with_features.select(
            "finding", (votes / len(self.trees)).alias("score")
        )
        score = col("score")
        finding = (
            col("finding")
            .withField("score", score)
            .withField("is_secret", score >= min_score)
        )
        return scored.select(inline(array(finding)))


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the feature columns for a candidate. A null context or path is treated as empty."""
    value, before, after, path = (
        text_or_empty(name) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def compute_coverage(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def compute_match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def count_keywords(
        keywords: Sequence[str], text: Column, last_n: int | None = None
    ) -> Column:
        normalized = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        tokens = reverse(regexp_extract_all(normalized, lit(r"\p{L}+"), 0))
        return size(
            array_intersect(
                tokens if last_n is None else F.slice(tokens, 1, last_n),
                lit(list(keywords)),
            )
        )

    longest_first = sorted((word.lower() for word in dictionary), key=len, reverse=True)
    features = {
        "length": length,
        "digit_share": compute_coverage("[0-9]"),
        "capital_share": compute_coverage("[A-Z]"),
        "sign_share": compute_coverage("[^A-Za-z0-9]"),
        "variety": size(array_distinct(split(value, ""))),
        "case_transitions": compute_match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": compute_match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": compute_match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": compute_coverage(
            "|".join(map(re.escape, longest_first)), lower(value)
        ),
        "settings_path": count_keywords(_CONFIG_PATH_KEYWORDS, path),
        "harmless_path": count_keywords(_BENIGN_PATH_KEYWORDS, path),
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "secret_words_before": count_keywords(_SECRET_KEYWORDS, before, 2),
        "harmless_words_before": count_keywords(_BENIGN_KEYWORDS, before, 2),
        "harmless_words_after": count_keywords(
            _BENIGN_KEYWORDS, substring_index(after, "\n", 1)
        ),
    }
    return {
        name: feature.cast("double").alias(name) for name, feature in features.items()
    }


def _tree_as_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile the lines of a tree's `toDebugString` to a SQL expression.

    Spark prints nodes depth first: a leaf is 'Predict: vote'; a split is 'If (test)', a branch, 'Else (...)', a branch.
    """
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_as_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_as_sql(lines, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
