"""Predict lab status from free-text results, using a classifier trained on staff-labelled examples."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    when,
)

from epitally.functions.text import normalize_result_text
from epitally.rules import UNKNOWN
from epitally.sources.storage import checkpointed, save_and_reload, write_output

_N_FEATURES = 1 << 13

# L2 regularization strength, in units of examples: it stabilizes small samples and has little effect on large ones.
_PRIOR_STRENGTH = 1.0


def _with_finding_and_remark(df: DataFrame) -> DataFrame:
    """Add `finding`, the primary result text, and `remark`, the secondary text if both fields are populated."""

    def normalize(text: Column) -> Column:
        return concat_ws(
            " ", lit("^"), nullif(normalize_result_text(text), lit("")), lit("$")
        )

    has_organism = col("resulted_org") != ""
    finding = when(has_organism, col("resulted_org")).otherwise(col("results"))
    # Cleaned text is uppercase, so lowercasing the remark keeps its features separate from the finding's.
    remark = lower(when(has_organism, col("results")))
    return df.withColumns({"finding": normalize(finding), "remark": normalize(remark)})


def _with_features(texts: DataFrame) -> DataFrame:
    """Add hashed character n-gram features. N-grams tolerate typos, and longer ones span a negation and its word."""
    ngrams = [
        regexp_extract_all(column, lit(f"(?=(.{{{length}}}))"))
        for column, length in (
            ("finding", 2),
            ("finding", 3),
            ("finding", 5),
            ("remark", 4),
        )
    ]
    hashing_tf = HashingTF(
        inputCol="runs", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(texts.withColumn("runs", concat(*ngrams))).drop(
        "runs", "finding", "remark"
    )


@dataclass(frozen=True)
class LabTextModel:
    """Multinomial logistic regression over the cleaned `resulted_org` and `results`."""

    statuses: list[str]
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_statuses: int = 100) -> Self:
        """Fit to `reviewed_status`. Texts are deduplicated and weighted by count, so each is read once per iteration.

        Raises ValueError if there are more than `max_statuses` distinct labels, since the model
        grows with the number of classes and such labels are probably free text.
        """
        text_counts = checkpointed(
            _with_finding_and_remark(labelled_df)
            .groupBy("finding", "remark", "reviewed_status")
            .count()
        )
        class_counts = dict(
            text_counts.groupBy("reviewed_status").sum("count").take(max_statuses + 1)
        )
        if len(class_counts) > max_statuses:
            raise ValueError(
                f"The labels hold more than {max_statuses} different statuses."
            )
        statuses = sorted(class_counts) or [UNKNOWN]
        if not class_counts:
            placeholder_exprs = (
                "'' AS finding",
                "'' AS remark",
                f"'{UNKNOWN}' AS reviewed_status",
                "1 AS count",
            )
            text_counts = labelled_df.sparkSession.range(1).selectExpr(
                *placeholder_exprs
            )

        label = array_position(lit(statuses), col("reviewed_status")) - 1
        estimator = LogisticRegression(
            family="multinomial" if len(statuses) > 2 else "binomial",
            weightCol="count",
            regParam=_PRIOR_STRENGTH / max(sum(class_counts.values()), 1),
            standardization=False,
            maxIter=30,
        )
        return cls(
            statuses,
            estimator.fit(_with_features(text_counts).withColumn("label", label)),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_status` and its probability as `confidence`."""
        scored = self.classifier.transform(_with_features(_with_finding_and_remark(df)))
        return scored.select(
            *df.columns,
            lit(self.statuses)[col("prediction").cast("int")].alias("predicted_status"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_output(spark, f"{path}/classifier", self.classifier.save)
        statuses = spark.range(1, numPartitions=1).select(
            lit(self.statuses).alias("statuses")
        )
        save_and_reload(statuses, f"{path}/statuses")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        statuses = spark.read.parquet(f"{path}/statuses").first().statuses
        return cls(statuses, LogisticRegressionModel.load(f"{path}/classifier"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the keyword-based `lab_status` against `reviewed_status`."""
    return predictions.selectExpr(
        "count(*) AS n_rows",
        "avg(int(predicted_status = reviewed_status)) AS model_accuracy",
        "avg(int(lab_status = reviewed_status)) AS keyword_accuracy",
    )
