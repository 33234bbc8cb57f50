"""Logistic regression on boolean features, shared by the binary classifiers."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit

from epitally.sources.storage import checkpointed, write_output

# L2 regularization strength, in units of examples: it stabilizes small samples and has little effect on large ones.
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class LogisticModel:
    """Binary classifier with a log-odds weight per feature. Scoring is a cheap, native Spark SQL expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, features: list[str], label: str) -> Self:
        """Fit a model that predicts the boolean `label` from boolean `features`. Null features count as false.

        Examples are first aggregated into counts per feature pattern, so training iterations never rescan the input.
        """
        pattern = expr(
            f"array({', '.join(f'double({name} IS TRUE)' for name in features)}) AS pattern"
        )
        # One all-zero example per class keeps the fit well defined when a class is missing or the input is empty.
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)), col("id").cast("double")
        )
        pattern_counts = (
            examples.select(pattern, col(label).cast("double").alias("label"))
            .union(pseudo_examples)
            .groupBy("pattern", "label")
            .count()
            .withColumn("features", array_to_vector("pattern"))
            .transform(checkpointed)
        )
        n_examples = pattern_counts.agg(F.sum("count")).first()[0]
        model = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / n_examples,
            standardization=False,
            tol=1e-4,
        ).fit(pattern_counts)
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (
            f"if({name}, {weight!r}D, 0D)" for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")

    def save(self, spark: SparkSession, path: str) -> None:
        json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(self))))
        write_output(spark, path, json_df.write.text)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(spark.read.text(path).first().value))
