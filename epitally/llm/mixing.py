"""Mix data sources according to target weights, with word-level precision.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder, its documents
are range-sorted by a seeded hash key and taken until their cumulative size reaches the budget. A mix therefore
reduces to one cutoff per source, and the document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epitally.llm.columns import NOT_SPACE, SPACE, text_or_empty, words
from epitally.llm.workspace import materialize
from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed


@dataclass(frozen=True)
class SourceMix:
    """A data mixture with `scale` times the corpus word count, allocated to sources by weight.

    `weights` maps sources to weights; unlisted sources get zero. If it is a sequence, the weights are assigned
    round-robin to the sources in sorted order, nulls last. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed to the other sources by weight.

    Null is treated as a regular source. A null or empty text has size 0 and is excluded from the mix. Rows with the
    same id, source and text are sampled together; at the cutoff they split the remaining budget equally, rounded down.
    The mix depends only on the rows and `seed`, not on row order or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and no weight, scale or number of epochs may be negative."
            )

    def allocation(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `size`, per-source `source_size` and `target`, total words `taken`, and source."""
        sizes = self._sizes(docs)
        last_epoch_words = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN cut_words ELSE 0 END"
        return lookup_join(sizes, self._cuts(sizes), ["source"]).select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            expr(f"epochs * size + {last_epoch_words} AS taken"),
            col("source").alias(self.source_column),
        )

    def mixed(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per epoch that includes it, truncating the text of the row at the cutoff."""
        keyed = docs.select(
            struct("*").alias("doc"), self.source_column, self._key()
        ).toDF("doc", "source", "key")
        text = col("doc")[self.text_column]
        n_repeats = expr(
            "epochs + int(key < cut_key OR key = cut_key AND cut_words > 0)"
        )
        truncated_text = array_join(
            F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, "cut_words"), ""
        )
        output_text = when(
            expr("key = cut_key AND epoch > epochs"), truncated_text
        ).otherwise(text)
        return (
            lookup_join(keyed, self._cuts(self._sizes(docs)), ["source"])
            .filter(text.rlike(NOT_SPACE) & (n_repeats > 0))
            .withColumn("epoch", explode(sequence(lit(1), n_repeats)))
            .select(
                col("doc").withField(f"`{self.text_column}`", output_text).alias("doc")
            )
            .select("doc.*")
        )

    def _key(self) -> Column:
        return xxhash64(lit(self.seed), self.id_column, self.text_column)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = size(words(text_or_empty(self.text_column))).cast("long")
        sizes = docs.select(self.id_column, self.source_column, self._key(), word_count)
        return checkpointed(sizes.toDF("id", "source", "key", "size"))

    def _cuts(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's full `epochs` and partial-epoch cutoff: `cut_words` words into the row at `cut_key`."""
        budgets = self._targets(sizes).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        sizes_by_key = sizes.groupBy("source", "key").agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
        cumulative_sizes = with_prefix_sums(
            sizes_by_key, ["source"], [col("key")], ["size"]
        )
        cutoffs = (
            lookup_join(
                cumulative_sizes, budgets.select("source", "rest"), ["source"], "inner"
            )
            .filter("size_before <= rest AND rest < size_before + size")
            .selectExpr(
                "source",
                "key AS cut_key",
                "int((rest - size_before) div copies) AS cut_words",
            )
        )
        return materialize(lookup_join(budgets, cutoffs, ["source"]), "mix-cuts")

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's `source_size` and allocate its `target` word count by water-filling.

        Sources saturate in order of capacity per unit weight. The remaining words per unit of remaining weight
        increase while sources saturate and decrease afterwards, so the maximum is the final water level.
        """
        sources = self._weighted(
            checkpointed(
                sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        sources = sources.withColumn("capacity", col("source_size") * self.max_epochs)
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        saturation_order = [expr("capacity / weight")]
        cumulative = with_prefix_sums(
            sources.filter("weight > 0"), [], saturation_order, ["capacity", "weight"]
        )
        words_left = float(self.scale * (total_words or 0)) - col("capacity_before")
        level = cumulative.agg(
            F.max(try_divide(words_left, (total_weight or 0) - col("weight_before")))
        ).first()[0]
        target = least(col("capacity").cast("double"), col("weight") * (level or 0.0))
        return materialize(
            sources.select("source", "source_size", target.alias("target")),
            "mix-targets",
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            cases = (
                when(col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
        ranked = with_prefix_sums(
            sources.withColumn("one", lit(1)), [], [asc_nulls_last("source")], ["one"]
        )
        weight_index = (col("one_before") % len(self.weights)).cast("int")
        weight = get(lit([float(weight) for weight in self.weights]), weight_index)
        return checkpointed(
            ranked.select("source", "source_size", weight.alias("weight"))
        )


def with_prefix_sums(
    df: DataFrame, keys: list[str], order: list[Column], value_columns: list[str]
) -> DataFrame:
    """Add `<column>_before`, the exclusive prefix sum of each of `value_columns`, grouped by `keys`.

    Range partitioning spreads even large groups across partitions. Running sums are computed within each partition,
    and only the partition totals are combined in a single task.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order).withColumn("stretch", spark_partition_id())
    )
    range_keys = [*keys, "stretch"]

    def sum_preceding(name: str, window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    across = Window.partitionBy(*keys).orderBy("stretch")
    within = Window.partitionBy(*range_keys).orderBy(*order)
    offsets = totals.select(
        *range_keys,
        *(sum_preceding(name, across).alias(f"{name}_base") for name in value_columns),
    )
    sums = (
        (col(f"{name}_base") + sum_preceding(name, within)).alias(f"{name}_before")
        for name in value_columns
    )
    return lookup_join(partitioned, offsets, range_keys).select(*df.columns, *sums)
