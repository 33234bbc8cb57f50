"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of every order. The
interpolation weights are bucketed by the longest context seen in training and the log2 of its count. They are fitted
by expectation-maximisation (EM) on leave-one-out counts: each training document is removed from the counts in turn
and predicted from the remaining documents.

All n-grams in the training documents are counted, and the counts stay distributed. Only the weights are collected.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from epitally.llm.ngrams import BLOCK_BYTES, Block, KeyRuns, WordBlocks
from epitally.llm.workspace import Workspace
from epitally.sources.storage import checkpointed

# Arbitrary 64-bit sentinel used as the end-of-text token.
_END_TOKEN = np.uint64(0x13198A2E03707344)

_BUCKETS_PER_ORDER = 64

# For EM, each estimate is quantized to this many bits as -log2 of its ratio to the token's highest estimate. This
# bounds the histogram size regardless of the number of held-out tokens. The largest value encodes zero probability.
_STEP_BITS = 5
_ZERO_STEP = (1 << _STEP_BITS) - 1
_MAX_ORDER = 8

_EM_MAX_ITERATIONS = 200
_EM_TOLERANCE = 1e-6


class ScoringResult(NamedTuple):
    """Document scores and interpolation weights (uniform first) keyed by (highest seen order, log2 context count)."""

    documents: DataFrame
    weights: dict[tuple[int, int], list[float]]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    leave_one_out: bool = False,
) -> ScoringResult:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Each text is tokenized into words, with A to Z lowercased, followed by an end token. A null or empty text has only
    the end token. The result has one row per row of `docs`, including duplicates and null ids, with the id, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under add-one
    unigrams), `score` (log10 probability under the model) and `perplexity`. With no training data, every token maps to
    the single unknown token and both scores are 0.

    A training document's own counts inflate its score. With `leave_one_out`, its `score` and `perplexity` use only the
    counts from other rows, so one threshold applies to every document and no held-out set is needed.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {_MAX_ORDER}.")
    texts = docs.select(id_column, coalesce(held_out, lit(False)), text_column).toDF(
        "id", "held_out", "text"
    )
    score_ddl = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    schema = StructType(
        [*texts.drop("text").schema.toNullable(), *StructType.fromDDL(score_ddl)]
    )

    with Workspace(docs.sparkSession) as workspace:
        blocks = WordBlocks(workspace, texts, block_bytes)
        counts = [
            blocks.count(partial(_training_counts, n=n)) for n in range(1, order + 1)
        ]
        n_tokens, n_distinct = (
            counts[0].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
        )
        model = _Model(order, n_tokens or 0, n_distinct or 0)

        histogram = blocks.apply(
            counts, model.deleted_estimates, "bucket long, steps long, tokens long"
        )
        histogram = histogram.groupBy("bucket", "steps").agg(
            F.sum("tokens").alias("tokens")
        )
        weights_df = histogram.groupBy("bucket").applyInArrow(
            lambda bins: model.learned_weights(bins),
            "bucket long, weights array<double>",
        )
        weights = dict(workspace.store(weights_df).collect())

        score_block = partial(
            model.scores, learned=weights, leave_one_out=leave_one_out
        )
        scores = workspace.store(blocks.apply(counts, score_block, schema))
        return ScoringResult(
            checkpointed(scores.withColumnRenamed("id", id_column)),
            {
                divmod(bucket, _BUCKETS_PER_ORDER): lambdas
                for bucket, lambdas in sorted(weights.items())
            },
        )


def _with_end_tokens(block: Block) -> Block:
    return Block(
        block.rows, block.lengths + 1, np.insert(block.tokens, block.ends, _END_TOKEN)
    )


def _training_mask(block: Block) -> np.ndarray:
    return np.repeat(~block.rows["held_out"].to_numpy(), block.lengths)


def _training_counts(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Count training n-grams. Held-out n-grams contribute zero but are included so their totals can be looked up."""
    block = _with_end_tokens(block)
    runs = KeyRuns(block.ngrams(n))
    return runs.keys, runs.sums(_training_mask(block))


def _ngram_counts_per_token(block: Block, totals: list[np.ndarray]) -> list[np.ndarray]:
    return [KeyRuns(block.ngrams(n)).spread(total) for n, total in enumerate(totals, 1)]


@dataclass(frozen=True)
class _Model:
    order: int
    n_tokens: int
    n_distinct: int

    def estimates(
        self, block: Block, counts: list[np.ndarray], n_tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and one row of probability estimates per order, with the uniform estimate first.

        Every word is followed by a token, so a context's count equals that of the matching (n-1)-gram. The
        start-of-text context has the same count as the end token.
        """
        n_texts = counts[0][block.ends - 1]
        contexts = [
            np.broadcast_to(n_tokens, len(block.tokens)),
            *(block.previous(c, n_texts) for c in counts[:-1]),
        ]
        estimates = np.full(
            (self.order + 1, len(block.tokens)), 1 / (self.n_distinct + 1)
        )
        buckets = np.zeros(len(block.tokens), np.int64)
        for n, (count, context_count) in enumerate(zip(counts, contexts), 1):
            estimates[n] = count / np.maximum(context_count, 1)
            np.copyto(
                buckets,
                n * _BUCKETS_PER_ORDER + np.frexp(context_count)[1] - 1,
                where=context_count > 0,
            )
        return buckets, estimates

    def estimates_from_others(
        self, block: Block, totals: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out `estimates`, excluding each token's own document from the counts."""
        is_train = _training_mask(block)
        doc_indices = block.owners
        loo_counts = []
        for n, total in enumerate(totals, 1):
            runs = KeyRuns(block.ngrams(n))
            loo_counts.append(
                runs.spread(total) - is_train * runs.counts_within(doc_indices)
            )
        return self.estimates(
            block,
            loo_counts,
            self.n_tokens - is_train * np.repeat(block.lengths, block.lengths),
        )

    def deleted_estimates(self, block: Block, totals: list[np.ndarray]) -> pa.Table:
        """Build a histogram of the training tokens' quantized leave-one-out estimates for every order."""
        block = _with_end_tokens(block)
        bin_keys, estimates = self.estimates_from_others(block, totals)
        max_estimate = estimates.max(axis=0)
        for estimate in estimates:
            quantized = np.rint(
                -np.log2(np.maximum(estimate / max_estimate, 0.5**_ZERO_STEP))
            )
            bin_keys = bin_keys << _STEP_BITS | quantized.astype(np.int64)
        bin_keys, token_counts = np.unique(
            bin_keys[_training_mask(block)], return_counts=True
        )
        buckets, steps = np.divmod(bin_keys, 1 << _STEP_BITS * (self.order + 1))
        return pa.table({"bucket": buckets, "steps": steps, "tokens": token_counts})

    def even_weights(self, bucket: int) -> np.ndarray:
        """Return uniform weights over the orders whose context was seen, and zero for the rest."""
        order_mask = np.arange(self.order + 1) <= bucket // _BUCKETS_PER_ORDER
        return order_mask / order_mask.sum()

    def learned_weights(self, bins: pa.Table) -> pa.Table:
        """Fit one bucket's weights with EM. A pseudocount of one, split evenly, keeps the weights above zero."""
        bins, bucket = bins.sort_by("steps"), bins["bucket"][0].as_py()
        steps = (
            bins["steps"].to_numpy()[:, None]
            >> _STEP_BITS * np.arange(self.order, -1, -1)
            & _ZERO_STEP
        )
        estimates = np.where(steps == _ZERO_STEP, 0, 0.5**steps)
        token_counts = bins["tokens"].to_numpy()
        weights = prior = self.even_weights(bucket)
        for _ in range(_EM_MAX_ITERATIONS):
            expected_counts = weights * (
                (token_counts / (estimates @ weights)) @ estimates
            )
            prev_weights = weights
            weights = (expected_counts + prior) / (token_counts.sum() + 1)
            if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
                break
        return pa.table({"bucket": [bucket], "weights": [weights]})

    def scores(
        self,
        block: Block,
        totals: list[np.ndarray],
        learned: dict[int, list[float]],
        leave_one_out: bool,
    ) -> pa.Table:
        block = _with_end_tokens(block)
        counts = _ngram_counts_per_token(block, totals)
        if leave_one_out:
            buckets, estimates = self.estimates_from_others(block, totals)
        else:
            buckets, estimates = self.estimates(block, counts, self.n_tokens)
        weights = np.array(
            [
                learned.get(bucket, self.even_weights(bucket))
                for bucket in range(buckets.max() + 1)
            ]
        )
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        add_one_probs = (counts[0] + 1) / (self.n_tokens + self.n_distinct + 1)
        score = np.add.reduceat(np.log10(interpolated_probs), block.starts)
        return pa.table(
            {
                "id": block.rows["id"],
                "held_out": block.rows["held_out"],
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(score), self.n_tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
                "score": score,
                "perplexity": 10 ** (-score / block.lengths),
            }
        )
