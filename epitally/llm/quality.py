"""Quality filters based on length, repetition and distance from per-language reference distributions.

Each text is profiled with two histograms: character classes and frequencies of the language's most common words. Each
is compared with the language's reference by Jensen-Shannon distance. The first detects excessive uppercase and symbol
noise; the second detects keyword lists and text in another language.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from epitally.llm.columns import (
    NOT_SPACE,
    array_sum,
    evaluate_once,
    row_key,
    text_or_empty,
    words,
)
from epitally.llm.workspace import materialize
from epitally.operators.filters import filter_without_pushdown
from epitally.operators.joins import lookup_join
from epitally.sources.storage import checkpointed

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3

# Uppercase, digit and sentence punctuation classes. The remaining three bins are whitespace, ordinary letters and other.
_RARE_CLASSES = (r"\p{Lu}", r"\p{N}", r"""[.,;:!?'"()\-‘’“”«»¿¡…、。，]""")
_N_CLASSES = len(_RARE_CLASSES) + 3

# The classes are nested so that the most common characters match on the first check.
_LETTERS_AND_SPACE = r"[a-z[\x20[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]]]+"


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that are short, repetitive or outliers for their language.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of them in repeated
    three-word windows. Distances range from 0 to 1 and are corrected for sampling bias at the text's length. They apply
    only to texts with at least `min_histogram_words` words in languages with at least `min_reference_documents` passing
    texts; otherwise they are null and never cause a rejection.

    Null text has no words and fails. Texts with a null language get only a character distance, measured against the
    other null-language texts. Duplicate rows get the same verdict, and long texts are evaluated in full.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.3
    max_summed_distance: float = 0.4
    common_words: int = 16
    min_histogram_words: int = 50
    min_reference_documents: int = 10
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"

    def references(self, docs: DataFrame) -> DataFrame:
        """Compute `common_words` and the mean `word_shares` and `class_shares` of passing texts for each `language`.

        Fit these references on a trusted corpus and pass them to `verdicts` or `filtered`, which otherwise fit them
        on the corpus being evaluated.
        """
        common_words = self._common_words(docs)
        return self._references(self._profiles(docs, common_words), common_words)

    def verdicts(
        self, docs: DataFrame, references: DataFrame | None = None
    ) -> DataFrame:
        """Return each row's id, `BASE_METRICS`, `base_failed`, `kept`, `character_distance` and `word_distance`."""
        verdict_columns = ("base_failed", "kept", "character_distance", "word_distance")
        return self._verdicts(docs, references).select(
            col("id").alias(self.id_column), *BASE_METRICS, *verdict_columns
        )

    def filtered(
        self, docs: DataFrame, references: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of `docs` that `verdicts` marks as `kept`."""
        rejected_keys = filter_without_pushdown(
            self._verdicts(docs, references), ~col("kept")
        ).select("key")
        keyed_docs = docs.select(struct("*").alias("doc"), self._key().alias("key"))
        return keyed_docs.join(
            materialize(rejected_keys, "rejected"), "key", "anti"
        ).select("doc.*")

    def _key(self) -> Column:
        return row_key(self.id_column, self.language_column, text=self.text_column)

    def _verdicts(self, docs: DataFrame, references: DataFrame | None) -> DataFrame:
        common_words = (
            self._common_words(docs)
            if references is None
            else references.select("language", "common_words")
        )
        profiles = self._profiles(docs, common_words)
        return self._judged(
            profiles,
            (
                self._references(profiles, common_words)
                if references is None
                else references
            ),
        )

    def _common_words(self, docs: DataFrame) -> DataFrame:
        """Return each language's top words by document frequency, counting a word once per document."""
        distinct_words = explode(array_distinct(words(lower(self.text_column))))
        doc_words = docs.select(
            col(self.language_column).alias("language"), distinct_words.alias("word")
        )
        rank = row_number().over(
            Window.partitionBy("language").orderBy(desc("count"), "word")
        )
        top_words = (
            doc_words.groupBy("language", "word")
            .count()
            .withColumn("rank", rank)
            .filter(f"rank <= {self.common_words}")
        )
        return materialize(
            top_words.groupBy("language").agg(
                sort_array(collect_list("word")).alias("common_words")
            ),
            "words",
        )

    def _profiles(self, docs: DataFrame, common_words: DataFrame) -> DataFrame:
        """Compute each text's metrics and histograms in a single pass."""
        texts = docs.select(
            self.id_column,
            self._key(),
            self.language_column,
            text_or_empty(self.text_column),
        )
        text, rare_chars = col("text"), col("rare")
        tokenized = lookup_join(
            texts.toDF("id", "key", "language", "text"), common_words, ["language"]
        ).withColumns(
            {
                "words": words(text),
                "lines": F.filter(
                    split(text, "\n"), lambda line: line.rlike(NOT_SPACE)
                ),
                "rare": regexp_replace(text, _LETTERS_AND_SPACE, ""),
            }
        )
        # Use separate columns because Spark codegen covers array functions only outside lambdas and their arguments.
        tokenized = tokenized.withColumn(
            "codes", transform("words", lambda word: xxhash64(lower(word)))
        )
        tokenized = tokenized.withColumn("windows", _sorted_window_hashes(col("codes")))
        metrics = {
            "n_chars": length(text),
            "n_words": size("words"),
            "word_chars": length(concat_ws("", "words")),
            "n_symbols": length(rare_chars)
            - length(translate(rare_chars, _SYMBOLS, "")),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": _count_words_in_repeated_windows(
                col("words"), col("windows")
            ),
        }
        n_common = common_words.select(F.max(size("common_words"))).first()[0] or 1
        common_hashes = (
            xxhash64(get("common_words", position)) for position in range(n_common)
        )
        word_counts = array(
            *(
                size("codes") - size(array_remove("codes", word_hash))
                for word_hash in common_hashes
            )
        )
        with_metrics = tokenized.withColumns(
            {name: value.cast("long") for name, value in metrics.items()}
            | {"uses": F.slice(word_counts, 1, array_size("common_words"))}
        )
        class_counts = array(
            col("n_chars") - col("word_chars"),
            col("word_chars") - length(rare_chars),
            *(
                length(rare_chars) - length(regexp_replace(rare_chars, pattern, ""))
                for pattern in _RARE_CLASSES
            ),
        )
        base_failed_sql = f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        profiles = with_metrics.withColumn("classes", class_counts).select(
            "id",
            "key",
            "language",
            *BASE_METRICS,
            expr(base_failed_sql).alias("base_failed"),
            _to_distribution(col("classes"), col("n_chars")).alias("own_classes"),
            _to_distribution(col("uses"), col("n_words")).alias("own_words"),
        )
        return checkpointed(profiles)

    def _references(self, profiles: DataFrame, common_words: DataFrame) -> DataFrame:
        """Average the histograms of texts that pass the base rules, then recompute the means without outliers."""
        eligible = profiles.filter(
            ~col("base_failed") & (col("n_words") >= self.min_histogram_words)
        )
        inliers = filter_without_pushdown(
            self._judged(eligible, materialize(self._means(eligible), "references")),
            col("kept"),
        )
        return materialize(
            lookup_join(self._means(inliers), common_words, ["language"]), "references"
        )

    def _means(self, profiles: DataFrame) -> DataFrame:
        def average_histogram(column: str, n_bins: int) -> Column:
            return array_compact(
                array(*(avg(get(column, position)) for position in range(n_bins)))
            )

        means = profiles.groupBy("language").agg(
            F.count("*").alias("n_documents"),
            average_histogram("own_classes", _N_CLASSES).alias("class_shares"),
            average_histogram("own_words", self.common_words + 1).alias("word_shares"),
        )
        return means.filter(col("n_documents") >= self.min_reference_documents)

    def _judged(self, profiles: DataFrame, references: DataFrame) -> DataFrame:
        has_enough_words = col("n_words") >= max(self.min_histogram_words, 1)
        character_distance = bias_corrected_js_distance(
            col("own_classes"), col("class_shares"), col("word_chars")
        )
        word_distance = bias_corrected_js_distance(
            col("own_words"), col("word_shares"), col("n_words")
        )
        is_outlier = expr(
            f"character_distance > {self.max_character_distance} OR word_distance > {self.max_word_distance}"
            f" OR character_distance + word_distance > {self.max_summed_distance}"
        )
        return (
            lookup_join(profiles, references, ["language"])
            .withColumn(
                "character_distance", when(has_enough_words, character_distance)
            )
            .withColumn(
                "word_distance",
                when(has_enough_words & isnotnull("language"), word_distance),
            )
            .withColumn("kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False)))
        )


def jensen_shannon_divergence(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def compute_bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
                for prob in (p, q)
            )
            / 2
        )

    return array_sum(zip_with(first, second, compute_bin_divergence))


def bias_corrected_js_distance(
    observed: Column, reference: Column, sample_size: Column
) -> Column:
    """Return the Jensen-Shannon distance after subtracting the divergence expected by chance at `sample_size`."""
    sampling_bias = (size(reference) - 1) / (8 * math.log(2) * sample_size)
    corrected_divergence = greatest(
        jensen_shannon_divergence(observed, reference) - sampling_bias, lit(0.0)
    )
    return when(reference.isNotNull(), sqrt(corrected_divergence))


def _to_distribution(counts: Column, total: Column) -> Column:
    """Normalize `counts` by `total`, appending a bin for the remainder."""
    bins = array_append(counts.cast("array<double>"), total - array_sum(counts))
    return transform(bins, lambda count: try_divide(count, total))


def _sorted_window_hashes(word_hashes: Column) -> Column:
    """Return a sorted array with one long per window: its hash in the high 32 bits and its position in the low 32.

    Windows truncated by the end of the text have unique lengths, so they never count as repeated.
    """

    def pack_window(word_hash: Column, start: Column) -> Column:
        next_hashes = (
            get(word_hashes, start + offset) for offset in range(1, _WINDOW_WORDS)
        )
        return shiftleft(xxhash64(word_hash, *next_hashes), 32).bitwiseOR(start)

    return sort_array(transform(word_hashes, pack_window))


def _count_words_in_repeated_windows(all_words: Column, windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes equal windows adjacent. Integers sort much faster than strings, so the hashes from
    `_sorted_window_hashes` act as a prefilter, leaving only a few candidates to sort by their words.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = (get(all_words, start + offset) for offset in range(_WINDOW_WORDS))
        return struct(concat_ws(" ", *window).alias("words"), start.alias("start"))

    candidates = sort_array(
        transform(
            _keep_duplicate_prefixes(windows, lambda packed: shiftright(packed, 32)),
            unpack_window,
        )
    )
    starts = evaluate_once(
        candidates,
        lambda sorted_windows: _keep_duplicate_prefixes(
            sorted_windows, lambda window: window["words"]
        ),
    )["start"]
    covered_positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _keep_duplicate_prefixes(
    sorted_items: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Filter a sorted array to the items that share their prefix with another item."""

    def has_duplicate_prefix(item: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            prefix_fn(item) == prefix_fn(get(sorted_items, index + offset))
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    return F.filter(sorted_items, has_duplicate_prefix)
