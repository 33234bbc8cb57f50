"""Filter pages by URL, using a small set of host and path rules and a blocklist of any size.

The blocklist is loaded into a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007) that is broadcast to every task. The filter rules out most pages without a shuffle. Only the possible hits are
shuffled for an exact hash join with the blocklist, which removes the false positives.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from epitally.llm.columns import text_or_empty
from epitally.llm.workspace import materialize

# A Bloom filter block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters identify the traffic source rather than the page.
_TRACKING = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)="


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the text between the first :// and the path, ASCII-lowercased. Empty if `url` is null or has no ://."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, leading www, fragment, tracking parameters, index file, and repeated
    or trailing slashes, and sorts the query parameters.
    """
    host = regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "//+", "/"), r"/(?:index\.(?:html?|php))?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url_host(url) != "", concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _HOST_PATH_QUERY, group)


@dataclass(frozen=True)
class UrlFilter:
    """Filters URLs by the longest match in `rules`, falling back to the blocklist in the `url` column of `listed`.

    Among rules of equal length, block takes precedence. Null or malformed URLs match nothing and are allowed, and
    such blocklist entries are ignored. Duplicate rows each get a verdict; duplicate blocklist entries have no effect.

    The Bloom filter uses `bits_per_url` bits per blocklisted URL, capped at `max_filter_bytes` to limit the
    broadcast size. A more saturated filter sends more pages to the exact join but gives the same verdicts.
    """

    listed: DataFrame
    rules: Sequence[UrlRule] = ()
    bits_per_url: int = 16
    max_filter_bytes: int = 64 << 20
    id_column: str = "page_id"
    url_column: str = "url"

    def verdicts(self, pages: DataFrame) -> DataFrame:
        """Return each row's id, `host`, `path`, `rule`, `verdict`, `canonical_url`, `possible_hit` and `listed`."""
        output_cols = (
            "host",
            "path",
            "rule",
            "verdict",
            "canonical_url",
            "possible_hit",
            "listed",
        )
        return self._judged(pages, col(self.id_column)).select(
            col("page").alias(self.id_column), *output_cols
        )

    def allowed(self, pages: DataFrame) -> DataFrame:
        """Return the rows of `pages` whose verdict is allow."""
        return (
            self._judged(pages, struct("*"))
            .filter("verdict = 'allow'")
            .select("page.*")
        )

    def _judged(self, pages: DataFrame, payload: Column) -> DataFrame:
        blocklist = (
            self.listed.select(canonical_url(col("url")).alias("canonical_url"))
            .dropna()
            .distinct()
        )
        blocklist = materialize(blocklist, "listed-urls")
        url = col(self.url_column)
        parsed = pages.select(payload, url_host(url), url_path(url), canonical_url(url))
        probed = self._probed(
            parsed.toDF("page", "host", "path", "canonical_url"), blocklist
        )

        exact_lookup = blocklist.withColumn("listed", lit(True)).hint("shuffle_hash")
        checked_hits = probed.filter("possible_hit").join(
            exact_lookup, "canonical_url", "left"
        )
        all_pages = checked_hits.unionByName(
            probed.filter("NOT possible_hit"), allowMissingColumns=True
        )
        return all_pages.withColumn("best", self._best_rule()).withColumns(
            {
                "rule": col("best.rule"),
                "verdict": expr("coalesce(best.verdict, if(listed, 'block', 'allow'))"),
                "listed": isnotnull("listed"),
            }
        )

    def _probed(self, pages: DataFrame, blocklist: DataFrame) -> DataFrame:
        """Probe the Bloom filter and add `possible_hit`: true for all blocklisted URLs and a few false positives."""
        n_bits = min(blocklist.count() * self.bits_per_url, self.max_filter_bytes * 8)
        hash_cols = {
            "block": pmod(
                xxhash64("canonical_url"), lit(max(math.ceil(n_bits / _BLOCK_BITS), 1))
            ),
            "bits": xxhash64(lit("bits"), "canonical_url"),
        }
        masks = {
            f"word_{n}": expr(f"shiftleft(1L, int(shiftright(bits, {6 * n}) & 63))")
            for n in range(_WORDS_PER_BLOCK)
        }
        bloom = (
            blocklist.withColumns(hash_cols)
            .groupBy("block")
            .agg(*(bit_or(masks[word]).alias(word) for word in masks))
        )
        all_bits_set = reduce(
            and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        )
        is_possible_hit = coalesce(
            all_bits_set & isnotnull("canonical_url"), lit(False)
        )
        probed = pages.withColumns(hash_cols).join(broadcast(bloom), "block", "left")
        return probed.select(*pages.columns, is_possible_hit.alias("possible_hit"))

    def _best_rule(self) -> Column:
        def match_rule(rule: UrlRule) -> Column:
            host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            result = struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            )
            return when(host_matches & col("path").startswith(rule.path), result)

        ranked_rules = sorted(
            self.rules,
            key=lambda rule: (len(rule.host + rule.path), rule),
            reverse=True,
        )
        return coalesce(
            *map(match_rule, ranked_rules),
            lit(None).cast("struct<rule: string, verdict: string>"),
        )
