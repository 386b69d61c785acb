"""Match URLs against robots.txt rules at a cost that does not grow with the number of rules.

Most files have only a few rules. These are stored inline with their origin, and each URL is tested against all of
them. The rules of larger files are indexed by *anchors*, substrings that every matching URL must contain:

- A literal rule's anchor is its whole pattern. Each URL is probed by its prefixes, using only the anchor lengths that
  occur for its origin, and the longest match wins. This is hash-based longest-prefix matching.
- Wildcard rules often share a prefix, as in ``/*?session=7``. Each is indexed by the least frequent of its prefix and
  the character *n-grams* of the rest of its pattern, and each URL is probed by its n-grams of the same sizes.

A URL therefore needs at most a few lookups per character and is tested only against the candidate rules they return.
There are no false negatives.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from adsift.functions.expressions import bind
from adsift.functions.robots import find_matching_rule
from adsift.functions.urls import extract_origin, extract_path_and_query
from adsift.operators.joins import lookup_join, ensure_size_estimate
from adsift.sources.storage import materialize

# Files with more rules are indexed. An index lookup costs about as much as testing a URL against twice this many rules.
INLINE_RULES = 256

_NGRAM_SIZE = 8


class RobotsIndex:
    """A reusable index of the robots.txt ``rules`` of each ``origin``, for matching URLs."""

    def __init__(self, rules: DataFrame):
        self._rules = ensure_size_estimate(rules)
        self._long_files = self._rules.filter(F.size("rules") > INLINE_RULES)

    @cached_property
    def origins(self) -> DataFrame:
        """Per-origin lookup table with either the inline ``rules`` or, for indexed origins, the anchor lengths."""
        if self._filed is None:
            return self._rules
        anchor_sizes = self._filed.groupBy("origin").agg(
            collect_set(when(~col("is_gram"), length("text"))).alias("prefix_sizes"),
            collect_set(when(col("is_gram"), length("text"))).alias("gram_sizes"),
        )
        inline_rules = self._rules.filter(F.size("rules") <= INLINE_RULES)
        return materialize(
            inline_rules.unionByName(anchor_sizes, allowMissingColumns=True)
        )

    def decide(
        self, df: DataFrame, hot_origins: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Add ``deciding``: the highest-precedence rule (``pattern``, ``allow``) matching ``url_key``, or null."""
        with_origin = df.withColumn("origin", extract_origin("url_key"))
        matched = lookup_join(with_origin, self.origins, "origin", hot_keys=hot_origins)
        inline_match = bind(
            extract_path_and_query("url_key"),
            lambda path: find_matching_rule("rules", path),
        )
        matched = matched.withColumn("deciding", inline_match).drop("rules")
        if self._filed is not None:
            matched = materialize(matched)
            matched = lookup_join(
                matched, materialize(self._prevailing(matched)), "url_key"
            )
            matched = matched.withColumn("deciding", coalesce("deciding", "prevailing"))
        return matched.select(*df.columns, "deciding")

    def mark(
        self, df: DataFrame, hot_origins: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Add ``permitted``: whether the origin's rules allow a crawler to request the row's ``url_key``."""
        permitted = coalesce("deciding.allow", lit(True))
        return (
            self.decide(df, hot_origins)
            .withColumn("permitted", permitted)
            .drop("deciding")
        )

    def candidates(self, urls: DataFrame) -> DataFrame:
        """Return ``url_key``, ``path`` and candidate ``rules`` per matched anchor, for URLs joined to ``origins``."""
        path = col("path")

        def hash_ngrams(size: Column) -> Column:
            return transform(
                _char_ngrams(path, size), lambda ngram: _anchor_hash(lit(True), ngram)
            )

        valid_sizes = F.filter("prefix_sizes", lambda size: size <= length(path))
        prefix_hashes = transform(
            valid_sizes, lambda size: _anchor_hash(lit(False), left(path, size))
        )
        anchors = concat(prefix_hashes, flatten(transform("gram_sizes", hash_ngrams)))
        indexed = urls.filter(isnotnull("prefix_sizes")).withColumn(
            "path", extract_path_and_query("url_key")
        )
        probes = indexed.select(
            "url_key", "origin", "path", explode(anchors).alias("anchor")
        )
        hits = lookup_join(probes, self._entries, "anchor", "inner")
        # Anchors are hashed, so a collision can return rules from another origin.
        same_origin_rules = F.filter(
            "filed", lambda entry: entry.origin == col("origin")
        ).rule
        return hits.select("url_key", "path", same_origin_rules.alias("rules"))

    def _prevailing(self, urls: DataFrame) -> DataFrame:
        matches = self.candidates(urls).select(
            "url_key", find_matching_rule("rules", col("path")).alias("rule")
        )
        return matches.groupBy("url_key").agg(F.min("rule").alias("prevailing"))

    @cached_property
    def _entries(self) -> DataFrame:
        """Inverted index from each ``anchor`` hash to its rules (``filed``), sorted by precedence."""
        by_anchor = self._filed.groupBy(
            _anchor_hash(col("is_gram"), col("text")).alias("anchor")
        )
        return materialize(
            by_anchor.agg(
                sort_array(collect_list(struct("rule", "origin"))).alias("filed")
            )
        )

    @cached_property
    def _filed(self) -> DataFrame | None:
        """Each indexed ``rule`` with its anchor's ``origin``, ``is_gram`` and ``text``; None if no file is indexed."""
        if self._long_files.isEmpty():
            return None

        def make_anchor(is_gram: bool, text: Column) -> Column:
            return struct(lit(is_gram).alias("is_gram"), text.alias("text"))

        tail_literals = regexp_extract_all(
            regexp_replace("rule.pattern", "[$]$", ""), lit("[*]([^*]+)"), 1
        )
        ngrams = flatten(
            transform(tail_literals, lambda text: _char_ngrams(text, lit(_NGRAM_SIZE)))
        )
        prefix_anchor = make_anchor(False, col("rule.head"))
        anchors = array_prepend(
            transform(ngrams, lambda ngram: make_anchor(True, ngram)), prefix_anchor
        )
        rules = self._long_files.select("origin", explode("rules").alias("rule"))
        candidates = rules.select("origin", "rule", inline(anchors))
        counted = candidates.withColumn(
            "uses", count("*").over(Window.partitionBy("origin", "is_gram", "text"))
        )
        rarest_anchor = F.min(struct("uses", "is_gram", "text")).alias("anchor")
        return materialize(
            counted.groupBy("origin", "rule")
            .agg(rarest_anchor)
            .select("origin", "rule", "anchor.*")
        )


def _anchor_hash(is_gram: Column, text: Column) -> Column:
    return xxhash64("origin", is_gram, text)


def _char_ngrams(text: Column, size: Column) -> Column:
    """Return all substrings of length ``size``, or just the text itself if it is shorter."""
    starts = sequence(lit(1), greatest(length(text) - size + 1, lit(1)))
    return transform(starts, lambda start: substr(text, start, size))
