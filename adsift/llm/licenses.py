"""License notice detection with an exact set-similarity join, using only DataFrame operations.

A text block matches a template if it contains a given fraction of the template's distinct words within a window
1.5 times the template's length. The join is PPJoin (Xiao et al. 2008) adapted to containment: words are sorted by
ascending document frequency, and only pairs that pass the prefix, length and positional filters are verified.
The filters produce no false negatives. Document text is scanned but never shuffled.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    equal_null,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from adsift.functions.expressions import bind
from adsift.llm.batches import MIN_TASK_BYTES, whole_text
from adsift.operators.sizing import repartition_if_small
from adsift.sources.storage import materialize

# Matches runs of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java
# evaluates such a character class with a lookup table, which is several times faster than its range checks.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase positions, phrase labels, and combined phrase and template labels."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


class LicenseTemplate(NamedTuple):
    """A reference sentence from a license notice, with its license label."""

    label: str
    text: str


# License names matched as exact word sequences, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Distinctive sentences from common licenses and their standard notices.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("gpl", "licensed under the GNU General Public License"),
    LicenseTemplate(
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "licensed under a Creative Commons Attribution License"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution NonCommercial"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution Non-Commercial"),
    LicenseTemplate("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution NonCommercial NoDerivatives"
    ),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution NonCommercial NoDerivs"
    ),
    LicenseTemplate("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    LicenseTemplate(
        "cc-by-nc-sa", "Creative Commons Attribution NonCommercial ShareAlike"
    ),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution NoDerivs"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution NoDerivatives"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution ShareAlike"),
    LicenseTemplate("reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return the ``find_phrases`` columns, all sorted ``labels`` and a ``score`` for each row of ``docs``.

    A template label is dropped if a more specific one also matches, i.e. one with a strict superset of its parts:
    ``cc-by-nc`` supersedes ``cc-by``. The score is the highest containment of any matching template, 1 for a phrase
    match and 0 if there are no labels. Null or empty text has no words and no labels. Rows with duplicate ids,
    including null, keep their own phrase matches but share template matches. Other columns are ignored, and empty
    input returns no rows.
    """
    word_order, index = _build_frequency_ordered_index(docs, templates, threshold)
    scanned = materialize(
        _scan_documents(docs, phrases, sorted({entry.word for entry in index}))
    )
    matches = _matches(scanned.filter(isnotnull("text")), word_order, index)
    matches_by_doc = matches.groupBy(col("doc_id").alias("matched_id")).agg(
        _filter_most_specific_labels(collect_set("label")).alias("matched"),
        F.max("containment").alias("containment"),
    )
    phrase_stats = scanned.drop("text")
    return phrase_stats.join(
        matches_by_doc, equal_null("doc_id", "matched_id"), "left"
    ).select(
        *phrase_stats.columns,
        sort_array(array_union("phrase_labels", coalesce("matched", array()))).alias(
            "labels"
        ),
        greatest("containment", (col("n_phrases") > 0).cast("double")).alias("score"),
    )


def _filter_most_specific_labels(labels: Column) -> Column:
    def is_more_specific(label: Column, other: Column) -> Column:
        parts = split(label, "-")
        other_parts = split(other, "-")
        return (size(parts) > size(other_parts)) & (
            size(array_except(other_parts, parts)) == 0
        )

    return F.filter(
        labels,
        lambda candidate: ~exists(
            labels, lambda label: is_more_specific(label, candidate)
        ),
    )


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the match count ``n_phrases``, the word offsets of the first and last match
    (``first_word``, ``last_word``), and the sorted ``phrase_labels``."""
    return _scan_documents(docs, phrases, []).drop("text")


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], prefix_words: list[str]
) -> DataFrame:
    """Compute the ``find_phrases`` columns and, in the same pass, keep ``text`` if it contains any ``prefix_words``."""

    def find_phrase_starts(phrase: list[str], words: Column) -> Column:
        phrase_array = lit(phrase)
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda i: F.slice(words, i + 1, len(phrase)) == phrase_array,
        )
        return when(array_contains(words, phrase[-1]), starts).otherwise(array())

    def match_phrases(words: Column) -> Column:
        phrase_starts = [
            struct(
                lit(label).alias("label"),
                find_phrase_starts(_tokenize(phrase), words).alias("starts"),
            )
            for phrase, label in phrases.items()
        ]
        phrase_starts = array(*phrase_starts).cast(
            "array<struct<label: string, starts: array<bigint>>>"
        )
        matched_phrases = F.filter(
            phrase_starts, lambda phrase: size(phrase.starts) > 0
        )
        may_match = arrays_overlap(
            words, lit(prefix_words).cast("array<string>")
        ).alias("may_match")
        return struct(
            size(words).cast("bigint").alias("n_words"),
            matched_phrases.alias("found"),
            may_match,
        )

    starts = flatten("found.starts")
    return docs.select(
        "doc_id", "text", inline(array(bind(_words(), match_phrases)))
    ).select(
        "doc_id",
        "n_words",
        size(starts).cast("bigint").alias("n_phrases"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        sort_array(array_distinct("found.label")).alias("phrase_labels"),
        when(col("may_match"), col("text")).alias("text"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per match: ``doc_id``, word offset ``block_start``, ``template``, ``label`` and ``containment``.

    Blocks are twice the length of the longest window and overlap by half, so a notice always fits within one block
    regardless of line wrapping. Containment is the maximum over the windows that start in the block's first half.
    """
    return _matches(docs, *_build_frequency_ordered_index(docs, templates, threshold))


def _build_frequency_ordered_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> tuple[list[str], list["_IndexEntry"]]:
    """Return the template vocabulary in ascending document frequency, and the prefix index for that ordering."""
    template_words = [_tokenize(template.text) for template in templates]
    if not 0 < threshold <= 1 or not templates or not all(template_words):
        raise ValueError(
            "The scan needs templates with words, and a threshold above 0 and at most 1"
        )
    word_order = _sort_by_document_frequency(
        docs, {word for words in template_words for word in words}
    )
    return word_order, _build_prefix_index(
        templates, word_order, Fraction(str(threshold))
    )


def _matches(
    docs: DataFrame, word_order: list[str], index: list["_IndexEntry"]
) -> DataFrame:
    min_overlap = min(entry.needed for entry in index)
    stride = max(entry.window for entry in index)

    def split_into_blocks(words: Column) -> Column:
        # Words outside the template vocabulary cannot add to an overlap. The intersection drops them and sorts the rest.
        blocks = transform(
            sequence(lit(0), size(words) - 1, lit(stride)),
            lambda start: struct(
                start.alias("block_start"),
                array_intersect(
                    lit(word_order), F.slice(words, start + 1, 2 * stride)
                ).alias("block"),
                array_join(F.slice(words, start + 1, 2 * stride), " ").alias("wording"),
            ),
        )
        return when(
            arrays_overlap(words, lit(sorted({entry.word for entry in index}))), blocks
        )

    blocks = docs.select("doc_id", inline(bind(_words(), split_into_blocks))).filter(
        size("block") >= min_overlap
    )
    prefix = F.slice("block", 1, size("block") - min_overlap + 1)
    probes = blocks.select("*", posexplode(prefix).alias("place", "word"))
    # The index is safe to broadcast: it has a few rows per template, regardless of corpus size.
    index_df = docs.sparkSession.range(1).select(
        inline(array(*[entry.literal() for entry in index]))
    )
    length_filter = size("block") >= col("needed")
    positional_filter = least(size("block") - col("place"), "words_ahead") >= col(
        "needed"
    )
    candidates = probes.join(broadcast(index_df), "word").filter(
        length_filter & positional_filter
    )

    shared_words = array_intersect("template_words", "block")
    # Emit each pair only for its rarest shared word, which avoids a distinct.
    verified = candidates.filter(
        (size(shared_words) >= col("needed")) & (get(shared_words, 0) == col("word"))
    )

    def max_overlap(words: Column) -> Column:
        windows = transform(
            sequence(lit(1), lit(stride)), lambda start: F.slice(words, start, "window")
        )
        return array_max(
            transform(
                windows, lambda window: size(array_intersect("template_words", window))
            )
        )

    # Without the explode, the overlap would be pushed down into the join condition and computed for every candidate.
    with_overlap = verified.withColumn(
        "overlap", explode(array(bind(split("wording", " "), max_overlap)))
    )
    containment = (col("overlap") / size("template_words")).alias("containment")
    matches = with_overlap.filter(col("overlap") >= col("needed"))
    return matches.select("doc_id", "block_start", "template", "label", containment)


class _IndexEntry(NamedTuple):
    word: str
    words_ahead: int
    needed: int
    window: int
    template: int
    label: str
    template_words: list[str]

    def literal(self) -> Column:
        return struct(
            *[lit(value).alias(name) for name, value in self._asdict().items()]
        )


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], word_order: list[str], threshold: Fraction
) -> list[_IndexEntry]:
    """Index each template's rarest words. A block with none of them cannot reach the ``needed`` overlap."""
    index = []
    for template_id, template in enumerate(templates):
        words = sorted(set(_tokenize(template.text)), key=word_order.index)
        min_overlap = math.ceil(threshold * len(words))
        window_size = len(_tokenize(template.text)) * 3 // 2
        for position, word in enumerate(words[: len(words) - min_overlap + 1]):
            index.append(
                _IndexEntry(
                    word,
                    len(words) - position,
                    min_overlap,
                    window_size,
                    template_id,
                    template.label,
                    words,
                )
            )
    return index


def _sort_by_document_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the vocabulary by ascending document frequency. Collects at most one row per word to the driver."""
    vocabulary_word = explode(array_intersect(_words(), lit(sorted(vocabulary))))
    frequencies = dict(
        docs.select(vocabulary_word.alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))


def _words() -> Column:
    def lowercase_ascii(text: Column) -> Column:
        # ``lower`` is much faster but also changes non-ASCII letters, so it is only used on pure ASCII text.
        translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return when(octet_length(text) == length(text), lower(text)).otherwise(
            translated
        )

    return regexp_extract_all(
        bind(whole_text("text"), lowercase_ascii), lit(_WORD_PATTERN), 0
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))
