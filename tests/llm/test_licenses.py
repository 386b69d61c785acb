"""Tests for license detection, using a brute-force comparison of every block and template as the reference."""

import math
import random
import re
from fractions import Fraction

import pytest

from adsift.llm.licenses import (
    PHRASES,
    TEMPLATES,
    LicenseTemplate,
    find_phrases,
    license_report,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_rows, get_physical_plan


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_matches(text, templates=TEMPLATES, threshold=Fraction(9, 10)):
    words = words_of(text)
    tokenized_templates = [words_of(template.text) for template in templates]
    stride = max(map(len, tokenized_templates)) * 3 // 2
    for start in range(0, len(words), stride):
        for template_index, template_words in enumerate(tokenized_templates):
            word_set, window_size = set(template_words), len(template_words) * 3 // 2
            min_overlap = math.ceil(threshold * len(word_set))
            if (
                len(word_set.intersection(words[start : start + 2 * stride]))
                >= min_overlap
            ):
                overlap = max(
                    len(word_set.intersection(words[i : i + window_size]))
                    for i in range(start, start + stride)
                )
                if overlap >= min_overlap:
                    yield start, template_index, templates[
                        template_index
                    ].label, overlap / len(word_set)


def test_report_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in corpus.texts.items():
        words, template_matches = words_of(text), list(brute_force_matches(text))
        phrase_matches = [
            (start, label)
            for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts, base_labels = [start for start, _ in phrase_matches], {
            label for _, label in phrase_matches
        }
        labels = [
            ",".join(sorted(label_set))
            for label_set in (
                base_labels,
                base_labels | {match[2] for match in template_matches},
            )
        ]
        score = max(
            [float(bool(base_labels)), *(match[3] for match in template_matches)]
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(phrase_matches), *start_bounds, *labels, score)
        )
    report_df = license_report(spark, str(corpus))
    assert "Python" not in get_physical_plan(report_df)
    assert_same_rows(
        report_df,
        expected,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_prefilters_do_not_drop_matching_blocks(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.choices(vocabulary, weights, k=3 + n)))
        for n in range(10)
    ]
    rows = [(n, " ".join(rng.choices(vocabulary, weights, k=n))) for n in range(120)]
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute_force_matches(text, templates, Fraction(threshold))
    ]
    assert expected
    assert_same_rows(
        find_matching_blocks(documents(spark, rows), templates, float(threshold)),
        expected,
    )


def test_detects_line_wrapped_and_edited_notice_at_any_offset(spark):
    notice = "Redistribution and use in SOURCE\n * and compiled forms, with or without\n * modification, are permitted"
    rows = [
        (
            n,
            f"{generate_prose(n, n).replace('the', 'x')} {notice} {generate_prose(n, 50)}",
        )
        for n in range(20)
    ]
    rows += [
        (None, "All rights reserved."),
        (50, "the MIT license"),
        (50, "the MIT license"),
        (51, "all rights"),
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "labels", "score"),
        [(n, ("bsd",), 12 / 13) for n in range(20)]
        + [
            (None, ("reserved",), 1.0),
            (50, ("mit",), 1.0),
            (50, ("mit",), 1.0),
            (51, (), 0.0),
        ],
    )


def test_prefers_most_specific_license_and_ignores_scattered_keywords(spark):
    format_notice = "This work is licensed under a Creative Commons Attribution{} 4.0 License".format
    labels_by_text = {
        format_notice(""): ["cc-by"],
        format_notice("-NonCommercial"): ["cc-by-nc"],
        format_notice("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"],
        format_notice("-NoDerivatives")
        + ". MIT license. All other rights reserved": ["cc-by-nd", "mit", "reserved"],
        "We reserved a table so that all of us could talk about human rights": [],
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(labels_by_text))))
    assert_same_rows(
        scanned_df.select("doc_id", "labels"), enumerate(labels_by_text.values())
    )


@pytest.mark.parametrize(
    "phrase, unequal", [("work", "wor\N{KELVIN SIGN} é"), ("liberté", "LIBERTÉ")]
)
def test_lowercases_only_ascii_letters(spark, phrase, unequal):
    matches_df = find_phrases(
        documents(spark, [(1, f"É {phrase.title()}"), (2, unequal)]), {phrase: "label"}
    )
    assert_same_rows(matches_df.select("doc_id", "n_phrases"), [(1, 1), (2, 0)])


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    rows = [
        (code_point, f"a{chr(code_point)}b")
        for code_point in [*range(300), 0x2003, 0x1F600]
    ]
    expected = [(code_point, len(words_of(text))) for code_point, text in rows]
    assert_same_rows(
        find_phrases(documents(spark, rows)).select("doc_id", "n_words"), expected
    )
