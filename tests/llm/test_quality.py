"""Tests for rule-based quality filtering."""

import re
from collections import Counter

from adsift.llm.quality import (
    QUALITY_COUNTS_SQL,
    STOP_WORDS,
    QualityRule,
    apply_rules,
    quality_report,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def reference_report(text):
    """Compute the expected quality report row for a text in pure Python."""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    word_chars, n_symbols, n_dup_lines = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    n_bullets = sum(bool(re.match(r"\s*[-*•‣◦]\s", line, re.ASCII)) for line in lines)
    violations = {
        "too_short": len(words) < 50,
        "odd_word_length": not 3 * len(words) <= word_chars <= 12 * len(words),
        "many_symbols": 10 * n_symbols > len(words),
        "few_stop_words": 20 * sum(map(set(STOP_WORDS).__contains__, words))
        < len(words),
        "repeated_phrases": 2 * n_repeat_words > len(words),
        "repeated_lines": 10 * n_dup_lines > 4 * len(lines),
        "bullet_list": 10 * n_bullets > 9 * len(lines),
        "teaser_lines": 10
        * sum(line.rstrip(" \r").endswith(("...", "…")) for line in lines)
        > 3 * len(lines),
    }
    failed_rules = [name for name, is_violated in violations.items() if is_violated]
    base_failed = violations["too_short"] or violations["repeated_phrases"]
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not failed_rules,
        ",".join(failed_rules),
    )


def test_report_matches_reference(spark, corpus):
    expected = [
        (doc_id, *reference_report(text)) for doc_id, text in corpus.texts.items()
    ]
    assert_same_rows(quality_report(spark, str(corpus)), expected)


def test_counts_match_sql(spark, corpus):
    report_df = quality_report(spark, str(corpus))
    assert_same_rows(
        report_df.drop("kept", "broken_rules"),
        corpus.sql(QUALITY_COUNTS_SQL),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
    )


def test_each_rule_flags_only_its_target_text(spark):
    clean_text = generate_prose(1, 120)
    lines = clean_text.split("\n")
    texts = {
        (): clean_text,
        ("too_short",): generate_prose(1, 49),
        ("odd_word_length",): clean_text.replace("w", "w" * 12),
        ("many_symbols",): clean_text.replace("w", "#"),
        ("few_stop_words",): clean_text.upper(),
        ("repeated_phrases",): " ".join(lines * 2),
        ("repeated_lines",): "\nmenu\nhome\n".join(lines),
        ("bullet_list",): "\n".join(f"• {line}" for line in lines),
        ("teaser_lines",): "…\n".join(lines),
    }
    result_df = apply_rules(documents(spark, list(enumerate(texts.values()))))
    assert_same_rows(
        result_df.select("doc_id", "broken_rules", "kept"),
        [(n, failed_rules, not failed_rules) for n, failed_rules in enumerate(texts)],
    )


def test_thresholds_are_inclusive_and_every_row_is_evaluated(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b c"), (2, "a b c d"), (3, None)]
    result_df = apply_rules(
        documents(spark, rows), [QualityRule("length", "words", 2, 3)]
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "kept", "score"),
        [(1, 2, True, "clash")] * 2
        + [(None, 3, True, "clash"), (2, 4, False, "clash"), (3, 0, False, "clash")],
    )
    assert collect_rows(
        apply_rules(documents(spark, [(1, None)]), []).select("kept")
    ) == [(True,)]


def test_kept_flag_agrees_with_quality_labels(spark, sample_corpus):
    labels = sample_corpus.column("labels", "quality")
    labeled_rows = [
        row
        for row in quality_report(spark, str(sample_corpus)).collect()
        if row.doc_id in labels
    ]
    high_quality_kept = [
        row.kept for row in labeled_rows if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in labeled_rows if not labels[row.doc_id]]
    assert sum(high_quality_kept) / len(high_quality_kept) > 0.98
    assert sum(low_quality_kept) / len(low_quality_kept) < 0.05


def test_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, odd_corpus):
    plan = get_physical_plan(quality_report(spark, str(odd_corpus)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
