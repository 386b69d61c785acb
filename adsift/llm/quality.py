"""Rule-based quality filtering, based on Rae et al. 2021, "Scaling Language Models", appendix A.

Threshold rules are compiled into a single projection of built-in functions, with no shuffles or UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from adsift.functions.expressions import bind
from adsift.llm.batches import MIN_TASK_BYTES, whole_text
from adsift.operators.sizing import repartition_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for with as was on be at by this are or from have".split(),
    *"der die das und zu den von mit ist des nicht ein eine auf für im dem".split(),
    *"le la les de et un une du en que qui dans pour est pas sur au".split(),
    *"el los las y del se por con no para al su".split(),
)

# Metric name -> (numerator column, optional denominator column). A zero denominator gives null, which violates no rule.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, the quality rules it violates, and whether it is kept.

    ``base_failed`` flags documents rejected regardless of the rules: under 50 words, or over half of them repeated.
    """
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return apply_rules(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds on one of the ``METRICS``."""

    name: str
    measure: str
    least: float = 0.0
    most: float = float("inf")

    def is_broken(self) -> Column:
        numerator, denominator = METRICS[self.measure]
        value = try_divide(numerator, denominator) if denominator else col(numerator)
        return ~value.between(self.least, self.most)


DEFAULT_RULES = (
    QualityRule("too_short", "words", least=50),
    QualityRule("odd_word_length", "word_length", least=3, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.05),
    QualityRule("repeated_phrases", "repeat_ratio", most=0.5),
    QualityRule("repeated_lines", "duplicate_line_ratio", most=0.4),
    QualityRule("bullet_list", "bullet_line_ratio", most=0.9),
    QualityRule("teaser_lines", "ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add count columns for ``text``, the violated rule names as ``broken_rules``, and ``kept`` (true if none).

    - ``n_words``, ``word_chars``: tokens delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``: the characters ``#*$%&|<>``. ``n_stop_words``: exact, case-sensitive stop word matches.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line, ``n_bullet_lines`` start
      with a bullet and ``n_ellipsis_lines`` end in an ellipsis.

    Rows are evaluated independently, including duplicates. Null or empty text has counts of 0, and empty input
    returns no rows. Other columns are preserved, except that any with the name of an output column are overwritten.

    The default stop words cover English, German, French and Spanish. Text in other languages violates
    ``few_stop_words`` unless suitable ``stop_words`` are passed or that rule is omitted.
    """
    violations = array(*[when(rule.is_broken(), rule.name) for rule in rules])
    counts = bind(whole_text("text"), lambda text: _counts(text, stop_words))
    count_columns = docs.select(counts.alias("counts")).select("counts.*").columns
    # ``inline`` expands the struct into columns and, unlike field access, evaluates it only once.
    with_counts = docs.drop(*count_columns).select("*", inline(array(counts)))
    with_violations = with_counts.withColumn(
        "broken_rules", array_compact(violations.cast("array<string>"))
    )
    return with_violations.withColumn("kept", size("broken_rules") == 0)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return bind(
        rtrim(line, lit(" \r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so even repetitive text is O(n log n)."""

    def build_trigram(word: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[start + 1], words[start + 2]).alias("text"),
            start.alias("start"),
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda x, i: (x.text == get(sorted_trigrams, i - 1).text)
            | (x.text == get(sorted_trigrams, i + 1).text),
        )

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram
    )
    duplicate_starts = bind(sort_array(trigrams), find_duplicates).start
    covered_positions = flatten(
        transform(duplicate_starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered_positions))


# DuckDB SQL reference implementation of the counts and base_failed flag in quality_report.
QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeats
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
