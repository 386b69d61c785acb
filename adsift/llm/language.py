"""Word-level language identification for texts that may mix languages.

Texts are split into words at whitespace and script boundaries. A word's script determines its candidate languages,
which are scored with naive Bayes over character n-grams. Viterbi decoding then assigns a language to every word,
with a fixed penalty for each language switch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat_ws,
    explode,
    isnotnull,
    lit,
    pmod,
    transform,
)

from adsift.functions.expressions import ColumnOrName
from adsift.llm.batches import (
    BATCH_BYTES,
    MIN_TASK_BYTES,
    WorkerCachedFunction,
    WordBatch,
    string_array_from_offsets,
    flatten_bytes,
    map_batches,
    offsets_to_parent_indices,
    split_words,
    iter_text_batches,
    whole_text,
)
from adsift.llm.learning import (
    SPACE_CODE,
    NGRAM_MASKS,
    count_ngrams,
    fold_to_16_bits,
    held_out,
    extract_char_ngrams,
)
from adsift.operators.sizing import repartition_if_small

UNDETERMINED = "und"

# Scores are stored per word and language, so models with more languages than this use smaller batches.
_LANGUAGES_PER_BATCH = 32

# The main Unicode ranges of the common scripts. All other letters are treated as a single additional script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF),),
}

# A language is a candidate for a script if more than this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.01

# Each character has its own feature; longer n-grams are hashed into a prime number of buckets. Avoid primes
# close to a power of two, which would reduce the hash to roughly the sum of the n-gram's characters.
_CHARACTERS, _SHARED_FEATURES = 1 << 16, 150_001

# Interpolation weight of the cross-language average in each language's probabilities. Caps the penalty per n-gram.
_SMOOTHING = 0.02

_EXCLUDED_SCORE = -1e4
_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the documents that are not held out and predict the language of every document."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    model = LanguageModel.fit(docs.filter(~held_out()))
    spans = transform(
        "found.spans", lambda span: concat_ws(":", span.lang, span.start, span.end)
    )
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out(),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        array_join(spans, ",").alias("spans"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language identifier trained on labelled documents, for any number of languages.

    A feature has the same floor probability in every language where it was not observed. Each language therefore
    stores only its observed ``features`` and their log-probabilities above that floor (``excesses``): 1.6 MB at most.
    """

    languages: tuple[str, ...]
    features: list[np.ndarray]
    excesses: list[np.ndarray]
    uses_script: np.ndarray  # Shape: (n_scripts, n_languages).

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model on the n-gram counts of every ``text`` with a non-null ``lang``.

        Rows are not deduplicated. Other columns are ignored, and an empty input gives an untrained model.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text").filter(
            isnotnull("lang")
        )
        languages = sorted(
            row.lang for row in labelled.select("lang").distinct().collect()
        )
        lang_idx = (
            array_position(lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        gram = F.col("gram")
        features = [
            _CHARACTERS + pmod(gram.bitwiseAND(mask), lit(_SHARED_FEATURES))
            for mask in NGRAM_MASKS[1:]
        ]
        feature_counts = (
            count_ngrams(labelled, lang_idx)
            .withColumn(
                "feature", explode(array(gram.bitwiseAND(NGRAM_MASKS[0]), *features))
            )
            .groupBy("feature", "group")
            .sum("count")
        )
        counts = feature_counts.toArrow().sort_by(
            [("group", "ascending"), ("feature", "ascending")]
        )
        return cls._from_counts(
            tuple(languages) or (UNDETERMINED,),
            *(col.to_numpy() for col in counts.columns),
        )

    @classmethod
    def _from_counts(
        cls,
        languages: tuple[str, ...],
        feature_ids: np.ndarray,
        lang_ids: np.ndarray,
        counts: np.ndarray,
    ) -> "LanguageModel":
        frequencies = counts / np.bincount(lang_ids, counts)[lang_ids]
        floors = (
            _SMOOTHING
            * np.bincount(feature_ids, frequencies)[feature_ids]
            / len(languages)
        )
        excess = np.log1p((1 - _SMOOTHING) * frequencies / floors).astype(np.float32)
        letter_counts = np.zeros((len(SCRIPT_RANGES) + 1, len(languages)))
        is_letter = feature_ids < _CHARACTERS
        is_letter &= feature_ids != SPACE_CODE
        np.add.at(
            letter_counts,
            (_build_script_table()[feature_ids[is_letter]], lang_ids[is_letter]),
            counts[is_letter],
        )
        uses_script = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
        uses_script[~uses_script.any(axis=1)] = True
        bounds = np.searchsorted(lang_ids, np.arange(1, len(languages)))
        return cls(
            languages,
            np.split(feature_ids.astype(np.int32), bounds),
            np.split(excess, bounds),
            uses_script,
        )

    def identify(self, text: ColumnOrName, switch_penalty: float = 20.0) -> Column:
        """Return a struct of the dominant ``lang`` by letter count, its ``score`` and the ``spans`` covering the text.

        The score is that language's fraction of the letters times its posterior over the words assigned to it.
        Span offsets are in code points, end exclusive. A text that is null or has no letters is ``und`` with score 0
        and no spans. An untrained model predicts ``und`` for every text. Ties go to the language that sorts first.
        """
        batch_bytes = BATCH_BYTES * _LANGUAGES_PER_BATCH // len(self.languages) + 1

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._label(batch, switch_penalty)
                    for batch in iter_text_batches(texts, batch_bytes)
                ]
            )

        return map_batches(
            WorkerCachedFunction(lambda: predict), whole_text(text), _RESULT_TYPE
        )

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = _split_at_script_boundaries(split_words(texts))
        n_langs = len(self.languages)
        scores, letter_counts = self.word_scores(words.vocabulary)
        path = viterbi_decode(scores, words.codes, words.offsets, switch_penalty)

        word_to_text = offsets_to_parent_indices(words.offsets)
        letters_by_lang = np.bincount(
            word_to_text * n_langs + path,
            letter_counts[words.codes],
            len(texts) * n_langs,
        )
        letters_by_lang = letters_by_lang.reshape(len(texts), n_langs)
        main_lang = letters_by_lang.argmax(axis=1)
        total_letters = letters_by_lang.sum(axis=1)
        is_main_lang = path == main_lang[word_to_text]
        main_text_ids = word_to_text[is_main_lang]
        main_codes = words.codes[is_main_lang]
        log_likelihoods = np.stack(
            [
                np.bincount(main_text_ids, col[main_codes], len(texts))
                for col in scores.T
            ],
            axis=1,
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        posterior = odds[np.arange(len(texts)), main_lang] / odds.sum(axis=1)
        score = posterior * letters_by_lang.max(axis=1) / np.maximum(total_letters, 1)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        spans = _build_language_spans(texts, words, path, total_letters > 0, lang_names)
        lang = lang_names.take(np.where(total_letters > 0, main_lang, n_langs))
        return pa.StructArray.from_arrays(
            [lang, pa.array(score), spans], ["lang", "score", "spans"]
        )

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language log-likelihoods, relative to the best candidate, and its letter count.

        Each word must be written in a single script.
        """
        grams, gram_to_word = extract_char_ngrams(words)
        characters = grams & NGRAM_MASKS[0]
        features = [
            characters,
            *(
                _CHARACTERS + (grams & mask) % _SHARED_FEATURES
                for mask in NGRAM_MASKS[1:]
            ),
        ]
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for lang_idx, (lang_features, excess) in enumerate(
            zip(self.features, self.excesses)
        ):
            weights = np.zeros(_CHARACTERS + _SHARED_FEATURES, np.float32)
            weights[lang_features] = excess
            # Every n-gram order scores each character, so average them to avoid counting the evidence four times.
            gram_scores = sum(weights[feature] for feature in features) / len(features)
            scores[:, lang_idx] = np.bincount(gram_to_word, gram_scores, len(words))

        is_letter = characters != SPACE_CODE
        words_with_letters, first_letter = np.unique(
            gram_to_word[is_letter], return_index=True
        )
        is_candidate = self.uses_script[
            _build_script_table()[characters[is_letter][first_letter]]
        ]
        best = np.max(
            scores[words_with_letters],
            axis=1,
            keepdims=True,
            where=is_candidate,
            initial=-np.inf,
        )
        scores[words_with_letters] = np.where(
            is_candidate, scores[words_with_letters] - best, _EXCLUDED_SCORE
        )
        return scores, np.bincount(gram_to_word, is_letter, len(words))


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the language of each token on the path that maximizes the total score minus switch penalties.

    Decoding is vectorized across texts, one token per step. Texts are sorted by descending length so that the
    active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()

    path_scores = np.zeros((len(lengths), scores.shape[1]), np.float32)
    best_prev_state = np.empty(len(codes), np.int32)
    keeps_state = np.empty((len(codes), scores.shape[1]), bool)
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        current = path_scores[:n_active]
        best_prev_state[positions] = current.argmax(axis=1)
        current -= current.max(axis=1, keepdims=True)
        keeps_state[positions] = current >= -penalty
        np.maximum(current, -penalty, out=current)
        current += scores.take(codes.take(positions), axis=0)

    path = np.empty(len(codes), np.int32)
    state = path_scores.argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        current = state[:n_active]
        path[positions] = current
        current[:] = np.where(
            keeps_state[positions, current], current, best_prev_state.take(positions)
        )
    return path


def _split_at_script_boundaries(words: WordBatch) -> WordBatch:
    """Split words at every letter whose script differs from that of the previous letter."""
    data, bounds = flatten_bytes(words.vocabulary)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    letter_starts = np.flatnonzero(data >> 6 != 0b10)[is_letter]
    script_changes = np.flatnonzero(
        np.diff(_build_script_table()[fold_to_16_bits(code_points[is_letter])])
    )
    word_before, word_after = (
        np.searchsorted(bounds, letter_starts[script_changes + n], side="right")
        for n in (0, 1)
    )
    if not (word_before == word_after).any():
        return words
    starts = np.union1d(
        bounds[:-1], letter_starts[script_changes + 1][word_before == word_after]
    )
    first_piece = np.searchsorted(starts, bounds)
    piece_offsets = np.append(0, np.cumsum(np.diff(first_piece)[words.codes]))
    piece_to_word = offsets_to_parent_indices(piece_offsets)
    codes = (
        first_piece[words.codes[piece_to_word]]
        + np.arange(piece_offsets[-1])
        - piece_offsets[piece_to_word]
    )
    piece_starts = (
        words.starts[piece_to_word] + starts[codes] - bounds[words.codes[piece_to_word]]
    )
    return WordBatch(
        string_array_from_offsets(data, starts),
        codes,
        piece_offsets[words.offsets],
        piece_starts,
    )


def _build_language_spans(
    texts: pa.Array,
    words: WordBatch,
    path: np.ndarray,
    has_letters: np.ndarray,
    lang_names: pa.Array,
) -> pa.Array:
    """Build a span for each run of same-language words, from its first character to the start of the next run."""
    data, bounds = flatten_bytes(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    word_to_text = offsets_to_parent_indices(words.offsets)
    is_first_word = np.diff(word_to_text, prepend=-1) != 0
    run_starts = np.flatnonzero(
        (is_first_word | (np.diff(path, prepend=-1) != 0)) & has_letters[word_to_text]
    )
    span_to_text = word_to_text[run_starts]
    text_start = to_char_offsets(bounds[span_to_text])
    text_end = to_char_offsets(bounds[span_to_text + 1])
    start = np.where(
        is_first_word[run_starts], text_start, to_char_offsets(words.starts[run_starts])
    )
    end = np.minimum(np.append(start, len(data))[1:], text_end)
    fields = [
        lang_names.take(path[run_starts]),
        pa.array(start - text_start),
        pa.array(end - text_start),
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(span_to_text, np.arange(len(texts) + 1)), spans
    )


def _build_script_table() -> np.ndarray:
    """Build a lookup table from 16-bit code point to script id. Unlisted scripts map to 0."""
    table = np.zeros(_CHARACTERS, np.int8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table
