"""Deobfuscate words such as ``1d10t``, ``i d i o t``, ``i diot`` and ``idiooot`` with noisy-channel decoding.

Each input character has a few candidate decodings: itself, a look-alike letter, or deletion if it is a space, a
separator or a repeat. The Viterbi algorithm finds the most likely path through this lattice, combining the edit costs
with a character language model trained on the corpus.

Any space may be removed, regardless of the length of the adjacent words. Removing one only changes the cost of the
next three characters, so a vectorized NumPy check finds the spaces whose removal could lower the cost. The lattice is
split at all other spaces, and each segment is decoded independently. Unambiguous segments are only lowercased.

The language model is a table of every n-gram in the corpus. A small model is broadcast to every worker. Otherwise the
texts are hashed into buckets, and each bucket is joined to the n-grams it needs. Both strategies give the same result.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from adsift.llm.batches import (
    WorkerCachedFunction,
    flatten_bytes,
    map_batches,
    offsets_to_parent_indices,
    to_python_strings,
    split_words,
    iter_text_batches,
    unique_column_name,
    whole_text,
)
from adsift.llm.learning import (
    SPACE_CODE,
    CHARACTER_BITS,
    NGRAM_MASKS,
    ORDER,
    count_ngrams,
    fold_to_16_bits,
)

# Maps each leetspeak or masking character to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
SEPARATOR_CHARS = " .-_*~/"

# At the start or end of a word, these look-alikes may be ordinary punctuation, as may a long run of @ or $.
_AMBIGUOUS_PUNCTUATION = "!|+(*"
_LOOKALIKE_SYMBOLS = f"{_AMBIGUOUS_PUNCTUATION}@$"

# Channel cost of each way to decode a character, as a negative log-probability.
_LOOKALIKE = 1.5
_DROPPED_SPACER = 0.5
_KEPT_SPACER = 1.0
_KEPT_SYMBOL = 9.0

# Channel cost of dropping a repeated character. A doubled letter is usually intentional, but a longer run is not.
_UNDOUBLED, _SHORTENED = 7.0, 1.0

# Cap the per-character cost so that out-of-vocabulary words are not rewritten into words from the corpus.
_MAX_COST_PER_CHARACTER = 10.0
_UNSEEN_CHARACTER_PROBABILITY = 0.01

# Costs are quantized to this unit, so sums are exact and tie-breaking does not depend on the preceding text.
_COST_UNIT = 2.0**-16

# A space is usually intentional, unless three or more single characters spell out a word.
_WORD_JOIN_COST = 4.0
_SPACED_LETTERS_RE = regex.compile(
    r"(?<![^ ])[!|+(*]?[^ ](?: [^ ]){2,}(?=[!|+(*]*+(?![^ ]))"
)

# Strips leading and trailing punctuation, except for symbols adjacent to the word that may represent a letter.
_OUTER_PUNCTUATION_PATTERN = (
    r"(?s)^[^\pL\pN]*?([@$!|+(*]*[\pL\pN](?:.*[\pL\pN\pM])?[@$!|+(*]*)[^\pL\pN]*$"
)
_COMMON_PUNCTUATION = ".,:;?\"')[]#%&-"
_OBFUSCATED_RE = regex.compile(r"(\p{L})\1|\p{L}[^\p{L}\p{M}'’]|[^\p{L}\p{M}'’]\p{L}")
_PLAIN_LETTERS_RE = regex.compile(r"(?:(\p{L})(?!\1))*+")

# Maximum number of n-grams to broadcast, and the target bytes of text per bucket when a larger model is joined instead.
BROADCAST_GRAMS = 1_000_000
BUCKET_BYTES = 16 << 20

_REMEMBERED, _REMEMBERED_LENGTH = 200_000, 30
_CONTEXT_LENGTH = ORDER - 1
_WORD_START_CONTEXT = sum(
    SPACE_CODE << (CHARACTER_BITS * i) for i in range(_CONTEXT_LENGTH)
)
_NULL_NGRAM = _WORD_START_CONTEXT << CHARACTER_BITS | SPACE_CODE
_UNSIGNED_NGRAM_MASKS = np.array(NGRAM_MASKS).view(np.uint64)

# Dropping a doubled letter or a space sets this context bit. The n-gram spanning the deletion must then occur in
# the corpus; otherwise an out-of-vocabulary word would score better simply by being shorter.
_TENTATIVE_FLAG = NGRAM_MASKS[-2] + 1

Decoding = tuple[str, int, float]


def compute_corpus_ngrams(docs: DataFrame) -> DataFrame:
    """Return every ``gram`` of up to four characters in the texts, with its ``count``.

    ``total`` is how often the n-gram occurs as a context, and ``kinds`` is how many distinct characters follow it.
    """
    # No character is encoded as 0, so n-grams of different lengths never collide, and 0 is the empty context.
    suffixes = explode(array(*[col("gram").bitwiseAND(mask) for mask in NGRAM_MASKS]))
    counts = count_ngrams(docs, lit(0)).select(suffixes.alias("gram"), "count")
    counts = counts.groupBy("gram").agg(F.sum("count").alias("count"))
    ngram_and_context = array("gram", shiftrightunsigned("gram", CHARACTER_BITS))
    exploded = counts.select(
        posexplode(ngram_and_context).alias("role", "gram"), "count"
    )
    is_context = col("role") == 1
    return exploded.groupBy("gram").agg(
        F.sum(when(is_context, 0).otherwise(col("count"))).alias("count"),
        F.sum(when(is_context, col("count")).otherwise(0)).alias("total"),
        count_if(is_context).alias("kinds"),
    )


def with_deobfuscated_text(
    docs: DataFrame,
    ngrams: DataFrame,
    name: str,
    postprocess: Callable[[pa.Array], pa.Array] = lambda deobfuscated: deobfuscated,
    result_type: DataType = StringType(),
) -> DataFrame:
    """Set column ``name`` to the deobfuscated ``text``, passed through ``postprocess``. Null is treated as empty."""
    if ngrams.count() <= BROADCAST_GRAMS:
        ngram_table = ngrams.toArrow()
        deobfuscate = WorkerCachedFunction(
            lambda: Deobfuscator(CharacterNgramModel(ngram_table))
        )
        return docs.withColumn(
            name,
            map_batches(
                lambda batch: postprocess(deobfuscate(batch)),
                whole_text("text"),
                result_type,
            ),
        )
    bucket_col, text_col, result_col = (
        unique_column_name(docs, base_name)
        for base_name in ("bucket", "text", "result")
    )

    def build_lookup_keys(
        rows: pa.Table, extract_ngrams: Callable[[pa.Array], np.ndarray]
    ) -> pa.Table:
        full_ngrams = np.unique(
            np.concatenate(
                [
                    np.unique(extract_ngrams(texts))
                    for texts in iter_text_batches(rows[text_col])
                ]
            )
        )
        suffixes = np.unique(full_ngrams & _UNSIGNED_NGRAM_MASKS[:, None])
        keys = np.union1d(suffixes, suffixes >> CHARACTER_BITS).view(np.int64)
        return pa.table(
            {bucket_col: pa.repeat(rows[bucket_col][0], len(keys)), "gram": keys}
        )

    def deobfuscate_bucket(rows: pa.Table, bucket_ngrams: pa.Table) -> pa.Table:
        deobfuscate = Deobfuscator(CharacterNgramModel(bucket_ngrams))
        results = pa.chunked_array(
            [
                postprocess(deobfuscate(texts))
                for texts in iter_text_batches(rows[text_col])
            ]
        )
        return rows.drop_columns([bucket_col, text_col]).append_column(
            result_col, results
        )

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max((total_bytes or 0) // BUCKET_BYTES + 1, parallelism)
    bucketed = (
        docs.withColumn(bucket_col, pmod(xxhash64("doc_id", "text"), lit(num_buckets)))
        .repartition(bucket_col)
        .withColumn(text_col, whole_text("text"))
        .groupBy(bucket_col)
    )
    # Look up the word-boundary n-grams first: they determine where the lattices are split, and so which n-grams those need.
    key_schema = f"{bucket_col} bigint, gram bigint"
    boundary_ngrams = bucketed.applyInArrow(
        lambda rows: build_lookup_keys(rows, grams_across_blanks), key_schema
    ).join(ngrams, "gram")
    lattice_keys = bucketed.cogroup(boundary_ngrams.groupBy(bucket_col)).applyInArrow(
        lambda rows, bucket_ngrams: build_lookup_keys(
            rows, Deobfuscator(CharacterNgramModel(bucket_ngrams)).lattice_grams
        ),
        key_schema,
    )
    required_ngrams = boundary_ngrams.unionByName(
        lattice_keys.join(ngrams, "gram")
    ).groupBy(bucket_col)
    schema = StructType([*docs.schema, StructField(result_col, result_type)])
    return (
        bucketed.cogroup(required_ngrams)
        .applyInArrow(deobfuscate_bucket, schema)
        .withColumn(name, col(result_col))
        .drop(result_col)
    )


class CharacterNgramModel:
    """Character 4-gram model with Witten-Bell (1991) interpolation, built from ``compute_corpus_ngrams`` rows."""

    def __init__(self, ngrams: pa.Table):
        contexts = ngrams.filter(pc.field("kinds") > 0)
        context_stats = zip(
            contexts["total"].to_pylist(), contexts["kinds"].to_pylist()
        )
        keys = ngrams["gram"].to_numpy().view(np.uint64)
        self._counts = dict(zip(keys.tolist(), ngrams["count"].to_numpy().tolist()))
        self._contexts = dict(
            zip(contexts["gram"].to_numpy().view(np.uint64).tolist(), context_stats)
        )
        order = np.argsort(keys)
        self._sorted = keys[order]
        self._columns = [
            np.append(ngrams[name].to_numpy()[order], 0)
            for name in ("count", "total", "kinds")
        ]

    def has(self, gram: int) -> bool:
        return gram in self._counts

    def cost(self, gram: int) -> float:
        """Return the cost of an n-gram's last character given the previous three."""
        probability = _UNSEEN_CHARACTER_PROBABILITY
        for mask in NGRAM_MASKS:
            total, num_distinct = self._contexts.get(
                (gram & mask) >> CHARACTER_BITS, (0, 0)
            )
            if num_distinct:
                probability = (
                    self._counts.get(gram & mask, 0) + num_distinct * probability
                ) / (total + num_distinct)
        return min(
            round(-math.log(probability) / _COST_UNIT) * _COST_UNIT,
            _MAX_COST_PER_CHARACTER,
        )

    def costs(self, ngrams: np.ndarray, on_trial: bool = False) -> np.ndarray:
        """Vectorized version of ``cost``. If ``on_trial`` is set, unseen n-grams have infinite cost."""
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, (count, total, num_distinct) = (
            encoded.dictionary.to_numpy(),
            self._columns,
        )
        probability = np.full(len(unique_ngrams), _UNSEEN_CHARACTER_PROBABILITY)
        for mask in _UNSIGNED_NGRAM_MASKS:
            ngram_idx = self._rows(unique_ngrams & mask)
            context_idx = self._rows((unique_ngrams & mask) >> CHARACTER_BITS)
            denominator = total[context_idx] + num_distinct[context_idx]
            np.divide(
                count[ngram_idx] + num_distinct[context_idx] * probability,
                denominator,
                out=probability,
                where=denominator > 0,
            )
        costs = np.minimum(
            np.rint(-np.log(probability) / _COST_UNIT) * _COST_UNIT,
            _MAX_COST_PER_CHARACTER,
        )
        costs = np.where(on_trial & (ngram_idx < 0), np.inf, costs)
        return np.where(unique_ngrams == _NULL_NGRAM, 0, costs)[
            encoded.indices.to_numpy()
        ]

    def _rows(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index, or -1 (a sentinel row of zeros) if it is unseen."""
        indices = np.searchsorted(self._sorted, ngrams)
        return (
            np.where(self._sorted.take(indices, mode="clip") == ngrams, indices, -1)
            if len(self._sorted)
            else indices - 1
        )


class _Pieces(NamedTuple):
    """A batch of texts split into segments at spaces. The fields mirror ``batches.WordBatch``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    is_ambiguous: (
        np.ndarray
    )  # Whether each vocabulary entry may have multiple decodings.

    @classmethod
    def words_of(cls, texts: pa.Array) -> "_Pieces":
        words = split_words(texts)
        normalized = _strip_outer_punctuation(pc.utf8_lower(words.vocabulary))
        return cls(
            normalized, words.codes, words.offsets, _may_be_obfuscated(normalized)
        )

    def joined(self, merge_mask: np.ndarray) -> "_Pieces":
        """Merge segments across the spaces in ``merge_mask`` into new vocabulary entries. Space n follows segment n."""
        is_continuation = np.append(False, merge_mask)[:-1]
        member_idx = np.flatnonzero(merge_mask | is_continuation)
        run_starts = np.flatnonzero(~is_continuation[member_idx])
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(member_idx)),
            self.vocabulary.take(self.codes[member_idx]),
        )
        runs = pc.binary_join(runs, " ").dictionary_encode()
        codes = self.codes.copy()
        codes[member_idx[run_starts]] = len(self.vocabulary) + runs.indices.to_numpy()
        return _Pieces(
            pa.concat_arrays([self.vocabulary, runs.dictionary]),
            codes[~is_continuation],
            self.offsets
            - np.searchsorted(np.flatnonzero(is_continuation), self.offsets),
            np.append(self.is_ambiguous, np.ones(len(runs.dictionary), bool)),
        )


class Deobfuscator:
    """Normalizes batches of texts by lowercasing words, stripping outer punctuation and undoing obfuscation."""

    def __init__(self, model: CharacterNgramModel):
        self._model = model
        self._step = lru_cache(_REMEMBERED)(partial(_step, model))
        self._readings = lru_cache(_REMEMBERED)(_readings)
        self._remembered = lru_cache(_REMEMBERED)(self.decode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated words of each text, joined by single spaces."""
        segments = self._pieces(texts)
        needs_decoding = segments.is_ambiguous.copy()
        needs_decoding[needs_decoding] = ~should_keep_doubled_letter(
            segments.vocabulary.filter(needs_decoding), self._model
        )
        decoded = list(
            map(
                self._restored,
                to_python_strings(segments.vocabulary.filter(needs_decoding)),
            )
        )
        vocabulary = pc.replace_with_mask(
            segments.vocabulary, needs_decoding, pa.array(decoded, pa.string())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, vocabulary.take(segments.codes)),
            " ",
        )

    def decode(self, text: str) -> str:
        """Return the most likely decoding of a lowercased string, in linear time."""
        # Maps each three-character context to its lowest cost and a backpointer chain for that path.
        paths = {_WORD_START_CONTEXT: (0.0, None)}
        for candidates in self.lattice(text):
            next_paths = {}
            for output_char, code, channel_cost in candidates:
                for context, (cost, backpointer) in paths.items():
                    model_cost, context = (
                        self._step(context, code)
                        if output_char
                        else (0.0, context | code)
                    )
                    cost += channel_cost + model_cost
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (output_char, backpointer)
            paths = next_paths
        best_context = min(
            paths,
            key=lambda context: paths[context][0] + self._step(context, SPACE_CODE)[0],
        )
        reversed_chars = []
        backpointer = paths[best_context][1]
        while backpointer:
            output_char, backpointer = backpointer
            reversed_chars.append(output_char)
        return "".join(reversed(reversed_chars))

    def lattice(self, text: str) -> Iterator[list[Decoding]]:
        """Yield the candidate decodings of each character."""
        spaced_letter_positions = {
            pos
            for match in _SPACED_LETTERS_RE.finditer(text)
            for pos in range(*match.span())
        }
        space_candidates, pos = [
            ("", _TENTATIVE_FLAG, _WORD_JOIN_COST),
            (" ", SPACE_CODE, 0.0),
        ], -1
        for word in text.split(" "):
            if pos >= 0:
                yield (
                    self._readings(" ")
                    if pos in spaced_letter_positions
                    else space_candidates
                )
            pos += len(word) + 1
            interior = range(
                len(word) - len(word.lstrip(_LOOKALIKE_SYMBOLS)),
                len(word.rstrip(_LOOKALIKE_SYMBOLS)),
            )
            start = 0
            for character, run in groupby(word):
                num_repeats = len(list(run)) - 1
                candidates = self._readings(
                    character,
                    start not in interior
                    and (character in _AMBIGUOUS_PUNCTUATION or num_repeats > 1),
                )
                start += num_repeats + 1
                yield candidates
                if num_repeats:
                    deletion = (
                        ("", 0, _SHORTENED)
                        if num_repeats > 1
                        else ("", _TENTATIVE_FLAG, _UNDOUBLED)
                    )
                    yield from repeat([*candidates, deletion], num_repeats)

    def lattice_grams(self, texts: pa.Array) -> np.ndarray:
        """Return the n-grams needed to decode the texts. The model only needs those from ``grams_across_blanks``."""
        segments, ngrams = self._pieces(texts), set()
        for segment in to_python_strings(
            segments.vocabulary.filter(segments.is_ambiguous).unique()
        ):
            contexts = {_WORD_START_CONTEXT}
            for candidates in [*self.lattice(segment), [(" ", SPACE_CODE, 0.0)]]:
                step_ngrams = {
                    context << CHARACTER_BITS | code
                    for output_char, code, _ in candidates
                    if output_char
                    for context in contexts
                }
                deletion_contexts = (
                    contexts
                    if any(not output_char for output_char, _, _ in candidates)
                    else ()
                )
                contexts = {*map(_next_context, step_ngrams), *deletion_contexts}
                ngrams |= step_ngrams
        return np.fromiter(ngrams, np.uint64, len(ngrams))

    def _restored(self, segment: str) -> str:
        if not _OBFUSCATED_RE.search(segment):
            return " ".join(
                word.strip(_AMBIGUOUS_PUNCTUATION) or word
                for word in segment.split(" ")
            )
        # Letters over a context length from any ambiguity cost the same on every path. Trimming them improves cache hits.
        start, suffix_length = (
            max(_PLAIN_LETTERS_RE.match(text).end() - _CONTEXT_LENGTH, 0)
            for text in (segment, segment[::-1])
        )
        end = len(segment) - suffix_length
        decode = self._remembered if end - start <= _REMEMBERED_LENGTH else self.decode
        return segment[:start] + decode(segment[start:end]) + segment[end:]

    def _pieces(self, texts: pa.Array) -> _Pieces:
        words = _Pieces.words_of(texts)
        return words.joined(_WordBoundaries(words).doubtful(self._model))


def should_keep_doubled_letter(
    pieces: pa.Array, model: CharacterNgramModel
) -> np.ndarray:
    """Return a mask of the alphabetic words with exactly one doubled letter that are best left unchanged.

    This covers most ambiguous words. Their lattice has two paths that differ in four n-grams, so the check is vectorized.
    """
    padding = " " * _CONTEXT_LENGTH
    code_points = np.frombuffer(
        padding.join(["", *to_python_strings(pieces), ""]).encode("utf-32-le"), "<u4"
    )
    ends = np.cumsum(pc.utf8_length(pieces).to_numpy() + _CONTEXT_LENGTH)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    letters = np.where(is_letter, fold_to_16_bits(code_points), SPACE_CODE).astype(
        np.uint64
    )
    repeat_idx = (
        np.flatnonzero(is_letter[1:] & (code_points[1:] == code_points[:-1])) + 1
    )
    segment_idx = np.searchsorted(ends, repeat_idx, side="right")

    left_context = sum(
        letters[repeat_idx - 1 - i] << CHARACTER_BITS * i
        for i in range(_CONTEXT_LENGTH)
    )
    right_context = sum(
        letters[repeat_idx + 1 + i] << CHARACTER_BITS * i
        for i in range(_CONTEXT_LENGTH)
    )
    doubled_ngram, (spanning_ngram, *following_ngrams) = (
        left_context << CHARACTER_BITS | letters[repeat_idx],
        _leading_ngrams(left_context, right_context),
    )
    keep_cost = sum(
        map(
            model.costs, [doubled_ngram, *_leading_ngrams(doubled_ngram, right_context)]
        )
    )
    drop_cost = (
        _UNDOUBLED
        + model.costs(spanning_ngram, on_trial=True)
        + sum(map(model.costs, following_ngrams))
    )

    has_two_paths = (np.bincount(segment_idx, minlength=len(pieces)) == 1) & np.asarray(
        pc.utf8_is_alpha(pieces)
    )
    return has_two_paths & (
        np.bincount(segment_idx, keep_cost < drop_cost, len(pieces)) == 1
    )


def grams_across_blanks(texts: pa.Array) -> np.ndarray:
    """Return the n-grams needed to determine which spaces in the texts may be removed."""
    cases = _WordBoundaries(_Pieces.words_of(texts)).cases()
    return np.concatenate(
        [
            np.uint64([]),
            *(
                pc.unique(ngrams).to_numpy()
                for _, ngram_arrays in cases
                for ngrams in ngram_arrays
            ),
        ]
    )


class _WordBoundaries:
    """The spaces in a batch, with the letters on either side of each. Space n follows word n.

    The best decoding removes a space only if keeping it would cost more. Next to a word of one or two letters, that
    depends on whether the neighboring spaces are removed too, so each space has up to nine *cases*. The test is exact
    for unambiguous words. Ambiguous words are approximated with the first letter for each look-alike, or deferred to
    the lattice if both sides are too short to decide.
    """

    def __init__(self, words: _Pieces):
        codes = words.codes
        self._is_inner = (
            np.diff(offsets_to_parent_indices(words.offsets), append=-1) == 0
        )
        self._heads, self._tails, self._sizes = (
            values[codes] for values in _pack_boundary_letters(words.vocabulary)
        )
        lengths = pc.utf8_length(
            pc.ascii_trim(words.vocabulary, _AMBIGUOUS_PUNCTUATION)
        ).to_numpy()[codes]
        max_lengths = np.maximum(lengths, np.roll(lengths, -1))
        is_ambiguous = words.is_ambiguous[codes]
        self._untold = self._is_inner & (
            (max_lengths <= 1)
            | (max_lengths <= _CONTEXT_LENGTH)
            & (is_ambiguous | np.roll(is_ambiguous, -1))
        )

    def doubtful(self, model: CharacterNgramModel) -> np.ndarray:
        """Return a mask of the spaces that the best decoding may remove."""
        merge_candidates = [np.empty((3, 0), np.intp)]
        for spans, (spanning_ngram, *other_ngrams) in self.cases():
            merge_cost = _WORD_JOIN_COST + model.costs(spanning_ngram, on_trial=True)
            feasible_idx = np.flatnonzero(np.isfinite(merge_cost))
            merge_cost = merge_cost[feasible_idx] + sum(
                model.costs(ngrams[feasible_idx]) for ngrams in other_ngrams[:2]
            )
            # Keeping this space changes the n-gram spanning the next one, which may then be unseen and rule out that merge.
            merges_next = bool((spans[2] > spans[0] + 1).any())
            keep_cost = sum(
                model.costs(ngrams[feasible_idx], merges_next and i > 1)
                for i, ngrams in enumerate(other_ngrams[2:])
            )
            merge_candidates.append(spans[:, feasible_idx[merge_cost <= keep_cost]])
        space_idx, first_word, last_word = np.concatenate(merge_candidates, axis=1)
        is_removable = self._untold.copy()
        is_removable[space_idx] = True
        # A case applies only if the other spaces it assumes are removed are removable themselves.
        num_fixed_before = np.cumsum(np.append(False, ~is_removable))
        is_removable = self._untold.copy()
        is_removable[
            space_idx[num_fixed_before[first_word] == num_fixed_before[last_word]]
        ] = True
        return is_removable

    def cases(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the stacked indices of spaces and of the first and last words they would merge, with seven n-grams each.

        The first three n-grams are scored if the space is removed, and the other four if it is kept.
        """
        for space_idx, first_word, tail, _ in self._stretches(
            np.flatnonzero(self._is_inner), -1
        ):
            for _, last_word, head, active_idx in self._stretches(space_idx, 1):
                left_context = np.where(
                    tail[active_idx] & NGRAM_MASKS[0] == SPACE_CODE,
                    np.uint64(_WORD_START_CONTEXT),
                    tail[active_idx],
                )
                ngrams = [
                    *_leading_ngrams(left_context, head),
                    left_context << CHARACTER_BITS | SPACE_CODE,
                ]
                yield np.stack(
                    [space_idx[active_idx], first_word[active_idx], last_word]
                ), ngrams + _leading_ngrams(_WORD_START_CONTEXT, head)

    def _stretches(
        self, space_idx: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Expand word by word on one side of each space, yielding the farthest word and the three nearest letters."""
        boundary_letters = self._heads if step > 0 else self._tails
        active_idx = np.arange(len(space_idx))
        word_idx = space_idx + (step > 0)
        letters = boundary_letters[word_idx]
        num_letters = self._sizes[word_idx]
        while len(active_idx):
            yield space_idx[active_idx], word_idx, (
                letters | _WORD_START_CONTEXT << num_letters * CHARACTER_BITS
            ) & NGRAM_MASKS[-2], active_idx
            short_idx = np.flatnonzero(
                (num_letters < _CONTEXT_LENGTH) & self._is_inner[word_idx - (step < 0)]
            )
            active_idx = active_idx[short_idx]
            word_idx = word_idx[short_idx] + step
            num_letters = num_letters[short_idx]
            letters = (
                letters[short_idx]
                | boundary_letters[word_idx] << num_letters * CHARACTER_BITS
            )
            num_letters = np.minimum(
                num_letters + self._sizes[word_idx], _CONTEXT_LENGTH
            )


def _pack_boundary_letters(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's first and last three letters, packed with the outermost in the low bits, and their count."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.intp)
    code_points = np.frombuffer(
        "".join([*to_python_strings(words), " " * _CONTEXT_LENGTH]).encode("utf-32-le"),
        "<u4",
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    ends = np.cumsum(lengths)
    letters = np.where(is_letter, fold_to_16_bits(code_points), SPACE_CODE).astype(
        np.uint64
    )
    may_be_leet = np.repeat(
        np.logical_or.reduceat(is_letter, ends - lengths) | (lengths == 1), lengths
    )
    leet_idx = np.flatnonzero(may_be_leet & ~is_letter[: len(may_be_leet)])
    for character, replacements in LOOKALIKES.items():
        letters[leet_idx[code_points[leet_idx] == ord(character)]] = ord(
            replacements[0]
        )
    heads, tails = (
        sum(
            letters[start + step * i] * (i < lengths) << CHARACTER_BITS * i
            for i in range(_CONTEXT_LENGTH)
        )
        for start, step in ((ends - lengths, 1), (ends - 1, -1))
    )
    return heads, tails, np.minimum(lengths, _CONTEXT_LENGTH).astype(np.uint64)


def _leading_ngrams(context: np.ndarray | int, head: np.ndarray) -> list[np.ndarray]:
    """Return the n-grams of a word's first three characters after ``context``, up to the space that ends the word."""
    ngrams, in_word = [], True
    for i in range(_CONTEXT_LENGTH):
        character = head >> CHARACTER_BITS * i & NGRAM_MASKS[0]
        context = context << CHARACTER_BITS | character
        ngrams.append(np.where(in_word, context, np.uint64(_NULL_NGRAM)))
        in_word = in_word & (character != SPACE_CODE)
    return ngrams


def _step(
    model: CharacterNgramModel, context: int, character: int
) -> tuple[float, int]:
    """Return the cost of a character given its three-character context, and the next context."""
    is_tentative, context = divmod(context, _TENTATIVE_FLAG)
    if character == SPACE_CODE and context == _WORD_START_CONTEXT:
        return 0.0, context
    gram = context << CHARACTER_BITS | character
    return (
        math.inf if is_tentative and not model.has(gram) else model.cost(gram)
    ), _next_context(gram)


def _next_context(gram: int) -> int:
    return (
        _WORD_START_CONTEXT
        if gram & NGRAM_MASKS[0] == SPACE_CODE
        else gram & NGRAM_MASKS[-2]
    )


def _readings(character: str, is_edge_mark: bool = False) -> list[Decoding]:
    """Return a character's candidate decodings as (output text, language model code, channel cost) tuples.

    For a deletion, the code holds the flag bits to set in the context instead.
    """
    candidates = [
        (letter, ord(letter), _LOOKALIKE) for letter in LOOKALIKES.get(character, "")
    ]
    if is_edge_mark:
        candidates.append(("", 0, 0.0))
    elif character.isalpha():
        candidates.append(
            (character, int(fold_to_16_bits(np.array(ord(character)))), 0.0)
        )
    elif character in SEPARATOR_CHARS:
        candidates += [("", 0, _DROPPED_SPACER), (" ", SPACE_CODE, _KEPT_SPACER)]
    else:
        candidates.append((character, SPACE_CODE, _KEPT_SYMBOL))
    return candidates


def _strip_outer_punctuation(words: pa.Array) -> pa.Array:
    """Strip outer punctuation. The regex is slow, so it only runs where trimming common punctuation is not enough."""
    trimmed = pc.ascii_trim(words, _COMMON_PUNCTUATION)
    needs_regex = pc.invert(pc.utf8_is_alnum(trimmed))
    return pc.replace_with_mask(
        trimmed,
        needs_regex,
        pc.replace_substring_regex(
            words.filter(needs_regex), _OUTER_PUNCTUATION_PATTERN, r"\1"
        ),
    )


def _may_be_obfuscated(words: pa.Array) -> np.ndarray:
    """Fast prefilter: flag words with a non-letter, or with adjacent characters that end in the same UTF-8 byte."""
    is_candidate = ~pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    data, offsets = flatten_bytes(words)
    char_ends = np.flatnonzero(np.append(data, 0)[1:] >> 6 != 0b10)
    is_repeat = np.diff(data[char_ends]) == 0
    word_idx = np.searchsorted(offsets, char_ends[1:][is_repeat], side="right") - 1
    is_candidate[word_idx[char_ends[:-1][is_repeat] >= offsets[word_idx]]] = True
    return is_candidate
