"""PII detection and redaction using weak supervision (Ratner et al. 2016).

Regexes extract candidate spans, and regex, gazetteer and context labeling functions vote on each: 1 for PII, -1 for
non-PII and 0 to abstain. Spark counts each combination of votes and span features across the corpus. From those
counts, expectation-maximization estimates each labeling function's accuracy, and a logistic regression span
classifier is trained on the resulting probabilistic labels. Document text is scanned but never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adsift.functions.expressions import ColumnOrName
from adsift.llm.batches import MIN_TASK_BYTES, map_batches, whole_text
from adsift.llm.learning import fit_logistic, sigmoid
from adsift.operators.sizing import repartition_if_small

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Hans "
    "Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda Luis Manuel "
    "Maria María Marie Mary Michael Monika Nicolas Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie "
    "Stefan Susan Thomas William Wolfgang"
).split()
FAMILY_NAMES = (
    "Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Johnson Jones "
    "López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith Taylor "
    "Wagner Weber Williams Wilson"
).split()

_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}+"
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"
_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-"
_CARD_ISSUER_PATTERN = "^(4|5[1-5]|3[47]|6011|65)"
_CARD_KEYWORDS = "card|visa|mastercard|amex|kreditkarte|carte|tarjeta"
_PHONE_KEYWORDS = "phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax"

# Keywords indicating that the following number or code is not a personal identifier.
_NON_PII_KEYWORDS = "version|release|build|isbn|doi|order|invoice|serial|sku|model|commit|checksum|sha1|sha256|md5"

# Number of characters before a span that the context labeling functions inspect.
_CONTEXT_CHARS = 32

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, probability: double>>"
_EVIDENCE_TYPE = "array<struct<votes: array<tinyint>, features: array<string>>>"

# Spans on which the labeling functions abstain or disagree score about 0.5, so this threshold excludes them.
_MIN_PROBABILITY = 0.6

# The accuracy prior is 8 correct votes out of 10. Estimates are clipped so that they stay better than chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_ACCURACY_RANGE = (0.6, 0.99)

_MAX_STEPS, _TOLERANCE = 200, 1e-7


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts by PII type, base span hash, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(type_name: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == type_name))
            .cast("bigint")
            .alias(f"n_{type_name}")
        )

    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", MIN_TASK_BYTES
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    return docs.select(
        "doc_id", PiiModel.fit(docs).spans("text").alias("spans")
    ).select(
        "doc_id",
        *[
            count_base_spans(pii_type.name)
            for pii_type in PII_TYPES
            if pii_type.is_base
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in text.split(".")
    )


def _passes_luhn(text: str) -> bool:
    weighted_digits = (
        int(digit) << position % 2
        for position, digit in enumerate(reversed(_extract_digits(text)))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _is_iban(text: str) -> bool:
    """Validate the ISO 13616 mod-97 checksum."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 5 and not (
        text.isalpha() and (text.islower() or text.istitle())
    )


class PiiType(NamedTuple):
    """Detection rules for one PII type. ``typical``, ``impersonal`` and ``cues`` are matched case-insensitively."""

    name: str
    pattern: str  # Must also be valid RE2. The span is the "value" group if present, otherwise the whole match.
    is_valid: Callable[[str], bool] | None
    typical: str  # Gazetteer of patterns typical of real values.
    impersonal: str  # Gazetteer of values that do not identify a person.
    cues: str  # Context keywords that precede a value.
    is_base: bool = (
        False  # If true, a valid match is always PII, regardless of the votes.
    )
    guard: str = (
        ""  # Prepended to the pattern to keep the search linear-time; does not affect the matches.
    )


PII_TYPES = (
    PiiType(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        is_valid=None,
        typical=r"\.(com|org|net|edu|gov|info|[a-z]{2})$",
        impersonal=r"^(no-?reply|info|support|sales|admin|webmaster|postmaster)@",
        cues="e-?mail|mailto|contact|write|kontakt|courriel|correo",
        is_base=True,
        guard=r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    PiiType(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        is_valid=_is_ipv4_address,
        typical=r"^[1-9][0-9]{1,2}\.",
        impersonal=r"^(0|10|127|169\.254|192\.168|255)\.",
        cues="ip|address|host|server|client|login",
        is_base=True,
        guard="(?<![0-9])",
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}",
        is_valid=lambda text: 16 <= len(_extract_digits(text)) <= 19
        and _passes_luhn(text),
        typical=_CARD_ISSUER_PATTERN,
        impersonal=r"^97[89]",
        cues=_CARD_KEYWORDS,
        is_base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        typical=r"^\+(1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])\b",
        impersonal=r"^\+(0|1\W*8(00|88)\b)",
        cues=_PHONE_KEYWORDS,
        is_base=True,
    ),
    # Covers 15-digit cards, and cards that the "card" pattern merges with an adjacent number.
    PiiType(
        "other_card",
        r"\b(?:[0-9]{15,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        is_valid=_passes_luhn,
        typical=_CARD_ISSUER_PATTERN,
        impersonal="^0000",
        cues=_CARD_KEYWORDS,
    ),
    PiiType(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b",
        is_valid=lambda text: 10 <= len(_extract_digits(text)) <= 12,
        typical=r"^(\([2-9]|0[1-7])",
        impersonal=r"^\(?0?8(00|88)\b",
        cues=_PHONE_KEYWORDS,
    ),
    PiiType(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_valid=_is_social_security_number,
        typical=r"^[0-7]",
        impersonal=r"^123-45-6789",
        cues="ssn|social security",
    ),
    PiiType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        is_valid=_is_iban,
        typical="^(AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        impersonal="^XX",
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiType(
        "secret",
        rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?(?P<value>[A-Za-z0-9_+/=-]{{8,}})""",
        is_valid=_looks_random,
        typical=r"^[0-9a-f]{16,}$",
        impersonal="^(changeme|example|password|redacted|required|your)",
        cues=_SECRET_NAMES,
    ),
    PiiType(
        "access_key",
        rf"\b(?:{_KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}",
        is_valid=_looks_random,
        typical=r"^(A[KS]IA\w{16}|AIza.{35}|gh._\w{36}|glpat-.{20}|sk[_-]\w{24,})$",
        impersonal="example",
        cues=f"{_SECRET_NAMES}|bearer",
    ),
    PiiType(
        "person",
        rf"\b(?:(?:{_TITLES})\.?(?: {_CAPITALISED_WORD_PATTERN})?|{'|'.join(GIVEN_NAMES)}) {_CAPITALISED_WORD_PATTERN}",
        is_valid=None,
        typical=rf"^({_TITLES})\b| ({'|'.join(FAMILY_NAMES)})$",
        impersonal=" (Street|Avenue|Road|Square|Park|Island|River|University|College|Hospital|Foundation|Award)$",
        cues="name is|name|dear|signed|contact|patient|regards",
    ),
)


class Candidate(NamedTuple):
    """A match of a PII type's pattern. Offsets are in code points and ``end`` is exclusive."""

    kind: PiiType
    start: int
    end: int
    text: str
    before: str
    after: str

    @property
    def is_base(self) -> bool:
        return self.kind.is_base and _vote_by_checksum(self) >= 0


def find_candidates(pii_type: PiiType, text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches for one PII type."""
    for match in regex.finditer(pii_type.guard + pii_type.pattern, text):
        start, end = match.span("value" if "value" in match.re.groupindex else 0)
        yield Candidate(
            pii_type,
            start,
            end,
            text[start:end],
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + 2],
        )


def _contains_pattern(pattern: str, text: str) -> bool:
    return regex.search(pattern, text, regex.IGNORECASE) is not None


def _is_preceded_by_keyword(keywords: str, span: Candidate) -> bool:
    """Return whether a keyword precedes the span with at most two words in between."""
    return _contains_pattern(
        rf"(?<!\p{{L}})({keywords})(\P{{L}}+\p{{L}}+){{0,2}}[^\p{{L}}\p{{N}}]*$",
        span.before,
    )


def _vote_by_checksum(span: Candidate) -> int:
    return (
        0 if span.kind.is_valid is None else 1 if span.kind.is_valid(span.text) else -1
    )


LABELING_FUNCTIONS: dict[str, Callable[[Candidate], int]] = {
    "regex_checksum": _vote_by_checksum,
    "regex_placeholder": lambda span: -_contains_pattern(
        r"([0-9x])(\W?\1){7}|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8", span.text
    ),
    "regex_fragment": lambda span: -(
        _contains_pattern(r"([\w$€£/]|\w[.-])$", span.before)
        or _contains_pattern(r"^(\w|[.-]\d)", span.after)
    ),
    "gazetteer_typical": lambda span: +_contains_pattern(span.kind.typical, span.text),
    "gazetteer_impersonal": lambda span: -_contains_pattern(
        span.kind.impersonal, span.text
    ),
    "context_personal": lambda span: +_is_preceded_by_keyword(span.kind.cues, span),
    "context_impersonal": lambda span: -_is_preceded_by_keyword(
        _NON_PII_KEYWORDS, span
    ),
}


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeling function ``accuracies`` and the span classifier's feature ``weights``."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit on the candidate spans in ``text``. If there are none, the model reports only base spans.

        Duplicate rows are counted each time, and other columns are ignored. Votes and features have low cardinality,
        so the number of rows collected to the driver is bounded regardless of corpus size.
        """

        def label_and_featurize(text: str, spans: list[Candidate]) -> list[tuple]:
            return [
                (
                    votes := _apply_labeling_functions(span),
                    _extract_features(span, votes),
                )
                for span in spans
            ]

        evidence = docs.select(
            _map_texts_with_candidates(
                label_and_featurize, "text", _EVIDENCE_TYPE
            ).alias("found")
        ).select(inline("found"))
        evidence_counts = sorted(
            evidence.groupBy("votes", "features").count().collect()
        )
        feature_names = sorted(
            {name for row in evidence_counts for name in row.features}
        )
        votes = np.array([row.votes for row in evidence_counts]).reshape(
            len(evidence_counts), len(LABELING_FUNCTIONS)
        )
        features = np.array(
            [np.isin(feature_names, row.features) for row in evidence_counts], float
        )
        counts = np.array([row["count"] for row in evidence_counts], float)
        accuracies, positive_probs = estimate_accuracies(votes, counts)
        weights = fit_logistic(
            features.reshape(len(evidence_counts), len(feature_names)),
            positive_probs,
            counts,
        )
        return cls(
            dict(zip(LABELING_FUNCTIONS, accuracies.tolist())),
            dict(zip(feature_names, weights.tolist())),
        )

    def spans(self, text: ColumnOrName) -> Column:
        """Return the PII spans in the full text, ordered by type and then position. Null text gives an empty array.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the classifier's
        ``probability``. Valid emails, IP addresses, cards and international phone numbers are ``is_base`` and
        always reported. Other spans are reported if their probability is at least 0.6 and they overlap no base span.
        """

        def build_span_records(text: str, spans: list[Candidate]) -> list[tuple]:
            return [
                (span.kind.name, span.start, span.end, span.is_base, probability)
                for span, probability in self._personal(spans)
            ]

        return coalesce(
            _map_texts_with_candidates(build_span_records, text, _SPANS_TYPE),
            array().cast(_SPANS_TYPE),
        )

    def redact(self, text: ColumnOrName) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as ``[EMAIL]``. Preserves nulls."""

        def mask_spans(text: str, spans: list[Candidate]) -> str:
            parts, cursor = [], 0
            for span, _ in sorted(
                self._personal(spans),
                key=lambda scored: (scored[0].start, -scored[0].end),
            ):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"[{span.kind.name.upper()}]"]
                cursor = max(cursor, span.end)
            return "".join([*parts, text[cursor:]])

        return coalesce(_map_texts_with_candidates(mask_spans, text, "string"), text)

    def _personal(self, spans: list[Candidate]) -> Iterator[tuple[Candidate, float]]:
        for span in spans:
            log_odds = sum(
                self.weights.get(name, 0.0)
                for name in _extract_features(span, _apply_labeling_functions(span))
            )
            probability = float(sigmoid(log_odds))
            if span.is_base or probability >= _MIN_PROBABILITY:
                yield span, probability


def redact_documents(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``docs`` with ``text`` redacted and ``n_chars``, if present, recomputed for the changed rows.

    Rows are processed independently, so duplicates are preserved. Empty input returns no rows.
    """
    redacted = docs.select(
        struct("*").alias("row"), model.redact("text").alias("redacted")
    )
    row = col("row").withField("text", col("redacted"))
    is_changed = col("redacted") != col("row.text")
    if "n_chars" in docs.columns:
        length = F.length("redacted").try_cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return redacted.select(row.alias("row")).select("row.*")


def _map_texts_with_candidates(
    func: Callable[[str, list[Candidate]], object], text: ColumnOrName, result_type: str
) -> Column:
    """Apply ``func`` to each text with candidates. Other texts only go through the RE2 prefilter and return null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        match_masks = [
            pc.match_substring_regex(texts, pii_type.pattern).to_numpy(
                zero_copy_only=False
            )
            for pii_type in PII_TYPES
        ]
        results = [None] * len(texts)
        for row_index in np.flatnonzero(np.any(match_masks, axis=0)):
            text = texts[row_index].as_py()
            matched_types = (
                pii_type
                for pii_type, mask in zip(PII_TYPES, match_masks)
                if mask[row_index]
            )
            spans = [
                span
                for pii_type in matched_types
                for span in find_candidates(pii_type, text)
            ]
            results[row_index] = func(text, _drop_base_span_overlaps(spans, len(text)))
        return pa.array(results, arrow_type)

    return map_batches(process_batch, whole_text(text), result_type)


def _drop_base_span_overlaps(
    spans: list[Candidate], text_length: int
) -> list[Candidate]:
    base_mask = np.zeros(text_length, bool)
    for span in spans:
        base_mask[span.start : span.end] |= span.is_base
    return [
        span
        for span in spans
        if span.is_base or not base_mask[span.start : span.end].any()
    ]


def _apply_labeling_functions(span: Candidate) -> list[int]:
    return [
        int(labeling_function(span))
        for labeling_function in LABELING_FUNCTIONS.values()
    ]


def _extract_features(span: Candidate, votes: list[int]) -> list[str]:
    """Return features for the votes, plus the span's PII type and coarse shape for when votes are sparse."""
    shape = (
        "mixed"
        if any(map(str.isalpha, span.text)) and any(map(str.isdigit, span.text))
        else "plain"
    )
    return [
        f"kind={span.kind.name}",
        f"shape={span.kind.name},{shape},{min(len(span.text) // 8, 3)}",
        *(f"{name}={vote}" for name, vote in zip(LABELING_FUNCTIONS, votes) if vote),
    ]


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeling function accuracies and each vote pattern's positive probability by expectation-maximization.

    ``votes`` has one row per vote pattern and one column per labeling function: 1, -1, or 0 to abstain. Errors are
    assumed independent (Dawid and Skene 1979), so a function that often disagrees with the others is downweighted.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        positive_probs = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        previous_accuracies = accuracies
        accuracies = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
        if np.allclose(accuracies, previous_accuracies, rtol=0, atol=_TOLERANCE):
            break
    return accuracies, positive_probs
