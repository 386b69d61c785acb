"""Tests for byte-level BPE and chunked text encoding."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from adsift.llm import bpe, tokens
from adsift.llm.bpe import bpe_round_trip
from tests.llm.corpora import documents, pack_token_ids
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab's1Z.,!? \n\t\r\x1c\x85\xa0 　́éΣ×中😀न"), max_size=30
)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x7FF), max_size=12),
    max_size=5,
)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_matches_tiktoken(spark, corpus, library):
    expected = []
    for doc_id, text in corpus.texts.items():
        ids = library.encode_ordinary(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        bpe_round_trip(spark, str(corpus)),
        expected,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def test_chunked_encoding_matches_full_text_encoding(ranks, library):
    encode = bpe._build_encoder(ranks)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def check(texts):
        expected = [pack_token_ids(library.encode_ordinary(text)) for text in texts]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected

    check()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "with a prefix space"]
)
def test_chunked_encoding_matches_huggingface_tokenizer(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / (name if name.endswith("json") else "byte_bpe_50k.json"))
    )
    if not name.endswith("json"):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encode = tokens._build_tokenizers_encoder(tokenizer.to_str())
    assert isinstance(encode, tokens.ChunkEncoder) == name.endswith("json")

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected

    check()


@given(
    st.text("ab", min_size=1, max_size=40),
    st.permutations(["aa", "ab", "ba", "bb", "aab", "aba", "aaaa", "abab"]),
)
def test_merge_byte_pairs_matches_linear_scan(text, merges):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = (
        [text.encode()]
        if text.encode() in ranks
        else [letter.encode() for letter in text]
    )
    while pairs := [
        (ranks[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, n = min(pairs)
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    assert bpe.merge_byte_pairs(text.encode(), ranks) == [ranks[part] for part in parts]


def test_chunk_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_BYTES", 800)
    encode = tokens.ChunkEncoder(
        lambda chunks: tokens.pack_ids([int(chunk.as_py())] for chunk in chunks)
    )
    for start in range(1000, 3000, 100):
        numbers = list(range(start, start + 100))
        assert encode(pa.array([" ".join(map(str, numbers))])).to_pylist() == [
            pack_token_ids(numbers)
        ]
    assert len(encode._known) <= 150


def test_encodes_every_row_without_shuffle(spark):
    codec = bpe.ByteBpe({bytes([byte]): byte for byte in range(256)} | {b"aa": 300})
    encoded_df = documents(spark, [(1, "aaa"), (1, "aaa"), (None, None)]).withColumn(
        "size", codec.encode("text")
    )
    decoded_df = encoded_df.select("doc_id", "size", codec.decode("size"))
    assert_same_rows(
        decoded_df, [(1, pack_token_ids([300, 97]), b"aaa")] * 2 + [(None, b"", b"")]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="255 are missing"):
        bpe.ByteBpe({b"a": 0})
