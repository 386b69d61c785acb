"""Tests for writing and reading token IDs as Arrow files."""

import zlib

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from adsift.llm import token_files
from adsift.llm.token_files import (
    TokenFile,
    export_token_ids,
    read_token_files,
    write_token_files,
)
from adsift.llm.tokens import DocumentTokenizer
from adsift.sources.storage import Folder
from tests.llm.corpora import documents, pack_token_ids, generate_prose
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def stream_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True

    def tokenize_rows(rows, end_id=2):
        start = 0
        for doc_id, text in rows:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
            yield doc_id, start, ids
            start += len(ids)

    return tokenize_rows


def test_exported_ids_match_reference_tokenizer(spark, corpus, stream_of):
    assert_same_rows(
        export_token_ids(spark, str(corpus)),
        [
            (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
            for doc_id, start, ids in stream_of(sorted(corpus.texts.items()))
        ],
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_span_sequences_batches_and_shards(
    spark,
    like_a_cluster,
    tiny_blocks,
    monkeypatch,
    output,
    tokenizer_dir,
    stream_of,
    end_id,
):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 32)
    rows = [
        (None, "no id"),
        (-1, None),
        (0, "a"),
        (0, "a"),
        (0, "b"),
        *((n, generate_prose(n, n)) for n in range(1, 40)),
    ]
    tokenizer = DocumentTokenizer(str(tokenizer_dir / "word_bpe_49k.json"), end_id)
    folder = Folder(spark.sparkContext, output)
    write_token_files(
        documents(spark, rows[::-1]),
        tokenizer,
        folder,
        sequence_length=8,
        shard_tokens=300,
    )
    assert len(list(output.glob("*.arrow"))) > 4
    expected = [
        (doc_id, start, pack_token_ids(ids))
        for doc_id, start, ids in stream_of(rows, end_id)
    ]
    assert_same_rows(read_token_files(spark, folder), expected)


def test_sequence_reads_are_zero_copy(
    spark, monkeypatch, output, tokenizer_dir, stream_of
):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 21)
    rows = [(1, generate_prose(1, 30))]
    ((_, _, ids),) = stream_of(rows)
    tokenizer = DocumentTokenizer(str(tokenizer_dir / "word_bpe_49k.json"), 2)
    write_token_files(
        documents(spark, rows),
        tokenizer,
        Folder(spark.sparkContext, output),
        sequence_length=7,
    )
    shard = TokenFile(next(output.glob("*.arrow")).as_uri())
    allocated_before = pa.total_allocated_bytes()
    sequences = [shard[i] for i in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before
    padding = 7 * len(shard) - len(ids)
    assert [
        token_id for sequence, _ in sequences for token_id in sequence.to_numpy()
    ] == ids + [0] * padding
    assert [is_token for _, mask in sequences for is_token in mask.to_pylist()] == [
        True
    ] * len(ids) + [False] * padding
    with pytest.raises(IndexError):
        shard[len(shard)]


def test_task_retry_does_not_duplicate_output(
    spark, tiny_blocks, output, tokenizer_dir, stream_of
):
    class FailOnceTokenizer(DocumentTokenizer):
        def __call__(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "text 8" in texts.to_pylist():
                raise OSError("made-up loss of an executor")
            return super().__call__(texts)

    rows = [(n, f"text {n}") for n in range(9)]
    folder = Folder(spark.sparkContext, output)
    tokenizer = FailOnceTokenizer(str(tokenizer_dir / "word_bpe_49k.json"), 2)
    write_token_files(documents(spark, rows), tokenizer, folder, shard_tokens=1)
    assert len(list(output.parent.rglob("*.arrow"))) > len(
        collect_rows(output / "manifest")
    )
    assert {file.name for file in output.glob("*.arrow")} == {
        row[2] for row in collect_rows(output / "manifest")
    }
    assert_same_rows(
        read_token_files(spark, folder),
        [(n, start, pack_token_ids(ids)) for n, start, ids in stream_of(rows)],
    )
