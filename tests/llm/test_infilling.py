"""Tests for the fill-in-the-middle (FIM) transformation: parity with string slicing and lossless round trips."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from adsift.llm.infilling import (
    FillInMiddle,
    infilling_round_trip,
    split_on_sentinels,
    restore,
    compute_round_trip_digests,
)
from tests.llm.corpora import documents, inject_task_failures
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
    "restored_sha256 string"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "x",
    "<<<<<<",
    "<P<S<M",
    "P>S>M><",
    "a <M> b",
    "<P>",
    "😀é\x00\r\n𝒳" * 9,
    "<p><s><m>",
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 8),
    (3, "<<<<<<"),
    (3, "another text"),
    (None, "no id"),
    (None, "no id"),
    (-5, "minus"),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, seed=1, rate_percent=90, spm_percent=20):
    """Return the expected FIM form, prefix length, middle length and output text for a document."""
    draws = [
        int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}")[offset : offset + 8],
            16,
        )
        for offset in range(0, 32, 8)
    ]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate_percent:
        return "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    form, output = (
        ("spm", suffix + prefix + middle)
        if draws[3] % 100 < spm_percent
        else ("psm", prefix + suffix + middle)
    )
    return form, start, end - start, output


def build_expected_digests(rows):
    for doc_id, text in rows:
        *split_info, output = reference_infill(doc_id, text or "")
        yield doc_id, len(text or ""), *split_info, sha256(output), sha256(text or "")


def test_digests_match_reference(spark, corpus):
    assert_same_rows(
        infilling_round_trip(spark, str(corpus)),
        build_expected_digests(corpus.texts.items()),
        SCHEMA,
    )


@pytest.mark.parametrize("piece_chars", [1, 4])
def test_digests_match_reference_with_small_pieces_and_batches(
    spark, like_a_cluster, tiny_blocks, piece_chars
):
    pieces_df = FillInMiddle(piece_chars=piece_chars).pieces(documents(spark, ROWS))
    assert_same_rows(
        compute_round_trip_digests(pieces_df), build_expected_digests(ROWS), SCHEMA
    )
    assert max(
        len(piece) for (piece,) in collect_rows(pieces_df.select("piece"))
    ) == max(piece_chars, len("<P>"))


def test_restore_requires_only_text_and_form(spark):
    transformed_df = FillInMiddle(seed=7, rate_percent=100, spm_percent=50).transform(
        documents(spark, ROWS)
    )
    expected = [
        (doc_id, *reference_infill(doc_id, text or "", 7, 100, 50)[::3])
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        transformed_df, expected, "doc_id bigint, form string, text string"
    )
    stored_df = spark.createDataFrame(expected, transformed_df.schema)
    assert_same_rows(
        restore(stored_df), [(doc_id, text or "") for doc_id, text in ROWS]
    )


@given(st.lists(st.text("<PMx", max_size=5), min_size=3, max_size=3), st.integers(1, 4))
def test_split_on_sentinels_handles_arbitrary_chunk_boundaries(parts, chunk_size):
    output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    segments = list(
        split_on_sentinels(
            [output[i : i + chunk_size] for i in range(0, len(output), chunk_size)],
            "spm",
        )
    )
    assert [
        "".join(text for part, text in segments if part == part_index)
        for part_index in range(3)
    ] == parts


def test_round_trip_plan_has_one_shuffle_and_two_sorts(spark):
    plan = get_physical_plan(
        compute_round_trip_digests(FillInMiddle().pieces(documents(spark, ROWS)))
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicate_ids_do_not_cause_partition_skew(spark, like_a_cluster, shared_id):
    docs_df = spark.range(4_000, numPartitions=40).select(
        lit(shared_id).alias("doc_id"), F.hex("id").alias("text")
    )
    report_df = compute_round_trip_digests(FillInMiddle().pieces(docs_df))
    assert_same_rows(
        report_df, build_expected_digests((shared_id, f"{n:X}") for n in range(4_000))
    )
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                report_df.groupBy(spark_partition_id()).count()
            )
        )
        < 2_000
    )


def test_task_retries_do_not_change_digests(spark, like_a_cluster):
    pieces_df = FillInMiddle(piece_chars=4).pieces(
        inject_task_failures(documents(spark, ROWS))
    )
    assert_same_rows(
        compute_round_trip_digests(inject_task_failures(pieces_df)),
        build_expected_digests(ROWS),
        SCHEMA,
    )


def test_rejects_zero_piece_chars():
    with pytest.raises(ValueError, match="at least one character"):
        FillInMiddle(piece_chars=0)
