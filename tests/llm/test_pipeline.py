"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import re

import corpus_pipeline
from adsift.sources.storage import materialize
from tests.llm.corpora import documents, generate_prose


def run_stages(spark, docs_df, corpus):
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(corpus)))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        yield docs_df.collect()


def test_all_stages_handle_edge_case_rows(spark, odd_corpus, like_a_cluster):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(1, 99)),
        (3, generate_prose(1, 99)),
        (4, generate_prose(1, 100)),
        (None, "no id"),
    ]
    rows.append((5, generate_prose(5, 60_000)))
    *_, masked_rows, packed_rows = run_stages(spark, documents(spark, rows), odd_corpus)
    assert sorted(map(str, (row.doc_id for row in masked_rows))) == [
        "2",
        "3",
        "5",
        "None",
    ]
    assert {row.doc_id for row in packed_rows} == {2, 3, 5, None}


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).isEmpty()
