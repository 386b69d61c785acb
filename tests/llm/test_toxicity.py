"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import math
import random
import re
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sort_array, split, when

from adsift.llm import deobfuscation, toxicity
from adsift.llm.deobfuscation import CharacterNgramModel, Deobfuscator
from adsift.llm.language import language_report
from adsift.llm.learning import NGRAM_MASKS, held_out, extract_char_ngrams
from adsift.llm.toxicity import (
    STEM_LENGTHS,
    Lexicon,
    ToxicityModel,
    drop_toxic,
    toxicity_report,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_rows, spark_jobs, get_stage_metrics

OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!": "moron",
    "$tup!d, w0rthl3$$": "stupid worthless",
    "the s c u m of": "the scum of",
    "a l o s e r": "a loser",
    "p.a.t.h.e.t.i.c.": "pathetic",
    "cl-own tr*sh": "clown trash",
    "idiooooot stuuupidddd": "idiot stupid",
    "d 1 s g u 5 t i n g": "disgusting",
}


@pytest.fixture(scope="module")
def model(spark, sample_corpus):
    docs_df = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    return ToxicityModel.fit(docs_df, labels_df.filter(~held_out()))


def test_every_document_is_scored(spark, corpus):
    report_df = toxicity_report(spark, str(corpus))
    assert report_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus.texts)
    for doc_id, is_held_out, score, predicted in rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 < score <= 1 and predicted == (score >= 0.5)


def test_held_out_accuracy(spark, sample_corpus):
    labels = sample_corpus.column("labels", "toxic")
    rows = toxicity_report(spark, str(sample_corpus)).filter("held_out").collect()
    for label, min_recall in ((0, 0.97), (1, 0.75)):
        is_correct = [
            row.predicted == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    unchanged = {text: text for text in ["", "x", "y z", "1 2 3"]}
    expected = (
        OBFUSCATION_CASES | unchanged | {"The (Zoo), in 2024.\n": "the zoo in 2024"}
    )
    deobfuscator = Deobfuscator(CharacterNgramModel(model.grams.toArrow()))
    restored = deobfuscator(pa.array(list(expected))).to_pylist()
    assert dict(zip(expected, restored)) == expected
    assert deobfuscator(pa.array(["", " "])).to_pylist() == ["", ""]


@pytest.mark.parametrize(
    "expected",
    [
        {"stuupid": "stupid", "iddiot": "idiot", "worthless": "worthless"},
        {"id iot": "idiot", "mo r on": "moron", "the and of": "the and of"},
        {
            "!diot": "idiot",
            "(lown": "clown",
            "+rash": "trash",
            "idio+,": "idiot",
            "(trash!)": "trash",
            "(7!)": "7",
        },
        {
            "you s tupid d isgusting i diot": "you stupid disgusting idiot",
            "idio t": "idiot",
            "pathe tic": "pathetic",
        },
    ],
    ids=["doubled letters", "fragments", "look-alikes at the ends", "long pieces"],
)
def test_distinguishes_subtle_obfuscation_from_plain_text(model, expected):
    restored = Deobfuscator(CharacterNgramModel(model.grams.toArrow()))(
        pa.array(list(expected))
    ).to_pylist()
    assert dict(zip(expected, restored)) == expected


def test_drops_documents_with_obfuscated_insults_regardless_of_length(spark, model):
    padding = "the and of " * 20_000
    clean_rows = [(1, padding), (1, padding), (None, "and"), (2, None), (3, "")]
    toxic_rows = [
        (4, f"{padding} you 1d10t and m o r o n"),
        (5, "stuuuupid l0$er"),
        (None, "scum, trash!"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_restores_rare_words_among_many_more_frequent_ngrams(spark, monkeypatch):
    # Include each random Hangul noise word twice so that all its n-grams are more frequent than those of the last text.
    rng = random.Random(1)
    syllables = [chr(0xAC00 + n) for n in range(60)]
    noise = ["".join(rng.choices(syllables, k=2_500)) for _ in range(100)]
    docs_df = documents(spark, list(enumerate([*noise, *noise, "silly idiot"])))
    ngrams_df = ToxicityModel.fit(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    ).grams

    longest_ngrams = extract_char_ngrams(pa.array([*noise, "silly", "idiot"]))[0]
    assert len(set(longest_ngrams)) > 200_000
    assert ngrams_df.filter(col("count") > 0).count() == len(
        np.unique([longest_ngrams & mask for mask in NGRAM_MASKS])
    )
    obfuscated_df = documents(spark, [(1, "s1l1y 1d10t"), (2, ".".join(noise[0]))])
    for broadcast_threshold in (deobfuscation.BROADCAST_GRAMS, 0):
        monkeypatch.setattr(deobfuscation, "BROADCAST_GRAMS", broadcast_threshold)
        restored_df = deobfuscation.with_deobfuscated_text(
            obfuscated_df, ngrams_df, "restored"
        ).select("doc_id", "restored")
        assert_same_rows(restored_df, [(1, "silly idiot"), (2, noise[0])])


def test_join_and_broadcast_paths_produce_same_scores(
    spark, corpus, like_a_cluster, monkeypatch
):
    expected = {
        row.doc_id: row.score for row in toxicity_report(spark, str(corpus)).collect()
    }
    monkeypatch.setattr(deobfuscation, "BROADCAST_GRAMS", -1)
    monkeypatch.setattr(deobfuscation, "BUCKET_BYTES", 500_000)
    rows = toxicity_report(spark, str(corpus)).collect()
    assert len(rows) == len(expected)
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, rel=1e-9)


def test_join_path_preserves_edge_case_rows_and_schema(spark, model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "BROADCAST_GRAMS", 0)
    monkeypatch.setattr(deobfuscation, "BUCKET_BYTES", 4)
    clean_rows = [(1, "the"), (1, "the"), (None, "and"), (2, None), (3, "")]
    docs_df = documents(
        spark, [*clean_rows, (1, "stuuuupid l0$er"), (None, "scum, trash!")]
    ).withColumn("score", lit(1))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    rows = [
        (n, f"{generate_prose(n, 30)} {'nitwit' * (n % 5 == 0)}") for n in range(100)
    ]
    rows += [(n, "lovely weather today you nitwit") for n in range(100, 600, 5)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in rows * 2] + [(None, 1)],
        "doc_id long, toxic int",
    )
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    filtered_df = drop_toxic(
        documents(spark, [(1, "lovely weather today"), (2, "n1tw1t")]), model
    )
    assert_same_rows(filtered_df.select("doc_id"), [(1,)])


def test_word_context_deduplication_keeps_first_example(spark, like_a_cluster):
    rows = [
        (1, True, "a b c d e f"),
        (2, False, "a b c d e g"),
        (3, False, "a b c d e g"),
        (2, True, " x  a x "),
    ]
    examples_df = spark.createDataFrame(
        [*rows, (4, True, ""), (5, False, " ")],
        "doc_id long, toxic boolean, text string",
    )
    deduplicated_df = toxicity._deduplicate_word_contexts(examples_df).select(
        "doc_id", "toxic", sort_array(split("counted", " "))
    )
    assert_same_rows(
        deduplicated_df,
        [(1, True, [*"def"]), (2, False, [*"abcdeg"]), (2, True, [*"ax"])],
    )


def test_null_and_duplicate_rows_do_not_inflate_lexicon_counts(spark):
    rows = [
        (1, "you oaf dolts"),
        (1, "an oaf"),
        *[(2, "oaf dolted")] * 2,
        (3, "fine oafs"),
        (4, None),
        (5, ""),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, None),
        (4, 1),
        (5, 1),
        (6, 1),
        (None, 1),
    ]
    docs_df = documents(spark, [*rows, (None, "what oaf")])
    lexicon = ToxicityModel.fit(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int")
    ).lexicon
    stem_counts = zip(lexicon.stems.to_pylist(), lexicon.toxic, lexicon.clean)
    assert_same_rows(stem_counts, [("oaf ", 2, 0), ("dol", 2, 0), ("dolt", 2, 0)])
    assert lexicon.toxic_share == pytest.approx(3 / 5)


def test_shuffle_size_is_bounded_for_unique_word_contexts(spark, like_a_cluster):
    rng = random.Random(8)
    vocabulary = [
        "".join(letters) for letters in product("bdk", "aeo", "lmn", "iu", "st")
    ]
    docs_df = documents(
        spark, [(n, " ".join(rng.sample(vocabulary, 100))) for n in range(500)]
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(500)], "doc_id long, toxic int"
    )
    with spark_jobs(spark) as jobs:
        ToxicityModel.fit(docs_df, labels_df)
    bytes_per_word = sum(
        stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, jobs)
    ) / (500 * 100)
    assert bytes_per_word < 30


def test_training_features_use_leave_one_out_counts():
    stems = pa.array(["dolt ", "oaf"])
    texts = pa.array(["oafish oafs dolt dolt dolts", "oaf and"])
    lexicon = Lexicon(stems, np.array([2, 9]), np.array([0, 1]), toxic_share=0.5)
    toxic_features, clean_features = lexicon.features(texts, np.array([True, False]))
    assert np.exp(lexicon.features(texts)[:, 2]) == pytest.approx(
        [21 / 5 * 21 / 5 * 7 / 3, 21 / 5]
    )
    assert toxic_features == pytest.approx(
        replace(lexicon, toxic=np.array([1, 7])).features(texts)[0]
    )
    assert clean_features == pytest.approx(
        replace(lexicon, clean=np.array([0, 0])).features(texts)[1]
    )


def test_decoder_finds_minimum_cost_path(model):
    char_model = CharacterNgramModel(model.grams.toArrow())
    deobfuscator = Deobfuscator(char_model)

    def compute_path_cost(path):
        total = 0.0
        context = "   "
        requires_known_ngram = False
        for emitted, code_point, channel_cost in [*path, (" ", ord(" "), 0.0)]:
            total = total + channel_cost
            requires_known_ngram = requires_known_ngram or (not emitted and code_point)
            if emitted and (chars := context + chr(code_point)).strip():
                ngram = int.from_bytes(chars.encode("utf-16-be"))
                total += (
                    math.inf
                    if requires_known_ngram and not char_model.has(ngram)
                    else char_model.cost(ngram)
                )
                context = "   " if chars[-1] == " " else chars[1:]
            requires_known_ngram = requires_known_ngram and not emitted
        return total

    rng = random.Random(2)
    for _ in range(150):
        text = " ".join(
            "".join(rng.choices("idiotss10*-", k=rng.randint(1, 4))) for _ in range(2)
        )
        candidates = [
            ("".join(emitted for emitted, _, _ in path), compute_path_cost(path))
            for path in product(*deobfuscator.lattice(text))
        ]
        decoded_cost = min(
            total
            for candidate, total in candidates
            if candidate == deobfuscator.decode(text)
        )
        assert decoded_cost == pytest.approx(min(total for _, total in candidates))


def test_splitting_lattice_on_whitespace_does_not_change_decoding(model, sample_corpus):
    rng = random.Random(4)
    deobfuscator = Deobfuscator(CharacterNgramModel(model.grams.toArrow()))
    words = [
        word
        for word in " ".join(sample_corpus.texts.values()).lower().split()
        if word.isalpha()
    ]
    words = [word for word in words if not re.search(r"(.)\1", word)]

    def insert_spaces(word):
        return "".join(letter + " " * (rng.random() < 0.15) for letter in word)

    texts = [
        " ".join(
            " ".join(map(insert_spaces, [*rng.sample(words, 30), "worthless"])).split()
        )
        for _ in range(300)
    ]
    restored = deobfuscator(pa.array(texts)).to_pylist()
    assert restored == [deobfuscator.decode(text) for text in texts] != texts


def test_vectorized_doubled_letter_handling_matches_lattice_decoding(
    model, sample_corpus
):
    rng = random.Random(6)
    char_model = CharacterNgramModel(model.grams.toArrow())
    words = sorted(
        {
            word
            for word in " ".join(sample_corpus.texts.values()).lower().split()
            if word.isalpha()
        }
    )

    def double_random_letter(word):
        index = rng.randrange(len(word))
        return word[: index + 1] + word[index:]

    texts = [*map(double_random_letter, rng.sample(words, 3_000)), "aa", "aaa", "𝒳𝒳"]
    deobfuscator = Deobfuscator(char_model)
    assert deobfuscator(pa.array(texts)).to_pylist() == list(
        map(deobfuscator.decode, texts)
    )
    assert (
        300
        < deobfuscation.should_keep_doubled_letter(pa.array(texts), char_model).sum()
        < len(texts) - 300
    )


def test_lexicon_features_match_reference(model, sample_corpus):
    lexicon = model.lexicon
    base_rate = model.lexicon.toxic_share
    stem_counts = dict(
        zip(lexicon.stems.to_pylist(), zip(lexicon.toxic, lexicon.clean))
    )

    def score_stem(toxic_count, clean_count):
        smoothed_rate = (toxic_count + 3 * base_rate) / (toxic_count + clean_count + 3)
        toxic_log_ratio = math.log(smoothed_rate / base_rate)
        clean_log_ratio = math.log((1 - smoothed_rate) / (1 - base_rate))
        return toxic_log_ratio - clean_log_ratio, smoothed_rate * math.log1p(
            max(toxic_count * toxic_log_ratio + clean_count * clean_log_ratio, 0)
        )

    def compute_features(text):
        stems_per_word = [
            {f"{word} "[:length] for length in STEM_LENGTHS} & stem_counts.keys()
            for word in set(text.split())
        ]
        scores_by_metric = [
            [
                max(score_stem(*stem_counts[stem])[n] for stem in stems)
                for stems in stems_per_word
                if stems
            ]
            for n in (0, 1)
        ]
        return [
            1,
            math.log(max(len(stems_per_word) / 64, 1)),
            *(sum(sorted(scores)[-4:]) for scores in scores_by_metric),
        ]

    texts = [text.lower() for text in sample_corpus.texts.values()][:200] + [""]
    assert lexicon.features(pa.array(texts)) == pytest.approx(
        np.array(list(map(compute_features, texts)))
    )


def test_shared_boilerplate_footer_does_not_discard_training_examples(spark):
    insults = ["nitwit", "dunce", "dimwit", "blockhead"]
    footer = generate_prose("footer", 300)
    rows = [
        (
            n,
            f"{generate_prose(n, 15)} {insults[n % 4] * (n % 9 == 0)} {generate_prose(n + 600, 5)}\n{footer}",
        )
        for n in range(600)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 9 == 0)) for n in range(480)], "doc_id long, toxic int"
    )
    filtered_df = drop_toxic(
        documents(spark, rows[480:]),
        ToxicityModel.fit(documents(spark, rows), labels_df),
    )
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in range(480, 600) if n % 9]
    )


def test_held_out_labels_do_not_leak_into_toxicity_or_language_reports(
    spark, sample_corpus, tmp_path
):
    for table_name, column, corrupted_value in (
        ("labels", "toxic", 1),
        ("documents", "lang", "xx"),
    ):
        df = spark.read.parquet(f"{sample_corpus}/{table_name}.parquet")
        df = df.withColumn(
            column, when(held_out(), corrupted_value).otherwise(col(column))
        )
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    for report_fn in (toxicity_report, language_report):
        assert_same_rows(
            report_fn(spark, str(tmp_path)), report_fn(spark, str(sample_corpus))
        )
