"""Test the language and quality classifiers against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rainlane.llm import jobs
from rainlane.llm.frames import sample_texts
from rainlane.llm.language_id import fit_languages, identify_languages
from rainlane.llm.quality import fit_label_model, fit_quality, score_quality
from rainlane.llm.quality_signals import TextSignals
from rainlane.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Syllables of synthetic languages.
LATIN = "ta ri mo ken lu a"
CYRILLIC = "та ри мо кен лу а"
OTHER = "sch ei ung be zu o"
UNSEEN = "qy wx fja gh pv y"


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    true_langs = dict(read_rows(sample_tables, "documents", "doc_id", "lang"))
    good_ids = {
        doc_id
        for doc_id, quality in read_rows(sample_tables, "labels", "doc_id", "quality")
        if quality
    }
    rows = jobs.document_languages(spark, sample_tables).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in rows if row.doc_id in good_ids]) < 0.005


def test_supports_two_scripts_per_language_and_rejects_unknown_languages(spark):
    variants = [(LATIN, "aa"), (CYRILLIC, "aa"), (OTHER, "bb"), (UNSEEN, None)]
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for seed in range(30)
        for syllables, lang in variants
    ] + [("1 2", "cc")]
    model = fit_languages(
        with_conflicting_columns(
            create_literal_df(spark, rows, "text string, lang string")
        ),
        4,
        25,
    )
    texts = [generate_text(99, 80, syllables) for syllables, _ in variants] + [
        "漢字",
        "1 + 2",
        "",
        None,
    ]
    texts.append(generate_text(99, 40, OTHER) + " " + generate_text(99, 20_000, LATIN))
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    predictions = identify_languages(docs, model).sort("doc_id").collect()
    assert [row.rejected for row in predictions] == [False] * 3 + [True] * 5 + [False]
    assert [row.lang_pred for row in predictions[:3] + predictions[5:]] == [
        "aa",
        "aa",
        "bb",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert {row.verdict for row in predictions} == {"extra"}


def test_heavily_duplicated_text_does_not_drop_its_language_from_model(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for seed in range(12)
        for syllables, lang in [(LATIN, "a"), (OTHER, "b")]
    ]
    duplicates = spark.range(20_000).selectExpr("'404'", "'a'")
    model = fit_languages(
        create_literal_df(spark, rows, "text string, lang string").union(duplicates),
        2,
        20,
    )
    assert set(model.languages) == {"a", "b"}


def test_sampling_stops_at_text_count_or_byte_limit(spark):
    texts = spark.range(10, 90).selectExpr(
        "id % 2 AS is_long", "repeat(id, if(id % 2 = 1, 50, 1)) AS text"
    )
    sample = sample_texts(texts.union(texts), "is_long", F.lit(1.0), 20, 250)
    assert_same_rows(
        sample.groupBy("is_long").agg(F.count_distinct("text"), F.max("place")),
        [(0, 20, 20), (1, 3, 3)],
    )


def test_model_without_languages_rejects_only_texts_without_letters(spark):
    docs = create_literal_df(
        spark, [("word", None), ("1", None)], "text string, lang string"
    )
    predictions = identify_languages(docs, fit_languages(docs)).drop("lang")
    assert_same_rows(
        predictions, [("word", "und", 0.0, False), ("1", "und", 0.0, True)]
    )


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="More than 256 languages"):
        fit_languages(
            spark.range(257).selectExpr("'word' AS text", "string(id) AS lang")
        )


def test_weak_supervision_separates_low_and_high_quality_documents(
    spark, sample_tables
):
    keep_by_id = dict(
        jobs.document_quality(spark, sample_tables).select("doc_id", "keep").collect()
    )
    labels = read_rows(sample_tables, "labels", "doc_id", "quality")
    assert np.mean([keep_by_id[doc_id] for doc_id, quality in labels if quality]) > 0.99
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, quality in labels if not quality])
        < 0.05
    )


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.6, 0.8, 0.7, 0.9], [0.7, 0.9, 0.85, 0.6, 0.95]])
    is_bad = rng.random(50_000) < 0.3
    is_correct = rng.random((50_000, 5)) < accuracies[is_bad.astype(int)]
    votes = np.where(is_correct != is_bad[:, None], 1, -1) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_drops_only_blank_documents_from_clean_corpus(spark, sample_tables):
    good_ids = {
        doc_id
        for doc_id, quality in read_rows(sample_tables, "labels", "doc_id", "quality")
        if quality
    }
    rows = [
        row
        for row in read_rows(sample_tables, "documents", "doc_id", "text")
        if row[0] in good_ids
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (-1, None), (-2, " \n")]))
    dropped = score_quality(docs, fit_quality(docs, training_texts=200)).filter(
        "NOT keep"
    )
    assert_same_rows(
        dropped.select("doc_id", "score", "verdict"),
        [(-1, 0.0, "extra"), (-2, 0.0, "extra")],
    )


def test_duplicate_spam_does_not_affect_quality_model(spark):
    # The last row is synthetic spam.
    rows = [
        *((seed, generate_text(seed, 60)) for seed in range(40)),
        (-1, "BUY!! NOW!! " * 40),
    ]
    baseline, with_duplicates = (
        fit_quality(documents(spark, rows + rows[-1:] * copies)) for copies in (0, 20)
    )
    assert np.array_equal(baseline.labels.accuracies, with_duplicates.labels.accuracies)
    assert np.array_equal(baseline.weights, with_duplicates.weights)


def test_signals_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    batched = TextSignals(pa.array(texts))
    per_text = [TextSignals(pa.array([text])) for text in texts]
    assert np.array_equal(
        batched.votes(), np.concatenate([signals.votes() for signals in per_text])
    )
    assert np.array_equal(
        batched.features(),
        np.concatenate([signals.features() for signals in per_text], axis=1),
    )


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_quality])
def test_returns_one_row_per_document_for_edge_case_and_empty_corpora(
    spark, odd_corpus, empty_corpus, job
):
    rows = job(spark, odd_corpus).collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_TEXTS])
    assert all(None not in row[1:] and 0 <= row.score <= 1 for row in rows)
    assert job(spark, empty_corpus).collect() == []
