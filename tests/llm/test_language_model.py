"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainlane.llm import corpus_counts, jobs
from rainlane.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.ngrams = Counter(
            ngram[-order:]
            for text in texts
            for ngram in trigrams(text)
            for order in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def describe(self, text):
        counts = [self.ngrams[ngram[-1:]] for ngram in trigrams(text)]
        total = self.contexts[()]
        unigram_log_prob = sum(
            math.log10((count + 1) / (total + self.vocabulary + 1)) for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, unigram_log_prob

    def score(self, text, weights):
        log_prob = 0.0
        for ngram in trigrams(text):
            prob = 1 / (self.vocabulary + 1)
            for order, bucket_weights in enumerate(weights, 1):
                if context_count := self.contexts[ngram[-order:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    prob = (
                        weight * self.ngrams[ngram[-order:]] / context_count
                        + (1 - weight) * prob
                    )
            log_prob += math.log10(prob)
        return log_prob


def trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word is usually determined by the previous one."""
    rng, states = random.Random(seed), [0]
    for _ in range(40):
        states.append(
            (3 * states[-1] + 1) % 31 if rng.random() < 0.7 else rng.randrange(400)
        )
    return " ".join(f"w{state}" for state in states)


def test_job_counts_all_training_tokens(spark, any_corpus):
    texts = read_rows(any_corpus, "documents", "doc_id", "text")
    rows = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in texts
    ]
    model = ReferenceTrigramModel(text for _, held_out, text in rows if not held_out)
    scored = jobs.document_likelihoods(spark, any_corpus).collect()
    assert_same_rows(
        [row[:-1] for row in scored],
        [(doc_id, held_out, *model.describe(text)) for doc_id, held_out, text in rows],
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_scores_and_weights_over_many_blocks_and_ranges(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(corpus_counts, "WORDS_PER_RANGE", 15_000)
    train_texts = [generate_markov_text(seed) for seed in range(300)]
    rows = [
        *enumerate(train_texts, 1000),
        *EDGE_CASE_TEXTS,
        (20, generate_markov_text(-1)),
        (21, " ".join(reversed(generate_markov_text(-1).split()))),
    ]
    scored = score_documents(
        with_conflicting_columns(documents(spark, rows)),
        F.col("doc_id").between(1000, 2000),
    )
    model = ReferenceTrigramModel(train_texts)
    expected = [
        (doc_id, *model.describe(text), model.score(text, scored.weights))
        for doc_id, text in rows
    ]
    assert_same_rows(scored.scores, expected)
    assert expected[-2][-1] > expected[-1][-1] + 10

    validation_texts = [
        text for text in train_texts if zlib.crc32(text.encode()) % 10 == 0
    ]
    retained_model = ReferenceTrigramModel(set(train_texts) - set(validation_texts))
    log_likelihoods = [
        sum(
            retained_model.score(
                text, np.clip(scored.weights[:2] + [[0], [shift]], 0, 0.999)
            )
            for text in validation_texts
        )
        for shift in (-0.05, 0, 0.05)
    ]
    assert max(log_likelihoods) == log_likelihoods[1]


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1, "a"), (-1, ""), (-1, "a a"), (-1, "")] * 3
    texts = [
        " ".join("az"[mask >> bit & 1] for bit in range(size))
        for size in range(12)
        for mask in range(2**size)
    ]
    scores = score_documents(
        documents(spark, [*train_rows, *enumerate(texts)]), F.col("doc_id") < 0
    ).scores
    assert scores.filter("doc_id >= 0").agg(F.sum(F.pow(10, "score"))).first()[
        0
    ] == pytest.approx(0.9995, abs=0.0005)


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    ).scores
    assert_same_rows(scores, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])
