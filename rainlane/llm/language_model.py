"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_k(token) = weight * count(n-gram) / count(context) + (1 - weight) * P_(k-1)(token)

``P_0`` is uniform over the training vocabulary plus one unknown token. There is one weight per order ``k``
and context bucket, with contexts bucketed by the bit length of their counts; an unseen context has
weight 0. To fit the weights, a fraction of the training texts is held out from the counts, and
expectation-maximisation (EM) maximises their likelihood, from the lowest order up. Scoring then uses the
counts of all training texts. N-grams are never pruned, and their counts are never broadcast or collected.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.llm.arrays import combine_hashes, offsets_to_parent_indices
from rainlane.llm.corpus_counts import (
    COUNTED,
    SET_ASIDE,
    UNCOUNTED,
    CountLookup,
    WordBlock,
    count_keys,
    map_counted_blocks,
    build_word_blocks,
)
from rainlane.llm.frames import scratch_tables, store, sanitized_text

BUCKETS = 64

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START = 0x5851F42D4C957F2D
_END = 0x14057B7EF767814F
# Held-out tokens are binned by likelihood ratio, with this many bins per power of two.
_RATIO_STEPS = 16
_EM_STEPS = 500
_EM_TOLERANCE = 1e-7


class ScoredCorpus(NamedTuple):
    """Document ``scores`` and the fitted interpolation ``weights`` by order (from 1) and context bucket."""

    scores: DataFrame
    weights: np.ndarray


class _CorpusSize(NamedTuple):
    texts: int
    tokens: int


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, deleted_one_in: int = 10
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, then score every row.

    Tokens are a text's ASCII-lowercased words followed by an end token. The output has ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under an add-one unigram model) and ``score`` (log10 probability under the interpolated model).

    A null text is treated as empty and has only the end token. Duplicate rows are each counted and scored,
    ids may be null, and other columns are ignored. With no training rows, every token is unknown and both
    scores are 0. Duplicate texts are held out together to prevent leakage into the retained counts. A
    bucket with no held-out tokens has weight 0.5.
    """
    if order < 1 or deleted_one_in < 2:
        raise ValueError("order must be at least 1 and deleted_one_in at least 2")
    is_held_out = F.pmod(F.crc32(sanitized_text()), F.lit(deleted_one_in)) == 0
    role = F.when(
        is_training, F.when(is_held_out, SET_ASIDE).otherwise(COUNTED)
    ).otherwise(UNCOUNTED)
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    with scratch_tables(docs.sparkSession) as materialize:
        blocks = build_word_blocks(docs, role, materialize)
        ngram_counts = count_keys(
            blocks,
            [partial(_hash_ngrams, order=k) for k in range(1, order + 1)],
            materialize,
        )

        retained_size = _get_corpus_size(blocks, COUNTED)
        training_size = _get_corpus_size(blocks, COUNTED, SET_ASIDE)
        vocab_size = (
            ngram_counts.filter("kind = 0").agg(F.sum("distinct_keys")).first()[0] or 0
        )
        with scratch_tables(docs.sparkSession) as materialize_held_out:
            held_out = materialize_held_out(
                _held_out_counts(blocks, ngram_counts, order, retained_size)
            )
            weights = _learn_weights(held_out, order, vocab_size)

        score_fn = partial(
            _score_block, weights=weights, training=training_size, vocabulary=vocab_size
        )
        return ScoredCorpus(
            store(map_counted_blocks(blocks, ngram_counts, score_fn, schema)), weights
        )


def _get_corpus_size(blocks: DataFrame, *roles: int) -> _CorpusSize:
    totals = (
        blocks.filter(F.col("role").isin(*roles))
        .selectExpr("sum(texts)", "sum(texts + words)")
        .first()
    )
    return _CorpusSize(*(total or 0 for total in totals))


def _token_offsets(block: WordBlock) -> np.ndarray:
    return block.bounds + np.arange(len(block.bounds))


def _lag_values(values: np.ndarray, block: WordBlock, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[_token_offsets(block)[:-1]] = fill_value
    return shifted


def _hash_ngrams(block: WordBlock, order: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    ngrams = tokens = np.insert(block.hashes, block.bounds[1:], _END)
    for _ in range(1, order):
        ngrams = combine_hashes(_lag_values(ngrams, block, _START), tokens)
    return ngrams


def _lookup_ngram_counts(
    block: WordBlock, look_up: CountLookup, order: int, size: _CorpusSize
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the counts of each token's n-gram and of its context, the preceding (n-1)-gram."""
    context_counts = np.full(_token_offsets(block)[-1], size.tokens)
    for order_index in range(order):
        counts = look_up(order_index, _hash_ngrams(block, order_index + 1))
        yield counts, context_counts
        context_counts = _lag_values(counts, block, size.texts)


def _held_out_counts(
    blocks: DataFrame, ngram_counts: DataFrame, order: int, retained_size: _CorpusSize
) -> DataFrame:
    """Return one row per held-out token, with ``count_<k>`` and ``context_<k>`` from the retained texts."""
    names = [
        f"{name}_{k}" for k in range(1, order + 1) for name in ("count", "context")
    ]

    def build_counts_table(block: WordBlock, look_up: CountLookup) -> pa.Table:
        return pa.table(
            [
                column
                for pair in _lookup_ngram_counts(block, look_up, order, retained_size)
                for column in pair
            ],
            names,
        )

    retained_counts = ngram_counts.filter("counts_without IS NOT NULL").withColumn(
        "counts", F.col("counts_without")
    )
    schema = ", ".join(f"{name} bigint" for name in names)
    return map_counted_blocks(
        blocks.filter(F.col("role") == SET_ASIDE),
        retained_counts,
        build_counts_table,
        schema,
    )


def _learn_weights(held_out: DataFrame, order: int, vocabulary: int) -> np.ndarray:
    """Fit each order's interpolation weights against the already fitted lower-order model.

    EM needs only each token's bucket and likelihood ratio. Spark aggregates token counts by bucket and
    rounded log ratio, so only a few thousand rows are collected regardless of corpus size.
    """
    weights = np.zeros((order, BUCKETS))
    tokens = held_out.withColumn("lower", F.lit(1 / (vocabulary + 1)))
    for k in range(1, order + 1):
        estimate = F.expr(f"count_{k} / greatest(context_{k}, 1)")
        bucket = F.expr(f"int(floor(log2(context_{k} + 0.5D)) + 1)")
        ratio_bin = F.rint(F.log2(estimate / F.col("lower")) * _RATIO_STEPS)
        histogram = (
            tokens.groupBy(bucket.alias("bucket"), ratio_bin.alias("step"))
            .count()
            .filter("bucket > 0")
        )
        bin_rows = histogram.selectExpr(
            "bucket", f"coalesce(pow(2, step / {_RATIO_STEPS}), 0)", "count"
        ).collect()
        weights[k - 1] = _maximise_likelihood(
            *np.array(sorted(bin_rows), float).reshape(-1, 3).T
        )
        weight = F.lit(weights[k - 1])[bucket]
        tokens = tokens.withColumn(
            "lower", weight * estimate + (1 - weight) * F.col("lower")
        )
    return weights


def _maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit two-component mixture weights with EM. One pseudocount per component prevents weights of 0 or 1."""
    buckets = buckets.astype(int)
    bucket_sizes = np.bincount(buckets, token_counts, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (bucket_sizes + 2)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    weights[0] = 0
    return weights


def _score_block(
    block: WordBlock,
    look_up: CountLookup,
    weights: np.ndarray,
    training: _CorpusSize,
    vocabulary: int,
) -> pa.Table:
    offsets = _token_offsets(block)
    doc_indices = offsets_to_parent_indices(offsets)
    scores = {"doc_id": block.doc_ids, "n_tokens": np.diff(offsets)}
    probs = np.full(len(doc_indices), 1 / (vocabulary + 1))
    for order_index, (counts, context_counts) in enumerate(
        _lookup_ngram_counts(block, look_up, len(weights), training)
    ):
        if order_index == 0:
            scores["n_known"] = np.bincount(doc_indices, counts > 0).astype(np.int64)
            scores["train_tokens"] = np.full(len(block.doc_ids), training.tokens)
            scores["base_score"] = np.bincount(
                doc_indices, np.log10((counts + 1) / (training.tokens + vocabulary + 1))
            )
        probs += weights[order_index][np.frexp(context_counts)[1]] * (
            counts / np.maximum(context_counts, 1) - probs
        )
    return pa.table(scores | {"score": np.bincount(doc_indices, np.log10(probs))})
