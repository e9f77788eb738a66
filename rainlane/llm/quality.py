"""Weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every text. Expectation-maximisation uses their agreement to
estimate each function's accuracy on high- and low-quality texts (Dawid and Skene, 1979). The resulting posterior
probabilities serve as soft labels to train a logistic regression classifier on hashed features. The classifier
also scores texts on which the labelling functions abstain or disagree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.llm.arrays import iter_batch_slices
from rainlane.llm.frames import (
    SAMPLE_BYTES,
    sample_texts,
    unwrap_row,
    sanitized_text,
    wrap_row,
)
from rainlane.llm.memory import limit_arrow_batch_size, release_memory_after_task
from rainlane.llm.quality_signals import FEATURES, LABELLING_FUNCTIONS, TextSignals

_EM_STEPS = 200
# Smoothing prior: the pseudo-count, and the prior mean for both the positive class rate and the accuracies.
_PRIOR_TEXTS, _PRIOR_SHARE = 10, 0.8
_ACCURACY_RANGE = 0.5, 0.995

_TEXTS_PER_FIT = 2500
_GRADIENT_STEPS = 200
_PENALTY = 1e-4
_SIGNAL_BYTES = 2 << 20


@dataclass(frozen=True)
class LabelModel:
    """Positive class prior, and each labelling function's accuracy on positive (row 0) and negative (row 1) texts."""

    good_share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is high quality, for each row of votes."""
        tpr, tnr = self.accuracies
        log_likelihood_ratio = (votes > 0) @ np.log(tpr / (1 - tnr)) + (
            votes < 0
        ) @ np.log((1 - tpr) / tnr)
        return _sigmoid(
            log_likelihood_ratio + math.log(self.good_share / (1 - self.good_share))
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted label model and the classifier's weight for each hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality(
    docs: DataFrame, training_texts: int = 20_000, bytes_per_fit: int = SAMPLE_BYTES
) -> QualityModel:
    """Fit the label model on votes for all texts, and the classifier on at most ``training_texts`` distinct texts.

    Texts are deduplicated so that a heavily duplicated one cannot define a class by itself. The classifier is
    trained in parallel on shards of up to about ``bytes_per_fit`` bytes, and the weights are averaged. Only the
    ``text`` column is used. With no training data, the classifier scores 0.5 for any text that contains a word.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(sanitized_text())
    patterns, counts = _vote_counts(texts_df)
    label_model = fit_label_model(patterns, counts)
    num_shards = max(1, math.ceil(min(training_texts, counts.sum()) / _TEXTS_PER_FIT))
    sharded_df = texts_df.withColumn(
        "share", F.pmod(F.xxhash64("text"), F.lit(num_shards))
    )
    sample_fraction = F.lit(training_texts / max(1, int(counts.sum())))
    sample_df = sample_texts(
        sharded_df,
        "share",
        sample_fraction,
        training_texts // num_shards,
        bytes_per_fit,
    )

    def fit_shard(table: pa.Table) -> pa.Table:
        release_memory_after_task()
        weights = _fit_scorer(
            table.sort_by("place")["text"].combine_chunks(), label_model
        )
        return pa.table(
            {"share": table["share"][:1], "texts": [len(table)], "weights": [weights]}
        )

    fits = sample_df.groupBy("share").applyInArrow(
        fit_shard, "share bigint, texts bigint, weights array<double>"
    )
    fits = fits.toArrow().sort_by("share")
    shard_sizes = fits["texts"].to_numpy()
    weights = fits["weights"].combine_chunks().flatten().to_numpy()
    return QualityModel(
        label_model,
        shard_sizes @ weights.reshape(-1, FEATURES) / max(1, shard_sizes.sum()),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``weak_label`` (label model posterior), ``score`` (classifier probability) and ``keep`` columns.

    ``keep`` is true when the score is at least ``threshold``. Null texts and texts with no words score 0.
    Identical texts get identical results. Existing columns with these names are overwritten.
    """

    @F.arrow_udf("weak_label double, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        release_memory_after_task()
        results = np.zeros((2, len(texts)))
        for chunk in iter_batch_slices(texts, _SIGNAL_BYTES):
            signals = TextSignals(texts[chunk])
            sums = np.bincount(
                signals.owners,
                sum(model.weights[f] for f in signals.features()),
                len(signals.sizes),
            )
            scores = _sigmoid(sums / np.maximum(signals.sizes, 1))
            results[:, chunk] = np.stack(
                [model.labels.posteriors(signals.votes()), scores]
            ) * (signals.sizes > 0)
        return pa.StructArray.from_arrays(list(results), ["weak_label", "score"])

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the output.
    scored_df = docs.select(
        wrap_row(docs),
        score_texts.asNondeterministic()(sanitized_text()).alias("verdict"),
    )
    score = F.col("verdict.score")
    return unwrap_row(
        scored_df,
        weak_label=F.col("verdict.weak_label"),
        score=score,
        keep=score >= threshold,
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over vote patterns weighted by their text counts.

    Assumes labelling functions are independent given the true label, better than chance and never perfectly accurate.
    """
    model = LabelModel(_PRIOR_SHARE, np.full((2, votes.shape[1]), _PRIOR_SHARE))
    for _ in range(_EM_STEPS):
        pos = counts * model.posteriors(votes)
        neg = counts - pos
        correct = np.stack([pos @ (votes > 0), neg @ (votes < 0)])
        total = np.stack([pos, neg]) @ (votes != 0)
        model = LabelModel(
            _smoothed_rate(pos.sum(), counts.sum()),
            np.clip(_smoothed_rate(correct, total), *_ACCURACY_RANGE),
        )
    return model


def _vote_counts(texts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed vote patterns (at most ``3 ** len(LABELLING_FUNCTIONS)``) and their distinct text counts."""
    pattern_dims = (3,) * len(LABELLING_FUNCTIONS)

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_batch_slices(batch["text"], _SIGNAL_BYTES)
        ):
            patterns = np.ravel_multi_index(
                TextSignals(rows["text"]).votes().T + 1, pattern_dims
            )
            yield pa.record_batch({"pattern": patterns, "key": rows["key"]})

    votes_df = texts_df.withColumn("key", F.xxhash64("text")).mapInArrow(
        encode_votes, "pattern bigint, key bigint"
    )
    pattern_counts = (
        votes_df.groupBy("pattern")
        .agg(F.count_distinct("key"))
        .toArrow()
        .sort_by("pattern")
    )
    patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    return np.column_stack(np.unravel_index(patterns, pattern_dims)) - 1, counts


def _fit_scorer(texts: pa.Array, label_model: LabelModel) -> np.ndarray:
    """Fit L2-regularised logistic regression on per-text feature frequencies by Nesterov gradient descent."""
    targets, entries = [], []
    for chunk in iter_batch_slices(texts, _SIGNAL_BYTES):
        signals = TextSignals(texts[chunk])
        targets.append(label_model.posteriors(signals.votes())[signals.sizes > 0])
        keys = np.concatenate(
            [signals.owners * FEATURES + features for features in signals.features()]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, nnz = np.unique(keys // FEATURES, return_counts=True)
        entries.append(
            (
                nnz,
                keys % FEATURES,
                np.float32(counts / np.repeat(signals.sizes[text_indices], nnz)),
            )
        )
    targets, (nnz, features, values) = np.concatenate(targets), map(
        np.concatenate, zip(*entries)
    )
    weights = lookahead = np.zeros(FEATURES)
    if not len(targets):
        return weights
    row_offsets = np.cumsum(nnz) - nnz
    lipschitz_bound = float(values @ values) / len(targets) / 4 + _PENALTY
    for step in range(_GRADIENT_STEPS):
        errors = (
            _sigmoid(
                np.add.reduceat(np.float32(lookahead)[features] * values, row_offsets)
            )
            - targets
        )
        grad = (
            np.bincount(
                features, np.repeat(errors / len(targets), nnz) * values, FEATURES
            )
            + _PENALTY * lookahead
        )
        weights, prev_weights = lookahead - grad / lipschitz_bound, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return (successes + _PRIOR_TEXTS * _PRIOR_SHARE) / (trials + _PRIOR_TEXTS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
