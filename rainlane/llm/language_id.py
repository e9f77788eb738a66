"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language has
several centroids, fitted with spherical k-means, to cover different scripts and styles. A text is assigned
the language of the centroid with the highest cosine similarity. It is rejected if that similarity is far
below that of the language's training texts of similar length, which is typical of unseen languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.llm.frames import (
    SAMPLE_BYTES,
    sample_texts,
    unwrap_row,
    sanitized_text,
    wrap_row,
)
from rainlane.llm.memory import limit_arrow_batch_size, release_memory_after_task

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# The model is shipped to every task, and each centroid adds 256 KiB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_KMEANS_STEPS = 12
# A text's length class is the bit length of its distinct n-gram count.
_LENGTH_CLASSES = _FEATURE_BITS + 2
_COSINE_STEPS = 200


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, ``centroids`` (one per column), their languages and rejection thresholds by length class."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2000,
    rejection_ratio: float = 0.4,
    bytes_per_language: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null label or no letters.

    Centroids are fitted on at most ``texts_per_language`` distinct texts, up to about ``bytes_per_language``.
    Document frequencies and rejection thresholds (``floors``) use all rows: a threshold is ``rejection_ratio``
    times the median cosine similarity of a language's distinct texts in a length class. Duplicates therefore
    neither shrink the sample nor skew the thresholds. If no rows are usable, the model has no languages.
    Raises ``ValueError`` if the labels would need more than ``MAX_CENTROIDS`` centroids.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    training = labelled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").alias("lang"), sanitized_text()
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    text_counts = (
        training.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages: merge labels or lower centroids_per_language"
        )
    idf = _compute_idf(training)
    fractions = {
        lang: min(1.0, texts_per_language / count) for lang, count in text_counts
    }
    fraction_map = F.create_map(
        *[F.lit(x) for entry in fractions.items() for x in entry]
    ).cast("map<string, double>")

    def fit_centroids(texts: pa.Table) -> pa.Table:
        centroids = _spherical_kmeans(
            texts.sort_by("place")["text"], idf, centroids_per_language
        )
        columns = {
            "number": np.arange(len(centroids)),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
        }
        return pa.table({"lang": texts["lang"][: len(centroids)]} | columns)

    sample = sample_texts(
        training,
        "lang",
        fraction_map[F.col("lang")],
        texts_per_language,
        bytes_per_language,
    )
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, number bigint, centroid array<float>"
        )
        .toArrow()
    )
    fitted = fitted.sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        idf,
        centroids,
        fitted["lang"].to_pylist(),
        np.zeros((len(fitted), _LENGTH_CLASSES)),
    )
    return replace(model, floors=rejection_ratio * _median_cosines(training, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on the full ``text``.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. A model with no
    languages labels every text ``und`` but rejects only those same cases. Ties are broken alphabetically
    by language. Existing columns with the same names are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    predictions = docs.select(wrap_row(docs), _predict_language(model).alias("verdict"))
    return unwrap_row(
        predictions,
        **{name: F.col("verdict")[name] for name in ("lang_pred", "score", "rejected")},
    )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices and counts. Runs of non-letters collapse to a single space."""
    release_memory_after_task()
    for text in texts:
        codepoints = np.frombuffer(
            f" {text.as_py().lower()} ".encode("utf-32-le"), "<u4"
        )
        is_letter = _letter_table().take(codepoints)
        codepoints = np.where(is_letter, codepoints, np.uint32(ord(" ")))[
            np.append(True, is_letter[1:] | is_letter[:-1])
        ]
        hashes = [
            codepoints[: len(codepoints) * (len(codepoints) > 1)]
            * np.uint32(0x9E3779B1)
        ]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append(
                (hashes[-1][:-1] + codepoints[offset:]) * np.uint32(0x85EBCA6B)
            )
        features, counts = np.unique(
            np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
        )
        yield features.astype(np.intp), counts


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for features, counts in _ngram_counts(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, weights / (np.linalg.norm(weights) or 1)


def _compute_idf(training: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for features, _ in _ngram_counts(batch["text"]):
                doc_counts[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = training.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    features, doc_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    frequencies = np.bincount(features, doc_counts, _FEATURES)
    # Every text with a letter contains the space unigram, so the maximum frequency is the number of such texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _spherical_kmeans(texts: pa.Array, idf: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit unit-norm centroids, initialised from the first texts. Expects ``texts`` in random order."""
    vectors = [vector for vector in _tfidf_vectors(texts, idf) if len(vector[0])]
    centroids = np.zeros((min(n_clusters, len(vectors)), _FEATURES), np.float32)
    for centroid, (features, weights) in zip(centroids, vectors):
        centroid[features] = weights
    for _ in range(_KMEANS_STEPS):
        centroids_t = centroids.T.copy()
        sums = np.zeros_like(centroids)
        for features, weights in vectors:
            sums[np.argmax(weights @ centroids_t.take(features, axis=0))][
                features
            ] += weights
        centroids = sums[sums.any(axis=1)]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _median_cosines(training: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the median similarity of each centroid's language by length class, interpolating empty classes."""
    predictions = training.select(
        "lang",
        F.xxhash64("text").alias("key"),
        _predict_language(model).alias("verdict"),
    )
    score_bin = F.expr(f"int(verdict.score * {_COSINE_STEPS})").alias("step")
    bin_counts = predictions.groupBy(
        "lang", "verdict.lang_pred", "verdict.length_class", score_bin
    ).agg(F.count_distinct("key"))
    histograms = {
        lang: np.zeros((_LENGTH_CLASSES, _COSINE_STEPS + 1)) for lang in model.languages
    }
    for lang, _, length_class, score_bin, count in bin_counts.filter(
        "lang = lang_pred AND length_class > 0"
    ).collect():
        histograms[lang][length_class, score_bin] = count
    medians = np.zeros_like(model.floors)
    for median, lang in zip(medians, model.languages):
        cumulative = histograms[lang].cumsum(axis=1)
        observed = np.append(0, np.flatnonzero(cumulative[:, -1]))
        median[:] = np.interp(
            range(_LENGTH_CLASSES),
            observed,
            (2 * cumulative < cumulative[:, -1:]).sum(axis=1)[observed],
        )
    return medians / _COSINE_STEPS


def _predict_language(model: LanguageModel) -> Column:
    def classify(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[str, float, bool, int]:
        length_class = len(features).bit_length()
        if not length_class or not model.languages:
            return UNDETERMINED, 0.0, not length_class, length_class
        cosines = weights @ model.centroids.take(features, axis=0)
        best = cosines.argmax()
        cosine = min(1.0, float(cosines[best]))
        return (
            model.languages[best],
            cosine,
            bool(cosine < model.floors[best, length_class]),
            length_class,
        )

    fields = {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "length_class": pa.int32(),
    }

    @F.arrow_udf("lang_pred string, score double, rejected boolean, length_class int")
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classify(*vector) for vector in _tfidf_vectors(texts, model.idf)],
            pa.struct(fields),
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it in both a filter and the projection.
    return nearest_centroid.asNondeterministic()(sanitized_text())
