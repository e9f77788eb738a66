"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. One scan
reduces every text to a fingerprint: its length and prefix hash. The first two steps use only the fingerprints,
and each passes on only the groups that still have several rows. Only the remaining candidates, selected by id,
have their texts normalised again and hashed in full.

Candidates are passed to the next step as a Bloom filter of bounded size, because a join would shuffle every text.
A false positive, or a row that shares a candidate's id, is hashed unnecessarily but never changes the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.llm.bloom import FILTER_WORDS, build_bloom_filter, probe_bloom_filter
from rainlane.llm.frames import (
    scratch_tables,
    store,
    materialize_with_row_ids,
    unwrap_row,
    wrap_row,
)
from rainlane.llm.words import WHITESPACE
from rainlane.operators.joins import SALT_BUCKETS

PREFIX_CHARS = 256


def remove_whitespace(text: Column | str) -> Column:
    """Normalise text for comparison by removing ASCII whitespace and treating null as empty."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def mark_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Each duplicate group keeps the row with the most characters, breaking ties by smallest ``doc_id``, nulls
    last. Identical rows are counted separately, and exactly one row per group is kept. The added columns
    replace existing columns of the same name. No text is shuffled.
    """
    refined = _with_full_hash(docs, wrap_row(docs, "text"), filter_words)
    salted = materialize_with_row_ids(refined).withColumn(
        "lane", F.pmod(F.xxhash64("row_no"), F.lit(SALT_BUCKETS))
    )
    candidates = salted.filter("full_hash IS NOT NULL")
    # Pre-aggregate by salt bucket to avoid skew, so each task sees only a small fraction of a huge group.
    partial_aggs = candidates.groupBy("full_hash", "lane").agg(
        F.min(F.struct("precedence", "row_no")).alias("best"),
        F.count("*").alias("size"),
    )
    hash_window = Window.partitionBy("full_hash")
    groups = partial_aggs.withColumns(
        {
            "best": F.min("best").over(hash_window),
            "size": F.sum("size").over(hash_window),
        }
    )
    singletons = salted.filter("full_hash IS NULL").withColumns(
        {"best": F.struct("precedence", "row_no"), "size": F.lit(1)}
    )
    return unwrap_row(
        candidates.join(groups, ["full_hash", "lane"]).unionByName(singletons),
        keep_id=F.col("best.precedence.doc_id"),
        group_size=F.col("size"),
        kept=F.col("best.row_no") == F.col("row_no"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all their columns.

    Only duplicate candidates are shuffled, and each task sends only its top-ranked row per group.
    """
    rows = _with_full_hash(docs, wrap_row(docs), filter_words)
    row_number = F.row_number().over(
        Window.partitionBy("full_hash").orderBy("precedence")
    )
    deduplicated = (
        rows.filter("is_suspect").withColumn("place", row_number).filter("place = 1")
    )
    return unwrap_row(rows.filter("NOT is_suspect")).union(unwrap_row(deduplicated))


def _with_full_hash(
    docs: DataFrame, row_struct: Column, filter_words: int
) -> DataFrame:
    """Return each ``row`` with its ``precedence``, plus a ``full_hash`` for duplicate candidates (``is_suspect``)."""
    candidate_filter = _build_candidate_id_filter(docs, filter_words)
    rows = probe_bloom_filter(
        docs.select(row_struct, "doc_id", "text"),
        F.xxhash64("doc_id"),
        candidate_filter,
        filter_words,
    )
    negated_length = F.when(
        F.col("is_suspect"), -F.length(F.coalesce("text", F.lit("")))
    )
    precedence = F.struct(
        negated_length.alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
    )
    full_hash = F.when(
        F.col("is_suspect"), F.unhex(F.sha2(remove_whitespace("text"), 256))
    )
    return rows.select(
        "row",
        precedence.alias("precedence"),
        "is_suspect",
        full_hash.alias("full_hash"),
    )


def _build_candidate_id_filter(docs: DataFrame, filter_words: int) -> DataFrame:
    """Build a Bloom filter of the ids whose text matches another first on length, then also on prefix hash."""
    normalised = docs.select(
        F.xxhash64("doc_id").alias("key"), remove_whitespace("text").alias("bare")
    )
    length = F.octet_length("bare")
    prefix_hash = F.xxhash64(F.substring("bare", 1, PREFIX_CHARS))
    with scratch_tables(docs.sparkSession) as materialize:
        fingerprints = materialize(
            normalised.select(
                "key", length.alias("length"), prefix_hash.alias("prefix")
            )
        )
        for group_key in (F.xxhash64("length"), F.xxhash64("length", "prefix")):
            duplicate_filter = _build_duplicate_key_filter(
                fingerprints, group_key, filter_words
            )
            fingerprints = probe_bloom_filter(
                fingerprints, group_key, duplicate_filter, filter_words
            ).filter("is_suspect")
        return store(build_bloom_filter(fingerprints, filter_words))


def _build_duplicate_key_filter(
    rows: DataFrame, key: Column, filter_words: int
) -> DataFrame:
    return build_bloom_filter(
        rows.groupBy(key.alias("key")).count().filter("count > 1"), filter_words
    )
