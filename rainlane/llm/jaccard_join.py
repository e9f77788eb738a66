"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated. Sets that share a retained :mod:`~rainlane.llm.partenum` signature form
a bucket, and only sets in the same bucket can be similar. A bucket's pairs are never enumerated:

1. Each set is compared with its leader, the most central set in any of its buckets. Sets that match the same
   leader are already connected, which resolves a cluster of near-duplicates in linear time.
2. A leader's sets are split into two cohorts (``crew``): those that matched it (``is_settled``) and the rest.
   Sets are compared across cohorts that share a bucket, and within unmatched cohorts, using matrix products
   over tiles of bounded size.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.llm.bloom import build_bloom_filter, probe_bloom_filter
from rainlane.llm.components import connected_components, find_local_roots
from rainlane.llm.corpus_counts import (
    COUNTED,
    count_keys,
    map_counted_blocks,
    build_word_blocks,
)
from rainlane.llm.frames import (
    Materializer,
    scratch_tables,
    store,
    unwrap_row,
    wrap_row,
)
from rainlane.llm.memory import release_memory_after_task
from rainlane.llm.partenum import SETS_SCHEMA, PartEnum
from rainlane.operators.joins import join_lookup

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# Approximate number of shingles on each side of a tile, including an overhead of 256 per set.
TILE_SHINGLES = 1 << 18

_SHINGLES_PER_SET = 256
_SHINGLES_PER_PRODUCT = 4096


class SimilarPairs(NamedTuple):
    """``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with an identical set.

    ``links`` has one row per pair of similar classes: ``left_id``, ``right_id`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def find_similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds its distinct ASCII-lowercased n-grams of ``shingle_words`` words; a shorter document
    is a single shingle. Two documents are connected if their similarity is at least ``threshold``.
    A null text, or one without words, has an empty set and matches nothing. Duplicate rows are preserved.
    A row with a null id is matched as usual but never supplies a component's id. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sets = _with_components(
            docs, _build_signature_scheme(threshold, shingle_words), tile, materialize
        )
        return store(_with_smallest_id(sets, "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs, as defined in :func:`find_similar_groups`. The output is quadratic in cluster size."""
    scheme = _build_signature_scheme(threshold, shingle_words)
    with scratch_tables(docs.sparkSession) as materialize:
        sets, bucket_members, shingles = _generate_candidates(docs, scheme, materialize)
        cohorts = materialize(
            _select_leaders(bucket_members).withColumn("is_settled", F.lit(False))
        )
        edges = _compare(
            _assign_tiles(bucket_members, cohorts, shingles, tile, materialize),
            scheme.threshold,
            every_link=True,
        )
        class_ids = sets.groupBy("set_id").agg(F.min("doc_id"))
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges, class_ids.toDF(endpoint, f"{endpoint}_id"), [endpoint]
            )
        ordered_pairs = edges.select(
            F.array_sort(F.array("a_id", "b_id")).alias("ids"), "jaccard"
        )
        return SimilarPairs(
            store(
                _with_smallest_id(sets.withColumnRenamed("set_id", "group"), "class_id")
            ),
            store(
                ordered_pairs.selectExpr(
                    "ids[0] AS left_id", "ids[1] AS right_id", "jaccard"
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similar_groups` group, with all its columns.

    Rows are keyed by a hash of id and text, so null and duplicate ids are safe; null ids sort last.
    Rows without words match nothing and are always kept. Only texts that belong to a group are shuffled.
    """
    row_key = F.xxhash64("doc_id", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        sets = _with_components(
            docs.select(row_key.alias("doc_id"), "text"),
            _build_signature_scheme(threshold, shingle_words),
            tile,
            materialize,
        )
        groups = store(
            sets.filter("group IS NOT NULL")
            .selectExpr("doc_id AS key", "group")
            .distinct()
        )
    rows = probe_bloom_filter(
        docs.select(wrap_row(docs), "doc_id", row_key.alias("key")),
        F.col("key"),
        build_bloom_filter(groups),
    )
    candidates = store(rows.filter("is_suspect").join(groups, "key", "left"))
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("doc_id"), "key")
    )
    deduplicated = (
        candidates.filter("group IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        unwrap_row(rows.filter("NOT is_suspect"))
        .union(unwrap_row(candidates.filter("group IS NULL")))
        .union(unwrap_row(deduplicated))
    )


def _build_signature_scheme(threshold: float, shingle_words: int) -> PartEnum:
    if not 0.001 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be between 0.001 and 1, and shingle_words at least 1"
        )
    return PartEnum(Fraction(threshold).limit_denominator(10**6), shingle_words)


def _generate_candidates(
    docs: DataFrame, scheme: PartEnum, keep: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's set, the sets' bucket memberships, and the shingles of every set in a bucket."""
    with scratch_tables(docs.sparkSession) as materialize_temp:
        blocks = build_word_blocks(docs, F.lit(COUNTED), materialize_temp)
        signature_counts = count_keys(blocks, [scheme.signatures], materialize_temp)
        sets = keep(
            map_counted_blocks(
                blocks, signature_counts, scheme.describe_sets, SETS_SCHEMA
            )
        )
    # Rare signatures have small buckets, and most have the same members as another bucket, so deduplicate them.
    rare_members = (
        sets.selectExpr("explode(rare) AS bucket", "set_id")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_set("set_id")).alias("members"))
        .filter("size(members) > 1")
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr("bucket", "explode(members) AS set_id")
    )
    bucket_members = keep(
        rare_members.union(
            sets.selectExpr("explode(common) AS bucket", "set_id").distinct()
        )
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("set_id").orderBy("doc_id"))
        .alias("copy_no")
    )
    distinct_sets = (
        sets.filter("set_id IS NOT NULL")
        .select("set_id", "n_shingles", "shingles", row_number)
        .filter("copy_no = 1")
    )
    return (
        sets,
        bucket_members,
        keep(
            distinct_sets.join(
                bucket_members.select("set_id").distinct(), "set_id"
            ).drop("copy_no")
        ),
    )


def _select_leaders(bucket_members: DataFrame) -> DataFrame:
    bucket_leaders = bucket_members.groupBy("bucket").agg(F.max("set_id").alias("best"))
    return (
        join_lookup(bucket_members, bucket_leaders, ["bucket"])
        .groupBy("set_id")
        .agg(F.max("best").alias("leader"))
    )


def _with_components(
    docs: DataFrame, scheme: PartEnum, tile: int, keep: Materializer
) -> DataFrame:
    """Return each document with its connected component as ``group``, or null if it cannot match any other."""
    sets, bucket_members, shingles = _generate_candidates(docs, scheme, keep)
    sets_with_leader = _select_leaders(bucket_members).join(shingles, "set_id")
    leader_pairs = sets_with_leader.join(
        shingles.toDF("leader", "n_leading", "leading"), "leader"
    )
    intersection_size = F.size(F.array_intersect("shingles", "leading")).cast("bigint")
    is_similar = _is_similar(
        intersection_size, F.col("n_shingles") + F.col("n_leading"), scheme.threshold
    )
    cohorts = keep(
        leader_pairs.select(
            "set_id",
            "leader",
            (F.expr("set_id = leader") | is_similar).alias("is_settled"),
        )
    )
    tile_edges = _compare(
        _assign_tiles(bucket_members, cohorts, shingles, tile, keep),
        scheme.threshold,
        every_link=False,
    )
    edges = (
        cohorts.filter("is_settled")
        .selectExpr("set_id AS a", "leader AS b")
        .union(tile_edges.select("a", "b"))
    )
    components = connected_components(edges, keep).toDF("set_id", "component")
    candidates = sets.filter("set_id IS NOT NULL").join(components, "set_id", "left")
    grouped = candidates.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, set_id) AS group"
    )
    return grouped.union(
        sets.filter("set_id IS NULL").select("doc_id", "n_shingles", "set_id")
    )


def _with_smallest_id(docs: DataFrame, name: str) -> DataFrame:
    grouped = docs.filter("group IS NOT NULL")
    labelled = join_lookup(
        grouped, grouped.groupBy("group").agg(F.min("doc_id").alias(name)), ["group"]
    )
    singletons = docs.filter("group IS NULL").select("doc_id", "n_shingles", "doc_id")
    return labelled.select("doc_id", "n_shingles", name).union(singletons)


def _assign_tiles(
    bucket_members: DataFrame,
    cohorts: DataFrame,
    shingles: DataFrame,
    tile: int,
    keep: Materializer,
) -> DataFrame:
    """Replicate each set to the tiles it is compared in, flagging its side with ``is_left`` and ``is_right``.

    For each pair of cohorts, the sets to compare are hash-partitioned (``lane``) into about ``tile`` shingles per
    partition. A tile pairs one partition from each cohort, so two sets are compared only once, however many
    buckets they share.
    """
    cohort_members = keep(
        bucket_members.join(cohorts, "set_id").selectExpr(
            "bucket", "set_id", "struct(leader, is_settled) AS crew"
        )
    )
    neighbours = join_lookup(
        cohort_members,
        cohort_members.selectExpr("bucket", "crew AS other").distinct(),
        ["bucket"],
        "inner",
    )
    comparisons = (
        neighbours.filter("crew != other OR NOT crew.is_settled")
        .select("set_id", "crew", "other")
        .distinct()
    )
    comparisons = keep(comparisons.join(shingles.drop("shingles"), "set_id"))
    partition_counts = comparisons.groupBy("crew", "other").agg(
        F.ceil(F.sum(F.col("n_shingles") + _SHINGLES_PER_SET) / tile)
    )
    grid_sizes = partition_counts.toDF("crew", "other", "lanes").join(
        partition_counts.toDF("other", "crew", "other_lanes"), ["crew", "other"]
    )
    replicated = (
        join_lookup(comparisons, grid_sizes, ["crew", "other"], "inner")
        .join(shingles.drop("n_shingles"), "set_id")
        .selectExpr("*", "explode(sequence(0L, other_lanes - 1)) AS lane")
        .withColumn(
            "own", F.expr("struct(crew, pmod(xxhash64(set_id), lanes) AS lane)")
        )
        .withColumn("met", F.expr("struct(other AS crew, lane)"))
    )
    tile_id_expr = "xxhash64(least(own, met), greatest(own, met)) AS tile"
    return replicated.selectExpr(
        tile_id_expr,
        "own <= met AS is_left",
        "own >= met AS is_right",
        "set_id",
        "shingles",
    )


def _compare(tiles: DataFrame, threshold: Fraction, every_link: bool) -> DataFrame:
    """Return each tile's similarity edges: all of them if ``every_link``, otherwise enough to preserve connectivity."""

    def compare_tile(sets: pa.Table) -> pa.Table:
        release_memory_after_task()
        left, right = (
            np.flatnonzero(sets[side].to_numpy()) for side in ("is_left", "is_right")
        )
        shingles = sets["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        intersection_sizes = _intersection_sizes(
            shingles.take(left), shingles.take(right)
        )
        size_sums = sizes[left, None] + sizes[right]
        is_similar = _is_similar(intersection_sizes, size_sums, threshold)
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if np.array_equal(left, right) else is_similar
        )
        a, b = left[rows], right[columns]
        if not every_link:
            roots = find_local_roots(len(sets), a, b)
            a = np.flatnonzero(roots != np.arange(len(sets)))
            return pa.table(
                {"a": sets["set_id"].take(a), "b": sets["set_id"].take(roots[a])}
            )
        jaccard = (
            intersection_sizes[rows, columns]
            / (size_sums - intersection_sizes)[rows, columns]
        )
        return pa.table(
            {
                "a": sets["set_id"].take(a),
                "b": sets["set_id"].take(b),
                "jaccard": jaccard,
            }
        )

    return tiles.groupBy("tile").applyInArrow(
        compare_tile, "a binary, b binary" + ", jaccard double" * every_link
    )


def _is_similar(
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check the Jaccard threshold exactly, given the intersection size and the sum of both set sizes."""
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one chunk of shared shingles at a time."""
    shared_shingles = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    sparse_matrices = []
    for sets in (left, right):
        columns = (
            pc.index_in(sets.flatten(), pa.array(shared_shingles))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(columns)
        sparse_matrices.append(
            (len(sets), sets.value_parent_indices().to_numpy()[order], columns[order])
        )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(shared_shingles) - start)
        chunks = [
            np.zeros((num_sets, width), np.float32)
            for num_sets, _, _ in sparse_matrices
        ]
        for chunk, (_, rows, columns) in zip(chunks, sparse_matrices):
            chunk_slice = slice(*np.searchsorted(columns, [start, start + width]))
            chunk[rows[chunk_slice], columns[chunk_slice] - start] = 1
        intersection_sizes += (chunks[0] @ chunks[1].T).astype(np.int64)
    return intersection_sizes
