"""Exact top-k maximum inner product search (based on Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017).

Candidates are sorted by descending norm and split into blocks, which are searched in rounds of increasing size,
starting with the highest-norm block. Each round raises a query's score threshold. By the Cauchy-Schwarz inequality,
an inner product is at most the product of the norms, so a query skips blocks whose norms are too small and stops
early within the rest. A block is replicated once per bucket of queries routed to it, and skipped if it has none.

Within a block, vectors are rotated onto the candidates' right singular vectors, which concentrates most of their
energy in the leading dimensions. The partial inner product over these dimensions, plus the product of the residual
norms, is an upper bound on the score. Exact scores are computed only for pairs whose bound meets the threshold.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rainlane.llm.frames import (
    Materializer,
    scratch_tables,
    store,
    materialize_with_row_ids,
)
from rainlane.operators.frames import create_literal_df
from rainlane.operators.ranking import with_row_number

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
# Fraction of the candidates' total squared norm covered by the dimensions in the partial inner product.
HEAD_ENERGY = 0.8
# Limit the rotated dimensions so that the rotation matrix sent to every task is at most 8 MB.
MAX_ROTATED = 1024
# Factor by which the total number of searched blocks grows each round.
WAVE_GROWTH = 16

# Widen bounds by this fraction of the product of the norms, which far exceeds the floating-point rounding error.
_MARGIN = 1e-9
_LENGTH_MARKS = 1024
_FIRST_STRIP, _LONGEST_STRIP = 32, 512
_MAX_ELEMENTS_PER_PRODUCT = 1 << 20


class _Basis(NamedTuple):
    rotation: np.ndarray
    head: int


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Scores are exact bigints if
    both inputs have integer embeddings, and doubles otherwise. Ties are broken by ascending id. Shorter vectors
    are zero-padded. A row is dropped if its id or vector is null, a component is null or non-finite, or its
    squared norm would overflow the score type. Queries are deduplicated; duplicate candidates are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    schema = f"row_no bigint, query_id bigint, vec_id bigint, score {score_type}"
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    )
    with scratch_tables(queries.sparkSession) as materialize:
        valid_queries = materialize_with_row_ids(
            _filter_valid_vectors(queries, score_type).distinct(), materialize
        )
        valid_candidates = materialize_with_row_ids(
            _filter_valid_vectors(candidates, score_type), materialize
        )
        ranked = with_row_number(
            valid_candidates.drop("vector"), "place", [F.desc("length"), "id", "row_no"]
        )
        blocks = materialize(
            ranked.selectExpr(
                "row_no", "length", f"(place - 1) div {candidates_per_block} AS block"
            )
        )
        search = _block_search(k, _compute_svd_basis(valid_candidates), skip_own_id)
        top_k = create_literal_df(queries.sparkSession, [], f"{schema}, rank int")
        for block_range in _iter_search_rounds(
            math.ceil(blocks.count() / candidates_per_block)
        ):
            thresholds = top_k.where(F.col("rank") == k).selectExpr(
                "row_no", "double(score) AS to_beat"
            )
            routed = _route_queries_to_blocks(
                valid_queries.join(thresholds, "row_no", "left").fillna(
                    {"to_beat": -math.inf}
                ),
                blocks,
                block_range,
            )
            matches = _in_lanes(
                routed, valid_candidates, blocks, queries_per_block, materialize
            ).applyInArrow(search, schema)
            top_k = materialize(
                matches.union(top_k.drop("rank"))
                .withColumn("rank", rank)
                .where(F.col("rank") <= k)
            )
        return store(top_k.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    typed = rows.selectExpr(
        "CAST(vec_id AS bigint) AS id", f"CAST(embedding AS array<{number}>) AS vector"
    )
    with_norms = typed.selectExpr(
        "*",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
    )
    max_norm = math.sqrt(2**63) * (1 - _MARGIN) if number == "bigint" else math.inf
    return with_norms.where(F.col("id").isNotNull() & (F.col("length") < max_norm))


def _compute_svd_basis(candidates: DataFrame) -> _Basis:
    """Compute the right singular vectors as eigenvectors of the Gram matrix, summed across partitions."""
    dim = min(candidates.agg(F.max(F.size("vector"))).first()[0] or 1, MAX_ROTATED)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], dim).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    truncated = candidates.select(F.slice("vector", 1, dim).alias("vector"))
    gram_entries = truncated.mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    indices, values = (
        column.to_numpy()
        for column in gram_entries.groupBy("cell").sum("value").toArrow().columns
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(np.bincount(indices, values, dim**2).reshape(dim, dim))
    )
    cum_energy = np.cumsum(eigenvalues[::-1])
    return _Basis(
        eigenvectors[:, ::-1].copy(),
        1 + int(np.count_nonzero(cum_energy < HEAD_ENERGY * cum_energy[-1])),
    )


def _iter_search_rounds(num_blocks: int) -> Iterator[range]:
    start = 0
    while start < num_blocks:
        block_range = range(start, min(num_blocks, start * WAVE_GROWTH or 1))
        yield block_range
        start = block_range.stop


def _route_queries_to_blocks(
    queries: DataFrame, blocks: DataFrame, block_range: range
) -> DataFrame:
    """Replicate each query to the blocks in range that could meet its threshold, using a bounded list of max norms."""
    stride = math.ceil(len(block_range) / _LENGTH_MARKS)
    group_key = F.expr(f"(block - {block_range.start}) div {stride}")
    max_norms = (
        blocks.where(F.col("block").between(block_range[0], block_range[-1]))
        .groupBy(group_key)
        .agg(F.max("length").alias("mark"))
    )
    norm_bounds = F.lit(max_norms.toArrow()["mark"].to_numpy() * (1 + _MARGIN))
    num_eligible = F.size(
        F.filter(norm_bounds, lambda norm: norm * F.col("length") >= F.col("to_beat"))
    ).cast("bigint")
    last = (
        F.least(block_range.start + num_eligible * stride, F.lit(block_range.stop)) - 1
    )
    return queries.withColumn(
        "block",
        F.explode(F.when(num_eligible > 0, F.sequence(F.lit(block_range.start), last))),
    )


def _in_lanes(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: DataFrame,
    bucket_size: int,
    keep: Materializer,
) -> PandasCogroupedOps:
    """Salt each block's queries into buckets and cogroup each with a copy of the block, bounding both sides' size."""
    bucket_counts = keep(
        queries.groupBy("block").agg(F.ceil(F.count("*") / bucket_size).alias("lanes"))
    )
    salted_queries = queries.join(bucket_counts, "block").selectExpr(
        "block", "pmod(xxhash64(row_no), lanes) AS lane", "* EXCEPT (block, lanes)"
    )
    replicated_candidates = candidates.join(
        blocks.drop("length").join(bucket_counts, "block"), "row_no"
    ).selectExpr(
        "block", "explode(sequence(0L, lanes - 1)) AS lane", "id", "vector", "length"
    )
    return salted_queries.groupBy("block", "lane").cogroup(
        replicated_candidates.groupBy("block", "lane")
    )


def _block_search(
    k: int, basis: _Basis, skip_own_id: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by([("length", "descending")])
        rows, columns, scores = _top_k_in_block(queries, block, k, basis, skip_own_id)
        ids = {
            "row_no": queries["row_no"].take(rows),
            "query_id": queries["id"].take(rows),
        }
        return pa.table(ids | {"vec_id": block["id"].take(columns), "score": scores})

    return search


def _top_k_in_block(
    queries: pa.Table, block: pa.Table, k: int, basis: _Basis, skip_own_id: bool
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and scores of each query's top k in a block sorted by descending norm."""
    dim = (
        block["vector"]
        .combine_chunks()
        .value_lengths()
        .to_numpy()
        .max(initial=len(basis.rotation))
    )
    query_vectors, vectors = (
        _to_padded_matrix(table["vector"].combine_chunks(), dim)
        for table in (queries, block)
    )
    query_ids = queries["id"].to_numpy()
    ids = block["id"].to_numpy()
    query_norms = queries["length"].to_numpy() * (1 + _MARGIN)
    norms = block["length"].to_numpy()
    query_bound_vecs = _upper_bound_vectors(query_vectors, basis)
    bound_vecs = _upper_bound_vectors(vectors, basis)
    thresholds = queries["to_beat"].to_numpy().copy()
    rows = np.zeros(0, int)
    columns = np.zeros(0, int)
    scores = np.zeros(0, vectors.dtype)
    start, batch_size = 0, _FIRST_STRIP
    while start < len(block) and len(
        active := np.flatnonzero(query_norms * norms[start] >= thresholds)
    ):
        upper_bounds = (
            query_bound_vecs[active] @ bound_vecs[start : start + batch_size].T
        )
        new_rows, new_columns = np.nonzero(upper_bounds >= thresholds[active, None])
        new_rows, new_columns = active[new_rows], new_columns + start
        if skip_own_id:
            non_self_mask = query_ids[new_rows] != ids[new_columns]
            new_rows, new_columns = new_rows[non_self_mask], new_columns[non_self_mask]
        chunks = np.array_split(
            np.arange(len(new_rows)),
            1 + len(new_rows) * dim // _MAX_ELEMENTS_PER_PRODUCT,
        )
        new_scores = [
            np.einsum(
                "ij,ij->i", query_vectors[new_rows[idx]], vectors[new_columns[idx]]
            )
            for idx in chunks
        ]
        rows = np.append(rows, new_rows)
        columns = np.append(columns, new_columns)
        scores = np.concatenate([scores, *new_scores])
        order = np.lexsort((ids[columns], -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[rows[kth]] = np.maximum(thresholds[rows[kth]], scores[kth])
        rows = rows[top_k]
        columns = columns[top_k]
        scores = scores[top_k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _LONGEST_STRIP)
    return rows, columns, scores


def _upper_bound_vectors(vectors: np.ndarray, basis: _Basis) -> np.ndarray:
    """Build reduced vectors (rotated head, tail norm, margin) whose inner products upper-bound the exact scores."""
    leading, trailing = np.hsplit(vectors, [len(basis.rotation)])
    rotated = np.hstack([leading @ basis.rotation, trailing])
    tail_norms = np.linalg.norm(rotated[:, basis.head :], axis=1)
    margins = np.linalg.norm(rotated, axis=1) * _MARGIN**0.5
    return np.column_stack([rotated[:, : basis.head], tail_norms, margins])


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Extra query components would only multiply zeros."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(dim, sizes.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]
