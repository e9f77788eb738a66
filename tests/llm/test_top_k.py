"""Tests that the pruned top-k search returns the same results as a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from rainlane.llm import jobs, sql, top_k
from rainlane.operators.frames import create_literal_df
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table


def test_job_matches_reference_sql(spark, any_corpus):
    assert_same_table(
        jobs.nearest_embeddings(spark, any_corpus).toArrow(),
        run_sql(sql.NEAREST_EMBEDDINGS, any_corpus),
    )


@pytest.mark.parametrize(
    "number, growth, rotated", [("bigint", 16, 6), ("double", 16, 6), ("bigint", 3, 2)]
)
def test_multi_block_search_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch, number, growth, rotated
):
    monkeypatch.setattr(top_k, "WAVE_GROWTH", growth)
    monkeypatch.setattr(top_k, "MAX_ROTATED", rotated)
    monkeypatch.setattr(top_k, "_LENGTH_MARKS", growth)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(600, 6)) * [9, 5, 3, 1, 1, 1] * rng.lognormal(size=(600, 1))
    )
    vectors[::3], vectors[20] = vectors[0], 0
    vectors = vectors.astype(np.int64) if number == "bigint" else vectors
    df = create_literal_df(
        spark, enumerate(vectors.tolist()), f"vec_id bigint, embedding array<{number}>"
    )
    df = with_conflicting_columns(df)
    actual_df = top_k.top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 4, True, 50, 20
    )
    expected = []
    for query_id in range(0, 600, 10):
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_ids = sorted(
            (vec_id for vec_id in range(600) if vec_id != query_id),
            key=lambda i: -scores[i],
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(actual_df, expected)


def test_pads_short_vectors_and_excludes_overflowing_vectors(spark):
    schema = "vec_id bigint, embedding array<bigint>"
    corpus_df = create_literal_df(
        spark, [(1, [2]), (2, [1, 1]), (3, []), (4, [2**40, 0])], schema
    )
    actual_df = top_k.top_inner_products(
        create_literal_df(spark, [(1, [-3, 5, 7])], schema), corpus_df, 9, False, 1
    )
    assert_same_rows(actual_df, [(1, 1, 2, 2), (1, 2, 3, 0), (1, 3, 1, -6)])


def test_low_norm_blocks_are_not_replicated(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    make_search = top_k._block_search

    def make_counting_search(*args):
        search = make_search(*args)
        return lambda queries, block: call_count.add(1) or search(queries, block)

    monkeypatch.setattr(top_k, "_block_search", make_counting_search)
    df = spark.range(1, 101).selectExpr("id AS vec_id", "array(id, 1L) AS embedding")
    actual_df = top_k.top_inner_products(df.filter("vec_id <= 40"), df, 1, True, 10, 20)
    assert_same_rows(
        actual_df, [(query_id, 1, 100, 100 * query_id + 1) for query_id in range(1, 41)]
    )
    # Two query groups search the highest-norm block. Only queries 1 and 2 survive pruning, for up to two more blocks.
    assert call_count.value == 2 + 1 + 1


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(4000, 8)) * [9, 7, 1, 1, 1, 1, 1, 1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = pa.table(
        {"id": range(4000), "vector": list(vectors), "length": np.ones(4000)}
    )
    queries = block[:50].append_column("to_beat", pa.array(np.full(50, -np.inf)))
    product_counts, real_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda spec, a, b: product_counts.append(len(a)) or real_einsum(spec, a, b),
    )
    _, candidate_indices, _ = top_k._top_k_in_block(
        queries, block, 1, top_k._Basis(np.eye(8), 2), skip_own_id=False
    )
    assert candidate_indices.tolist() == list(range(50))
    assert sum(product_counts) < 0.05 * 50 * 4000
