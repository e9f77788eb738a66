"""Tests that shard assignment on the consistent hash ring matches sequential insertion."""

import re
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rainlane.llm import jobs
from rainlane.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan


def test_job_balances_shards_without_python_udfs(spark, any_corpus):
    sharded_df = jobs.document_shards(spark, any_corpus)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(sharded_df)
    )
    rows = sharded_df.collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(key, len(text) + 1, zlib.crc32(text), "rows") for key, text in texts],
    )
    assert_same_rows(
        [(row.shard, row.slot) for row in rows],
        [(n % 8, n // 8) for n in range(len(rows))],
    )


@pytest.mark.parametrize(("slack", "extra"), [(0.0, 0), (0.1, 11)])
def test_keys_overflow_to_next_available_shard_on_ring(
    spark, as_if_large, slack, extra
):
    keys_df = spark.range(503).selectExpr(
        "xxhash64(string(id)) AS point", "id AS doc_id"
    )
    ring = sorted(
        spark.range(15).selectExpr("xxhash64(id div 3, id % 3)", "id div 3").collect()
    )
    shard_sizes, expected = Counter(), []
    for key_hash, doc_id in sorted(keys_df.collect()):
        successors = (ring * 2)[bisect_left(ring, (key_hash,)) :]
        shard = next(
            shard
            for _, shard in successors
            if shard_sizes[shard] < 100 + (shard < 3) + extra
        )
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(
        with_conflicting_columns(keys_df), 5, slack=slack, virtual_nodes=3
    )
    assert_same_rows(sharded_df.select("doc_id", "shard", "slot"), expected)


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(9000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, num_shards).drop("slot").collect())
        for num_shards in (8, 9)
    )
    assert 1000 <= sum(before[key] != after[key] for key in before) < 1700


def test_hot_key_is_spread_across_shards_and_files_are_sorted_by_slot(
    spark, as_if_large, tmp_path
):
    write_shards(
        assign_shards(
            spark.range(400).selectExpr("if(id < 300, NULL, id) AS doc_id"), 4
        ),
        str(tmp_path),
    )
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
