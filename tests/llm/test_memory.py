"""Test that Python workers receive size-limited Arrow batches and release memory between tasks."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rainlane.llm.corpus_counts import build_word_blocks
from rainlane.llm.frames import store
from rainlane.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_KEY,
    limit_arrow_batch_size,
    release_memory_after_task,
)
from tests.support import assert_same_rows, configured


def test_limits_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size(session := spark.newSession())
    texts = session.range(100, 300, 1, 1).selectExpr("repeat(id, 50000)")
    largest, total = (
        texts.mapInArrow(measure_batches, "bytes bigint")
        .selectExpr("max(bytes)", "sum(bytes)")
        .first()
    )
    assert largest < 1.1 * BATCH_BYTES and total >= 200 * 150_000


def test_custom_batch_size_is_preserved_and_does_not_shrink_blocks(spark):
    docs = spark.range(0, 90, 1, 1).selectExpr("id AS doc_id", "'two words' AS text")
    limit_arrow_batch_size(spark)
    with configured(spark, {BATCH_BYTES_KEY: "100"}):
        blocks = build_word_blocks(docs, F.col("doc_id") % 3, store)
        assert spark.conf.get(BATCH_BYTES_KEY) == "100"
    assert_same_rows(
        blocks.select("role", "texts", "words"), [(role, 30, 60) for role in range(3)]
    )


@pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="needs the process files of Linux"
)
def test_idle_worker_releases_freed_memory_to_os(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(batches):
        release_memory_after_task()
        # Keep a few arrays alive so that the allocator cannot simply shrink its heap.
        pinned = [np.ones(8000) for _ in range(2000)][99::100]
        for _ in batches:
            yield pa.record_batch(
                {"process": [os.getpid()], "bytes": [get_rss_bytes(os.getpid())]}
            )
        pinned.clear()

    [(pid, task_rss)] = (
        spark.range(0, 1, 1, 1)
        .mapInArrow(allocate_memory, "process bigint, bytes bigint")
        .collect()
    )
    deadline = time.monotonic() + 10
    while get_rss_bytes(pid) > task_rss - 50e6 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_rss_bytes(pid) <= task_rss - 50e6
