"""Test that corpus-wide word count lookups are exact for any number of shuffle hops."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rainlane.llm import corpus_counts
from rainlane.llm.arrays import list_array
from rainlane.llm.corpus_counts import (
    COUNTED,
    SET_ASIDE,
    count_keys,
    map_counted_blocks,
    build_word_blocks,
)
from rainlane.llm.frames import store
from tests.llm.corpus import documents, generate_text

# Skewed synthetic texts: one hot key accounts for a third of all words. The 9,000 words span 23 ranges of 400.
TEXTS = [generate_text(seed, 40) + " hot" * 20 for seed in range(150)] + ["", " ", ""]


def collect_block_counts(blocks, key_counts) -> dict[int, list[int]]:
    def list_counts(block, look_up):
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "counts": list_array(look_up(0, block.hashes), block.bounds),
            }
        )

    return dict(
        map_counted_blocks(
            blocks, key_counts, list_counts, "doc_id bigint, counts array<bigint>"
        ).collect()
    )


def count_words_by_role(*roles: int) -> Counter:
    return Counter(
        word
        for doc_id, text in enumerate(TEXTS)
        if doc_id % 3 in roles
        for word in text.split()
    )


@pytest.mark.parametrize(
    "fan_out", [23, 5, 3], ids=["one hop", "two hops", "three hops"]
)
def test_counts_are_exact_and_blocks_respect_max_fan_out(spark, monkeypatch, fan_out):
    for name, value in {
        "BLOCK_BYTES": 2500,
        "WORDS_PER_RANGE": 400,
        "MAX_FAN_OUT": fan_out,
    }.items():
        monkeypatch.setattr(corpus_counts, name, value)
    blocks = build_word_blocks(
        documents(spark, enumerate(TEXTS)), F.col("doc_id") % 3, store
    )
    key_counts = count_keys(blocks, [lambda block: block.hashes], store)
    assert key_counts.groupBy("block").count().agg(F.max("count")).first()[0] == fan_out

    totals = count_words_by_role(COUNTED, SET_ASIDE)
    retained = count_words_by_role(COUNTED)
    doc_words = {doc_id: text.split() for doc_id, text in enumerate(TEXTS)}
    assert key_counts.agg(F.sum("distinct_keys")).first()[0] == len(totals)
    assert collect_block_counts(blocks, key_counts) == {
        doc_id: [totals[word] for word in words] for doc_id, words in doc_words.items()
    }

    retained_counts = key_counts.filter("counts_without IS NOT NULL").withColumn(
        "counts", F.col("counts_without")
    )
    expected = {
        doc_id: [retained[word] for word in words]
        for doc_id, words in doc_words.items()
        if doc_id % 3 == SET_ASIDE
    }
    assert (
        collect_block_counts(blocks.filter(F.col("role") == SET_ASIDE), retained_counts)
        == expected
    )
