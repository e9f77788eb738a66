"""Test that chunks have power-of-two lengths and cover each document's token ids exactly once."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rainlane.llm import jobs
from rainlane.llm.packing import cut_into_pieces, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def expected_pieces(texts, tokenizer_name: str, max_length: int):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), token_ids[
                start : start + length
            ].tobytes()
            start += length


def test_manifest_lists_every_chunk(spark, any_corpus):
    rows = sorted(
        jobs.sequence_manifest(spark, any_corpus).collect(),
        key=lambda row: row.sequence_id,
    )
    chunks = expected_pieces(
        read_rows(any_corpus, "documents", "doc_id", "text"),
        jobs.PACKING_TOKENIZER,
        4096,
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk, zlib.crc32(ids), size) for *chunk, size, ids in chunks],
    )
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (2**row.bucket for row in rows), reverse=True
    )
    assert all(row.offset == 0 for row in rows)


def test_packing_with_whitespace_preserving_tokenizer_is_independent_of_partitioning(
    spark, as_if_large
):
    tokenizer_name = "byte_bpe_50k.json"
    input_dfs = [
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, partitions))
        for partitions in (1, 5)
    ]
    first, second = (
        pack_documents(
            docs, jobs.resolve_tokenizer_path(tokenizer_name), 2, 256
        ).collect()
        for docs in input_dfs
    )
    assert_same_rows(
        [row[:5] for row in first],
        expected_pieces(EDGE_CASE_TEXTS, tokenizer_name, 256),
    )
    assert_same_rows(first, second)


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        cut_into_pieces(
            documents(spark, []),
            jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
            2,
            1000,
        )
