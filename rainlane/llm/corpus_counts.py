"""Compute the corpus-wide frequency of each document's n-grams, or of other keys derived from its words.

This is a grouped count joined back to its input, using arrays instead of rows: one row per word occurrence
would shuffle many times the size of the corpus.

1. Documents are stored as word hashes in blocks of bounded size.
2. Each block pre-aggregates its keys, so even the hottest key is sent only once per block. The sorted keys
   are partitioned into hash ranges, and the number of ranges grows with the corpus.
3. Requests are grouped by range to sum the counts. Each response lists its counts in request order.
4. Responses are grouped by block and mapped back to the block's keys.

If every block queried every range directly, the number of messages would be quadratic in the corpus size, so
each sender queries at most ``MAX_FAN_OUT`` ranges. Beyond that, a relay merges several blocks' requests for one
wide range and queries its subranges as if it were a block. The counts do not depend on the number of hops.

Keys are 64-bit hashes. With ten trillion distinct keys, about one in two million collides and shares a count.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.llm.arrays import (
    lengths_to_offsets,
    compress_integers,
    iter_batch_slices,
    unpack,
)
from rainlane.llm.frames import Materializer, scratch_tables, sanitized_text
from rainlane.llm.memory import limit_arrow_batch_size, release_memory_after_task
from rainlane.llm.words import hash_strings, split_words
from rainlane.operators.frames import union_by_name

# Document roles. SET_ASIDE documents are counted too, but also receive counts that exclude all SET_ASIDE documents.
COUNTED, SET_ASIDE, UNCOUNTED = _ROLES = range(3)

BLOCK_BYTES = 6 << 20
WORDS_PER_RANGE = 1 << 20
# One hop supports four billion words, and two hops support seventeen trillion.
MAX_FAN_OUT = 4096

_REQUESTS_SCHEMA = "block bigint, role bigint, range bigint, gaps binary, own binary"
_RESPONSES_SCHEMA = "block bigint, range bigint, counts binary, counts_without binary, distinct_keys bigint"


class WordBlock(NamedTuple):
    """A block of documents: their ids, the hashes of their ASCII-lowercased words, and per-document offsets."""

    doc_ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray


class _KeyIndex(NamedTuple):
    """The distinct keys of a group of requests, each requested key's index into them, and per-request offsets."""

    keys: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


# Extracts one kind of key from a block.
KeyExtractor = Callable[[WordBlock], np.ndarray]
# Takes a kind and all of a block's keys of that kind, and returns the corpus count of each key.
CountLookup = Callable[[int, np.ndarray], np.ndarray]


def build_word_blocks(
    docs: DataFrame, role: Column, materialize: Materializer
) -> DataFrame:
    """Materialize documents as one row per block, with a ``block`` id, ``role``, and ``texts`` and ``words`` counts."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        buffers = {}
        for batch in batches:
            for role_id in batch["role"].unique().to_pylist():
                role_docs = pa.concat_batches(
                    [
                        buffers.get(role_id, batch[:0]),
                        batch.filter(pc.equal(batch["role"], role_id)),
                    ]
                )
                *full_slices, last_slice = iter_batch_slices(
                    role_docs["text"], BLOCK_BYTES
                )
                buffers[role_id] = role_docs[last_slice]
                yield from (
                    _serialize_block(role_docs[block_slice], role_id)
                    for block_slice in full_slices
                )
        yield from (
            _serialize_block(remainder, role_id)
            for role_id, remainder in buffers.items()
        )

    limit_arrow_batch_size(docs.sparkSession)
    schema = """
        role bigint, texts bigint, words bigint,
        doc_ids array<bigint>, vocabulary binary, codes binary, lengths binary"""
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text(),
        role.alias("role"),
    )
    return materialize(
        texts.mapInArrow(to_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def count_keys(
    blocks: DataFrame, key_extractors: Sequence[KeyExtractor], materialize: Materializer
) -> DataFrame:
    """Materialize every block's key counts for :func:`map_counted_blocks`, shuffling one kind of key at a time.

    ``counts`` covers all counted documents and ``counts_without`` excludes the ``SET_ASIDE`` ones. Summing
    ``distinct_keys`` over a ``kind`` gives the number of distinct keys counted for that kind.
    """
    ranges = 1 + (blocks.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_RANGE
    hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= ranges)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= ranges)
    responses = []
    for kind, make_keys in enumerate(key_extractors):
        requests = blocks.mapInArrow(
            partial(_emit_requests, make_keys, fan_out), _REQUESTS_SCHEMA
        )
        responses.append(
            _shuffle_requests(requests, fan_out, fan_out, hops, materialize).withColumn(
                "kind", F.lit(kind)
            )
        )
    return union_by_name(responses)


def map_counted_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    process_block: Callable[[WordBlock, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_block`` with each block and a lookup function for its corpus ``counts``."""

    def apply_with_lookup(block_table: pa.Table, told: pa.Table) -> pa.Table:
        def lookup_counts(kind: int, keys: np.ndarray) -> np.ndarray:
            counts = _decompress_all(
                told.filter(pc.equal(told["kind"], kind)).sort_by("range")["counts"]
            )
            return counts.view(np.int64)[np.unique(keys, return_inverse=True)[1]]

        return process_block(_deserialize_block(block_table, 0), lookup_counts)

    responses_by_block = responses.select("block", "kind", "range", "counts").groupBy(
        "block"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(apply_with_lookup, schema)
    )


def _serialize_block(docs: pa.RecordBatch, role: int) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    # Frequent words get small codes, which compress better.
    by_frequency = np.argsort(
        -np.bincount(words.codes, minlength=len(words.vocabulary)), kind="stable"
    )
    row = {
        "role": role,
        "texts": len(docs),
        "words": len(words.codes),
        "doc_ids": pa.scalar(docs["doc_id"].to_pylist(), pa.list_(pa.int64())),
        "vocabulary": hash_strings(words.vocabulary)[by_frequency]
        .astype("<u8")
        .tobytes(),
        "codes": compress_integers(np.argsort(by_frequency)[words.codes]),
        "lengths": compress_integers(np.diff(words.bounds)),
    }
    return pa.RecordBatch.from_pylist([row])


def _deserialize_block(rows: pa.RecordBatch | pa.Table, row_index: int) -> WordBlock:
    release_memory_after_task()
    vocabulary, codes, lengths = (
        rows[name][row_index].as_py() for name in ("vocabulary", "codes", "lengths")
    )
    hashes = np.frombuffer(vocabulary, "<u8")[unpack(codes).view(np.int64)]
    return WordBlock(
        rows["doc_ids"][row_index].values, hashes, lengths_to_offsets(unpack(lengths))
    )


def _shuffle_requests(
    questions: DataFrame,
    ranges: int,
    fan_out: int,
    hops: int,
    materialize: Materializer,
) -> DataFrame:
    """Route requests partitioned into ``ranges`` through the remaining ``hops`` and materialize the responses."""
    if hops == 1:
        return materialize(
            questions.groupBy("range").applyInArrow(
                _aggregate_counts, _RESPONSES_SCHEMA
            )
        )
    salt_buckets = fan_out ** (hops - 1)
    num_subranges = ranges * fan_out
    relay_expr = f"(range * {salt_buckets} + pmod(xxhash64(block), {salt_buckets})) * {len(_ROLES)} + role AS relay"
    with scratch_tables(questions.sparkSession) as materialize_temp:
        relays = materialize_temp(questions.selectExpr("*", relay_expr)).groupBy(
            "relay"
        )
        forwarded = relays.applyInArrow(
            lambda requests: _forward_requests(requests, num_subranges),
            _REQUESTS_SCHEMA,
        )
        responses = _shuffle_requests(
            forwarded, num_subranges, fan_out, hops - 1, materialize_temp
        )
        return materialize(
            relays.cogroup(responses.groupBy("block")).applyInArrow(
                _relay_responses, _RESPONSES_SCHEMA
            )
        )


def _emit_requests(
    make_keys: KeyExtractor, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            sender = {
                name: batch[name][row_index].as_py() for name in ("block", "role")
            }
            keys, local_counts = np.unique(
                make_keys(_deserialize_block(batch, row_index)), return_counts=True
            )
            if len(keys):
                yield pa.RecordBatch.from_pylist(
                    [
                        sender | request
                        for request in _partition_requests(keys, local_counts, ranges)
                    ]
                )


def _partition_requests(
    keys: np.ndarray, own: np.ndarray, ranges: int
) -> Iterator[dict]:
    range_ids = (keys >> 32) * ranges >> 32
    for start, end in pairwise([0, *np.flatnonzero(np.diff(range_ids)) + 1, len(keys)]):
        deltas = np.diff(keys[start:end], prepend=np.uint64(0))
        yield {
            "range": int(range_ids[start]),
            "gaps": compress_integers(deltas),
            "own": compress_integers(own[start:end]),
        }


def _forward_requests(questions: pa.Table, ranges: int) -> pa.Table:
    key_index = _pool(questions)
    local_counts = np.bincount(key_index.places, _decompress_all(questions["own"]))
    sender = {
        "block": questions["relay"][0].as_py(),
        "role": questions["role"][0].as_py(),
    }
    return pa.Table.from_pylist(
        [
            sender | request
            for request in _partition_requests(key_index.keys, local_counts, ranges)
        ]
    )


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    key_index = _pool(questions)
    local_counts = _decompress_all(questions["own"])
    roles = np.repeat(
        questions["role"].to_numpy().astype(np.int8), np.diff(key_index.bounds)
    )
    counts, counts_without = (
        np.bincount(key_index.places, local_counts * mask)
        for mask in (roles != UNCOUNTED, roles == COUNTED)
    )
    return _build_responses(
        questions, key_index, counts, counts_without, np.count_nonzero(counts)
    )


def _relay_responses(questions: pa.Table, told: pa.Table) -> pa.Table:
    told = told.sort_by("range")
    counts = _decompress_all(told["counts"])
    counts_without = _decompress_all(told["counts_without"].drop_null())
    return _build_responses(
        questions,
        _pool(questions),
        counts,
        counts_without,
        pc.sum(told["distinct_keys"]).as_py(),
    )


def _build_responses(
    questions: pa.Table,
    key_index: _KeyIndex,
    counts: np.ndarray,
    counts_without: np.ndarray,
    distinct_keys: int,
) -> pa.Table:
    request_indices = np.split(key_index.places, key_index.bounds[1:-1])
    roles = questions["role"].to_numpy()
    set_aside_payloads = [
        compress_integers(counts_without[indices]) if role == SET_ASIDE else None
        for indices, role in zip(request_indices, roles)
    ]
    return pa.table(
        {name: questions[name] for name in ("block", "range")}
        | {
            "counts": pa.array(
                [compress_integers(counts[indices]) for indices in request_indices],
                pa.binary(),
            ),
            "counts_without": pa.array(set_aside_payloads, pa.binary()),
            "distinct_keys": pa.array(
                [distinct_keys] + [0] * (len(request_indices) - 1), pa.int64()
            ),
        }
    )


def _pool(questions: pa.Table) -> _KeyIndex:
    release_memory_after_task()
    keys = [np.cumsum(unpack(deltas.as_py())) for deltas in questions["gaps"]]
    return _KeyIndex(
        *np.unique(np.concatenate(keys), return_inverse=True),
        lengths_to_offsets([len(request_keys) for request_keys in keys]),
    )


def _decompress_all(parts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, parts.to_pylist())])
