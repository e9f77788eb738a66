"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length pieces, and the remainder into one piece per set bit of its length.
Each piece is a separate sequence, and sequences are bucketed by length. A batch sampled from a single
bucket needs no padding, and attention never crosses document boundaries.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rainlane.llm.arrays import binary_array, lengths_to_offsets, iter_batch_slices
from rainlane.llm.frames import (
    broadcast_model,
    materialize_with_row_ids,
    unwrap_row,
    sanitized_text,
    wrap_row,
)
from rainlane.llm.memory import limit_arrow_batch_size, release_memory_after_task
from rainlane.llm.words import Tokens, WordEncoder, split_words
from rainlane.operators.ranking import with_row_number

MAX_LENGTH = 4096

_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")
_PROBE = "The quick\tBROWN fox,\njumps\vover\f13\rlazy  dogs. It's (café)"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Build training sequences by applying :func:`cut_into_pieces` and then :func:`bucket_pieces`."""
    return bucket_pieces(cut_into_pieces(docs, tokenizer_file, end_id, max_length))


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into pieces, longest first.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (packed little-endian uint32). A null or empty text produces one piece containing only ``end_id``.
    Duplicate rows are each processed, document ids may be null, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    get_encoder = broadcast_model(
        docs.sparkSession, Path(tokenizer_file).read_bytes(), _build_text_encoder
    )
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            ids, offsets = get_encoder()(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = doc_lengths[:, None] // bucket_lengths
            piece_counts[:, 1:] %= 2
            doc_indices = np.repeat(np.arange(len(rows)), piece_counts.sum(axis=1))
            piece_lengths = np.repeat(
                np.tile(bucket_lengths, len(rows)), piece_counts.ravel()
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": binary_array(ids, piece_offsets).cast(pa.binary()),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text()
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0) and ``bucket`` (log2 of ``length``).

    Sequence ids are contiguous from 0 and ordered by bucket, longest first. Within a bucket, pieces are
    ordered by hash, so consecutive ids form a well-mixed batch regardless of input order or partitioning.
    """
    materialized = materialize_with_row_ids(
        pieces.select(wrap_row(pieces), "length", F.xxhash64("*").alias("draw"))
    )
    sort_keys = [F.desc("length"), "draw", "row_no"]
    row_numbers = with_row_number(materialized.drop("row"), "number", sort_keys).select(
        "row_no", "number"
    )
    return unwrap_row(
        materialized.join(row_numbers, "row_no"),
        sequence_id=F.col("number") - 1,
        offset=F.lit(0).cast("bigint"),
        bucket=F.bit_count(F.col("length") - 1),
    )


def _build_text_encoder(definition: bytes) -> Callable[[pa.Array], Tokens]:
    """Build a text encoder. If the tokenizer ignores case and whitespace, each distinct word is encoded once.

    In that case, plain ASCII words are passed directly to the tokenizer's model, which is several times faster.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for part in match.groups()
                if part
                for token in model.tokenize(part.lower())
            ]
        return encode_text(word)

    if encode_text(_PROBE) == [
        token for word in _PROBE.split() for token in encode_word(word)
    ]:
        encode_words = WordEncoder(partial(_encode_each, encode_word))
        return lambda texts: encode_words(split_words(texts))
    return partial(_encode_each, encode_text)


def _encode_each(encode: Callable[[str], list[int]], texts: pa.Array) -> Tokens:
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids += encode(text)
        offsets.append(len(ids))
    return Tokens(np.array(ids, "<u4"), np.array(offsets))
