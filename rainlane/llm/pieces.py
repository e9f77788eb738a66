"""Encode documents to SentencePiece token ids and decode them, using a transducer built from a model file."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    iter_batch_slices,
)
from rainlane.llm.frames import broadcast_model, sanitized_text
from rainlane.llm.memory import limit_arrow_batch_size, release_memory_after_task
from rainlane.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    read_piece_model,
)
from rainlane.llm.transducer import Transducer

UNKNOWN_TEXT = " ⁇ "

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's text, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is whether decoding reproduces the text. It is false if normalisation changes the text or
    the text contains the whitespace marker U+2581. A null text is treated as empty and produces no ids.
    Duplicate rows are each encoded, and other columns are ignored.
    """
    model_bytes = Path(model_file).read_bytes()
    decode = _Decoder(read_piece_model(model_bytes))
    get_transducer = broadcast_model(
        docs.sparkSession,
        model_bytes,
        lambda model: Transducer(read_piece_model(model)),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            tokens = get_transducer()(rows["text"])
            ids = list_array(tokens.ids.view("<i4"), tokens.bounds)
            columns = {
                "doc_id": rows["doc_id"],
                "ids": ids,
                "n_tokens": np.diff(tokens.bounds),
            }
            yield pa.record_batch(
                columns | {"round_trip": pc.equal(decode(ids), rows["text"])}
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text()
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean",
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists, empty lists and control pieces decode to the empty string. Null or out-of-range ids decode
    as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decode = _Decoder(read_piece_model(Path(model_file).read_bytes()))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["ids"])
        ):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": decode(rows["ids"])}
            )

    ids_df = encoded.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class _Decoder:
    """Deterministic inverse of the transducer: maps each id to its bytes and strips the dummy prefix space."""

    def __init__(self, model: PieceModel):
        special_texts = {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        surface_forms = [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == BYTE
                else special_texts.get(piece.kind, piece.text).encode()
            )
            for piece in model.pieces
        ]
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        initial_forms = [
            (
                surface.removeprefix(b" ")
                if strip_prefix and piece.kind in (NORMAL, USER_DEFINED)
                else surface
            )
            for surface, piece in zip(surface_forms, model.pieces)
        ]
        self._spellings = pa.array(surface_forms + initial_forms, pa.large_binary())
        self._opens = np.array(
            [
                len(text) > 0
                for text in (initial_forms if model.squeezes_spaces else surface_forms)
            ]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._opens)), ids, self._unknown)
        positions, ends = offsets[:-1], offsets[1:]
        while len(active := np.flatnonzero(positions < ends)):
            positions, ends = positions[active], ends[active]
            starts_text = self._opens[ids[positions]]
            ids[positions] += len(self._opens)
            positions = np.where(starts_text, ends, positions + 1)
        data, piece_offsets = flatten_bytes(self._spellings.take(ids))
        # A control piece inside a multi-byte UTF-8 sequence invalidates that character.
        empty_offsets = piece_offsets[:-1][
            (np.diff(piece_offsets) == 0) & (piece_offsets[:-1] < len(data))
        ]
        if len(invalid_offsets := empty_offsets[data[empty_offsets] & 0xC0 == 0x80]):
            data = data.copy()
            data[invalid_offsets] = 0xFF
        decoded = binary_array(data, piece_offsets[offsets])
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in decoded.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )
