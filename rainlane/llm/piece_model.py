"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry, with ``SPACE_MARK`` replaced by a plain space in ``text``."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Vocabulary pieces ordered by id, and the normaliser settings."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites: dict[bytes, bytes]
    adds_prefix: bool
    squeezes_spaces: bool


def read_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raises ``ValueError`` for unused pieces or unsupported whitespace handling."""
    model = _parse_fields(model_bytes)
    trainer, normaliser = (
        _parse_singular_fields(b"".join(model[field]))
        for field in (_TRAINER, _NORMALISER)
    )
    entries = list(map(_parse_singular_fields, model[_PIECES]))
    pieces = [
        Piece(
            entry[_TEXT].decode().replace(SPACE_MARK, " "),
            entry.get(_SCORE, 0.0),
            entry.get(_KIND, NORMAL),
        )
        for entry in entries
    ]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or any(
        piece.kind == UNUSED for piece in pieces
    ):
        raise ValueError(
            "Only unigram and BPE models without unused pieces are supported"
        )
    has_unescaped_spaces = not normaliser.get(_ESCAPE_SPACES, True) or any(
        b" " in entry[_TEXT] for entry in entries
    )
    if trainer.get(_SPACE_IS_SUFFIX, False) or has_unescaped_spaces:
        raise ValueError(
            "Only models that mark a space at the start of a piece are supported"
        )
    return PieceModel(
        pieces,
        is_bpe=model_type == _BPE,
        rewrites=_parse_normalization_rules(normaliser.get(_CHARACTER_MAP, b"")),
        adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
    )


def _parse_fields(message: bytes) -> dict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("Not a SentencePiece model")
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _parse_normalization_rules(character_map: bytes) -> dict[bytes, bytes]:
    """Extract rules from a character map, a double-array trie whose leaves point to NUL-terminated replacements."""
    if not character_map:
        return {}
    size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", size // 4, 4).tolist()
    replacements = character_map[4 + size :]
    children = defaultdict(list)
    for node, unit in enumerate(units):
        if 0 < (label := unit & 0x800000FF) < 256:
            children[node ^ label].append((bytes([label]), node))
    rules, stack = {}, [(b"", 0)]
    while stack:
        key, node = stack.pop()
        unit = units[node]
        base = node ^ (unit >> 10 << ((unit & 0x200) >> 6))
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            rules[key] = replacements[start : replacements.index(0, start)]
        stack += [(key + label, child) for label, child in children[base]]
    return rules
