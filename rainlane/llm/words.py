"""Vectorised word splitting and encoding. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rainlane.llm.arrays import binary_array, flatten_bytes

WHITESPACE = " \t\n\v\f\r"

_MEMO_BYTES = 32 << 20


class Words(NamedTuple):
    """Dictionary-encoded words: the vocabulary, the vocabulary index of each occurrence, and per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Tokens(NamedTuple):
    """Token IDs (little-endian uint32) for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class WordEncoder:
    """Encodes texts word by word, keeping each word's token IDs in a size-limited cache."""

    def __init__(self, encode: Callable[[pa.Array], Tokens]):
        self._encode = encode
        self._spellings = self._ids = pa.array([], pa.large_binary())

    def __call__(self, words: Words) -> Tokens:
        if self._spellings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since words seen earlier tend to be more frequent.
            self._spellings, self._ids = (
                cached[: len(cached) // 2] for cached in (self._spellings, self._ids)
            )
        vocabulary = words.vocabulary.cast(pa.large_binary())
        vocab_indices = (
            pc.index_in(self._spellings, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._ids) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, binary_array(*self._encode(words.vocabulary.take(misses)))]
            )
            self._spellings = pa.concat_arrays(
                [self._spellings, vocabulary.take(misses)]
            )
        data, word_offsets = flatten_bytes(
            self._ids.take(cache_indices).take(words.codes)
        )
        return Tokens(data.view("<u4"), word_offsets[words.bounds] // 4)
