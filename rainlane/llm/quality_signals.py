"""Inputs to the quality classifier: heuristic labelling function votes and hashed text features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainlane.llm.arrays import combine_hashes, offsets_to_parent_indices, mix64
from rainlane.llm.words import hash_strings, split_words

FEATURES = 1 << 16


class LabellingFunction(NamedTuple):
    """Heuristic that votes on the fraction of words with a given trait, for texts of at least ``min_words`` words.

    Votes positive when the fraction is within the ``good`` range, negative when it is outside the ``tolerable``
    range, and abstains otherwise.
    """

    trait: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int


# Heuristics for prose in writing systems with space-delimited words.
LABELLING_FUNCTIONS = (
    LabellingFunction(
        "is_symbol_heavy", good=(0, 0.1), tolerable=(0, 0.35), min_words=8
    ),
    LabellingFunction("is_shouted", good=(0, 0.1), tolerable=(0, 0.35), min_words=8),
    LabellingFunction("has_no_letter", good=(0, 0.1), tolerable=(0, 0.3), min_words=8),
    LabellingFunction("is_plain", good=(0.85, 1), tolerable=(0.65, 1), min_words=1),
    LabellingFunction(
        "is_short", good=(0.15, 0.7), tolerable=(0.08, 0.85), min_words=20
    ),
    LabellingFunction(
        "ends_sentence", good=(0.025, 0.25), tolerable=(0.01, 0.4), min_words=50
    ),
    LabellingFunction(
        "repeats_neighbour", good=(0, 0.15), tolerable=(0, 0.3), min_words=8
    ),
    LabellingFunction(
        "repeats_phrase", good=(0, 0.2), tolerable=(0, 0.55), min_words=20
    ),
    LabellingFunction(
        "repeats_nearby", good=(0, 0.35), tolerable=(0, 0.45), min_words=20
    ),
)

_NEARBY_WORDS = 40
_SENTENCE_ENDS = list(".!?…。")


class TextSignals:
    """Token-level quality signals for a batch of non-null texts."""

    def __init__(self, texts: pa.Array):
        vocabulary, self._codes, offsets = split_words(texts)
        self.owners = offsets_to_parent_indices(offsets)
        self.sizes = np.diff(offsets)
        lengths = pc.utf8_length(vocabulary).to_numpy()
        self._symbols, self._capitals, self._digits = (
            pc.count_substring_regex(vocabulary, pattern).to_numpy()
            for pattern in (r"[\pP\pS]", r"\p{Lu}", r"\pN")
        )
        self._letters = lengths - self._symbols - self._digits
        self._endings = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
        self._hashes = hash_strings(vocabulary)[self._codes]
        self._word_gaps = self._gaps(self._hashes)
        bigram_hashes = combine_hashes(self._before(self._hashes), self._hashes)
        self._phrase_gaps = self._gaps(
            combine_hashes(self._before(bigram_hashes), self._hashes)
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix (texts by labelling functions): 1 for positive, -1 for negative, 0 for abstain."""
        vocab_traits = {
            "is_symbol_heavy": self._symbols > 1,
            "is_shouted": (self._capitals > 1) & (self._capitals == self._letters),
            "has_no_letter": self._letters == 0,
            "is_plain": (self._letters > 0)
            & (self._symbols <= 1)
            & (self._capitals <= 1),
            "is_short": (self._letters > 0)
            & (self._letters + self._symbols + self._digits <= 3),
            "ends_sentence": np.asarray(
                pc.is_in(self._endings, pa.array(_SENTENCE_ENDS))
            ),
        }
        traits = {name: flags[self._codes] for name, flags in vocab_traits.items()} | {
            "repeats_neighbour": (self._word_gaps > 0) & (self._word_gaps <= 2),
            "repeats_phrase": self._phrase_gaps > 0,
            "repeats_nearby": (self._word_gaps > 0)
            & (self._word_gaps <= _NEARBY_WORDS),
        }
        votes = np.zeros((len(self.sizes), len(LABELLING_FUNCTIONS)), np.int8)
        for vote_column, (trait, good, tolerable, min_words) in zip(
            votes.T, LABELLING_FUNCTIONS
        ):
            fractions = np.bincount(
                self.owners[traits[trait]], minlength=len(self.sizes)
            ) / np.maximum(self.sizes, 1)
            vote_column[(good[0] <= fractions) & (fractions <= good[1])] = 1
            vote_column[(fractions < tolerable[0]) | (tolerable[1] < fractions)] = -1
            vote_column[self.sizes < min_words] = 0
        return votes

    def features(self) -> list[np.ndarray]:
        """Return five hashed features per token: the word, its shape, the shape bigram ending at it, and the
        distances to the previous occurrences of the word and of the trigram ending at it.
        """
        endings = self._endings.dictionary
        shapes = (hash_strings(endings) * ~np.asarray(pc.utf8_is_alnum(endings)))[
            self._endings.indices.to_numpy()
        ]
        for count, cap in (
            (self._capitals, 2),
            (self._digits, 1),
            (self._symbols, 3),
            ((self._letters + 2) // 3, 2),
        ):
            shapes = combine_hashes(
                shapes, np.minimum(count, cap).astype(np.uint64) + 1
            )
        shapes = shapes[self._codes]
        bin_hashes = mix64(np.arange(1, 129, dtype=np.uint64)).reshape(2, -1)
        gap_hashes = [
            bins[np.frexp(gaps)[1]]
            for bins, gaps in zip(bin_hashes, (self._word_gaps, self._phrase_gaps))
        ]
        hashes = [
            self._hashes,
            shapes,
            combine_hashes(self._before(shapes), shapes),
            *gap_hashes,
        ]
        return [(values & (FEATURES - 1)).view(np.int64) for values in hashes]

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Lag the values by one token, with 0 at the start of each text."""
        return np.roll(values, 1) * (np.diff(self.owners, prepend=-1) == 0)

    def _gaps(self, hashes: np.ndarray) -> np.ndarray:
        """Return the distance in tokens to each hash's previous occurrence in the same text, or 0 if there is none."""
        sorted_keys = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
        positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
        is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
            np.diff(self.owners[positions]) == 0
        )
        gaps = np.zeros(len(hashes), np.int64)
        gaps[positions[1:]] = np.diff(positions) * is_repeat
        return gaps
