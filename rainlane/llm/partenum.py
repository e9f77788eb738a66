"""PartEnum signatures for shingle sets (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into size bands, each twice as wide as the previous one; a set is also assigned to any higher
band that could contain a match. Within a band, the Jaccard threshold bounds the Hamming distance between
similar sets. The shingle domain is hashed into more than half that many partitions, so two similar sets
differ by at most one shingle in some partition. Each partition is split into three parts, and every pair
of parts yields a signature: the hash of the set's shingles in those parts. Similar sets therefore share
at least one signature.

Boilerplate makes some signatures frequent, so a prefix filter is applied. One differing shingle changes only
two of a partition's signatures, and changing all three takes two. Each set therefore keeps only its rarest
signatures, just enough that changing them all would exceed its maximum Hamming distance. The rarest
signature shared by two similar sets is in both prefixes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rainlane.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    list_array,
    offsets_to_parent_indices,
    mix64,
)
from rainlane.llm.corpus_counts import CountLookup, WordBlock

SETS_SCHEMA = """
    doc_id bigint, n_shingles bigint, set_id binary, rare array<bigint>, common array<bigint>, shingles array<bigint>"""
# Maximum document frequency of a rare signature.
RARE_COUNT = 64

_PARTS = 3
_SUBSETS = list(combinations(range(_PARTS), _PARTS - 1))
# Use more partitions than the minimum so that the prefix filter can drop common signatures.
_HEADROOM = Fraction(5, 4)


class _ShingleSets(NamedTuple):
    shingles: np.ndarray
    bounds: np.ndarray


class _BandSignatures(NamedTuple):
    """Signatures with the set index, maximum Hamming distance and partition offsets of each (set, band) pair."""

    owners: np.ndarray
    allowances: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray
    is_empty: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a given Jaccard threshold and shingle size in words."""

    threshold: Fraction
    shingle_words: int

    def signatures(self, block: WordBlock) -> np.ndarray:
        """Return all signatures in the block as a flat array for frequency counting."""
        return self._sign(self._shingle_sets(block)).signatures.ravel()

    def describe_sets(self, block: WordBlock, look_up: CountLookup) -> pa.Table:
        """Return one ``SETS_SCHEMA`` row per document.

        ``rare`` and ``common`` hold the prefix signatures that also occur in another document. Only sets with
        such a signature can have a match, so only they get ``shingles`` and a ``set_id``. The id is the set's
        centrality (the mean log count of its signatures) followed by a 128-bit hash of its shingles, so the
        source text of a group of near-duplicates has the highest id.
        """
        sets = self._shingle_sets(block)
        band_sigs = self._sign(sets)
        counts = look_up(0, band_sigs.signatures.ravel()).reshape(
            band_sigs.signatures.shape
        )
        set_band_indices = offsets_to_parent_indices(band_sigs.bounds)
        doc_indices = band_sigs.owners[set_band_indices]
        is_unique = counts == 1
        min_distances = np.bincount(
            set_band_indices,
            is_unique.any(axis=1).astype(int) + is_unique.all(axis=1),
            len(band_sigs.owners),
        )
        is_candidate = np.zeros_like(is_unique)
        for i in np.flatnonzero(min_distances <= band_sigs.allowances):
            rows = slice(*band_sigs.bounds[i : i + 2])
            is_candidate[rows] = (
                _mark_rarest_signatures(
                    band_sigs.signatures[rows], counts[rows], band_sigs.allowances[i]
                )
                & ~is_unique[rows]
            )

        def sum_per_set(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values.sum(axis=1), len(block.doc_ids))

        def collect_signatures(mask: np.ndarray) -> pa.Array:
            return list_array(
                band_sigs.signatures[mask].view(np.int64),
                lengths_to_offsets(sum_per_set(mask).astype(int)),
            )

        sizes = np.diff(sets.bounds)
        has_candidate = sum_per_set(is_candidate) > 0
        shingles = sets.shingles[np.repeat(has_candidate, sizes)].view(np.int64)
        offsets = lengths_to_offsets(sizes * has_candidate)
        centrality = (
            1024
            * sum_per_set(np.frexp(counts)[1] * ~band_sigs.is_empty)
            // np.maximum(sum_per_set(~band_sigs.is_empty), 1)
        )
        set_ids = [
            (
                int(score).to_bytes(2) + xxhash.xxh3_128_digest(shingles[start:end])
                if start < end
                else None
            )
            for score, (start, end) in zip(centrality, pairwise(offsets))
        ]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sizes,
                "set_id": pa.array(set_ids, pa.binary()),
                "rare": collect_signatures(is_candidate & (counts <= RARE_COUNT)),
                "common": collect_signatures(is_candidate & (counts > RARE_COUNT)),
                "shingles": list_array(shingles, offsets),
            }
        )

    def _shingle_sets(self, block: WordBlock) -> _ShingleSets:
        """Return each document's sorted, distinct shingle hashes. A text with too few words forms one shingle."""
        doc_indices = offsets_to_parent_indices(block.bounds)
        positions = np.arange(len(doc_indices))
        words_left = block.bounds[1:][doc_indices] - positions
        shingles = block.hashes
        for shift in range(1, self.shingle_words):
            shingles = np.where(
                words_left > shift,
                combine_hashes(shingles, np.roll(block.hashes, -shift)),
                shingles,
            )
        is_start = (words_left >= self.shingle_words) | (
            positions == block.bounds[doc_indices]
        )
        shingles = shingles[is_start]
        offsets = lengths_to_offsets(is_start)[block.bounds]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return _ShingleSets(
            shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
        )

    def _sign(self, sets: _ShingleSets) -> _BandSignatures:
        """Compute signatures per set and size band. Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``."""
        sizes = np.diff(sets.bounds)
        max_match_sizes = _multiply_floor(sizes, 1 / self.threshold)
        base_bands = np.frexp(sizes - 1)[1]
        band_offsets = lengths_to_offsets(
            (np.frexp(max_match_sizes - 1)[1] - base_bands + 1) * (sizes > 0)
        )
        doc_indices = offsets_to_parent_indices(band_offsets)
        bands = (
            base_bands[doc_indices]
            + np.arange(len(doc_indices))
            - band_offsets[doc_indices]
        )
        # At the Jaccard threshold, the Hamming distance is this fraction of the two sets' combined size.
        distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        max_distances = _multiply_floor(
            sizes[doc_indices] + np.minimum(max_match_sizes[doc_indices], 1 << bands),
            distance_ratio,
        )
        n_partitions = _multiply_floor(1 << bands, distance_ratio * _HEADROOM) + 1
        offsets = lengths_to_offsets(n_partitions)

        part_hashes = np.zeros(offsets[-1] * _PARTS, np.uint64)
        for doc_index, start, n_parts in zip(
            doc_indices.tolist(),
            (offsets * _PARTS).tolist(),
            (n_partitions * _PARTS).tolist(),
        ):
            shingles = sets.shingles[
                sets.bounds[doc_index] : sets.bounds[doc_index + 1]
            ]
            np.add.at(
                part_hashes[start:],
                ((shingles >> 32) * n_parts >> 32).view(np.int64),
                shingles,
            )
        subset_hashes = np.stack(
            [sum(part_hashes[part::_PARTS] for part in subset) for subset in _SUBSETS],
            axis=1,
        )
        partition_ids = np.repeat(
            (bands << 40) - offsets[:-1], n_partitions
        ) + np.arange(offsets[-1])
        salts = mix64(
            (
                partition_ids[:, None] * len(_SUBSETS) + np.arange(len(_SUBSETS)) + 1
            ).astype(np.uint64)
        )
        return _BandSignatures(
            doc_indices,
            max_distances,
            offsets,
            combine_hashes(salts, subset_hashes),
            subset_hashes == 0,
        )


def _multiply_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    """Return ``floor(values * factor)`` using exact integer arithmetic."""
    return values * factor.numerator // factor.denominator


def _mark_rarest_signatures(
    signatures: np.ndarray, counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask of the shortest rarest-first prefix that ``max_distance`` differences cannot fully change."""
    ranks = np.empty(signatures.shape, np.int64)
    ranks.ravel()[np.lexsort((signatures.ravel(), counts.ravel()))] = np.arange(
        ranks.size
    )
    cutoff_ranks = np.concatenate([ranks.min(axis=1), ranks.max(axis=1)])
    return ranks <= np.partition(cutoff_ranks, max_distance)[max_distance]
