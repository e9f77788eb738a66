"""SentencePiece tokenizer implemented as a cascade of weighted finite-state transducers over UTF-8 bytes.

- The normaliser rewrites characters and spaces. It is deterministic and unweighted.
- User-defined pieces are found by leftmost-longest matching. Each match is the only arc over its bytes.
- The lexicon is the closure of a trie of all pieces, each weighted by its negated score. A byte-fallback arc
  consumes any out-of-vocabulary character and emits its bytes.
- For a BPE model, the grammar's state is the previous piece. An arc has weight 0 if the merges would leave the
  two pieces adjacent, and infinity otherwise. A sequence is the BPE encoding if and only if all adjacent pairs
  pass this test (Berglund and van der Merwe, 2023), so exactly one path has a finite weight.

Composing the cascade with a text gives an acyclic lattice, and the text's encoding is the shortest path
in the tropical semiring (min, +). Lattice construction and search are vectorised across texts.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rainlane.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    iter_batch_slices,
)
from rainlane.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from rainlane.llm.words import Tokens, WordEncoder, Words

# Added to the maximum piece weight to get the weight of a fallback arc.
_FALLBACK_PENALTY = 10
_LATTICE_BYTES = 1 << 19
# Number of slots in the grammar arc cache (a prime).
_GRAMMAR_SLOTS = 1_000_003


class Transducer:
    """Compiled transducer cascade. Call it to tokenize an array of texts."""

    def __init__(self, model: PieceModel):
        self._model = model
        user_defined = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == USER_DEFINED
        }
        self._fixed_texts = pa.array([*user_defined], pa.large_binary())
        self._fixed_ids = np.array([*user_defined.values()], "<u4")
        self._fixed = _Trie(self._fixed_texts.to_pylist())
        # Protect user-defined pieces from rewriting with identity rules that take precedence over all other rules.
        protected = [text.replace(" ", SPACE_MARK).encode() for text in user_defined]
        self._rules = _Trie([*model.rewrites, *protected])
        self._replacements = [*model.rewrites.values(), *protected]
        ids = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        weights = {
            text: -model.pieces[piece_id].score for text, piece_id in ids.items()
        }
        # Arc labels, in order: the pieces, characters that only occur inside pieces, and a catch-all symbol.
        symbols = [*ids, *sorted(set("".join(ids)) - set(ids))]
        fallback_weight = max(weights.values()) + _FALLBACK_PENALTY
        self._lexicon = _Trie([symbol.encode() for symbol in symbols])
        self._weights = np.array(
            [weights.get(symbol, fallback_weight) for symbol in [*symbols, None]]
        )
        self._ids = np.array([ids.get(symbol, -1) for symbol in [*symbols, None]])
        self._grammar = _MergeGrammar(symbols, weights) if model.is_bpe else None
        byte_ids = {
            piece.text: i for i, piece in enumerate(model.pieces) if piece.kind == BYTE
        }
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._byte_ids = np.array(
            [byte_ids.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)]
        )
        self._spanned = _spanned_byte_pairs(symbols)
        self._encode_segments = WordEncoder(self._search_in_slices)

    def __call__(self, texts: pa.Array) -> Tokens:
        data, offsets = flatten_bytes(self.normalise(texts))
        # Every path visits the positions that no arc spans, so split there and search each distinct segment once.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        if len(self._fixed_ids):
            for start, end, _ in self._fixed.leftmost_longest(data, offsets):
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        words = Words(
            segments.dictionary,
            segments.indices.to_numpy(),
            np.searchsorted(segment_offsets, offsets),
        )
        ids, offsets = self._encode_segments(words)
        # In a model without byte fallback, consecutive unknown characters collapse into a single unknown token.
        repeats = np.setdiff1d(
            np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown))
            + 1,
            offsets,
        )
        return Tokens(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Return the normalised texts, with plain spaces in place of ``SPACE_MARK``."""
        is_empty = pc.equal(texts, "")
        if self._model.rewrites:
            texts = self._rewrite(texts)
        if self._model.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
            is_empty = pc.equal(texts, "")
        if self._model.adds_prefix:
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalisation rules using leftmost-longest matching."""
        data, offsets = flatten_bytes(texts)
        parts = []
        cursor = 0
        length_deltas = np.zeros(len(texts), np.int64)
        for start, end, rule in self._rules.leftmost_longest(
            data, offsets, favoured_from=len(self._model.rewrites)
        ):
            parts += [data[cursor:start], self._replacements[rule]]
            length_deltas[np.searchsorted(offsets, end) - 1] += len(parts[-1]) - (
                end - start
            )
            cursor = end
        rewritten = np.frombuffer(b"".join([*parts, data[cursor:]]), np.uint8)
        return binary_array(
            rewritten, offsets + lengths_to_offsets(length_deltas)
        ).cast(pa.string())

    def _search_in_slices(self, segments: pa.Array) -> Tokens:
        piece_indices = (
            pc.index_in(segments, self._fixed_texts).fill_null(-1).to_numpy()
        )
        is_user_defined = piece_indices >= 0
        to_search = pc.if_else(is_user_defined, b"", segments)
        results = [
            self._search(*flatten_bytes(to_search[part]))
            for part in iter_batch_slices(to_search, _LATTICE_BYTES)
        ]
        ids = np.concatenate([tokens.ids for tokens in results])
        lengths = np.concatenate([np.diff(tokens.bounds) for tokens in results])
        ids = np.insert(
            ids,
            lengths_to_offsets(lengths)[:-1][is_user_defined],
            self._fixed_ids[piece_indices[is_user_defined]],
        )
        return Tokens(ids, lengths_to_offsets(lengths + is_user_defined))

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, end offset and symbol of every arc in the segments' lattices."""
        starts, ends, symbols = self._lexicon.matches(data, offsets)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts[1:], len(data))
        char_ends[starts[ends == char_ends[starts]]] = 0
        unmatched = np.flatnonzero(char_ends)
        fallback_arcs = (
            unmatched,
            char_ends[unmatched],
            np.full(len(unmatched), len(self._ids) - 1),
        )
        return tuple(map(np.append, (starts, ends, symbols), fallback_arcs))

    def _search(self, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Run a Viterbi search and return the tokens on each segment's shortest path.

        One state per position is enough, because the grammar accepts only one piece sequence ending there.
        """
        starts, ends, symbols = self._compose(data, offsets)
        segment_ids = offsets_to_parent_indices(offsets)[starts]
        depths = starts - offsets[segment_ids]
        order = np.argsort(depths, kind="stable")
        sources = (starts + segment_ids)[order]
        targets = (ends + segment_ids)[order]
        symbols = symbols[order]
        state_offsets = offsets + np.arange(len(offsets))
        distances = np.full(state_offsets[-1], np.inf)
        distances[state_offsets[:-1]] = 0
        backpointers = np.full(len(distances), -1)
        last_symbols = np.full(len(distances), len(self._ids) - 1)
        for arcs in (
            slice(*pair)
            for pair in pairwise(
                np.unique(lengths_to_offsets(np.bincount(depths))).tolist()
            )
        ):
            source = sources[arcs]
            target = targets[arcs]
            symbol = symbols[arcs]
            costs = distances[source] + self._weights[symbol]
            if self._grammar:
                costs += self._grammar.weigh(last_symbols[source], symbol)
            shorter = np.flatnonzero(costs < distances[target])
            updated = target[shorter]
            distances[updated], backpointers[updated], last_symbols[updated] = (
                costs[shorter],
                source[shorter],
                symbol[shorter],
            )

        on_path = np.zeros(len(distances), bool)
        states = state_offsets[1:] - 1
        while len(states := states[backpointers[states] >= 0]):
            on_path[states] = True
            states = backpointers[states]
        path = np.flatnonzero(on_path)
        arc_lengths = path - backpointers[path]
        ids = np.repeat(self._ids[last_symbols[path]], arc_lengths)
        emit_mask = ids < 0
        ids[emit_mask] = self._byte_ids[data[emit_mask]]
        emit_mask[lengths_to_offsets(arc_lengths)[:-1]] = True
        return Tokens(
            ids[emit_mask].astype("<u4"), lengths_to_offsets(emit_mask)[offsets]
        )


class _Trie:
    """Byte-string trie stored as a deterministic automaton. Arc ``i`` leads to state ``i + 1``."""

    def __init__(self, keys: Sequence[bytes]):
        arcs, final_states = {}, []
        for key in keys:
            state = 0
            for byte in key:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_states.append(state)
        self._arcs = pd.Index(list(arcs), np.int64)
        self._accepted = np.full(len(arcs) + 1, -1)
        self._accepted[final_states] = np.arange(len(final_states))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and key index of every match that lies within a single sequence."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        results = []
        while len(ends) or not results:
            states = self._arcs.get_indexer(states << 8 | data[ends]) + 1
            ends, keys = ends + 1, self._accepted[states]
            hits = np.flatnonzero(keys >= 0)
            results.append((ends[hits] - len(results) - 1, ends[hits], keys[hits]))
            active = np.flatnonzero((states > 0) & ~is_boundary[ends])
            ends, states = ends[active], states[active]
        return tuple(map(np.concatenate, zip(*results)))

    def leftmost_longest(
        self, data: np.ndarray, offsets: np.ndarray, favoured_from: int = 0
    ) -> Iterator[tuple]:
        """Yield non-overlapping leftmost-longest matches. Keys with index >= ``favoured_from`` take precedence."""
        starts, ends, keys = self.matches(data, offsets)
        cursor = 0
        for match in np.lexsort((-ends, keys < favoured_from, starts)):
            if starts[match] >= cursor:
                cursor = ends[match]
                yield starts[match], cursor, keys[match]


class _MergeGrammar:
    """BPE grammar over symbol pairs. Arc weights are computed lazily, as there are too many pairs to enumerate."""

    def __init__(self, symbols: Sequence[str], weights: dict[str, float]):
        symbol_ids = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols)}
        self._count = len(symbols) + 1
        merges = {
            symbol_ids[text[:split]] * self._count + symbol_ids[text[split:]]: weight
            for text, weight in weights.items()
            for split in range(1, len(text))
            if text[:split] in symbol_ids and text[split:] in symbol_ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_weights = np.array([*merges.values(), np.inf])
        # Record each symbol's merge history: its first part, last part and next merge weight at every step.
        shape = self._count, max(map(len, symbols))
        self._heads = np.full(shape, len(symbols))
        self._tails = np.full(shape, len(symbols))
        self._next = np.full(shape, np.inf)
        self._is_reachable = np.ones(self._count, bool)
        for symbol_id, symbol in enumerate(symbols):
            parts = list(symbol)
            for step in range(len(symbol)):
                pair_weights = [
                    weights.get(left + right, np.inf) for left, right in pairwise(parts)
                ]
                weight = self._next[symbol_id, step] = min(pair_weights, default=np.inf)
                self._heads[symbol_id, step], self._tails[symbol_id, step] = (
                    symbol_ids[parts[0]],
                    symbol_ids[parts[-1]],
                )
                if weight == np.inf:
                    break
                index = pair_weights.index(weight)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._is_reachable[symbol_id] = len(parts) == 1
        self._known_pairs = np.full(_GRAMMAR_SLOTS, -1)
        self._known_weights = np.zeros(_GRAMMAR_SLOTS, np.float16)

    def weigh(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left``, and infinity elsewhere."""
        pairs = left * self._count + right
        slots = pairs % _GRAMMAR_SLOTS
        weights = self._known_weights[slots]
        if len(misses := np.flatnonzero(self._known_pairs[slots] != pairs)):
            weights[misses] = np.where(
                self._stay_apart(left[misses], right[misses]), 0, np.inf
            )
            misses = misses[np.unique(slots[misses], return_index=True)[1]]
            self._known_pairs[slots[misses]], self._known_weights[slots[misses]] = (
                pairs[misses],
                weights[misses],
            )
        return weights

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (lowest weight first, then leftmost) and check that none crosses the boundary."""
        is_compatible = self._is_reachable[right]
        active = np.flatnonzero(is_compatible)
        left_steps = right_steps = np.zeros(len(active), np.int64)
        while len(active):
            left_cost = self._next[left[active], left_steps]
            right_cost = self._next[right[active], right_steps]
            cross_pairs = (
                self._tails[left[active], left_steps] * self._count
                + self._heads[right[active], right_steps]
            )
            cross_cost = self._merge_weights[self._merges.get_indexer(cross_pairs)]
            merges_across = (cross_cost < left_cost) & (cross_cost <= right_cost)
            is_compatible[active[merges_across]] = False
            has_next = ~merges_across & (np.minimum(left_cost, right_cost) < np.inf)
            left_steps = left_steps + (left_cost <= right_cost)
            right_steps = right_steps + (left_cost > right_cost)
            active = active[has_next]
            left_steps = left_steps[has_next]
            right_steps = right_steps[has_next]
        return is_compatible


def _spanned_byte_pairs(symbols: Sequence[str]) -> np.ndarray:
    """Return a lookup table of which byte pairs can be adjacent within a piece or a UTF-8 character."""
    spanned = np.zeros((256, 256), bool)
    spanned[:, 0x80:0xC0] = True
    for first, second in {
        pair for symbol in symbols for pair in pairwise(symbol.encode())
    }:
        spanned[first, second] = True
    return spanned.ravel()
