"""Rules for which pieces can be adjacent in a BPE encoding.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the
encoding of its own text: the first merge across a boundary would also happen in that pair alone.
This lets BPE, which is defined by merges, be expressed as a constraint on paths through a lattice.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np

_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeRules:
    """Stores each symbol's merge sequence, so that the merges of any pair can be replayed.

    Symbol id ``len(symbols)`` represents an out-of-vocabulary character and never merges.
    """

    def __init__(self, symbols: Sequence[str], scores: Mapping[str, float]):
        self._size = len(symbols) + 1
        symbol_ids = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols)}
        shape = (self._size, max(map(len, symbols)))
        self._first = np.full(shape, len(symbols), np.int32)
        self._last = self._first.copy()
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._is_reachable = np.ones(self._size, bool)
        for symbol_id, symbol in enumerate(symbols):
            self._record_merges(symbol_id, list(symbol), symbol_ids, scores)

        merge_scores = {
            symbol_ids[piece[:split]] * self._size + symbol_ids[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        merge_scores[self._size**2] = -math.inf
        self._joinable = np.array(sorted(merge_scores))
        self._joined_scores = np.array(
            [merge_scores[key] for key in sorted(merge_scores)], np.float32
        )
        self._verdicts: np.ndarray | None = None

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as that same pair.

        Results are stored in a direct-mapped cache as the pair key followed by one result bit.
        """
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self._size))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _record_merges(
        self,
        symbol_id: int,
        parts: list[str],
        symbol_ids: Mapping[str, int],
        scores: Mapping[str, float],
    ) -> None:
        for step in range(len(parts)):
            self._first[symbol_id, step] = symbol_ids[parts[0]]
            self._last[symbol_id, step] = symbol_ids[parts[-1]]
            pair_scores = [
                scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(pair_scores, default=-math.inf)
            if best_score == -math.inf:
                break
            self._next_score[symbol_id, step], index = best_score, pair_scores.index(
                best_score
            )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self._is_reachable[symbol_id] = len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether ``right`` is reachable and no merge crosses the boundary.

        The merges of both sides are replayed in score order, with ties going to the leftmost.
        """
        is_valid = self._is_reachable[right]
        pending = np.arange(len(left))
        left_step, right_step = np.zeros_like(left), np.zeros_like(right)
        while len(pending):
            boundary_keys = self._last[left, left_step].astype(np.int64) * self._size
            boundary_keys += self._first[right, right_step]
            indices = np.searchsorted(self._joinable, boundary_keys)
            boundary_scores = np.where(
                self._joinable[indices] == boundary_keys,
                self._joined_scores[indices],
                -np.inf,
            )
            left_scores = self._next_score[left, left_step]
            right_scores = self._next_score[right, right_step]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_step += left_scores >= right_scores
            right_step += left_scores < right_scores
            pending, left, right, left_step, right_step = (
                values[is_active]
                for values in (pending, left, right, left_step, right_step)
            )
        return is_valid
