"""Subword segmentation by edge relaxation over a lattice built with a suffix array.

Each occurrence of a piece is an edge from its start to its end. The lattice splits into independent
spans at positions that no edge crosses. Edges are sorted by their end offset within the span, so
one vectorized operation relaxes the same offset in every span. A unigram model selects the edge
with the best total score (Viterbi); BPE selects the only edge that can follow its predecessor.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np

from claimlens.llm.piece_merges import MergeRules
from claimlens.llm.piece_model import BPE, NORMAL, PieceModel
from claimlens.llm.suffix_array import PatternSet

NO_PIECE = -1

# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0

# With fewer spans (cells) left than this, looping over their edges is faster than vectorizing.
_MIN_CELLS_PER_BATCH = 8
_EDGES_PER_LOOP = 1 << 16

# A batch of edges as parallel arrays of starts, ends and symbols.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Lattice:
    """Segments text with a given model.

    The symbol table holds the pieces and their characters, sorted by length, followed by one
    symbol for all out-of-vocabulary characters.
    """

    def __init__(self, model: PieceModel):
        ids = model.ids_of_kind(NORMAL)
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        symbols = sorted(
            {*ids, *"".join(ids)}, key=lambda symbol: (len(symbol), symbol)
        )
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._other = len(symbols)
        self._patterns = PatternSet(symbols)
        self._lengths = np.array([*map(len, symbols), 1])
        self._ids = np.array(
            [*(ids.get(s, NO_PIECE) for s in symbols), NO_PIECE], np.int32
        )
        self._scores = np.array(
            [*(scores.get(s, unknown_score) for s in symbols), unknown_score]
        )
        self._rules = MergeRules(symbols, scores) if model.algorithm == BPE else None

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and id of each piece; ``NO_PIECE`` marks an unknown character.

        No piece contains NUL, so it can delimit texts that are segmented in one batch.
        """
        ends, symbols, is_boundary = self._edges(code_points)
        batches, remaining_edges = self._in_order(ends, symbols, is_boundary)
        relax = self._relax_by_merges if self._rules else self._relax_by_scores
        last_symbols = relax(batches, remaining_edges, is_boundary)

        is_end = is_boundary.copy()
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            positions = positions - self._lengths[last_symbols[positions]]
            positions = positions[~is_boundary[positions]]
            is_end[positions] = True
        ends = np.flatnonzero(is_end)[1:]
        return ends, self._ids[last_symbols[ends]]

    def _edges(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge ends, edge symbols and a mask of the positions that no edge crosses."""
        starts, symbols = self._patterns.occurrences(code_points)
        lengths = self._lengths[symbols]
        size = len(code_points) + 1
        ends = starts + lengths
        n_started = np.bincount(starts, minlength=size)
        n_crossing = (
            np.cumsum(n_started - np.bincount(ends, minlength=size)) - n_started
        )
        is_unknown = np.ones(len(code_points), bool)
        is_unknown[starts[lengths == 1]] = False
        unknown_ends = np.flatnonzero(is_unknown) + 1
        symbols = np.pad(symbols, (0, len(unknown_ends)), constant_values=self._other)
        return np.concatenate([ends, unknown_ends]), symbols, n_crossing == 0

    def _in_order(
        self, ends: np.ndarray, symbols: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[Iterator[Edges], Iterator[tuple[int, int, int]]]:
        """Return edges batched by end offset, then the longest spans' remaining edges one by one."""
        positions = np.arange(len(is_boundary))
        offsets = positions.copy()
        offsets[1:] -= np.maximum.accumulate(positions * is_boundary)[:-1]
        by_offset = np.sort(offsets << 32 | positions) & 0xFFFFFFFF
        sort_keys = np.empty_like(positions)
        sort_keys[by_offset] = positions << 32
        packed = sort_keys[ends] | symbols
        packed.sort()

        def unpack_edges(start: int, stop: int) -> Edges:
            ends = by_offset[packed[start:stop] >> 32]
            symbols = packed[start:stop] & 0xFFFFFFFF
            return ends - self._lengths[symbols], ends, symbols

        span_counts = np.bincount(offsets)
        n_batches = np.count_nonzero(span_counts >= _MIN_CELLS_PER_BATCH)
        batch_bounds = np.searchsorted(
            packed, np.cumsum(span_counts[: n_batches + 1]) << 32
        ).tolist()
        chunk_starts = range(batch_bounds[-1], len(packed), _EDGES_PER_LOOP)
        remaining_chunks = (
            zip(*map(np.ndarray.tolist, unpack_edges(i, i + _EDGES_PER_LOOP)))
            for i in chunk_starts
        )
        return (
            unpack_edges(*bounds) for bounds in pairwise(batch_bounds)
        ), chain.from_iterable(remaining_chunks)

    def _relax_by_merges(
        self,
        batches: Iterator[Edges],
        remaining_edges: Iterator[tuple],
        is_boundary: np.ndarray,
    ) -> np.ndarray:
        """Return, for each position, the last symbol in the BPE encoding of its span prefix."""
        last_symbols = np.full(len(is_boundary), self._other, np.int32)
        for starts, ends, symbols in batches:
            previous_symbols = np.where(
                is_boundary[starts], self._other, last_symbols[starts]
            )
            valid = np.flatnonzero(self._rules.can_follow(previous_symbols, symbols))
            last_symbols[ends[valid]] = symbols[valid]

        @lru_cache(_EDGES_PER_LOOP)
        def can_follow(left: int, right: int) -> bool:
            return self._rules.can_follow(np.array([left]), np.array([right])).item()

        for start, end, symbol in remaining_edges:
            if can_follow(
                self._other if is_boundary.item(start) else last_symbols.item(start),
                symbol,
            ):
                last_symbols[end] = symbol
        return last_symbols

    def _relax_by_scores(
        self,
        batches: Iterator[Edges],
        remaining_edges: Iterator[tuple],
        is_boundary: np.ndarray,
    ) -> np.ndarray:
        """Return the last symbol on the best path to each position, preferring the longest on ties."""
        last_symbols = np.zeros(len(is_boundary), np.int64)
        best_scores = np.full(len(is_boundary), -np.inf)
        for starts, ends, symbols in batches:
            path_scores = (
                np.where(is_boundary[starts], 0.0, best_scores[starts])
                + self._scores[symbols]
            )
            np.maximum.at(best_scores, ends, path_scores)
            np.maximum.at(
                last_symbols, ends, symbols * (path_scores == best_scores[ends])
            )
        for start, end, symbol in remaining_edges:
            path_score = self._scores.item(symbol) + (
                0 if is_boundary.item(start) else best_scores.item(start)
            )
            if path_score >= best_scores.item(end):
                best_scores[end], last_symbols[end] = path_score, symbol
        return last_symbols
