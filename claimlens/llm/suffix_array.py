"""Multi-pattern search that finds all occurrences of short patterns using a suffix array."""

from collections.abc import Sequence

import numpy as np

_MAX_UNICODE_CHAR = chr(0x10FFFF)


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a text, sorted by at least the first ``depth`` code points.

    Uses prefix doubling. Rank pairs are bit-packed as long as they fit in 63 bits, so most
    iterations avoid a sort.
    """
    ranks = np.cumsum(np.bincount(code_points) > 0)[code_points]
    width = 1
    while width < min(depth, len(code_points)):
        if int(ranks.max()).bit_length() > 31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        packed_ranks = ranks << int(ranks.max()).bit_length()
        packed_ranks[:-width] |= ranks[width:]
        ranks, width = packed_ranks, 2 * width
    return np.argsort(ranks)


class PatternSet:
    """A reusable set of search patterns, which must be non-empty and contain no NUL characters."""

    def __init__(self, patterns: Sequence[str]):
        self._depth = max(map(len, patterns))
        self._numbers = np.array(
            sorted(range(len(patterns)), key=patterns.__getitem__), np.int32
        )
        self._lowest = np.array(patterns, f"U{self._depth}")[self._numbers]
        self._highest = np.strings.ljust(self._lowest, self._depth, _MAX_UNICODE_CHAR)

    def occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, in no particular order.

        Suffixes that start with a pattern are contiguous in the suffix array, so two binary
        searches find their range.
        """
        suffix_array = build_suffix_array(code_points, self._depth)
        padded = np.pad(code_points, (0, self._depth))
        prefixes = np.ndarray(
            len(code_points), self._lowest.dtype, padded, strides=padded.strides
        )
        lower_bounds = np.searchsorted(
            prefixes, self._lowest, "left", sorter=suffix_array
        )
        counts = (
            np.searchsorted(prefixes, self._highest, "right", sorter=suffix_array)
            - lower_bounds
        )
        ranks = np.repeat(lower_bounds - (np.cumsum(counts) - counts), counts)
        ranks += np.arange(len(ranks))
        return suffix_array[ranks], np.repeat(self._numbers, counts)
