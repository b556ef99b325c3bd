"""A compact hash table mapping short pre-tokens to their token counts."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from claimlens.llm.workers import get_string_buffers

MAX_KEY_BYTES = 15

# Odd 64-bit multipliers that mix the key into the high bits.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PREFIX_MASKS = np.tril(
    np.full((MAX_KEY_BYTES + 2, MAX_KEY_BYTES + 1), 0xFF, np.uint8), -1
)


def pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's first 15 bytes and its size (capped at 16) into two 64-bit words."""
    data, offsets = get_string_buffers(pre_tokens)
    width = MAX_KEY_BYTES + 1
    sizes = np.minimum(np.diff(offsets), width)
    keys = (
        sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
        & _PREFIX_MASKS[sizes]
    )
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash packed keys to 32 bits."""
    mixed = keys[:, 0] * _HASH_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 32) ^ keys[:, 1]) * _HASH_MULTIPLIERS[1]
    return (mixed >> 32).astype(np.int64)


class LengthTable:
    """An open-addressing hash table with linear probing and a load factor of at most 0.5.

    Each 17-byte slot stores the full key, so hash collisions never cause false matches.
    """

    def __init__(self, lengths: Mapping[str, int]):
        lengths = {
            key: n for key, n in lengths.items() if len(key.encode()) <= MAX_KEY_BYTES
        }
        n_slots = 2 * len(lengths) + 1
        self._keys = np.zeros((n_slots, 2), np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        keys = pack_keys(pa.array(list(lengths), pa.string()))
        for key, slot, length in zip(
            keys, self._home_slots(keys).tolist(), lengths.values()
        ):
            while self._lengths[slot]:
                slot = (slot + 1) % n_slots
            self._keys[slot], self._lengths[slot] = key, length

    def __len__(self) -> int:
        return int(np.count_nonzero(self._lengths))

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        keys = pack_keys(pre_tokens)
        token_counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return hash_keys(keys) % len(self._lengths)
