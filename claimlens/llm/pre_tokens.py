"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer."""

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from claimlens.llm.workers import (
    decode_code_points,
    strings_from_buffers,
    get_string_buffers,
)

# English contraction suffixes that form a pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _MARK, _WHITE_SPACE = range(5)


class PreTokenizer:
    """Implements the byte-level split rule with array operations.

    A pre-token is a contraction, a run of whitespace, or a run of letters, numbers or other symbols
    with an optional leading space. Each character's class is looked up in the tokenizer library on
    first use and cached, so the two agree regardless of their Unicode versions.
    """

    def __init__(self) -> None:
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and the offsets that group them by text."""
        data, offsets = get_string_buffers(texts)
        code_points = decode_code_points(data)
        byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(byte_offsets, offsets)] = True

        classes = self._classify(code_points)
        is_whitespace = classes == _WHITE_SPACE
        is_whitespace_end = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        is_token_start = np.zeros_like(is_text_start)
        is_token_start[1:-1] = (classes[1:] != classes[:-1]) & ~(
            is_whitespace_end & (code_points[:-1] == ord(" "))
        )
        is_token_start[:-2] |= is_whitespace_end
        is_token_start |= is_text_start
        _join_contractions(code_points, is_token_start, is_text_start)

        token_offsets = byte_offsets[is_token_start]
        return strings_from_buffers(data, token_offsets), np.searchsorted(
            token_offsets, offsets
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        unseen = np.unique(code_points[classes == _UNSEEN])
        self._classes[unseen] = [
            self._class_of(chr(code_point)) for code_point in unseen
        ]
        return self._classes[code_points] if len(unseen) else classes

    def _class_of(self, character: str) -> int:
        for sample_char, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _MARK)):
            if len(self._library.pre_tokenize_str(sample_char + character)) == 1:
                return char_class
        return _WHITE_SPACE


def _join_contractions(
    code_points: np.ndarray, is_token_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True
