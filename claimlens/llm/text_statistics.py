"""Vectorized character, line and word statistics for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlens.llm.workers import segment_sums, get_string_buffers

REPEAT_WINDOW_WORDS = 8

_WHITE_SPACE = " \t\n\v\f\r"
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_marks": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_stutters",
)


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Return a struct of the ``COUNTS`` fields per text. Words are split on ASCII whitespace."""
    counts = _count_characters(texts) | _count_lines(texts) | _count_words(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNTS], COUNTS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    content = data.tobytes()

    def count_chars(chars: str) -> np.ndarray:
        mask = content.translate(bytes(chr(byte) in chars for byte in range(256)))
        return segment_sums(np.frombuffer(mask, np.uint8), offsets)

    counts = {name: count_chars(chars) for name, chars in _CHARACTER_CLASSES.items()}
    return counts | {
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(_WHITE_SPACE)
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, line_ids = _factorize_parts(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(row_indices, minlength=len(texts))
    first_indices = np.unique(line_ids, return_index=True)[1]
    n_distinct = np.bincount(row_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    row_indices, word_ids = _factorize_parts(pc.ascii_split_whitespace(texts))
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, row_indices, np.bincount(word_ids)[word_ids])
    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "n_repeat_words": np.bincount(
            row_indices[_mark_repeated_windows(word_ids)], minlength=len(texts)
        ),
        "n_top_word": n_top_word,
        "n_stutters": np.bincount(
            row_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=len(texts)
        ),
    }


def _mark_repeated_windows(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window (word n-gram) that occurs more than once.

    Windows get collision-free ids through prefix doubling. Word ids are never shared between
    texts, so a window that crosses a text boundary is never counted as a duplicate.
    """
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        width = width + step
    duplicate_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for step in range(REPEAT_WINDOW_WORDS):
        is_covered[duplicate_starts + step] = True
    return is_covered


def _factorize_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank part's row index and an id that identifies its (row, value) pair."""
    flattened = parts.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(flattened)).to_numpy() > 0
    row_indices = pc.list_parent_indices(parts).to_numpy()[is_non_blank]
    return row_indices, _factorize_pairs(
        row_indices, flattened.dictionary_encode().indices.to_numpy()[is_non_blank]
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
