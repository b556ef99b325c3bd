"""Exact token counts using a two-tier map-side lookup.

Byte-level BPE never merges across pre-token boundaries, so a text's token count is the sum of its
pre-tokens' counts. Frequent pre-tokens are looked up in a broadcast table; the rest are encoded
once per worker and cached. No shuffle is needed. The table and caches affect only performance,
never the results.
"""

import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimlens.errors import SettingsError
from claimlens.llm.columns import sanitize_text
from claimlens.llm.length_table import MAX_KEY_BYTES, LengthTable, hash_keys, pack_keys
from claimlens.llm.pre_tokens import PreTokenizer
from claimlens.llm.workers import (
    make_chunked_udf,
    iter_chunks,
    segment_sums,
    value_offsets,
)
from claimlens.sources.shipping import ship_library

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 19

_TASKS_PER_SHARE = 4
_LONGEST_CACHED = 64
_MISSES_AT_ONCE = 4096


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the untruncated byte-level BPE token count of ``text``.

    No special tokens are added, and one that appears in the text counts as a single token. Null
    or empty texts have 0 tokens, and duplicate rows are preserved. Pass a ``table`` precomputed
    with the same tokenizer to skip the extra pass over ``docs`` that builds one.
    """
    if table is None:
        table = learn_length_table(docs, tokenizer_path)
    spark = docs.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(tokenizer_path, table)
    )
    count_udf = make_chunked_udf(
        spark, lambda texts: broadcast_counter.value.count(texts), "long"
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


def learn_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens in ``docs``.

    Pre-tokens are hashed into buckets. Each bucket is assigned to four tasks spread across the
    input, which emit its most frequent pre-tokens as candidates. This avoids a shuffle, and the
    driver collects at most ``4 * entries`` rows plus one per task, regardless of corpus size.
    """
    counter = TokenCounter(tokenizer_path, LengthTable({}))
    ship_library(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    n_buckets = max(1, math.ceil(texts.rdd.getNumPartitions() / _TASKS_PER_SHARE))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId() % n_buckets
        chunks = (chunk for batch in batches for chunk in iter_chunks(batch["text"]))
        if top_counts := _count_top_pre_tokens(
            chunks, bucket, n_buckets, math.ceil(entries / n_buckets)
        ):
            yield pa.record_batch(
                {"pre_token": list(top_counts), "n": list(top_counts.values())}
            )

    candidates = texts.mapInArrow(find_candidates, "pre_token string, n long").toArrow()
    total_counts = candidates.group_by("pre_token").aggregate([("n", "sum")])
    top_pre_tokens = total_counts.sort_by([("n_sum", "descending")])["pre_token"][
        :entries
    ].to_pylist()
    return LengthTable(
        dict(zip(top_pre_tokens, counter.encoded_lengths(top_pre_tokens)))
    )


def _count_top_pre_tokens(
    chunks: Iterator[pa.Array], bucket: int, n_buckets: int, top_k: int
) -> dict[str, int]:
    pre_tokenizer, counts = PreTokenizer(), Counter()
    for texts in chunks:
        chunk_counts = pc.value_counts(pre_tokenizer.split(texts)[0])
        fits_key = (
            pc.binary_length(chunk_counts.field("values")).to_numpy() <= MAX_KEY_BYTES
        )
        in_bucket = (
            hash_keys(pack_keys(chunk_counts.field("values"))) % n_buckets == bucket
        )
        pre_tokens, frequencies = chunk_counts.filter(fits_key & in_bucket).flatten()
        counts.update(
            dict(zip(pre_tokens.to_pylist(), frequencies.to_numpy().tolist()))
        )
        if len(counts) > CACHE_ENTRIES:
            counts = Counter(dict(counts.most_common(CACHE_ENTRIES // 2)))
    return dict(counts.most_common(top_k))


class TokenCounter:
    """Counts tokens in batches of texts. Each worker reuses its own instance and cache."""

    def __init__(self, tokenizer_path: str, table: LengthTable):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._specials = _get_special_tokens(json.loads(self._definition))
        self._table = table
        self._cache: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self._specials:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self._specials))
        )
        counts_with_separator = self._count_ordinary(segments.flatten()) + 1
        return pa.array(
            segment_sums(counts_with_separator, value_offsets(segments)) - 1
        )

    def encoded_lengths(self, pre_tokens: list[str]) -> Iterator[int]:
        """Encode each pre-token and yield its token count, bypassing the table and cache."""
        for start in range(0, len(pre_tokens), _MISSES_AT_ONCE):
            batch = pre_tokens[start : start + _MISSES_AT_ONCE]
            yield from map(
                len, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self._splitter.split(texts)
        dict_array = pre_tokens.dictionary_encode()
        lengths = self._table.get(dict_array.dictionary)
        misses = (
            dict_array.dictionary.filter(lengths == 0)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        lengths[lengths == 0] = self._cached_lengths(misses)
        return segment_sums(lengths[dict_array.indices.to_numpy()], offsets)

    def _cached_lengths(self, pre_tokens: list[str]) -> list[int]:
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        lengths = list(map(self._cache.get, pre_tokens))
        miss_indices = [i for i, length in enumerate(lengths) if length is None]
        for i, length in zip(
            miss_indices, self.encoded_lengths([pre_tokens[i] for i in miss_indices])
        ):
            lengths[i] = length
            if len(pre_tokens[i]) <= _LONGEST_CACHED:
                self._cache[pre_tokens[i]] = length
        return lengths

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to single-threaded tokenization, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


def _get_special_tokens(config: dict) -> list[str]:
    """Validate the tokenizer config and return its added tokens, longest first.

    Raises ``SettingsError`` if the tokenizer's counts are not additive across pre-tokens.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise SettingsError(
            "token counts need a plain byte-level tokenizer without a normalizer"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)
