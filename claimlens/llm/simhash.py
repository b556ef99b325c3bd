"""Near-duplicate document detection using SimHash.

Identical fingerprints are grouped first, so any number of exact copies becomes a single graph node.
Only ids and fingerprints are shuffled to find the groups.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_digest

from claimlens.llm.columns import document_key, sanitize_text
from claimlens.llm.components import connected_components
from claimlens.llm.pigeonhole import N_BITS, find_similar_pairs
from claimlens.llm.selection import filter_documents_by_key
from claimlens.llm.workers import make_chunked_udf
from claimlens.operators.joins import (
    broadcast_if_small,
    unique_column_name,
    lookup_join,
)
from claimlens.sources.scratch import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest id in the connected component, and is null only if all of its ids are null. A text
    with no words has fingerprint 0 and is matched like any other. Duplicate rows are preserved.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, unmodified.

    Ties on ``doc_id`` are broken by text hash. Exact duplicates are reduced to a single row.
    """
    members = _with_group_representatives(docs, shingle_words, max_distance).filter(
        "is_shared"
    )
    duplicate_keys = staged(
        members.groupBy("key", "leader").count().filter("key != leader OR count > 1")
    )
    unique_docs = filter_documents_by_key(docs, duplicate_keys, "left_anti")
    duplicated_leaders = duplicate_keys.filter("key = leader")
    if duplicated_leaders.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    leader_docs = filter_documents_by_key(
        docs, duplicated_leaders, "left_semi"
    ).withColumn(key_col, document_key())
    return unique_docs.union(leader_docs.dropDuplicates([key_col]).drop(key_col))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(N_BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, N_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``key``, ``fingerprint``, ``leader`` and ``is_shared`` flag of each row.

    ``leader`` is the key of the group's representative. ``is_shared`` is true if the group has
    more than one row.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    simhash = make_chunked_udf(docs.sparkSession, fingerprint_fn, "long")(
        sanitize_text()
    )
    doc_fingerprints = staged(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    distinct_fingerprints = staged(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n")
        )
    )
    labels = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    matched_fingerprints = staged(
        distinct_fingerprints.join(broadcast_if_small(labels), "fingerprint", "left")
        .filter("n > 1 OR label IS NOT NULL")
        .select("fingerprint", "first", coalesce("label", "fingerprint").alias("label"))
    )
    leaders = matched_fingerprints.groupBy("label").agg(F.min("first").alias("leader"))
    leader_lookup = lookup_join(matched_fingerprints, leaders, "label").select(
        "fingerprint", "leader"
    )
    return lookup_join(doc_fingerprints, leader_lookup, "fingerprint").select(
        "key",
        "fingerprint",
        coalesce("leader", "key").alias("leader"),
        col("leader").isNotNull().alias("is_shared"),
    )
