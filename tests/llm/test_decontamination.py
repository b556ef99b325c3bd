"""Tests for benchmark overlap against a brute-force search. Benchmark items are synthetic."""

import random
from collections import Counter

import pytest

from claimlens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from claimlens.sources.inputs import records_to_dataframe
from tests.by_hand import values
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, prose


def benchmark(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return records_to_dataframe(
        spark, rows, {"item_id": "bigint", "text": "string", "words": "string"}
    )


@pytest.mark.parametrize(
    ("session", "overlap"),
    [
        ("spark", OverlapConfig()),
        ("shuffling_spark", OverlapConfig(shingle_words=2, block_windows=60)),
    ],
)
def test_contamination_matches_brute_force(request, documents, session, overlap):
    rng = random.Random(1)
    session = request.getfixturevalue(session)

    def make_random_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "b-", "b\n"]) for _ in range(n_words))

    items = [
        (n, make_random_text(size)) for n, size in enumerate([3, 6, 9, 10, 11, 30, 40])
    ]
    items += [
        items[4],
        (10, items[5][1]),
        (None, "two WORDS"),
        (11, None),
        (12, "?!"),
        (13, "one"),
    ]
    items += [
        (14, "ha " * 12),
        (15, EDGE_CASE_TEXTS[-1][-200:]),
        (16, "İstanbul strasse"),
        (17, "éà"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(size) for size in range(60))]
    docs_df = documents(texts, session, ["words", "key", "size"])
    result_df = find_contamination(
        docs_df.union(docs_df), benchmark(session, items), overlap
    )
    expected = [
        (n, *brute_force.measure_contamination(text, items))
        for n, text in enumerate(texts)
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == sorted(
        2 * expected
    )


def test_drops_only_documents_matching_a_full_window(spark, documents):
    words = prose("item", 30).split()
    pairs = [
        (1, words[3:13]),
        (1, words[3:12]),
        (2, words[::-1]),
        (None, words),
        (None, ["x"]),
    ]
    rows = [
        {"doc_id": doc_id, "text": " ".join(doc_words)} for doc_id, doc_words in pairs
    ]
    docs_df = documents([*rows, rows[2], {"doc_id": 3}], extra=["key"])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, " ".join(words))]))
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        1,
        2,
        2,
        3,
    ]


def test_counts_hits_per_row_with_duplicate_or_null_ids(either_spark, documents):
    pairs = [
        (1, "red fox"),
        (1, "red hen"),
        (1, "red fox"),
        (None, "a red fox"),
        (None, None),
    ]
    docs_df = documents(
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs], either_spark
    )
    result_df = find_contamination(
        docs_df, benchmark(either_spark, [(7, "Red fox!"), (8, "fox")])
    )
    assert Counter(tuple(row[:3]) for row in result_df.collect()) == {
        (1, 2, 2): 2,
        (1, 2, 0): 1,
        (None, 3, 2): 1,
        (None, 0, 0): 1,
    }


def test_empty_benchmark_produces_no_hits(spark, documents):
    result_df = find_contamination(documents(["a b", None]), benchmark(spark, []))
    assert values(result_df, "n_words", "n_hit", "item_ids") == [(0, 0, []), (2, 0, [])]
