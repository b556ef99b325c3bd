"""Tests for text statistics, quantile sketches and adaptive thresholds, using synthetic text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from claimlens.llm import quantile_sketch
from claimlens.llm.quality import QualityRules, assess_quality, filter_by_quality
from claimlens.llm.text_statistics import text_statistics
from tests.by_hand import values
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, prose

RULES = QualityRules(least_documents=10)
repetitive_texts = st.lists(
    st.sampled_from(["a ", "a ", "a ", "é#", "\n", "b\n", " ", "\r", "\x1c", "\u00a0"]),
    max_size=60,
).map("".join)


def with_symbols(seed):
    return prose(seed).replace(" ", " # ")


@settings(max_examples=300, deadline=None)
@given(st.lists(repetitive_texts, min_size=1, max_size=4))
def test_text_statistics_match_brute_force(texts):
    actual = text_statistics(pa.array(["a a a", *texts])[1:]).to_pylist()
    for stats, text in zip(actual, texts, strict=True):
        assert stats.items() >= brute_force.compute_text_stats(text).items()


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    df = spark.range(1, 5_001).selectExpr("id % 7 AS part", "pow(id, 2) / 1000 AS x")
    merged_df = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"], "x"), [])
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.sketch(df, [], "x").collect()
    )
    n, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], {"a": 0.1, "b": 0.5, "c": 1.0}
    ).first()
    exact = np.array([500, 2_500, 5_000]) ** 2 / 1000
    assert n == 5_000 and estimates == approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_thresholds_fall_back_from_source_to_language_to_corpus(
    documents, either_spark
):
    groups = [
        ("en", "web", prose, 40, True),
        ("en", "web", with_symbols, 15, False),
        ("en", "code", with_symbols, 12, True),
        ("en", "small", with_symbols, 2, False),
        ("xx", "code", with_symbols, 12, True),
        ("xx", "small", with_symbols, 2, True),
        (None, None, prose, 30, True),
        ("yy", None, with_symbols, 1, False),
    ]
    rows = [
        {
            "lang": lang,
            "source": source,
            "text": make_text((lang, source, n)),
            "kept": should_keep,
        }
        for lang, source, make_text, count, should_keep in groups
        for n in range(count)
    ]
    result_df = assess_quality(documents(rows, either_spark), RULES)
    assert values(result_df, "doc_id", "kept") == [
        (n, row["kept"]) for n, row in enumerate(rows)
    ]


def test_base_rule_on_boundary_values_and_edge_case_texts(documents):
    def make_repetitive_text(n_words):
        words = [f"w{n}" for n in range(n_words - 15)]
        return " ".join(words + words[:15])

    texts = [
        prose(1, 19),
        prose(1, 20),
        make_repetitive_text(99),
        make_repetitive_text(100),
        *EDGE_CASE_TEXTS,
    ]
    results = (
        assess_quality(documents(texts, extra=["counts", "group"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results[:6]] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    for row, text in zip(results, texts, strict=True):
        assert row.asDict().items() >= brute_force.compute_text_stats(text).items()
        assert not (row.kept and row.base_failed) and row.kept is not None


def test_filter_preserves_passing_rows_and_input_columns(documents):
    repeated_word_text = " ".join(f"{word} {word}" for word in prose(1).split())
    texts = [
        *map(prose, range(12)),
        with_symbols(1),
        prose(1).upper(),
        repeated_word_text,
        None,
    ]
    docs_df = documents(texts, extra=["group", "Limits", "counts", "kept"])
    filtered_df = filter_by_quality(docs_df.union(docs_df), RULES)
    assert sorted(filtered_df.collect()) == sorted(
        2 * docs_df.filter("doc_id < 12").collect()
    )
