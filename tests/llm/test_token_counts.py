"""Tests for token counts against the reference tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlens.errors import SettingsError
from claimlens.llm import token_counts
from claimlens.llm.inputs import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from claimlens.llm.length_table import LengthTable
from claimlens.llm.token_counts import (
    TokenCounter,
    learn_length_table,
    with_token_counts,
)
from tests.by_hand import values
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_text_strategy

TOKENIZER_PATH = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        TOKENIZER_PATH, LengthTable({key: expected(key) for key in (" the", "é", "\n")})
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_text_strategy, max_size=5))
def test_batch_counts_match_reference(counter, texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    assert counter.count(batch).to_pylist() == list(map(expected, texts))


def test_cache_overflow_does_not_affect_counts(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 2)
    for text in ("zorp blip quux", "blip snark zorp"):
        assert counter.count(pa.array([text])).to_pylist() == [expected(text)]


def test_length_table_lookup_requires_exact_key_match():
    lengths = {f"key {i}": 1 + i % 9 for i in range(500)} | {"a" * 15: 3, "b" * 16: 4}
    lookup_keys = [*lengths, "key 1\x00", "a" * 16, "a" * 14, "b" * 15]
    actual = LengthTable(lengths).get(pa.array(lookup_keys)).tolist()
    assert actual == [*list(lengths.values())[:-1], 0, 0, 0, 0, 0]


def test_counts_tokens_in_edge_case_and_duplicate_rows_without_shuffle(
    documents, capsys
):
    docs_df = documents(EDGE_CASE_TEXTS, extra=["N_TOKENS", "a.b"])
    counts_df = with_token_counts(docs_df.union(docs_df), TOKENIZER_PATH)
    expected_counts = list(enumerate(map(expected, EDGE_CASE_TEXTS)))
    assert values(counts_df, "doc_id", "n_tokens") == sorted(2 * expected_counts)
    assert len(counts_df.columns) == len(docs_df.columns)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_length_table_contains_most_frequent_pre_tokens(documents):
    table = learn_length_table(
        documents(["x zorp zorp zorp blip blip rare"] * 2), TOKENIZER_PATH, entries=2
    )
    actual = table.get(pa.array([" zorp", " blip", " rare"])).tolist()
    assert actual == [expected(" zorp"), expected(" blip"), 0]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    counts_df = with_token_counts(docs_df, TOKENIZER_PATH, LengthTable({}))
    assert values(counts_df, "n_tokens") == [expected("a\ufffdb")]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(SettingsError):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"), LengthTable({}))
