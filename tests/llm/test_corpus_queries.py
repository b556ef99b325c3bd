"""Tests for the queries and pipeline on stored tables. Injected texts and the key are synthetic."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from claimlens.llm import queries
from claimlens.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCEPIECE_MODEL,
    get_tokenizer_path,
)
from claimlens.llm.queries_sql import BENCHMARK_OVERLAP
from tests.builders import read_rows
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.sql_support import assert_same_rows

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
)
QUERIES = [
    queries.token_counts,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.archived_pages,
    queries.licence_findings,
    queries.secret_findings,
    queries.page_texts,
    queries.piece_encodings,
    queries.benchmark_overlap,
]


@pytest.fixture(scope="module")
def pending(request, spark, small_dir):
    """Submit each selected ``test_<query>``'s query to a thread pool and yield futures by name."""
    selected_names = {item.name.removeprefix("test_") for item in request.session.items}
    with ThreadPoolExecutor(4) as pool:
        yield {
            query.__name__: pool.submit(
                lambda query: query(spark, small_dir).collect(), query
            )
            for query in QUERIES
            if query.__name__ in selected_names
        }


@pytest.fixture
def rows(request, pending):
    return sorted(pending[request.node.name.removeprefix("test_")].result())


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def htmls(small_dir):
    return dict(
        sorted((row["page_id"], row["html"]) for row in read_rows(small_dir, "pages"))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(rows, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    assert rows == [(i, len(texts[i].encode()), n, n > 512) for i, n in counts.items()]


def test_quality_verdicts(rows, texts, small_dir):
    expected = [
        (i, *brute_force.compute_text_stats(text).values()) for i, text in texts.items()
    ]
    assert [row[:6] for row in rows] == expected
    labels = {row["doc_id"]: row["quality"] for row in read_rows(small_dir, "labels")}
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id] for row in labelled_rows)


def test_near_duplicates(rows, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    clusters = brute_force.cluster_fingerprints(fingerprints)
    assert rows == [
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_archived_pages(rows, htmls):
    expected = [
        (page_id, len(page.encode()), sha256(page)) for page_id, page in htmls.items()
    ]
    assert [row[:3] for row in rows] == expected
    url_keys = [row.url_key for row in sorted(rows, key=lambda row: row.position)]
    assert url_keys == sorted(url_keys)


def test_licence_findings(rows, texts):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        ",".join(name for name in markers if markers[name] in text)
        for text in texts.values()
    ]
    assert [row.licences for row in rows] == expected and any(expected)


def test_secret_findings(rows, texts):
    for row, text in zip(rows, texts.values(), strict=True):
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_secrets_by_pattern(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans)) and bool(row.spans) == bool(
            spans
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_page_texts(rows, htmls):
    for row, page in zip(rows, htmls.values(), strict=True):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        assert row.text == " ".join(
            html.unescape(article).split()
        ) and row.n_chars == len(row.text)


def test_piece_encodings(rows, texts):
    encoded = zip(texts, SENTENCEPIECE_TOKENIZER.encode(list(texts.values())))
    assert rows == [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]


def test_benchmark_overlap(rows, small_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(BENCHMARK_OVERLAP)).to_pylist()
    assert_same_rows([row.asDict() for row in rows], expected)
    assert any(row.contaminated for row in rows)


def test_empty_tables_return_empty_results(spark, small_dir, tmp_path):
    for table in ("documents", "pages", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    with ThreadPoolExecutor(4) as pool:
        entry_points = [corpus_pipeline.run, *QUERIES]
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), entry_points)
        )


def test_pipeline_applies_every_stage(spark, documents, tmp_path):
    clean_texts = [*map(prose, range(20)), EDGE_CASE_TEXTS[-1]]
    benchmark_text = prose("item", 20)
    secret_template = prose("secret") + 'token = "{}" '
    dropped_texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose(1).replace(" ", "$$$ "),
        clean_texts[3],
        clean_texts[-1] + " more",
    ]
    texts = [
        *clean_texts,
        secret_template.format("q8ZrT2vLx9KmW4pY"),
        *dropped_texts,
        prose("exam") + benchmark_text,
    ]
    null_id_doc = {
        "doc_id": None,
        "text": prose("nameless"),
        "lang": None,
        "source": None,
    }
    docs_df = documents(
        [*texts, null_id_doc], extra=["key", "group", "original", "n_pieces", "a.b"]
    )
    docs_df.union(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = dict(enumerate([*clean_texts, secret_template.format("[SECRET]")])) | {
        None: null_id_doc["text"]
    }
    assert {
        row.doc_id: SENTENCEPIECE_TOKENIZER.decode(row.piece_ids) for row in actual
    } == expected
    assert len(actual) == len(expected) and {row.original for row in actual} == {
        "given"
    }
    assert {row.n_chars for row in actual} == {None, len(expected[len(clean_texts)])}
