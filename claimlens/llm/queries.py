"""Queries that run each corpus operator with default settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from claimlens.llm.capture_index import build_capture_index
from claimlens.llm.columns import sanitize_text
from claimlens.llm.decontamination import find_contamination
from claimlens.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCEPIECE_MODEL,
    read_corpus_table,
    get_tokenizer_path,
)
from claimlens.llm.licences import fit_licence_model, scan_licences
from claimlens.llm.main_text import with_main_text
from claimlens.llm.pieces import encode_pieces
from claimlens.llm.quality import assess_quality
from claimlens.llm.secret_scan import SECRET_PATTERNS, with_secrets
from claimlens.llm.simhash import find_near_duplicate_groups
from claimlens.llm.token_counts import with_token_counts
from claimlens.llm.warc import read_archives, write_archives
from claimlens.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 512


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, pass/fail status and violated adaptive rules."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return their capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "capture_no",
        "position",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its number of candidate notices."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        _array_size(col("notices")).alias("n_notices"),
        _array_size(F.filter("notices", lambda notice: notice["is_confirmed"])).alias(
            "n_confirmed"
        ),
        F.round(array_max("notices.probability"), 4).alias("top_probability"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL)).select(
        "doc_id",
        "piece_ids",
        _array_size(col("piece_ids")).alias("n_pieces"),
        "round_trips",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a count and digest of matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
