"""Row selection: filtering documents by key and sampling data for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from claimlens.llm.columns import document_key
from claimlens.operators.joins import unique_column_name, lookup_join


def filter_documents_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose ``key`` is in ``keys``."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key())
    return lookup_join(
        keyed_docs, keys.select(col("key").alias(key_col)), key_col, how
    ).drop(key_col)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` rows, deterministic across clusters."""
    row_hash = xxhash64(*key_cols)
    candidates = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(row_hash).limit(max_rows)
