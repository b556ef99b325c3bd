"""From raw documents to clean training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including any extra ones. Every stage accepts an empty
DataFrame and treats null text as an empty string.

Run it as ``python corpus_pipeline.py INPUT OUTPUT``, or through ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from claimlens.llm.decontamination import drop_contaminated
from claimlens.llm.inputs import (
    SENTENCEPIECE_MODEL,
    read_corpus_table,
    get_tokenizer_path,
)
from claimlens.llm.pieces import encode_pieces
from claimlens.llm.quality import filter_by_quality
from claimlens.llm.secret_scan import redact_secrets
from claimlens.llm.simhash import drop_near_duplicates
from claimlens.operators.joins import unique_column_name
from claimlens.session import session_builder
from claimlens.sources.scratch import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, updating ``n_chars`` where changed. Keep all rows."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")))
    new_length = when(col("text") != col(original_col), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        original_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``piece_ids``, ``n_pieces`` and ``round_trips``."""
    encoded_df = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
