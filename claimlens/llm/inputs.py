"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.errors import SettingsError
from claimlens.sources.inputs import table_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``conversations`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.

    Only the machine that submits the job reads the file. Executors receive it by broadcast.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
