"""Read input tables and validate them against their declared schemas."""

import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from claimlens.errors import SchemaError
from claimlens.schema import (
    FEATURES,
    INPUT_TABLES,
    NUMERIC,
    RESERVED_NAMES,
    Schema,
    validate_schema,
    to_ddl,
    infer_feature_role,
)
from claimlens.settings import DEFAULTS, Settings
from claimlens.sources import folders


def table_path(data_dir: str, table: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an input table's declared columns, failing on missing columns or type mismatches.

    The label and prediction columns configured in ``settings`` are given their canonical names.
    With ``infer_features``, all undeclared columns are used instead of the built-in features.
    """
    path = table_path(data_dir, table)
    if not folders.exists(spark, path):
        raise SchemaError(f"the input table {path} does not exist")
    df = spark.read.parquet(path)
    schema = INPUT_TABLES[table]
    should_infer = settings.infer_features and set(FEATURES) <= set(schema)
    required_cols = [name for name in schema if not (should_infer and name in FEATURES)]
    rename_map = {settings.stored_names.get(name, name): name for name in required_cols}
    validate_schema(
        df, {column: schema[name] for column, name in rename_map.items()}, table
    )
    feature_exprs = (
        _inferred_feature_exprs(df.drop(*rename_map), table) if should_infer else []
    )
    return df.selectExpr(
        *(f"`{column}` AS {name}" for column, name in rename_map.items()),
        *feature_exprs,
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str | None, table: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing, as on a new install."""
    if data_dir is not None and folders.exists(spark, table_path(data_dir, table)):
        return read_table(spark, data_dir, table, settings)
    return records_to_dataframe(spark, [], INPUT_TABLES[table])


def table_signature(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint that changes when the table's files are added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(table_path(data_dir, table))
    digest = files.selectExpr("hex(bit_xor(xxhash64(path, length, modificationTime)))")
    return str(digest.first()[0])


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as a decision or a model's trees."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def _inferred_feature_exprs(features_df: DataFrame, table: str) -> list[str]:
    invalid_cols = [
        field.name
        for field in features_df.schema
        if field.name.lower() in RESERVED_NAMES
        or not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", field.name)
        or not isinstance(field.dataType, NumericType | StringType)
    ]
    if invalid_cols:
        raise SchemaError(
            f"{table} has columns that cannot be features: {', '.join(invalid_cols)}."
            " A feature holds numbers or text, under a plain name that the jobs do not use."
        )
    return [
        (
            f"double({name}) AS {name}"
            if infer_feature_role(name, data_type) == NUMERIC
            else name
        )
        for name, data_type in features_df.dtypes
    ]
