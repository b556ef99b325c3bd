"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest.

    Spark also applies a ``row_number() = 1`` filter on the map side, so each task shuffles at most
    one row per key, regardless of how many rows the key has.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked_df = rows.withColumn("_place", row_number().over(latest_first))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one arbitrary row per id, without comparing the other columns."""
    return get_latest_per_key(rows, [id_column], [id_column])
