"""Size- and skew-aware joins with computed lookup tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, struct, to_json

from claimlens.sources.scratch import staged

BROADCAST_SETTING = "spark.claimlens.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 32
_MAX_HOT_KEYS = 1000


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate the size of a staged table and return whether it is small enough to broadcast."""
    available_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    available_bytes -= _BYTES_PER_ENTRY * table.count()
    payload_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (
        available_bytes > 0
        and (table.agg(payload_bytes).first()[0] or 0) < available_bytes
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if it fits; otherwise its joins use a shuffle."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` with a lookup ``table`` that has at most one row per ``key``.

    The table is materialized once and broadcast if it fits. Otherwise only its rows for the 1,000
    most frequent keys are broadcast, so no shuffled key accounts for more than 0.1% of ``rows``.
    """
    table = staged(table)
    return choose_join_strategy(table)(rows, table, key, how)


def choose_join_strategy(
    table: DataFrame,
) -> Callable[[DataFrame, DataFrame, str, str], DataFrame]:
    """Estimate a staged table's size once and return the join that ``lookup_join`` would use."""
    return _broadcast_join if fits_broadcast(table) else _skew_join


def _broadcast_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(broadcast(table), key, how)


def _skew_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    key_alias = unique_column_name(rows, f"busy_{key}")
    key_counts = rows.groupBy(col(key).alias(key_alias)).count()
    hot_keys = broadcast(
        staged(key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).select(key_alias))
    )
    is_hot_key = col(key).eqNullSafe(col(key_alias))
    hot_lookup = broadcast(table.join(hot_keys, is_hot_key, "left_semi"))
    hot_joined_df = rows.join(hot_keys, is_hot_key, "left_semi").join(
        hot_lookup, key, how
    )
    return hot_joined_df.union(
        rows.join(hot_keys, is_hot_key, "left_anti").join(table, key, how)
    )
