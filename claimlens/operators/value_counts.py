"""Count tables: the distributions of many columns in one long-format DataFrame.

A count table has the grouping keys, ``feature``, its value as ``number`` or ``category``, and the
count ``n``. Missing values are counted in a row where both value columns are null, so each key
has a row for every feature. Counts are additive, so streams and trailing windows can merge them.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimlens.functions.values import text_array_sql

VALUE_KEY_COLUMNS = ("feature", "number", "category")
# Predicate that excludes the rows counting missing values.
IS_PRESENT = "(number IS NOT NULL OR category IS NOT NULL)"


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the values of ``columns`` in normalized ``rows``, grouped by ``keys``.

    Columns that are neither numeric nor categorical must be binary (1, 0 or null). Each of the
    three types has a separate scan of its own columns, with partial aggregation before the shuffle.
    """
    dtypes = dict(rows.dtypes)
    numerics = [name for name in columns if dtypes[name] == "double"]
    categoricals = [name for name in columns if dtypes[name] == "string"]
    binaries = [name for name in columns if name not in numerics + categoricals]
    number_exprs = ("value AS number", "string(NULL) AS category")
    category_exprs = ("double(NULL) AS number", "value AS category")
    column_groups = (
        (numerics, _count_distinct_values, number_exprs),
        (categoricals, _count_distinct_values, category_exprs),
        (binaries, _count_binary_values, number_exprs),
    )
    count_tables = (
        count_fn(rows, keys, names).selectExpr(*keys, "feature", *value_exprs, "n")
        for names, count_fn, value_exprs in column_groups
        if names
    )
    return reduce(DataFrame.unionByName, count_tables)


def pad_with_zero_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a count of 0 for each of ``columns``, so that they are reported even without rows."""
    zero_counts = counts.sparkSession.sql(
        f"SELECT explode({text_array_sql(columns)}) AS feature, 0 AS n"
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def aggregate_per_column(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``columns`` in one pass into one row per key and ``feature``, with ``n_rows``.

    ``aggregations`` maps output names to SQL aggregates, with ``{0}`` as the column placeholder.
    The data is aggregated in wide format; only the results are unpivoted.
    """
    fields = ", ".join(
        f"{agg_expr} AS {alias}" for alias, agg_expr in aggregations.items()
    )
    structs = ", ".join(
        f"struct('{name}' AS feature, {fields.format(name)})" for name in columns
    )
    wide_df = rows.groupBy(*keys).agg(
        expr("count(*) AS n_rows"), expr(f"array({structs}) _all")
    )
    return wide_df.selectExpr(*keys, "n_rows", "inline(_all)")


def count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    """Return row counts by ``batch_day``, sorted by date. One row per day is safe to collect."""
    return dict(sorted(rows.groupBy("batch_day").count().collect()))


def _count_distinct_values(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    unpivoted_df = rows.selectExpr(
        *keys, f"posexplode(array({', '.join(names)})) AS (_position, value)"
    )
    counts = unpivoted_df.groupBy(*keys, "_position", "value").agg(
        expr("count(*) AS n")
    )
    return counts.selectExpr("*", f"{text_array_sql(names)}[_position] AS feature")


def _count_binary_values(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    totals = aggregate_per_column(
        rows, keys, names, {"known": "count({0})", "ones": "sum({0})"}
    )
    stack_expr = (
        "stack(3, 1D, ones, 0D, known - ones, NULL, n_rows - known) AS (value, n)"
    )
    return totals.selectExpr(*keys, "feature", stack_expr).filter("n > 0")
