"""Data-quality summaries of the policy columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, try_divide

from claimlens.functions.values import finite_sql, flag_sql, text_array_sql
from claimlens.operators.value_counts import (
    IS_PRESENT,
    aggregate_per_column,
    value_counts,
    pad_with_zero_counts,
)
from claimlens.schema import FEATURES, FLAGS, LABEL, NUMERICS, POLICY_COLUMNS
from claimlens.sources.scratch import checkpointed

_ROLE_SQL = f"""CASE WHEN array_contains({text_array_sql(NUMERICS)}, feature) THEN 'numeric'
    WHEN array_contains({text_array_sql(FLAGS)}, feature) THEN 'flag' ELSE 'categorical' END"""


def count_invalid_values(rows: DataFrame) -> DataFrame:
    """Count null and invalid values for each policy column present in the raw ``rows``."""

    def is_valid_sql(name: str) -> str:
        if name in NUMERICS:
            return f"{finite_sql(name)} IS NOT NULL"
        if name in FLAGS:
            return f"{flag_sql(name, 'string')} IS NOT NULL"
        return f"{name} IN (0, 1)" if name == LABEL else f"{name} != ''"

    columns = [name for name in POLICY_COLUMNS if name in rows.columns]
    validity_df = rows.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, {is_valid_sql(name)}) AS {name}"
            for name in columns
        )
    )
    counts = aggregate_per_column(
        validity_df, [], columns, {"filled": "count({0})", "legal": "count_if({0})"}
    )
    return counts.selectExpr(
        "feature AS column_name",
        "n_rows",
        "n_rows - filled AS n_null",
        "filled - legal AS n_bad",
    )


def count_missing_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count the missing values of every feature in typed ``rows``, grouped by ``keys``."""
    counts = aggregate_per_column(rows, keys, FEATURES, {"present": "count({0})"})
    n_missing = col("n_rows") - col("present")
    return counts.select(
        *keys,
        "feature",
        "n_rows",
        n_missing.alias("n_missing"),
        try_divide(n_missing, "n_rows").alias("missing_share"),
    )


def profile_features(rows: DataFrame) -> DataFrame:
    """Return each feature's role, counts and summary statistics in one scan of typed ``rows``."""
    counts = pad_with_zero_counts(
        checkpointed(value_counts(rows, [], FEATURES)), FEATURES
    )
    counts = counts.withColumn("present", expr(f"IF({IS_PRESENT}, n, NULL)"))
    # One row per feature, so the means are safe to broadcast.
    means = counts.groupBy("feature").agg(
        expr("sum(present * number) / sum(present) AS mean")
    )
    summary_exprs = (
        "zeroifnull(sum(present)) AS n_present",
        "sum(n) - zeroifnull(sum(present)) AS n_missing",
        "count(present) AS n_distinct",
        "min(number) AS min_value",
        "max(number) AS max_value",
        "max(mean) AS mean_value",
        "sqrt(sum(present * pow(number - mean, 2)) / sum(present)) AS std_value",
    )
    return (
        counts.join(broadcast(means), "feature")
        .groupBy("feature", expr(f"{_ROLE_SQL} AS column_role"))
        .agg(*map(expr, summary_exprs))
    )
