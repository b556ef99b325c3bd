"""Validate raw policies and applications and cast them to the types used by every flow."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from claimlens.errors import RejectedInputError
from claimlens.functions.values import (
    finite_sql,
    first_invalid_flag,
    flag_sql,
    is_labelled,
    is_valid,
)
from claimlens.schema import FLAG, LABEL, get_features_by_role

_MAX_ERROR_EXAMPLES = 20


def with_finite_numerics(rows: DataFrame, where: str = "true") -> DataFrame:
    """Replace NaN and infinite numerics with null in rows matching the SQL predicate ``where``."""
    exprs = {
        name: f"IF({where}, {expr}, {name})"
        for name, expr in _finite_numeric_exprs(rows).items()
    }
    return _replace(rows, exprs)


def normalize_features(rows: DataFrame) -> DataFrame:
    """Normalize missing feature values to null and cast flags to smallint, keeping all rows."""
    return _replace(
        rows, _finite_numeric_exprs(rows) | _flag_cast_exprs(rows, are_checked=False)
    )


def valid_rows(rows: DataFrame) -> DataFrame:
    """Return typed rows for scoring, excluding those with an invalid flag."""
    return _replace(
        rows.filter(is_valid(rows)),
        _finite_numeric_exprs(rows) | _flag_cast_exprs(rows, are_checked=True),
    )


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Return typed rows for training, keeping only those that are valid and labelled."""
    return valid_rows(rows.filter(is_labelled()))


def rejected_rows(rows: DataFrame, require_label: bool = False) -> DataFrame:
    """Return the raw rows that fail validation, with the first invalid column in ``bad_column``."""
    is_usable = is_valid(rows) & is_labelled() if require_label else is_valid(rows)
    bad_column = coalesce(first_invalid_flag(rows), lit(LABEL))
    return rows.filter(~is_usable).withColumn("bad_column", bad_column)


def fail_on_invalid_rows(invalid_df: DataFrame, description: str) -> None:
    """Enforce strict mode: raise with a row count and examples if ``invalid_df`` is not empty."""
    examples = invalid_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        examples_text = "; ".join(" ".join(map(str, row)) for row in examples)
        raise RejectedInputError(
            f"{invalid_df.count()} {description}, among them: {examples_text}"
        )


def _finite_numeric_exprs(rows: DataFrame) -> dict[str, str]:
    return {name: finite_sql(name) for name, dtype in rows.dtypes if dtype == "double"}


def _flag_cast_exprs(rows: DataFrame, are_checked: bool) -> dict[str, str]:
    return {
        name: flag_sql(name, dtype, are_checked)
        for name, dtype in get_features_by_role(rows, FLAG).items()
    }


def _replace(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    columns = (f"{exprs.get(name, f'`{name}`')} AS `{name}`" for name in rows.columns)
    return rows.selectExpr(*columns)
