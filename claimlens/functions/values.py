"""Expressions for handling missing values and validating rows, labels and scores.

Rules that span dozens of columns are built as SQL strings, so they need only one JVM call.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log, xxhash64

from claimlens.schema import FLAG, LABEL, get_features_by_role

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 .@_-]*")


def is_finite_sql(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Never evaluates to null."""
    return f"((abs({value}) < double('inf')) IS TRUE)"


def finite_sql(col_name: str) -> str:
    """Replace NaN and infinite values in a numeric column with null."""
    return f"IF(abs({col_name}) < double('inf'), {col_name}, NULL)"


def finite(col_name: str) -> Column:
    """Return ``finite_sql`` as a Column."""
    return expr(finite_sql(col_name))


def flag_sql(col_name: str, data_type: str, is_validated: bool = False) -> str:
    """Encode a flag column as a smallint 1 or 0, or null for unrecognized values.

    If ``is_validated`` is set, the flag is assumed valid and needs only one comparison.
    """
    yes, no = _get_flag_literals(data_type)
    if is_validated:
        return f"smallint({col_name} <=> {yes})"
    return f"CASE {col_name} WHEN {yes} THEN 1S WHEN {no} THEN 0S END"


def is_valid(df: DataFrame) -> Column:
    """Check that a row has a valid value in each flag column of ``df``. Never evaluates to null."""
    # Combine the checks into one predicate. Separate predicates would be pushed down to the scan,
    # where they add overhead without pruning any row groups.
    return expr(
        f"coalesce({' AND '.join(['true', *_build_flag_checks(df).values()])}, false)"
    )


def first_invalid_flag(df: DataFrame) -> Column:
    """Return the name of a row's first missing or invalid flag, or null for a valid row."""
    cases = (
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'"
        for name, check in _build_flag_checks(df).items()
    )
    return expr(f"CASE {' '.join(cases)} WHEN true THEN string(NULL) END")


def is_binary(col_name: str) -> Column:
    """Check that a label or prediction is 0 or 1. Never evaluates to null."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} IN (0, 1)")


def is_labelled() -> Column:
    """Check that a row has a binary claim label. Never evaluates to null."""
    return is_binary(LABEL)


def is_rankable() -> Column:
    """Check that a row is labelled and its ``score`` is in [0, 1]."""
    return is_labelled() & col("score").between(0.0, 1.0)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def logit(probability: Column, eps: float) -> Column:
    """Convert a probability to log-odds after clipping it to ``[eps, 1 - eps]``."""
    clipped = least(greatest(probability, lit(eps)), lit(1.0 - eps))
    return log(clipped / (1.0 - clipped))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1] that is stable across task retries."""
    return xxhash64(*keys) / 2.0**64 + 0.5


def text_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal from strings that may come from input data.

    Strings with special characters are hex-encoded, since the meaning of escapes and ``${...}``
    inside a quoted literal depends on the session configuration.
    """
    literals = (
        (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
        for value in values
    )
    return f"CAST(array({', '.join(literals)}) AS array<string>)"


def _get_flag_literals(data_type: str) -> tuple[str, str]:
    return ("'Yes'", "'No'") if data_type == "string" else ("1S", "0S")


def _build_flag_checks(df: DataFrame) -> dict[str, str]:
    flags = get_features_by_role(df, FLAG).items()
    return {
        name: f"{name} IN ({', '.join(_get_flag_literals(dtype))})"
        for name, dtype in flags
    }
