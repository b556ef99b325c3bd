"""Validate and parse raw CSV lines using the header of each line's source file.

The input is a lines table: ``file_name``, ``line_no``, ``line_text``, ``delivered_at``.
Headers are attached to lines with a regular join, so a large file is processed by many tasks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    size,
    sort_array,
    when,
)

from claimlens.functions.csv_text import (
    has_value_sql,
    parse_number_sql,
    split_fields,
    parse_text_sql,
)
from claimlens.functions.values import is_finite_sql, text_array_sql
from claimlens.schema import CATEGORICALS, FLAGS, LABEL, NUMERICS, POLICY_COLUMNS
from claimlens.session import spread
from claimlens.sources.scratch import staged

_EXPECTED_NAMES = text_array_sql(POLICY_COLUMNS)
_LINES_PER_CHUNK = 5_000


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's record count and its missing, extra and duplicate header columns."""
    files = (
        lines.groupBy("file_name")
        .agg(count_if(_is_record()).alias("n_lines"))
        .join(_parse_headers(lines), "file_name", "left")
        .withColumn("names", coalesce("names", array().cast("array<string>")))
    )
    names = col("names")
    expected = expr(_EXPECTED_NAMES)
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    header_errors = {
        "absent_columns": array_except(expected, names),
        "extra_columns": array_except(names, expected),
        "doubled_columns": array_distinct(duplicates),
    }
    report = files.select(
        "file_name",
        "n_lines",
        *(sort_array(columns).alias(name) for name, columns in header_errors.items()),
    )
    return report.withColumn("header_ok", size(concat(*header_errors)) == 0)


def infer_roles(lines: DataFrame) -> DataFrame:
    """Infer the role of each column in each file from its name and values.

    Fields are aggregated per line width first, so only those counts are joined with the headers.
    """

    def explode_fields(rows: DataFrame, array_column: str) -> DataFrame:
        # Keep nulls: filtering them out early would make Spark split every line again.
        return rows.selectExpr(
            "file_name",
            f"zeroifnull(size({array_column})) AS width",
            f"posexplode_outer({array_column}) AS (position, field)",
        )

    join_keys = ["file_name", "width", "position"]
    counts = (
        explode_fields(_split_records(lines), "fields")
        .groupBy(*join_keys)
        .agg(
            count_if(expr(has_value_sql("field"))).alias("n_values"),
            count_if(expr(is_finite_sql(parse_number_sql("field")))).alias("n_numbers"),
        )
    )
    name = col("field")
    role = (
        when(name == "policy_id", "id")
        .when(name == LABEL, "label")
        .when(name.startswith("is_"), "flag")
        .when(col("n_numbers") == col("n_values"), "numeric")
        .otherwise("categorical")
    )
    header_columns = explode_fields(_parse_headers(lines), "names").filter(
        name.isNotNull()
    )
    column_counts = header_columns.join(counts, join_keys, "left").fillna(0)
    return column_counts.select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        name.alias("column_name"),
        "n_values",
        "n_numbers",
        role.alias("column_role"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every record line into the policy columns, leaving flags as strings.

    Rejected lines include a ``reason``, the failing ``column_name`` and the raw ``line_text``.
    Materialize the result before filtering it: predicate pushdown would repeat the parsing.
    """
    is_valid_header = f"sort_array(names) = sort_array({_EXPECTED_NAMES})"
    positions = (
        f"transform({_EXPECTED_NAMES}, name -> int(array_position(names, name)) - 1)"
    )
    # Staging gives the layouts accurate size statistics, so Spark broadcasts them when small and
    # falls back to a skew-aware shuffle join when there are very many files.
    layouts = staged(
        _parse_headers(lines).selectExpr(
            "file_name", f"IF({is_valid_header}, {positions}, NULL) AS places"
        )
    )
    metadata_columns = ("file_name", "line_no", "delivered_at")
    return (
        _split_records(lines)
        .join(layouts, "file_name", "left")
        .selectExpr(
            *metadata_columns,
            "line_text",
            "places",
            "size(fields) AS n_fields",
            *(
                f"get(fields, places[{index}]) AS {name}"
                for index, name in enumerate(POLICY_COLUMNS)
            ),
        )
        .selectExpr(
            "*", *(f"{parse_number_sql(name)} AS {name}_number" for name in NUMERICS)
        )
        .selectExpr("*", f"{_first_error_sql()} AS fault")
        .selectExpr(
            *metadata_columns,
            "fault.reason",
            "fault.column_name",
            "IF(fault IS NULL, NULL, line_text) AS line_text",
            *(
                f"IF({has_value_sql(name)}, {parse_text_sql(name)}, NULL) AS {name}"
                for name in ("policy_id", *CATEGORICALS)
            ),
            *(f"{name}_number AS {name}" for name in NUMERICS),
            *FLAGS,
            f"CASE {LABEL} WHEN '1' THEN 1 WHEN '0' THEN 0 END AS {LABEL}",
        )
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation, as policy records."""
    return parsed_df.filter(col("reason").isNull()).drop(
        "reason", "column_name", "line_text"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, for the sender to correct."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "column_name", "line_text"
    )


def summarize_load(parsed_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return accepted, rejected, policy and claim counts per file; header-only files get zeros."""
    is_accepted = col("line_no").isNotNull() & col("reason").isNull()
    return (
        parsed_df.unionByName(lines.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_accepted).alias("n_accepted"),
            count("reason").alias("n_rejected"),
            count_distinct(when(is_accepted, col("policy_id"))).alias("n_policies"),
            count_if(is_accepted & (col(LABEL) == 1)).alias("n_claims"),
        )
    )


def _is_record() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter((col("line_no") == 1) & (col("line_text") != ""))
    fields = header_lines.withColumn("fields", split_fields(col("line_text")))
    return fields.selectExpr(
        "file_name", f"transform(fields, name -> {parse_text_sql('name')}) AS names"
    )


def _split_records(lines: DataFrame) -> DataFrame:
    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    records = spread(lines, "file_name", chunk_id).filter(_is_record())
    return records.withColumn("fields", split_fields(col("line_text")))


def _first_error_sql() -> str:
    """Build SQL for a line's first failed check and the file's leftmost column that fails it."""

    def error_sql(
        reason: str, condition: str, name: str = "string(NULL)", position: str = "0"
    ) -> str:
        error_struct = (
            f"struct({position} AS place, '{reason}' AS reason, {name} AS column_name)"
        )
        return f"IF({condition}, {error_struct}, NULL)"

    def leftmost_error_sql(
        reason: str, columns: Iterable[str], condition_template: str
    ) -> str:
        errors = (
            error_sql(
                reason, condition_template.format(name), f"'{name}'", f"places[{index}]"
            )
            for index, name in enumerate(POLICY_COLUMNS)
            if name in columns
        )
        return f"least(NULL, {', '.join(errors)})"

    has_value = has_value_sql("{0}")
    ordered_checks = (
        error_sql("bad_header", "places IS NULL"),
        error_sql("malformed", f"n_fields IS DISTINCT FROM {len(POLICY_COLUMNS)}"),
        leftmost_error_sql("no_policy_id", ["policy_id"], f"NOT {has_value}"),
        leftmost_error_sql(
            "bad_number", NUMERICS, f"NOT {is_finite_sql('{0}_number')} AND {has_value}"
        ),
        leftmost_error_sql("bad_flag", FLAGS, "{0} NOT IN ('Yes', 'No')"),
        leftmost_error_sql(
            "bad_label", [LABEL], f"{{0}} NOT IN ('0', '1') AND {has_value}"
        ),
    )
    return f"coalesce({', '.join(ordered_checks)})"
