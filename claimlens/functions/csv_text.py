"""Expressions for splitting delivered CSV lines and parsing their fields.

Spark's CSV reader repairs stray quotes and pads short lines. A delivery must be rejected for
exactly those errors, so lines are validated and split with regexes instead. Possessive
quantifiers keep matching time linear and stack depth constant regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

# Field values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "null")

_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|[^,]*+)"?+,'
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes; return null for malformed quoting.

    Inner quotes stay escaped (doubled), which only affects fields that are kept as strings.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    unquoted_case = when(~line.contains('"'), split(line, ","))
    return unquoted_case.when(line.rlike(_VALID_LINE), fields)


def parse_text_sql(field: str) -> str:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return f"""replace({field}, '""', '"')"""


def has_value_sql(field: str) -> str:
    """Check that the field is not one of ``NULL_VALUES``."""
    return f"{field} NOT IN {NULL_VALUES}"


def parse_number_sql(field: str) -> str:
    """Cast the field to double if it is a decimal literal, otherwise return null.

    Values outside the range of a double overflow to infinity.
    """
    return f"IF({field} RLIKE r'{_NUMBER}', double({field}), NULL)"
