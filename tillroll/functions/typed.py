"""Strict parsing of integers, monetary amounts and dates from raw strings.

Spark's casts accept formats that feeds must not send (``1e3``, ``2024``, a trailing tab), so each value
is validated against a pattern first. Values that do not match are *unparseable* and become null.
"""

from tillroll.model import VALUE_TYPES, Source

# Maps each value type to its regex pattern and target Spark type.
_FORMATS = {
    "whole": ("[+-]?[0-9]{1,18}", "bigint"),
    "money": ("[+-]?[0-9]+(?:[.][0-9]+)?", "decimal(10,2)"),
    "date": ("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
}
# Cheaper checks for the most common formats. Any value that passes also matches the full pattern above.
_FAST_PATH_CONDITIONS = {
    "whole": "octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'",
    "money": r"{text} RLIKE r'^\d+\.\d\d\z'",
    "date": r"{text} RLIKE r'^2\d\d\d-\d\d-\d\d\z'",
}


def parse_as(value_type: str, expr: str) -> str:
    """Parse the string expression ``expr`` as ``whole``, ``money`` or ``date``, ignoring surrounding spaces."""
    pattern, spark_type = _FORMATS[value_type]
    fast_path = _FAST_PATH_CONDITIONS[value_type].format(text=expr)
    return rf"CASE WHEN {fast_path} OR {expr} RLIKE r'^ *{pattern} *\z' THEN try_cast({expr} AS {spark_type}) END"


def parse_column(column: str) -> str:
    """Parse a raw column into its target type. ID and free-text columns need no conversion."""
    return parse_as(VALUE_TYPES[column], column) if column in VALUE_TYPES else column


def is_unreadable(column: str) -> str:
    """Check whether a raw column value fails to parse. Null counts as missing, not unparseable."""
    return f"({column} IS NOT NULL AND {parse_column(column)} IS NULL)"


def has_unparseable_value(source: Source) -> str:
    """Check whether any column of a raw row is unparseable."""
    return " OR ".join(map(is_unreadable, source.typed_columns)) or "false"
