"""SQL string helpers: literals, identifiers, IN lists and strict parsing of a single CSV record."""

from collections.abc import Iterable

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_FIELD_WITHOUT_COMMA_PATTERN = '"[^",]*+(?:""[^",]*+)*+"|[^",]*+'


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quoted(column: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return f"`{column.replace('`', '``')}`"


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for the given values. It evaluates to null if the column is null."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` silently repairs unescaped and unclosed quotes, which would load a corrupt record.
    """
    fields = f"transform({split_raw_csv_fields(line)}, cell -> {unquote('cell')})"
    return f"""if(contains({line}, '"'), {fields}, split({line}, ','))"""


def split_raw_csv_fields(line: str) -> str:
    """Split a line like :func:`parse_csv_fields`, but keep the quotes. Uses no lambda, so it supports Spark codegen."""

    def all_fields_match(pattern: str) -> str:
        return rf"{line} RLIKE r'^(?:{pattern})(?:,(?:{pattern}))*+\z'"

    return f"""CASE
        WHEN NOT contains({line}, '"') OR {all_fields_match(_FIELD_WITHOUT_COMMA_PATTERN)} THEN split({line}, ',')
        WHEN {all_fields_match(_FIELD_PATTERN)} THEN regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),')
    END"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a :func:`split_raw_csv_fields` field and unescape its inner quotes."""
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def ends_inside_quotes(line: str) -> str:
    """Check whether a line is a valid start of a multiline CSV record, ending inside a quoted field."""
    return rf"""{line} || '"' RLIKE r'^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z'"""
