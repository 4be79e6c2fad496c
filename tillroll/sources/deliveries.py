"""Line-level validation of delivered CSV files, so that one bad line or file never blocks the rest.

A line's ``status`` is the first that applies:

``bad_header``  the source is unknown, or the header does not contain each of its columns exactly once
``malformed``   the line has invalid quoting, or its field count differs from the header's
``bad_id``      an ID is neither empty nor an integer
``loaded``      the line passed all checks
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import parse_csv_fields, literal
from tillroll.functions.typed import parse_as
from tillroll.model import SOURCES, Source, is_id
from tillroll.operators.frames import with_columns
from tillroll.sources.text_lines import read_numbered_lines

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

REJECTED_LINES_DDL = "file_name string, line_no bigint, source_name string, reason string, line_text string, loaded_at timestamp_ntz"


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a drop folder as landed lines. The file name sets the source: ``orders_2026-01-08.csv`` maps to ``orders``."""
    return read_numbered_lines(spark, folder).selectExpr(
        "file_name",
        "line_no",
        "regexp_extract(file_name, '^[a-z]+(?:_[a-z]+)*', 0) AS source_name",
        "line_text",
        "modified_at AS loaded_at",
    )


def validate_lines(landed: DataFrame) -> DataFrame:
    """Assign a validation ``status`` to each landed line, dropping headers and empty lines.

    For a loaded line, ``fields`` holds its source's columns in table order, regardless of their order in the file.
    """
    lines = with_columns(landed, text=r"regexp_replace(line_text, r'\r\z', '')")
    records = with_columns(
        lines.where("line_no <> 1 AND text <> ''"), delivered=parse_csv_fields("text")
    )
    with_layouts = records.join(
        _parse_header_layouts(lines), ["file_name", "source_name"], "left"
    )
    field = "try_element_at(delivered, position)"
    status_expr = f"""CASE
        WHEN positions IS NULL THEN 'bad_header'
        WHEN delivered IS NULL OR size(delivered) <> width THEN 'malformed'
        WHEN exists(id_positions, position -> {field} <> '' AND {parse_as("whole", field)} IS NULL) THEN 'bad_id'
        ELSE 'loaded'
    END"""
    fields = f"if(status = 'loaded', transform(positions, position -> {field}), NULL)"
    return with_columns(with_layouts, status=status_expr).selectExpr(
        *landed.columns, "status", f"{fields} AS fields"
    )


def get_loaded_rows(
    validated: DataFrame, source: Source, *extra_columns: str
) -> DataFrame:
    """Convert a source's loaded lines to raw table rows, with IDs cast to bigint and empty fields as null."""
    columns = [
        f"CAST(nullif(fields[{position}], '') AS {'bigint' if is_id(column) else 'string'}) AS {column}"
        for position, column in enumerate(source.columns)
    ]
    return validated.where(
        f"status = 'loaded' AND source_name = '{source.name}'"
    ).selectExpr(*columns, "loaded_at", *extra_columns)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the original text of each rejected line, with its file, line number and rejection reason."""
    rejected = validated.where("status <> 'loaded'")
    return rejected.selectExpr(
        "file_name",
        "line_no",
        "source_name",
        "status AS reason",
        "line_text",
        "loaded_at",
    )


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return column positions per file for every source whose columns each appear exactly once in the header."""
    headers = with_columns(
        lines.where("line_no = 1"),
        text=f"regexp_replace(text, '^{_BYTE_ORDER_MARK}', '')",
    )
    sources = ", ".join(
        f"'{source.name}', {_array_literal(source.columns)}, {_array_literal(filter(is_id, source.columns))}"
        for source in SOURCES
    )
    candidates = with_columns(headers, names=parse_csv_fields("text")).selectExpr(
        "file_name",
        "names",
        f"stack({len(SOURCES)}, {sources}) AS (source_name, expected, ids)",
    )
    return candidates.where(
        "forall(expected, name -> size(filter(names, other -> other = name)) = 1)"
    ).selectExpr(
        "file_name",
        "source_name",
        "size(names) AS width",
        "transform(expected, name -> int(array_position(names, name))) AS positions",
        "transform(ids, name -> int(array_position(names, name))) AS id_positions",
    )


def _array_literal(names: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, names))})"
