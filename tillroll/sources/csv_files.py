"""Lossless reading and writing of sources as UTF-8 CSV files with a header.

Spark's built-in reader uses a single task per file when quoted fields may contain line breaks.
This module reads lines in parallel instead. A line with an odd number of quotes opens or closes a
multiline record, so these boundary lines are paired in order, and only the lines within each pair's
range are merged.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.text import (
    split_raw_csv_fields,
    ends_inside_quotes,
    literal,
    unquote,
)
from tillroll.model import Source, is_id
from tillroll.operators.frames import (
    explode_range,
    with_columns,
    union_by_name,
    aggregate_by,
)
from tillroll.operators.ranking import with_running_totals
from tillroll.sources.folders import materialize, pinned
from tillroll.sources.text_lines import read_numbered_lines

# RFC 4180: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Most readers cannot split a multiline CSV file across tasks, so limit exported files to about 100 MB.
_ROWS_PER_FILE = 2_000_000
_LINE_KEY = ["file_path", "line_no"]


def write_csv(df: DataFrame, source: Source, path: str) -> None:
    """Export a raw table's source columns to a new folder."""
    df.select(*source.columns).write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Read a CSV file or folder as a raw table, using each file's modification time as ``loaded_at``.

    Columns are matched by header name in any order, and extra columns are ignored. Empty fields become
    null, and empty lines are skipped. A missing column or an unclosed quote fails immediately. A wrong
    field count, a non-numeric ID, or a header that differs from the first file's fails lazily when
    the rows are read, regardless of which columns are selected.
    """
    lines = read_numbered_lines(spark, path)
    records = with_columns(
        _merge_multiline_records(lines), text=_strip_trailing_cr("line_text")
    )
    first_line = _get_first_line_text(lines)
    header = next(
        csv.reader(
            [_get_first_line_text(records) if first_line.count('"') % 2 else first_line]
        ),
        [],
    )
    missing = [column for column in source.columns if header.count(column) != 1]
    if missing:
        raise ValueError(
            f"The header of {path} does not name these columns exactly once: {', '.join(missing)}"
        )

    fields = {
        column: f"nullif(fields[{header.index(column)}], '')"
        for column in source.columns
    }
    has_valid_ids = " AND ".join(
        f"(try_cast({f} AS bigint) IS NULL) = ({f} IS NULL)"
        for c, f in fields.items()
        if is_id(c)
    )
    is_header = f"size(cells) = {len(header)} AND fields <=> array({', '.join(map(literal, header))})"
    error_reason = f"""CASE
        WHEN line_no = 1 THEN if({is_header}, NULL, 'another header')
        WHEN cells IS NULL THEN 'a misplaced quote'
        WHEN size(cells) <> {len(header)} THEN 'a ragged record'
        WHEN NOT ({has_valid_ids}) THEN 'an id that is no number'
    END"""
    # Unlike a plain projection, a generator's output is not recomputed for each reference. Each generator also
    # starts a new method in Spark's generated code, and the JVM only JIT-compiles methods under 8,000 bytes.
    tokenized = with_columns(
        records.where("text <> ''"),
        cells=f"explode(array({split_raw_csv_fields('text')}))",
    )
    values = ", ".join(unquote(f"get(cells, {index})") for index in range(len(header)))
    parsed = with_columns(tokenized, fields=f"explode(array(array({values})))")
    validated = with_columns(parsed, fault=f"explode(array({error_reason}))")
    raise_error_expr = "raise_error('Cannot load ' || file_path || ': line ' || line_no || ' has ' || fault)"
    cast_exprs = (
        f"{'bigint' if is_id(column) else 'string'}({field}) AS {column}"
        for column, field in fields.items()
    )
    return validated.where(
        f"if(fault IS NULL, line_no > 1, {raise_error_expr})"
    ).selectExpr(
        f"inline(array(struct({', '.join(cast_exprs)})))", "modified_at AS loaded_at"
    )


def _get_first_line_text(lines: DataFrame) -> str:
    first_row = lines.where("line_no = 1").first()
    return first_row.line_text if first_row else ""


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into its first line, leaving other lines unchanged."""
    odd_quotes = (
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    boundaries = lines.where(odd_quotes).selectExpr(
        *_LINE_KEY, f"{ends_inside_quotes('line_text')} AS can_open", "1 AS one"
    )
    with pinned(lines.sparkSession, boundaries) as materialized_boundaries:
        if materialized_boundaries.isEmpty():
            return lines
        multiline_keys = materialize(_expand_record_spans(materialized_boundaries))
    merged = aggregate_by(
        lines.join(multiline_keys, _LINE_KEY),
        ["file_path", "first_line AS line_no", "modified_at"],
        line_text=r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')",
    )
    return union_by_name([lines.join(multiline_keys, _LINE_KEY, "left_anti"), merged])


def _expand_record_spans(boundaries: DataFrame) -> DataFrame:
    """Expand each pair of boundary lines into one row per line, with the ``first_line`` of its record."""
    spans = aggregate_by(
        with_running_totals(boundaries, "file_path", [col("line_no")], "one"),
        ["file_path", "(position - 1) DIV 2 AS pair"],
        first_line="min(line_no)",
        length="max(line_no) - min(line_no) + 1",
        is_sound="count(*) = 2 AND min_by(can_open, line_no)",
    )
    if (
        invalid := spans.where("NOT is_sound")
        .orderBy("file_path", "first_line")
        .first()
    ):
        raise ValueError(
            f"Cannot load {invalid.file_path}: line {invalid.first_line} has a stray or unclosed quote"
        )
    return explode_range(spans, "length", "step").selectExpr(
        "file_path", "first_line + step - 1 AS line_no", "first_line"
    )


def _strip_trailing_cr(text: str) -> str:
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
