"""Read text files as numbered lines, with parallelism that scales with file size."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.folders import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's 1-based ``line_no``, ``line_text``, ``file_path``, ``file_name`` and ``modified_at``.

    Spark divides large files into splits. Lines are numbered within each split and offset by the line count
    of the preceding splits, so no single task has to read a whole file. LF is the only line separator.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_bytes",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
        "_metadata.file_modification_time",
    )
    split_key = ["file_path", "split_start", "split_bytes"]
    modified_at = "convert_timezone('UTC', max(file_modification_time))"
    split_stats = aggregate_by(
        lines,
        split_key,
        first_serial="min(serial)",
        length="count(*)",
        modified_at=modified_at,
    )
    offsets = with_columns(
        split_stats,
        lines_before="sum(length) OVER (PARTITION BY file_path ORDER BY split_start) - length",
    )
    line_no_expr = """CASE
        WHEN serial - first_serial BETWEEN 0 AND length - 1 THEN lines_before + serial - first_serial + 1
        ELSE raise_error(file_path || ' is no longer split as it was when its lines were counted')
    END AS line_no"""
    with_offsets = lines.join(materialize(offsets), split_key, "left")
    return with_offsets.selectExpr(
        "file_path", "file_name", line_no_expr, "line_text", "modified_at"
    )
