"""Load CSV files into raw tables, either as all-or-nothing extracts or as deliveries validated line by line."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import sum_units
from tillroll.model import SOURCES, Source
from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.operators.id_sets import bit_mask_expr, word_index_expr
from tillroll.sources.csv_files import write_csv
from tillroll.sources.deliveries import validate_lines, get_loaded_rows, rejected_lines
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize
from tillroll.sources.records import create_small_df
from tillroll.sources.warehouse import Warehouse

# Maps each source (table, column) pair to an integer, which is cheaper to group by.
_COLUMN_POSITIONS = {
    table_column: position
    for position, table_column in enumerate(
        (s.raw_name, column) for s in SOURCES for column in s.columns
    )
}


def export_sources(spark: SparkSession, sources: Sources, folder: str) -> None:
    """Write each source to ``<folder>/<source>.csv``, a layout that every job accepts as its sources."""
    feeds = Feeds(spark, sources)
    run_concurrently(
        spark,
        lambda source: write_csv(
            feeds.raw(source), source, f"{folder}/{source.name}.csv"
        ),
        SOURCES,
    )


def load_sources(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Overwrite the eight raw tables of a schema with the sources, and return their :func:`control_totals`."""
    feeds = Feeds(spark, sources)
    warehouse = Warehouse.open(spark, schema)
    run_concurrently(spark, lambda source: feeds.load_into(warehouse, source), SOURCES)
    return control_totals(spark, warehouse)


def control_totals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute exact row, null, distinct and byte counts per source column, for source-to-target reconciliation.

    Strings are grouped by value. Ids, which make up most of the distinct values, are counted using bitmaps.
    """
    feeds = Feeds(spark, sources)
    column_rows = [
        (position, *table_column)
        for table_column, position in _COLUMN_POSITIONS.items()
    ]
    columns_df = create_small_df(
        spark, column_rows, "place int, table_name string, column_name string"
    )
    grouped_df = aggregate_by(
        union_by_name(_unpivot_cells(feeds.raw(source), source) for source in SOURCES),
        ["word", "text", "place"],
        frequency="count(*)",
        different="bit_count(bit_or(bit))",
        bytes="sum(bytes)",
    )
    totals_df = aggregate_by(
        union_by_name([columns_df.select("place"), grouped_df]),
        ["place"],
        row_count=sum_units("frequency"),
        null_count=sum_units("if(bytes IS NULL, frequency, 0)"),
        distinct_count=sum_units("if(bytes IS NULL, 0, different)"),
        byte_count=sum_units("bytes"),
    )
    return columns_df.join(totals_df, "place").drop("place")


def load_landed_files(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Load all delivered files into a landing schema: eight raw tables and ``rejected_lines``.

    The tables are fully overwritten, so reruns are idempotent. Returns each record's status and, for
    loaded records, their fields in table order, joined by ``|``. Raises ``ValueError`` if the schema has
    raw tables but no ``rejected_lines`` table, since it was not populated by this job.
    """
    landing = Warehouse.open(spark, schema)
    if "rejected_lines" not in landing and any(
        source.raw_name in landing for source in SOURCES
    ):
        raise ValueError(
            f"Refusing to replace the raw tables of {landing.name}: it is not a landing schema."
        )
    validated_df = materialize(validate_lines(Feeds(spark, sources).landed_lines()))
    landing.replace_table("rejected_lines", rejected_lines(validated_df))
    landing.replace_tables(
        {source.raw_name: get_loaded_rows(validated_df, source) for source in SOURCES}
    )
    return validated_df.selectExpr(
        "file_name",
        "line_no",
        "source_name",
        "status",
        "array_join(fields, '|') AS record",
    )


def _unpivot_cells(raw_df: DataFrame, source: Source) -> DataFrame:
    """Unpivot a raw table to one row per cell.

    Each row has the column position (``place``), the value (``word`` and ``bit`` for ids, otherwise
    ``text``) and its size as a string (``bytes``).
    """
    dtypes = dict(raw_df.dtypes)

    def build_stack_args(column: str) -> str:
        text_expr = f"string({column})"
        value_exprs = f"{word_index_expr(column)}, {bit_mask_expr(column)}, ''"
        if dtypes.get(column) != "bigint":
            value_exprs = f"0L, 1L, {text_expr}"
        return f"{_COLUMN_POSITIONS[source.raw_name, column]}, {value_exprs}, octet_length({text_expr})"

    stack_args = ", ".join(map(build_stack_args, source.columns))
    return raw_df.selectExpr(
        f"stack({len(source.columns)}, {stack_args}) AS (place, word, bit, text, bytes)"
    )
