"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillroll.functions.text import quoted

_SEQUENCE_BLOCK_SIZE = 10_000
_ROWS_PER_TASK = 500_000


def quoted_col(column: str) -> Column:
    """Reference a column by its exact name, even if it contains spaces, dots or operators."""
    return col(quoted(column))


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the key expressions and compute each named aggregate expression."""
    aggregates = [
        expr(f"{expression} AS {name}") for name, expression in measures.items()
    ]
    return df.groupBy(*map(expr, keys)).agg(*aggregates)


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns of ``df``."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the estimated ``row_count`` to bound partition size.

    Use this before grouping by high-cardinality keys. Otherwise Spark partially aggregates each input split,
    which saves nothing for such keys and needs a hash table as large as the split.
    """
    min_partitions = min(
        row_count // _SEQUENCE_BLOCK_SIZE + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(max(row_count // _ROWS_PER_TASK + 1, min_partitions), *keys)


def explode_range(df: DataFrame, end_expr: str, output_column: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to ``end_expr`` (inclusive), which must be at least 1.

    The range is generated in blocks, so a large count neither builds a huge array nor runs in a single task.
    """
    blocks_df = with_columns(
        df, _first=f"explode(sequence(1L, {end_expr}, {_SEQUENCE_BLOCK_SIZE}))"
    )
    repartitioned_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *blocks_df.columns
    )
    range_expr = f"explode(sequence(_first, least(_first + {_SEQUENCE_BLOCK_SIZE - 1}, {end_expr})))"
    return with_columns(repartitioned_df, **{output_column: range_expr}).drop("_first")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    return explode_range(df, count_column, "_copy").drop(count_column, "_copy")
