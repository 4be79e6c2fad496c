"""Ranks, running totals and exact quantiles for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.folders import materialize


def with_running_totals(
    df: DataFrame, group_key: str, order: Sequence[Column], value: str
) -> DataFrame:
    """Add ``position`` (1-based), ``running_total`` and ``group_total`` of ``value`` within each group.

    ``order`` must have no ties. A plain window would sort an entire group in one task. Instead, the rows
    are range-partitioned, each partition is summed independently, and the totals of preceding partitions
    are added as an offset. The partitions are materialized because range boundaries are sampled and
    could change on recomputation.
    """
    partitioned_df = df.repartitionByRange(group_key, *order)
    sliced_df = materialize(
        with_columns(
            partitioned_df,
            _slice=f"struct({group_key} AS owner, spark_partition_id() AS number)",
        )
    )
    group_window = "PARTITION BY _slice.owner"
    cumulative_window = f"{group_window} ORDER BY _slice.number"
    offsets_df = aggregate_by(
        sliced_df, ["_slice"], size="count(*)", total=f"sum({value})"
    ).selectExpr(
        "_slice",
        f"sum(size) OVER ({cumulative_window}) - size AS _rows_before",
        f"sum(total) OVER ({cumulative_window}) - total AS _total_before",
        f"sum(total) OVER ({group_window}) AS group_total",
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        "position": col("_rows_before") + row_number().over(slice_window),
        "running_total": col("_total_before") + F.sum(value).over(slice_window),
    }
    return (
        sliced_df.join(offsets_df, "_slice")
        .withColumns(running_columns)
        .drop("_slice", "_rows_before", "_total_before")
    )


def summarize_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    /,
    **measures: str,
) -> DataFrame:
    """Compute exact percentiles of ``value`` per key, along with any additional ``measures``.

    ``histogram_df`` has one row per key and value with its ``frequency``, so the window processes
    distinct values rather than the underlying rows. Percentile p is the smallest value that is greater
    than or equal to at least p percent of the non-null values.
    """
    group_window = f"PARTITION BY {', '.join(keys)}"
    non_null_count = f"sum(if({value} IS NULL, 0, frequency))"
    cumulative_df = with_columns(
        histogram_df,
        _upto=f"{non_null_count} OVER ({group_window} ORDER BY {value})",
        _all=f"{non_null_count} OVER ({group_window})",
    )
    percentile_exprs = {
        name: f"min({value}) FILTER (WHERE 100 * _upto >= {p} * _all)"
        for name, p in percentiles.items()
    }
    return aggregate_by(cumulative_df, keys, **measures, **percentile_exprs)
