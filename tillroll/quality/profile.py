"""Profile the columns of the raw sources before any rules are applied."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import SOURCES, Source
from tillroll.operators.frames import union_by_name
from tillroll.sources.feeds import Feeds, Sources

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# With this many tracked values, a frequent value's count is off by less than 0.2% of the rows.
_TRACKED_VALUES = 1500


def profile_sources(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return null and blank counts, maximum length, and approximate distinct count and mode per source column.

    Each source is scanned once. The estimates use fixed-size sketches, so no values are shuffled.
    ``top_value`` may be null if no value is clearly more frequent than the rest.
    """
    feeds = Feeds(spark, sources)
    return union_by_name(
        _profile_source(feeds.raw(source), source) for source in SOURCES
    )


def _profile_source(raw_df: DataFrame, source: Source) -> DataFrame:
    aggregated_df = raw_df.selectExpr(
        f"array({', '.join(map(_column_profile_expr, source.columns))}) AS profiles"
    )
    profiles = aggregated_df.selectExpr(
        f"'{source.raw_name}' AS table_name", "inline(profiles)"
    )
    return profiles.selectExpr(
        "* EXCEPT (top)", "top.item AS top_value", "top.count AS top_count"
    )


def _column_profile_expr(column: str) -> str:
    string_expr = f"string({column})"
    not_null_filter = f"FILTER (WHERE {column} IS NOT NULL)"
    return f"""struct(
        '{column}' AS column_name,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count_if(trim({string_expr}) = '') AS blank_count,
        bigint(max(length({string_expr}))) AS max_length,
        hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {_DISTINCT_PRECISION}) {not_null_filter}) AS approx_distinct,
        get(approx_top_k({string_expr}, 1, {_TRACKED_VALUES}) {not_null_filter}, 0) AS top
    )"""
