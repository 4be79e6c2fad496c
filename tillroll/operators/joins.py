"""Large-to-small joins: skew-tolerant lookups and id filters that use predicate pushdown."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StringType

from tillroll.functions.text import quoted
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.operators.id_sets import bit_mask_expr, word_index_expr

# One-to-one transforms for bigint and string join keys. Other key types are joined unchanged.
_JOIN_KEY_TRANSFORMS = {
    (LongType(), LongType()): "~",
    (StringType(), StringType()): "binary",
}

# A block spans about as many ids as a Parquet row group holds rows.
_IDS_PER_BLOCK = 2**20
_MAX_BLOCKS = 20_000
_MAX_RANGES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` when its runtime size allows, and otherwise
    splits skewed partitions of ``df`` across tasks. AQE will not split a join that shares its
    partitioning with an upstream or downstream aggregation, and lookup tables are usually aggregates.
    Joining on a one-to-one transform of the key forces a separate shuffle that AQE can split.
    """
    key_types = (df.schema[key].dataType, lookup_df.schema[key].dataType)
    transform = _JOIN_KEY_TRANSFORMS.get(key_types, "")
    join_condition = expr(f"{transform}({quoted(key)}) = {transform}(_parent_key)")
    return df.join(
        lookup_df.withColumnRenamed(key, "_parent_key"), join_condition, how
    ).drop("_parent_key")


def prune_by_id_ranges(df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Prune a large stored table to a superset of the rows whose id ``column`` occurs in ``ids_df``.

    A few range predicates covering the ids are pushed down to the scan. Feeds assign ids in ascending
    order, so Parquet statistics skip most of the history. Scattered ids only result in a wider scan.
    """
    return df.where(_build_range_filter(ids_df.where(f"{column} IS NOT NULL"), column))


def filter_by_ids(df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Return exactly the rows whose id occurs in ``ids_df``, which is read twice and should be materialized."""
    return lookup_join(
        prune_by_id_ranges(df, ids_df, column),
        ids_df.select(column).distinct(),
        column,
        "left_semi",
    )


def filter_by_bitmap(df: DataFrame, bitmap_df: DataFrame, column: str) -> DataFrame:
    """Like :func:`filter_by_ids`, but filter by the materialized output of ``build_id_bitmap``.

    A bitmap fits up to 64 times as many ids into a broadcast.
    """
    bounds_df = bitmap_df.selectExpr(
        f"explode(array(shiftleft(word, 6), shiftleft(word, 6) + 63)) AS {column}"
    )
    pruned_df = with_columns(
        prune_by_id_ranges(df, bounds_df, column), _word=word_index_expr(column)
    )
    joined_df = lookup_join(
        pruned_df, bitmap_df.selectExpr("word AS _word", "bits AS _bits"), "_word"
    )
    return joined_df.where(f"(_bits & {bit_mask_expr(column)}) <> 0").drop(
        "_word", "_bits"
    )


def _build_range_filter(ids_df: DataFrame, column: str) -> str:
    """Build a SQL predicate that covers all the ids and excludes the widest gaps between them."""
    blocks_df = aggregate_by(
        ids_df,
        [f"{column} DIV {_IDS_PER_BLOCK}"],
        low=f"min({column})",
        high=f"max({column})",
    )
    ranges = blocks_df.select("low", "high").orderBy("low").take(_MAX_BLOCKS + 1)
    if not ranges:
        return "false"
    if len(ranges) > _MAX_BLOCKS:
        return "true"
    gaps = [(previous.high, current.low) for previous, current in pairwise(ranges)]
    widest_gaps = nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    gap_predicates = [
        f"({column} <= {start}L OR {column} >= {end}L)" for start, end in widest_gaps
    ]
    return " AND ".join(
        [
            f"{column} >= {ranges[0].low}L",
            f"{column} <= {ranges[-1].high}L",
            *gap_predicates,
        ]
    )
