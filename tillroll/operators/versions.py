"""Deduplicate versioned records by selecting or flagging the latest one per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.operators.frames import with_columns, union_by_name, aggregate_by

# A key is considered hot at roughly this many rows or more, as estimated from a sample.
_HOT_KEY_ROW_THRESHOLD = 2_000
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 50


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **measures: str
) -> DataFrame:
    """Return the ``order`` columns of the latest record per key, comparing them left to right with nulls lowest.

    ``measures`` are additional aggregates over all rows of the key. This uses an aggregation rather than
    a window, so each task shuffles only one row per key regardless of how many duplicates it reads.
    """
    version_columns = ", ".join(column for column in order if column not in keys)
    latest_df = aggregate_by(
        df, keys, _newest=f"max(struct({version_columns}))", **measures
    )
    return latest_df.selectExpr(*keys, "_newest.*", *measures)


def flag_latest_records(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep all rows and add ``is_newest``, true for exactly one row per id ``key``, even among exact duplicates.

    A window over the key would sort a hot key in one task. Hot keys are therefore ranked within each
    input partition first, and only the top rows are ranked globally; the other rows stay distributed.
    """
    order_by_desc = ", ".join(f"{column} DESC" for column in order if column != key)

    def is_latest_expr(*partition_columns: str) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY {order_by_desc}) = 1"

    is_hot = _build_hot_key_filter(df, key)
    non_hot_df = with_columns(df.where(f"NOT {is_hot}"), is_newest=is_latest_expr(key))
    salted_df = with_columns(df.where(is_hot), _heat="spark_partition_id()")
    locally_ranked_df = with_columns(
        salted_df, _heat=f"if({is_latest_expr(key, '_heat')}, -1, _heat)"
    )
    return union_by_name(
        [
            non_hot_df,
            with_columns(
                locally_ranked_df,
                is_newest=f"_heat = -1 AND {is_latest_expr(key, '_heat')}",
            ).drop("_heat"),
        ]
    )


def _build_hot_key_filter(df: DataFrame, key: str) -> str:
    """Build a SQL predicate for the hot keys found by sampling. If there are too many to list, it matches all keys."""
    sample_counts_df = aggregate_by(
        df.select(key).sample(_SAMPLE_FRACTION, seed=0), [key], seen="count(*)"
    )
    hot_keys = sample_counts_df.where(
        f"seen >= {_HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION}"
    ).take(_MAX_HOT_KEYS + 1)
    if len(hot_keys) > _MAX_HOT_KEYS:
        return "true"
    conditions = [
        f"{key} IS NULL" if value is None else f"{key} <=> {value}L"
        for value, _ in hot_keys
    ]
    return f"({' OR '.join(conditions) or 'false'})"
