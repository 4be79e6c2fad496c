"""Split a feed's history into consecutive batches by ``loaded_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.text import literal
from tillroll.operators.frames import with_columns, union_by_name


def build_batch_filters(cutoffs: Sequence[str]) -> list[str]:
    """Build filters for the ranges before, between and after ascending cutoffs. Lower bounds are inclusive."""
    timestamps = [f"TIMESTAMP_NTZ {literal(cutoff)}" for cutoff in cutoffs]
    lower_bounds = ["true", *(f"loaded_at >= {timestamp}" for timestamp in timestamps)]
    upper_bounds = [*(f"loaded_at < {timestamp}" for timestamp in timestamps), "true"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def assign_equal_batches(dfs: Sequence[DataFrame], num_batches: int) -> list[DataFrame]:
    """Add a zero-based ``part`` column that splits all input rows into consecutive batches of roughly equal size.

    Timestamp ties are broken by row hash, so even a single load is spread across batches.
    """
    (min_loaded_at,) = (
        union_by_name(df.select("loaded_at") for df in dfs)
        .selectExpr("string(min(loaded_at))")
        .first()
    )
    if min_loaded_at is None:
        return [with_columns(df, part="0") for df in dfs]
    elapsed_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{min_loaded_at}', loaded_at)"
    )
    sort_key = f"{elapsed_micros} + pmod(xxhash64(*), 1024) / 1024"
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    sort_keys_df = union_by_name(df.selectExpr(f"{sort_key} AS _turn") for df in dfs)
    (boundaries,) = sort_keys_df.selectExpr(
        f"percentile_approx(_turn, array({percentiles}), 100)"
    ).first()

    def exceeds_boundary_expr(boundary: float) -> str:
        """Build a 0/1 flag for rows past the boundary. Only rows at its exact timestamp recompute the sort key."""
        boundary_ts = f"timestampadd(MICROSECOND, {int(boundary)}L, TIMESTAMP_NTZ '{min_loaded_at}')"
        return f"int(loaded_at > {boundary_ts} OR loaded_at = {boundary_ts} AND {sort_key} > {boundary!r}D)"

    batch_index_expr = " + ".join(["0", *map(exceeds_boundary_expr, boundaries[:-1])])
    return [with_columns(df, part=batch_index_expr) for df in dfs]
