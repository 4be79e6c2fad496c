"""Use a Bloom filter to isolate the few rows of a large table that need a shuffle, so the rest can skip it.

The filter matches every target row plus a few false positives, which the caller removes with an exact
check. Its size is capped: very many keys raise the false positive rate but never cause false negatives.
"""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType

from tillroll.functions.text import quoted
from tillroll.operators.frames import quoted_col, aggregate_by
from tillroll.operators.id_sets import find_duplicate_id_candidates
from tillroll.sources.folders import get_file_size, materialize

# Below this Parquet size, shuffling a table is cheaper than the extra scans needed to avoid the shuffle.
_LARGE_BYTES = 8 * 2**20
# A block has 16 words of 64 bits. The false positive rate is about 1% until the filter reaches its 8 MB cap.
_KEYS_PER_BLOCK = 64
_MAX_BLOCKS = 2**16


def is_large_parquet(df: DataFrame) -> bool:
    """Return whether ``df`` is worth pre-filtering: large and in Parquet, where rescanning one column is cheap."""
    files = [] if df.isStreaming else df.inputFiles()
    sizes = (get_file_size(df.sparkSession, unquote(file)) for file in files)
    return all(file.endswith(".parquet") for file in files) and any(
        size >= _LARGE_BYTES for size in accumulate(sizes)
    )


def split_by_bloom_filter(
    df: DataFrame,
    *key_dfs: DataFrame,
    counts: Sequence[int] = (),
    rest_where: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates, whose key is null or may be in ``key_dfs``, and definite non-matches.

    Each of ``key_dfs`` must be materialized and have one column, with the same name and type as in ``df``.
    ``counts`` gives their row counts, if already known. Both outputs rescan ``df``, so its data must not
    change between reads. If ``rest_where`` is given, the second output is filtered by that condition,
    and both outputs are materialized from a single scan.
    """
    conditions, temp_columns = [], []
    for index, keys_df in enumerate(key_dfs):
        (column,) = map(quoted, keys_df.columns)
        conditions.append(f"{column} IS NULL")
        if key_count := (counts[index] if counts else keys_df.count()):
            block, lane, mask = _bloom_position_exprs(
                column, min(key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
            )
            positions_df = keys_df.selectExpr(
                f"{block} AS block", f"{lane} AS lane", f"{mask} AS bits"
            )
            word_exprs = ", ".join(
                f"bit_or(if(lane = {n}, bits, 0L))" for n in range(16)
            )
            bloom_df = aggregate_by(
                positions_df, ["block"], words=f"array({word_exprs})"
            ).toDF(f"_block_{index}", f"_words_{index}")
            df = df.join(
                bloom_df.hint("broadcast"), expr(f"{block} = _block_{index}"), "left"
            )
            conditions.append(f"(~_words_{index}[{lane}] & {mask}) <=> 0L")
            temp_columns += bloom_df.columns
    is_candidate = expr(" OR ".join(conditions) or "false")
    if rest_where:
        filtered_df = df.withColumn("_is_caught", is_candidate).where(
            f"_is_caught OR ({rest_where})"
        )
        df = materialize(filtered_df.drop(*temp_columns))
        is_candidate = col("_is_caught")
        temp_columns = ["_is_caught"]
    return df.where(is_candidate).drop(*temp_columns), df.where(~is_candidate).drop(
        *temp_columns
    )


def split_duplicate_candidates(
    df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be duplicated or null, and rows where it is known to be unique.

    Only bigint columns of large Parquet tables are pre-filtered. Otherwise every row is a candidate.
    """
    if df.select(quoted_col(column)).schema[
        0
    ].dataType == LongType() and is_large_parquet(df):
        return split_by_bloom_filter(
            df, materialize(find_duplicate_id_candidates(df, column))
        )
    return df, df.limit(0)


def _bloom_position_exprs(key: str, num_blocks: int) -> tuple[str, str, str]:
    """Return SQL for a key's block, lane (word within the block) and three-bit mask, each from different hash bits."""
    hash_expr = f"xxhash64({key})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return (
        f"shiftrightunsigned({hash_expr}, 22) % {num_blocks}",
        f"int(shiftright({hash_expr}, 18) & 15)",
        f"({mask})",
    )
