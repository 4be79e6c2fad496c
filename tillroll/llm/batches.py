"""Helpers for splitting and concatenating Arrow batches to keep a task's memory usage bounded."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    return pairwise(
        find_run_boundaries(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        ).tolist()
    )


def compute_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset after concatenation, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Return one list per count, formed by concatenating that many consecutive ``lists``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(compute_offsets(counts)), lists.values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with the same value in the numeric column ``key`` stay in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_boundaries(batch[key].to_numpy())[-2])
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)
