"""Split new feed rows into incremental loads that are tracked in a journal."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame

from tillroll.operators.arrivals import build_batch_filters
from tillroll.operators.frames import union_by_name
from tillroll.sources.copies import FeedReplica
from tillroll.sources.records import Journal


def apply_incremental_loads(
    feeds: Mapping[FeedReplica, DataFrame],
    cutoffs: Sequence[str],
    journal: Journal,
    apply_load: Callable[..., None],
) -> None:
    """Split unreplicated rows at the cutoffs, and call ``apply_load(load_id, *load_dfs)`` for each non-empty load.

    Load numbering continues from the number of finished loads in the journal, so an interrupted
    load is retried with the same ID and overwrites its partial output.
    """
    finished_count = journal.entries().where("outcome = 'finished'").count()
    load_numbers = count(finished_count)
    with ExitStack() as stack:
        new_dfs = [
            stack.enter_context(replica.unseen(feed, f"load_{finished_count}"))
            for replica, feed in feeds.items()
        ]
        for load_filter in build_batch_filters(cutoffs):
            load_dfs = [df.where(load_filter) for df in new_dfs]
            if not union_by_name(load_dfs).isEmpty():
                apply_load(f"load_{next(load_numbers)}", *load_dfs)
