"""Base class for streaming jobs: inbox reads, checkpointing and backfills from historical data."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import product
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.concurrency import run_concurrently
from tillroll.operators.arrivals import assign_equal_batches
from tillroll.operators.frames import union_by_name
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import (
    discard,
    exists,
    make_folder,
    move_folder,
    generate_folder_path,
    pinned,
    working_copies,
)
from tillroll.sources.records import Journal

# A stream copies the session config on start, so starts that temporarily change it must be serialized.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A job that reads Parquet files as they land in ``<inbox>/<table name>/`` and maintains tables in ``folder``.

    The checkpoint is also stored in ``folder``, so a job created with the same folder resumes where the
    last one stopped. Spark then replays the unfinished batch, so :meth:`apply` must be idempotent.

    ``tables`` provides the full raw tables used for lookups, if the job needs any.
    """

    # Maps each streaming input table to its DDL schema.
    inputs: ClassVar[Mapping[str, str]]
    output_mode: ClassVar[str] = "append"
    # Whether to run a batch on every start even without new input, because the lookup tables may have grown.
    runs_at_every_start: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Sources | None = None,
    ) -> None:
        self.spark = spark
        self.tables = tables
        self.folder = folder or generate_folder_path(spark, "stream")
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, inbox: str, every: str | None = None, max_batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the job with ``every`` as the trigger interval. If omitted, process the available files and stop."""
        stream_df = self.prepare(
            *(self._read(inbox, name, max_batch_bytes) for name in self.inputs)
        )
        if self.runs_at_every_start:
            stream_df = union_by_name([stream_df, self._start_signals()])
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._apply_pinned)
        )
        with _START_LOCK, _apply_default_settings(
            self.spark, _get_state_store_settings(keeps_running=bool(every))
        ):
            return writer.start()

    def catch_up(self, inbox: str) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(inbox).awaitTermination()

    def backfill(self, *history: DataFrame, batches: int = 3) -> DataFrame:
        """Replay historical tables, one per input, through the job in arrival order and return its result.

        The history is split into ``batches`` parts. They are moved to ``<folder>/inbox`` one at a time, and the
        job resumes from its checkpoint for each. A processed part is deleted if this call created it.
        Rerunning with the same folder resumes the backfill with the remaining parts.
        Raises ``ValueError`` if the history has grown since then: newer rows must go to the inbox.
        """
        inbox = f"{self.folder}/inbox"
        backlog = f"{self.folder}/backlog"
        journal = Journal(self.spark, f"{self.folder}/journal")
        split_step = f"cut {union_by_name(df.select() for df in history).count()} rows into {batches} parts"
        previous_split = journal.entries().where("outcome = 'finished'").first()
        if previous_split and previous_split.step != split_step:
            raise ValueError(
                f"The backfill of {self.folder} has {previous_split.step}. Newer rows belong in {inbox}."
            )
        journal.run_once(
            split_step, lambda: self._cut_into_parts(history, batches, backlog)
        )
        for part in range(batches):
            moves = {
                f"{backlog}/{name}/part={part}": f"{inbox}/{name}/backfill_{part}"
                for name in self.inputs
            }
            pending_moves = {
                backlog_path: inbox_path
                for backlog_path, inbox_path in moves.items()
                if exists(self.spark, backlog_path)
            }
            for backlog_path, inbox_path in pending_moves.items():
                move_folder(self.spark, backlog_path, inbox_path)
            self.catch_up(inbox)
            for inbox_path in () if previous_split else pending_moves.values():
                discard(self.spark, inbox_path)
        return self.result()

    def _read(self, inbox: str, name: str, max_batch_bytes: int | None) -> DataFrame:
        make_folder(self.spark, f"{inbox}/{name}")
        reader = self.spark.readStream.schema(self.inputs[name]).option(
            "recursiveFileLookup", True
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(f"{inbox}/{name}")

    def _start_signals(self) -> DataFrame:
        """Return a stream with no rows or columns that triggers a batch on each start by reading a new, empty file."""
        self.spark.range(0).write.mode("append").parquet(f"{self.folder}/starts")
        return (
            self.spark.readStream.schema("id long")
            .parquet(f"{self.folder}/starts")
            .drop("id")
        )

    def _lookups(self) -> Feeds:
        """Return the full lookup tables. They are reopened for each batch to pick up new rows."""
        if self.tables is None:
            raise ValueError(
                f"{type(self).__name__} needs the tables in which it looks things up."
            )
        return Feeds(self.spark, self.tables)

    def _cut_into_parts(
        self, history: Sequence[DataFrame], num_batches: int, backlog: str
    ) -> None:
        """Split the history into parts and write them to ``backlog``.

        Each part is written separately, since a partitioned write would sort every input split in memory.
        """
        tables = dict(
            zip(self.inputs, self._with_parts(history, num_batches), strict=True)
        )

        def write_part(table_part: tuple[str, int]) -> None:
            name, part = table_part
            part_df = tables[name].where(f"part = {part}").drop("part")
            part_df.write.mode("overwrite").parquet(f"{backlog}/{name}/part={part}")

        run_concurrently(self.spark, write_part, product(tables, range(num_batches)))

    def _with_parts(
        self, history: Sequence[DataFrame], num_batches: int
    ) -> list[DataFrame]:
        """Add a ``part`` column that assigns each historical row to a backfill batch."""
        return assign_equal_batches(history, num_batches)

    def _apply_pinned(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch once and process it in the caller's session, where adaptive query execution is enabled.

        A stream may run for months, so temporary copies are cleaned up after each batch.
        """
        with working_copies(), pinned(self.spark, batch_df) as materialized_df:
            self.apply(materialized_df, batch_id)


def _get_state_store_settings(keeps_running: bool) -> dict[str, str]:
    prefix = "spark.sql.streaming.stateStore"
    return {
        # RocksDB allows the state to grow beyond the JVM heap.
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Changelog checkpointing makes commits cheap, but the changelog must be replayed on every start.
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": str(keeps_running).lower(),
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
