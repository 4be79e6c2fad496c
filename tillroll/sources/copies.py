"""Per-job replicas of append-only feeds, used to detect exactly which rows are new."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.concurrency import run_concurrently
from tillroll.functions.text import literal
from tillroll.sources.folders import exists, pinned
from tillroll.sources.partitioned import PartitionedLog


class FeedReplica(PartitionedLog):
    """A log that stores each feed row once. Each completed batch records its latest ``loaded_at`` as a watermark."""

    def append(self, df: DataFrame, batch: int | str) -> None:
        super().append(df, batch)
        watermark = df.selectExpr(
            f"{literal(str(batch))} AS batch", "max(loaded_at) AS latest"
        )
        watermark.write.mode("append").parquet(self._marks_path)

    def take_in(self, feed: DataFrame, batch: int | str) -> None:
        """Ingest the feed's new rows as the given batch. Replaying a completed batch is a no-op."""
        if self._marks().where(f"batch = {literal(str(batch))}").isEmpty():
            with self.unseen(feed, batch) as new_rows:
                self.append(new_rows, batch)

    @contextmanager
    def unseen(self, feed: DataFrame, batch: int | str) -> Iterator[DataFrame]:
        """Yield the feed rows not stored by any other batch, preserving duplicates. Valid only within the context.

        Only rows at or after the high watermark are compared, which handles ties at the watermark. If they
        do not account for the feed's growth, some rows arrived late with older timestamps, so all rows are compared.
        """
        feed = feed.select(*self.schema.names)
        if not self.partitions():
            yield feed
            return
        stored = (
            self.read_batches().where(f"batch <> {literal(str(batch))}").drop("batch")
        )
        (watermark,) = self._marks().selectExpr("string(max(latest))").first()
        watermark_filter = (
            f"loaded_at >= TIMESTAMP_NTZ '{watermark}'" if watermark else "true"
        )
        dfs = [
            feed,
            stored,
            feed.where(watermark_filter),
            stored.where(watermark_filter),
        ]
        feed_count, stored_count, recent_feed_count, recent_stored_count = (
            run_concurrently(self.spark, lambda df: df.count(), dfs)
        )
        if recent_feed_count - recent_stored_count != feed_count - stored_count:
            watermark_filter = "true"
        elif feed_count == stored_count:
            yield feed.limit(0)
            return
        with pinned(
            self.spark,
            feed.where(watermark_filter).exceptAll(stored.where(watermark_filter)),
        ) as new_rows:
            yield new_rows

    @property
    def _marks_path(self) -> str:
        return f"{self.path}_marks"

    def _marks(self) -> DataFrame:
        paths = [self._marks_path] if exists(self.spark, self._marks_path) else []
        return self.spark.read.schema("batch string, latest timestamp_ntz").parquet(
            *paths
        )
