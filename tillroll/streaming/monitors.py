"""Streaming monitors for the order-line feed: daily data quality counts and alerts for lines without a header."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.functions.typed import has_unparseable_value
from tillroll.model import ORDER_ITEMS, ORDERS, PRODUCTS
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.id_sets import build_id_bitmap, find_missing_ids
from tillroll.operators.joins import lookup_join, prune_by_id_ranges
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, pinned
from tillroll.sources.partitioned import (
    PartitionedLog,
    PartitionedTable,
    Partitioning,
    by_month,
    by_year,
)
from tillroll.staging.views import stage
from tillroll.streaming.job import StreamJob

# Maps each daily metric to the SQL predicate for the rows it counts.
_QUALITY_COUNTS = {
    "row_count": "true",
    "missing_id_count": "order_item_id IS NULL",
    "repeat_count": "order_item_id IS NOT NULL",
    "unreadable_count": "is_unreadable",
    "unknown_product_count": "is_unknown IS NOT NULL",
    "negative_net_count": "is_negative",
}
_QUALITY_DDL = f"load_date date, {', '.join(f'{name} bigint' for name in _QUALITY_COUNTS)}, batch_id bigint"
_SEEN_IDS_DDL = "word bigint, bits bigint"
_SEEN_IDS_PARTITIONING = Partitioning("block", "int(shiftright(word, 18) & 63)")

_ALERTS_DDL = "order_item_id bigint, order_id bigint, loaded_at timestamp_ntz"
_HEADERS_DDL = (
    "order_id bigint, day date, first_at timestamp_ntz, last_at timestamp_ntz"
)
_PROGRESS_DDL = "latest_header timestamp_ntz"
_HEADER_WAIT_INTERVAL = "INTERVAL 24 HOURS"


class LineQualityMonitor(StreamJob):
    """Maintains row counts and data quality error counts per load date in ``<folder>/line_quality``.

    ``tables`` provides the products table. ``<folder>/seen_ids`` stores every line id in a bitmap, so
    duplicates are detected no matter how late they arrive.
    """

    inputs = {ORDER_ITEMS.raw_name: ORDER_ITEMS.raw_ddl}

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/line_quality",
            _QUALITY_DDL,
            by_year("load_date"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        extra_columns = [
            "date(loaded_at) AS load_date",
            f"{has_unparseable_value(ORDER_ITEMS)} AS is_unreadable",
        ]
        return stage(lines, ORDER_ITEMS, keep=extra_columns).selectExpr(
            "order_item_id",
            "product_id",
            "load_date",
            "is_unreadable",
            "(net_amount < 0) IS TRUE AS is_negative",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        unknown_products = materialize(
            find_missing_ids(batch, self._lookups().raw(PRODUCTS), "product_id")
        )
        lines = lookup_join(
            batch,
            with_columns(unknown_products, is_unknown="true"),
            "product_id",
            "left",
        )
        row_metrics = lines.selectExpr(
            "load_date",
            *(
                f"bigint({predicate}) AS {name}"
                for name, predicate in _QUALITY_COUNTS.items()
            ),
        )
        # Every row with an id was counted as a duplicate, so subtract the first occurrence of each new id.
        adjustments = self._first_sightings(batch, batch_id).selectExpr(
            "load_date", "-bigint(new_ids) AS repeat_count"
        )
        with pinned(
            self.spark, _merge_quality_counts(row_metrics, adjustments)
        ) as changes:
            self.table.merge_once(changes, _merge_quality_counts, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _first_sightings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's ids and count ``new_ids`` (not in any earlier batch or day) per bitmap word and day."""
        seen_ids = PartitionedLog(
            self.spark, f"{self.folder}/seen_ids", _SEEN_IDS_DDL, _SEEN_IDS_PARTITIONING
        )
        batch_bitmap = materialize(build_id_bitmap(batch, "order_item_id", "load_date"))
        seen_ids.append(
            aggregate_by(batch_bitmap, ["word"], bits="bit_or(bits)"), batch_id
        )
        prior_bitmap = prune_by_id_ranges(
            seen_ids.read_batches().where(f"batch <> '{batch_id}'"),
            batch_bitmap,
            "word",
        )
        seen_bits_expr = """bit_or(bits) OVER (
            PARTITION BY word ORDER BY batch IS NULL, load_date NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )"""
        new_id_counts = with_columns(
            union_by_name([prior_bitmap, batch_bitmap]),
            new_ids=f"bit_count(bits & ~coalesce({seen_bits_expr}, 0L))",
        )
        return new_id_counts.where("batch IS NULL")


class UnmatchedLinesMonitor(StreamJob):
    """Appends to ``<folder>/alerts`` each line whose order header did not arrive within 24 hours of it.

    Lines are matched against header arrival times, stored as one row per order and day. This avoids
    skew: a stream-stream join would pair every line of a large order with every duplicate of its header
    in a single task. Unmatched lines are buffered in ``<folder>/waiting`` until the header feed is more
    than a day past them, then checked one final time. There is no watermark, so late-arriving lines are
    never dropped. Headers must arrive in ``loaded_at`` order.
    """

    inputs = {source.raw_name: source.raw_ddl for source in (ORDER_ITEMS, ORDERS)}

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Sources | None = None,
    ) -> None:
        super().__init__(spark, folder, tables)
        self.alerts = PartitionedLog(
            spark, f"{self.folder}/alerts", _ALERTS_DDL, by_year("loaded_at")
        )
        self.provisional = PartitionedTable(
            spark, f"{self.folder}/provisional", _ALERTS_DDL, by_year("loaded_at")
        )
        self._waiting = PartitionedLog(
            spark, f"{self.folder}/waiting", _ALERTS_DDL, by_year("loaded_at")
        )
        self._headers = PartitionedLog(
            spark, f"{self.folder}/header_arrivals", _HEADERS_DDL, by_month("day")
        )
        self._progress = PartitionedLog(
            spark, f"{self.folder}/progress", _PROGRESS_DDL, by_year("latest_header")
        )

    def prepare(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        headers = orders.selectExpr("order_id", "loaded_at", "true AS is_header")
        return union_by_name(
            [
                lines.selectExpr(
                    "order_item_id", "order_id", "loaded_at", "false AS is_header"
                ),
                headers,
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.provisional.read().isEmpty():
            self.provisional.replace(batch.limit(0), self.provisional.partitions())
        headers = batch.where("is_header")
        arrivals = aggregate_by(
            headers,
            ["order_id", "date(loaded_at) AS day"],
            first_at="min(loaded_at)",
            last_at="max(loaded_at)",
        )
        self._headers.append(arrivals.where("order_id IS NOT NULL"), batch_id)
        self._progress.append(
            headers.selectExpr("max(loaded_at) AS latest_header").dropna(), batch_id
        )

        was_due = self._is_due_after(batch_id - 1)
        is_due = self._is_due_after(batch_id)
        newly_due = self._waiting.read().where(f"{is_due} AND NOT {was_due}")
        with pinned(
            self.spark,
            self._unmatched(union_by_name([batch.where("NOT is_header"), newly_due])),
        ) as unmatched:
            self.alerts.append(unmatched.where(is_due), batch_id)
            self._waiting.append(unmatched.where(f"NOT {is_due}"), batch_id)

    def close(self) -> None:
        """Evaluate pending lines as if both feeds had ended, and write their alerts to ``<folder>/provisional``.

        If the feeds resume, the next batch retracts these alerts and the lines remain pending.
        """
        pending = self._waiting.read().where(f"NOT {self._is_due_after(sys.maxsize)}")
        self.provisional.replace(
            self._unmatched(pending), self.provisional.partitions()
        )

    def result(self) -> DataFrame:
        return union_by_name([self.alerts.read(), self.provisional.read()])

    def _is_due_after(self, batch_id: int) -> str:
        """Return a SQL predicate for lines that have timed out, given the headers up to and including ``batch_id``."""
        progress = self._progress.read_batches().where(f"bigint(batch) <= {batch_id}")
        (latest,) = progress.selectExpr("string(max(latest_header))").first()
        return (
            f"(loaded_at < TIMESTAMP_NTZ '{latest}' - {_HEADER_WAIT_INTERVAL})"
            if latest
            else "false"
        )

    def _unmatched(self, lines: DataFrame) -> DataFrame:
        """Return lines with no header within 24 hours, using anti-joins on the same, previous and next day."""
        adjacent_days = lines.selectExpr(
            "explode(array(date(loaded_at) - 1, date(loaded_at) + 1)) AS day"
        )
        candidates = prune_by_id_ranges(
            self._headers.read(self._headers.partitions_of(adjacent_days)),
            lines,
            "order_id",
        )
        headers = candidates.withColumnRenamed("order_id", "header_id")
        within_window = f"first_at <= loaded_at + {_HEADER_WAIT_INTERVAL} AND last_at >= loaded_at - {_HEADER_WAIT_INTERVAL}"
        for offset in (0, -1, 1):
            join_condition = expr(
                f"order_id = header_id AND date_add(date(loaded_at), {offset}) = day AND {within_window}"
            )
            lines = lines.join(headers, join_condition, "left_anti")
        return lines


def stream_line_quality(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LineQualityMonitor` with the whole line feed, and return the daily counts."""
    return LineQualityMonitor(spark, folder, sources).backfill(
        Feeds(spark, sources).raw(ORDER_ITEMS)
    )


def stream_unmatched_lines(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Run :class:`UnmatchedLinesMonitor` over both feeds to completion, and return all alerts."""
    feeds = Feeds(spark, sources)
    job = UnmatchedLinesMonitor(spark, folder)
    job.backfill(feeds.raw(ORDER_ITEMS), feeds.raw(ORDERS))
    job.close()
    return job.result()


def _merge_quality_counts(*parts: DataFrame) -> DataFrame:
    return aggregate_by(
        union_by_name(parts),
        ["load_date"],
        **{name: f"sum({name})" for name in _QUALITY_COUNTS},
    )
