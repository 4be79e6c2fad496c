"""Maintain the current orders table by upserting delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import ORDERS
from tillroll.operators.arrivals import assign_equal_batches
from tillroll.operators.frames import union_by_name
from tillroll.operators.versions import get_latest_records
from tillroll.sources.deliveries import (
    REJECTED_LINES_DDL,
    validate_lines,
    get_loaded_rows,
    rejected_lines,
)
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import generate_folder_path, pinned
from tillroll.sources.partitioned import ByIdBlock, PartitionedTable, by_month
from tillroll.sources.records import Journal
from tillroll.staging.views import stage

_ORDERS_DDL = """
    order_id bigint, customer_id bigint, store_id bigint, channel string, order_date date, order_status string,
    source_file string, source_line bigint, loaded_at timestamp_ntz
"""
# The latest loaded_at takes precedence. On a tie, a delivered line outranks a seeded row, whose source_file is null.
_PRECEDENCE_COLUMNS = ("loaded_at", "source_file", "source_line", *ORDERS.columns)


class OrdersTable:
    """Stores one row per order in ``<folder>/orders``. Lineage columns allow files to be merged in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = PartitionedTable(
            spark, f"{folder}/orders", _ORDERS_DDL, ByIdBlock("order_id")
        )
        self.rejected = PartitionedTable(
            spark, f"{folder}/rejected_lines", REJECTED_LINES_DDL, by_month("loaded_at")
        )
        self._journal = Journal(spark, f"{folder}/journal")

    def seed(self, raw_orders: DataFrame) -> None:
        """Initialize the table with the latest raw record for each order, unless it is already seeded."""
        latest_orders = get_latest_records(
            raw_orders.where("order_id IS NOT NULL"), ["order_id"], ORDERS.version_order
        )
        seed_rows = stage(
            latest_orders,
            ORDERS,
            keep=[
                "string(NULL) AS source_file",
                "bigint(NULL) AS source_line",
                "loaded_at",
            ],
        )
        self._journal.run_once("seed", lambda: self.orders.replace(seed_rows))

    def merge(self, validated_lines: DataFrame) -> None:
        """Upsert orders from validated delivery lines, and store the lines rejected from order files."""
        self.rejected.merge(
            rejected_lines(validated_lines.where(f"source_name = '{ORDERS.name}'")),
            lambda existing, new: union_by_name([existing, new]).distinct(),
        )
        loaded_orders = get_loaded_rows(
            validated_lines, ORDERS, "file_name", "line_no"
        ).where("order_id IS NOT NULL")
        updates = stage(
            loaded_orders,
            ORDERS,
            keep=["file_name AS source_file", "line_no AS source_line", "loaded_at"],
        )
        self.orders.merge(
            updates,
            lambda existing, new: get_latest_records(
                union_by_name([existing, new]), ["order_id"], _PRECEDENCE_COLUMNS
            ),
        )

    def read(self) -> DataFrame:
        """Return the stored orders, each with the source file that last updated it."""
        return self.orders.read().select(*ORDERS.columns, "source_file")


def merge_landed_orders(
    spark: SparkSession, sources: Sources, folder: str | None = None, passes: int = 2
) -> DataFrame:
    """Upsert the delivered order files into the current orders table, and return that table.

    The backlog is merged in ``passes`` batches, oldest first, so a failure loses at most one batch of work.
    A delivered row replaces the entire order, including with nulls. Orders are never deleted.
    """
    feeds = Feeds(spark, sources)
    orders_table = OrdersTable(
        spark, folder or generate_folder_path(spark, "order_book")
    )
    orders_table.seed(feeds.raw(ORDERS))
    with pinned(
        spark,
        validate_lines(feeds.landed_lines()).where(f"source_name = '{ORDERS.name}'"),
    ) as validated_lines:
        (backlog,) = assign_equal_batches([validated_lines], passes)
        for batch_index in range(passes):
            orders_table.merge(backlog.where(f"part = {batch_index}"))
    return orders_table.read()
