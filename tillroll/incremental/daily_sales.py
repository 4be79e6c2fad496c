"""Incremental daily sales refresh that handles late-arriving lines, cancellations and date corrections.

Alongside the mart, the folder stores the raw rows of all loads and one row of totals per sold order. A load
recomputes only the affected orders, and rewrites only the month partitions that contain or previously
contained them. Each step depends only on the stored rows, so an interrupted load is safe to retry.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.incremental.loads import apply_incremental_loads
from tillroll.marts.facts import DAILY_GRAIN, DAILY_SALES_DDL, format_daily_sales
from tillroll.model import BRANDS, ORDER_ITEMS, ORDERS, STORES
from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.operators.joins import filter_by_ids
from tillroll.sources.copies import FeedReplica
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import generate_folder_path, pinned
from tillroll.sources.partitioned import PartitionedTable, by_month, by_year
from tillroll.sources.records import Journal
from tillroll.staging.current import SALES_MEASURES, sold_orders, join_current_columns
from tillroll.staging.views import stage

_ORDER_SALES_DDL = """
    order_id bigint, store_id bigint, channel string, order_date date,
    unit_count bigint, gross_sales decimal(38,2), total_discount decimal(38,2), net_sales decimal(38,2)
"""


class DailySalesRefresh:
    """Maintains the ``<folder>/daily_sales`` table. ``dimensions`` supplies the stores and brands."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Sources) -> None:
        self.spark = spark
        self.table = PartitionedTable(
            spark, f"{folder}/daily_sales", DAILY_SALES_DDL, by_month("order_date")
        )
        self.journal = Journal(spark, f"{folder}/journal")
        self._dimensions = Feeds(spark, dimensions)
        self._orders = FeedReplica(
            spark, f"{folder}/orders", ORDERS.raw_ddl, by_year("loaded_at")
        )
        self._lines = FeedReplica(
            spark, f"{folder}/order_items", ORDER_ITEMS.raw_ddl, by_year("loaded_at")
        )
        self._sales = PartitionedTable(
            spark, f"{folder}/order_sales", _ORDER_SALES_DDL, by_month("order_date")
        )

    def apply(self, load_id: str, orders: DataFrame, lines: DataFrame) -> None:
        """Apply a load of raw orders and order lines, skipping it if ``load_id`` has already been applied."""
        self.journal.run_once(load_id, partial(self._apply, load_id, orders, lines))

    def catch_up(
        self, orders: DataFrame, lines: DataFrame, cutoffs: Sequence[str] = ()
    ) -> None:
        """Given the full raw tables, apply the rows added since the last load."""
        apply_incremental_loads(
            {self._orders: orders, self._lines: lines},
            cutoffs,
            self.journal,
            self.apply,
        )

    def restate_brands(self) -> None:
        """Rebuild all months from the stored order totals after a store changes brand or a brand is renamed."""
        self.table.replace(
            self._daily_sales(self._sales.read()), self.table.partitions()
        )

    def _apply(self, load_id: str, orders: DataFrame, lines: DataFrame) -> None:
        rows_by_replica = {self._orders: orders, self._lines: lines}
        run_concurrently(
            self.spark,
            lambda replica: replica.append(rows_by_replica[replica], load_id),
            rows_by_replica,
        )
        if self._sales.partitions():
            months = self._restate_orders(orders, lines)
        else:
            self._sales.replace(
                self._sold_orders(self._orders.read(), self._lines.read())
            )
            months = self._sales.partitions()
        self.table.replace(self._daily_sales(self._sales.read(months)), months)

    def _restate_orders(self, new_orders: DataFrame, new_lines: DataFrame) -> set[int]:
        """Recompute totals for the orders affected by a load, and return the month partitions that may have changed."""
        all_lines = self._lines.read()
        # A correction can move a line to another order, so every order that ever contained it is affected.
        line_versions = filter_by_ids(all_lines, new_lines, "order_item_id")
        order_ids = union_by_name(
            [new_orders.select("order_id"), line_versions.select("order_id")]
        ).distinct()
        with (
            pinned(self.spark, order_ids) as affected_ids,
            pinned(
                self.spark, filter_by_ids(self._orders.read(), affected_ids, "order_id")
            ) as headers,
            pinned(
                self.spark,
                filter_by_ids(all_lines, affected_ids, "order_id").select(
                    "order_item_id"
                ),
            ) as line_ids,
        ):
            months = self._sales.partitions_of(stage(headers, ORDERS))
            recomputed_sales = self._sold_orders(
                headers, filter_by_ids(all_lines, line_ids, "order_item_id")
            )
            unaffected_sales = self._sales.read_for_update(months).join(
                affected_ids, "order_id", "left_anti"
            )
            self._sales.replace(
                union_by_name([unaffected_sales, recomputed_sales]), months
            )
        return months

    def _sold_orders(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return sold_orders(
            Feeds(self.spark, {ORDERS.raw_name: orders, ORDER_ITEMS.raw_name: lines})
        )

    def _daily_sales(self, orders: DataFrame) -> DataFrame:
        with_brand = join_current_columns(orders, self._dimensions, STORES, "brand_id")
        sums = {name: f"sum({name})" for name in SALES_MEASURES}
        totals = aggregate_by(with_brand, DAILY_GRAIN, order_count="count(*)", **sums)
        return format_daily_sales(
            join_current_columns(totals, self._dimensions, BRANDS, "brand_name")
        )


def refresh_daily_sales(
    spark: SparkSession,
    sources: Sources,
    cutoffs: Sequence[str] = ("2025-12-01", "2025-12-16"),
    folder: str | None = None,
) -> DataFrame:
    """Incrementally refresh and return daily sales, splitting new orders and lines into loads at ``cutoffs``.

    The result is the daily sales mart over current rows. Rows already loaded into ``folder`` are skipped.
    """
    feeds = Feeds(spark, sources)
    refresh = DailySalesRefresh(
        spark, folder or generate_folder_path(spark, "daily_sales"), sources
    )
    refresh.catch_up(feeds.raw(ORDERS), feeds.raw(ORDER_ITEMS), cutoffs)
    return refresh.table.read()
