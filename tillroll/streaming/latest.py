"""Streaming upserts that maintain the latest version of each order and stock position.

The target table is the only state. It retains the raw values of the latest row, so that later batches
are compared against the same representation and the result does not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.marts.facts import IS_AVAILABLE
from tillroll.model import INVENTORY, ORDERS, Source
from tillroll.operators.frames import with_columns, union_by_name
from tillroll.operators.versions import get_latest_records
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.partitioned import ByIdBlock, PartitionedTable
from tillroll.staging.current import STORE_PRODUCT_KEY, filter_valid_stock_counts
from tillroll.staging.views import stage
from tillroll.streaming.job import StreamJob

# Partition by store bucket and product id range: a store's count touches one bucket, and a late row one partition.
_STOCK_PARTITIONING = ByIdBlock(
    "product_id", min_width=2**14, lane_column="store_id", lanes=16
)

_ORDERS_DDL = f"""
    order_id bigint, customer_id bigint, store_id bigint, channel string, order_date date, order_status string,
    loaded_at timestamp_ntz, first_loaded_at timestamp_ntz, delivery_count bigint,
    delivered struct<{ORDERS.raw_ddl}>, batch_id bigint
"""
_STOCK_DDL = f"""
    store_id bigint, product_id bigint, snapshot_date date, inventory_id bigint,
    quantity_on_hand bigint, quantity_reserved bigint, quantity_available bigint, is_available boolean,
    delivered struct<{INVENTORY.raw_ddl}>
"""


class LiveOrders(StreamJob):
    """Upserts the order feed into ``<folder>/current_orders``, with each order's first arrival and delivery count."""

    inputs = {ORDERS.raw_name: ORDERS.raw_ddl}

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/current_orders",
            _ORDERS_DDL,
            ByIdBlock("order_id"),
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return with_columns(
            orders.where("order_id IS NOT NULL"),
            first_loaded_at="loaded_at",
            delivery_count="1L",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge_once(batch_df, _upsert_orders, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("delivered", "batch_id")


class LiveStock(StreamJob):
    """Upserts the inventory feed into ``<folder>/stock_position``: the latest count per store and product."""

    inputs = {INVENTORY.raw_name: INVENTORY.raw_ddl}

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/stock_position", _STOCK_DDL, _STOCK_PARTITIONING
        )

    def prepare(self, inventory: DataFrame) -> DataFrame:
        return filter_valid_stock_counts(inventory)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, _upsert_stock)

    def result(self) -> DataFrame:
        return self.table.read().drop("delivered")


def stream_current_orders(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LiveOrders` with the full order feed and return the resulting table."""
    return LiveOrders(spark, folder).backfill(Feeds(spark, sources).raw(ORDERS))


def stream_stock_position(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LiveStock` with the full inventory feed and return the resulting table."""
    return LiveStock(spark, folder).backfill(Feeds(spark, sources).raw(INVENTORY))


def _upsert_orders(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    agg_exprs = {
        "first_loaded_at": "min(first_loaded_at)",
        "delivery_count": "sum(delivery_count)",
    }
    versions = union_by_name([stored.select("delivered.*", *agg_exprs), arrived])
    latest_df = get_latest_records(
        versions, ["order_id"], ORDERS.version_order, **agg_exprs
    )
    return stage(
        latest_df, ORDERS, keep=["loaded_at", *agg_exprs, _raw_struct_expr(ORDERS)]
    )


def _upsert_stock(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    versions = union_by_name(
        [stored.selectExpr("delivered.*", "snapshot_date AS counted_on"), arrived]
    )
    latest_df = get_latest_records(
        versions, STORE_PRODUCT_KEY, ["counted_on", *INVENTORY.version_order]
    )
    return with_columns(
        stage(latest_df, INVENTORY, keep=[_raw_struct_expr(INVENTORY)]),
        is_available=IS_AVAILABLE,
    )


def _raw_struct_expr(source: Source) -> str:
    return f"struct({', '.join(source.raw_columns)}) AS delivered"
