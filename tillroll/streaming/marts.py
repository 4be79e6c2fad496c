"""Incremental daily sales and return-rate marts. After each micro-batch they match the batch marts for the same data.

The lookup tables are append-only, and an order line may arrive before its header. Both jobs therefore
store the lines seen so far and a replica of the headers. Each batch applies only the delta from its
new lines and new headers, and a replayed batch reads the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.marts import facts
from tillroll.model import (
    BRANDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    STORES,
    Source,
)
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.id_sets import build_id_bitmap
from tillroll.operators.joins import filter_by_bitmap, filter_by_ids
from tillroll.sources.copies import FeedReplica
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, pinned
from tillroll.sources.partitioned import (
    BY_ARRIVAL,
    ByIdBlock,
    PartitionedLog,
    PartitionedTable,
    by_month,
)
from tillroll.staging.current import SALES_MEASURES
from tillroll.staging.views import stage, get_staged_rows
from tillroll.streaming.job import StreamJob

_LINES_DDL = """
    order_id bigint, product_id bigint, quantity bigint,
    gross_amount decimal(31,2), discount_amount decimal(10,2), net_amount decimal(32,2), loaded_at timestamp_ntz
"""
_MOVEMENTS_DDL = """
    product_id bigint, units_sold decimal(38,0), units_returned decimal(38,0),
    net_sales decimal(38,2), return_amount decimal(38,2), batch_id bigint
"""
_RETURN_RATES_DDL = """
    product_id bigint, sku string, product_name string, category string, brand_id bigint, brand_name string,
    units_sold bigint, units_returned bigint, net_sales decimal(38,2), return_amount decimal(38,2),
    return_rate decimal(38,4)
"""
_DAILY_MEASURES = ("order_count", *SALES_MEASURES)


class _LiveMart(StreamJob):
    """Maintains ``<folder>/lines`` and lookup table replicas, tagging each row with the ``batch`` that ingested it."""

    runs_at_every_start = True

    def _keep(
        self, new_lines: DataFrame, lookup_sources: list[Source], batch_id: int
    ) -> list[DataFrame]:
        """Store the batch's new lines and lookup rows, then return all lines followed by each full lookup table."""

        def ingest_source(source: Source) -> DataFrame:
            return (
                self._all_lines(new_lines, batch_id)
                if source is ORDER_ITEMS
                else self._all_rows(source, batch_id)
            )

        return run_concurrently(
            self.spark, ingest_source, [ORDER_ITEMS, *lookup_sources]
        )

    def _all_lines(self, new_lines: DataFrame, batch_id: int) -> DataFrame:
        log = PartitionedLog(self.spark, f"{self.folder}/lines", _LINES_DDL, BY_ARRIVAL)
        log.append(new_lines.where("order_id IS NOT NULL"), batch_id)
        return log.read_batches()

    def _all_rows(self, source: Source, batch_id: int) -> DataFrame:
        replica = FeedReplica(
            self.spark, f"{self.folder}/{source.name}", source.raw_ddl, BY_ARRIVAL
        )
        replica.take_in(self._lookups().raw(source), batch_id)
        return stage(replica.read_batches(), source, keep=["batch"])


class LiveDailySales(_LiveMart):
    """Aggregates streamed order lines into ``<folder>/daily_sales``. ``tables`` provides orders, stores and brands.

    Each batch adds the new aggregates of the affected orders and subtracts their previous ones, so an order is
    counted once even if its lines span several batches. A new store or brand row affects all of its orders.
    """

    inputs = {ORDER_ITEMS.raw_name: ORDER_ITEMS.raw_ddl}

    @property
    def table(self) -> PartitionedTable:
        ddl = f"{facts.DAILY_SALES_DDL}, batch_id bigint"
        return PartitionedTable(
            self.spark, f"{self.folder}/daily_sales", ddl, by_month("order_date")
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return stage(lines, ORDER_ITEMS, keep=["loaded_at"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines, orders, stores, brands = self._keep(
            batch_df, [ORDERS, STORES, BRANDS], batch_id
        )
        is_new = f"batch = '{batch_id}'"
        changed_stores = union_by_name(
            [
                stores.where(is_new),
                stores.join(brands.where(is_new), "brand_id", "left_semi"),
            ]
        )
        changed_dfs = [
            batch_df,
            orders.where(is_new),
            filter_by_ids(orders, changed_stores, "store_id"),
        ]
        affected_order_bitmap = materialize(
            build_id_bitmap(
                union_by_name(df.select("order_id") for df in changed_dfs), "order_id"
            )
        )
        previous_lines = materialize(
            filter_by_bitmap(
                lines.where(f"NOT {is_new}"), affected_order_bitmap, "order_id"
            )
        )
        affected_lines = union_by_name([batch_df, previous_lines])
        deltas = [
            facts.daily_sales(
                affected_lines,
                _filter_by_order_ids(orders, affected_lines),
                stores,
                brands,
            )
        ]
        if not previous_lines.isEmpty():
            lookup_dfs = [_filter_by_order_ids(orders, previous_lines), stores, brands]
            previous_sales = facts.daily_sales(
                previous_lines, *(df.where(f"NOT {is_new}") for df in lookup_dfs)
            )
            deltas.append(
                with_columns(
                    previous_sales, **{name: f"-{name}" for name in _DAILY_MEASURES}
                )
            )
        with pinned(self.spark, union_by_name(deltas)) as changes:
            self.table.merge_once(changes, _merge_daily_sales, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class LiveReturnRates(_LiveMart):
    """Aggregates streamed order lines and returns into ``<folder>/return_rates``.

    ``tables`` provides orders, products and brands. Sales and returns are summed per product id in
    ``<folder>/movements``, including unknown products, and are never matched to each other.
    After each batch the totals are joined to the current product catalogue.
    """

    inputs = {source.raw_name: source.raw_ddl for source in (ORDER_ITEMS, RETURNS)}

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/return_rates",
            _RETURN_RATES_DDL,
            ByIdBlock("product_id"),
        )

    def prepare(self, lines: DataFrame, returns: DataFrame) -> DataFrame:
        staged_lines = stage(
            lines, ORDER_ITEMS, keep=["loaded_at", "false AS is_return"]
        )
        staged_returns = stage(returns, RETURNS).select(
            "product_id", "quantity_returned", "return_amount"
        )
        return union_by_name(
            [staged_lines, with_columns(staged_returns, is_return="true")]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.where("NOT is_return")
        returns = batch_df.where("is_return")
        is_new = f"batch = '{batch_id}'"
        lines, orders = self._keep(new_lines, [ORDERS], batch_id)
        new_orders = orders.where(is_new)
        deltas = [
            facts.aggregate_product_movements(
                new_lines, _filter_by_order_ids(orders, new_lines), returns
            )
        ]
        if batch_id and not new_orders.isEmpty():
            previous_lines = _filter_by_order_ids(
                lines.where(f"NOT {is_new}"), new_orders
            )
            deltas.append(
                facts.aggregate_product_movements(
                    previous_lines, new_orders, returns.limit(0)
                )
            )
        movements = PartitionedTable(
            self.spark,
            f"{self.folder}/movements",
            _MOVEMENTS_DDL,
            ByIdBlock("product_id"),
        )
        with pinned(self.spark, union_by_name(deltas)) as changes:
            movements.merge_once(changes, _merge_movements, batch_id)
        dimension_dfs = (
            get_staged_rows(self._lookups(), source) for source in (PRODUCTS, BRANDS)
        )
        self.table.replace(
            facts.format_return_rates(movements.read(), *dimension_dfs),
            self.table.partitions(),
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_daily_sales(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LiveDailySales` with all order lines and return the resulting mart."""
    return LiveDailySales(spark, folder, sources).backfill(
        Feeds(spark, sources).raw(ORDER_ITEMS)
    )


def stream_return_rates(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LiveReturnRates` with all order lines and returns, and return the resulting mart."""
    feeds = Feeds(spark, sources)
    return LiveReturnRates(spark, folder, sources).backfill(
        feeds.raw(ORDER_ITEMS), feeds.raw(RETURNS)
    )


def _filter_by_order_ids(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return filter_by_bitmap(
        df, materialize(build_id_bitmap(keys_df, "order_id")), "order_id"
    )


def _merge_daily_sales(stored: DataFrame, additions: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in _DAILY_MEASURES}
    return facts.format_daily_sales(
        aggregate_by(
            union_by_name([stored, additions]),
            [*facts.DAILY_GRAIN, "brand_name"],
            **sum_exprs,
        )
    )


def _merge_movements(stored: DataFrame, additions: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in facts.PRODUCT_MEASURES}
    return aggregate_by(union_by_name([stored, additions]), ["product_id"], **sum_exprs)
