"""Materialize the marts as tables, each built from the staging views in its schema."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.marts import facts
from tillroll.model import (
    BRANDS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    STORES,
    Source,
)
from tillroll.operators.frames import with_columns, union_by_name
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import scratch_folder, write_table
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.views import publish_views, get_staged_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A fact table, defined by its name, its transformation and the staged sources it takes as inputs."""

    name: str
    definition: Callable[..., DataFrame]
    inputs: tuple[Source, ...]

    def rows(self, feeds: Feeds) -> DataFrame:
        """Return the mart as a DataFrame without writing it."""
        return self.definition(
            *(get_staged_rows(feeds, source) for source in self.inputs)
        )

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Rebuild the table from the schema's staging views. On failure, the previous table is preserved."""
        views = (warehouse[source.view_name] for source in self.inputs)
        return warehouse.replace_table(self.name, self.definition(*views))


DAILY_SALES = Mart(
    "fct_daily_sales", facts.daily_sales, (ORDER_ITEMS, ORDERS, STORES, BRANDS)
)
STORE_PERFORMANCE = Mart(
    "fct_store_performance",
    facts.store_performance,
    (ORDER_ITEMS, ORDERS, STORES, BRANDS),
)
INVENTORY_AVAILABILITY = Mart(
    "fct_inventory_availability",
    facts.inventory_availability,
    (INVENTORY, STORES, PRODUCTS, BRANDS),
)
RETURN_RATES = Mart(
    "fct_return_rates",
    facts.return_rates,
    (ORDER_ITEMS, ORDERS, RETURNS, PRODUCTS, BRANDS),
)
MARTS = (DAILY_SALES, STORE_PERFORMANCE, INVENTORY_AVAILABILITY, RETURN_RATES)


@contextmanager
def sharing_work(
    spark: SparkSession, marts: Sequence[Mart] = MARTS
) -> Iterator[Sequence[Mart]]:
    """Yield equivalent marts that share computation. Build and write them all inside the block, from the same inputs.

    The daily and store marts both aggregate lines per order, so whichever is requested first computes
    both. If that fails, they are computed separately so that one mart's failure does not affect the other.
    """
    sales_marts = (DAILY_SALES, STORE_PERFORMANCE)
    lock = Lock()
    results = {}

    def get_or_build_mart(mart: Mart, *input_dfs: DataFrame) -> DataFrame:
        with lock:
            if not results:
                try:
                    results.update(_build_sales_marts(input_dfs, folder))
                except Exception as error:
                    logger.warning(
                        "The sales marts failed together, so they are computed apart: %s",
                        error,
                    )
                    results.update(
                        {
                            sales_mart: sales_mart.definition(*input_dfs)
                            for sales_mart in sales_marts
                        }
                    )
        return results[mart]

    shared_marts = {
        mart: replace(mart, definition=partial(get_or_build_mart, mart))
        for mart in sales_marts
    }
    with scratch_folder(spark) as folder:
        yield (
            [shared_marts.get(mart, mart) for mart in marts]
            if set(sales_marts) <= set(marts)
            else marts
        )


def fct_daily_sales(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Publish the daily sales mart: one row per date, brand and channel. Refunds are not subtracted."""
    return _build_single_mart(spark, sources, DAILY_SALES, schema)


def fct_store_performance(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Publish the store performance mart: all-time sales and average order value per store."""
    return _build_single_mart(spark, sources, STORE_PERFORMANCE, schema)


def fct_inventory_availability(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Publish the inventory mart: every snapshot row with its dimension attributes and an in-stock flag."""
    return _build_single_mart(spark, sources, INVENTORY_AVAILABILITY, schema)


def fct_return_rates(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Publish the return-rate mart: units returned divided by units sold, per product."""
    return _build_single_mart(spark, sources, RETURN_RATES, schema)


def _build_single_mart(
    spark: SparkSession, sources: Sources, mart: Mart, schema: str | None
) -> DataFrame:
    return mart.publish(publish_views(Feeds(spark, sources), mart.inputs, schema))


def _build_sales_marts(
    input_dfs: Sequence[DataFrame], folder: str
) -> dict[Mart, DataFrame]:
    """Build both marts in one plan. Spark scans and shuffles the order lines once, provided both select the same sums."""
    marts = {
        DAILY_SALES: DAILY_SALES.definition(*input_dfs),
        STORE_PERFORMANCE: STORE_PERFORMANCE.definition(
            *input_dfs, keep=["total_discount"]
        ),
    }
    combined_df = write_table(
        union_by_name(
            with_columns(df, mart=f"'{mart.name}'") for mart, df in marts.items()
        ),
        folder,
    )
    daily_df, store_df = (
        combined_df.where(f"mart = '{mart.name}'").select(*df.columns)
        for mart, df in marts.items()
    )
    return {DAILY_SALES: daily_df, STORE_PERFORMANCE: store_df.drop("total_discount")}
