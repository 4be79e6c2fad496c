"""Staging views: every raw row with typed values and derived amounts.

Nothing is filtered, deduplicated or defaulted. An unparseable value becomes null, or in strict mode
fails the read with an error that reports the column and the value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.functions.typed import is_unreadable, parse_column
from tillroll.model import (
    BRANDS,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    SHELF_SALES,
    STORES,
    Source,
)
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.warehouse import Warehouse

# Columns that staging adds, as expressions over the typed columns. A discount applies once per line.
_LINE_AMOUNTS = {
    "gross_amount": "quantity * unit_price",
    "net_amount": "quantity * unit_price - discount_amount",
}
DERIVED_COLUMNS = {
    ORDER_ITEMS: _LINE_AMOUNTS,
    SHELF_SALES: _LINE_AMOUNTS,
    INVENTORY: {"quantity_available": "quantity_on_hand - quantity_reserved"},
}


def stage(
    df: DataFrame, source: Source, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a source's raw columns and add its derived columns, in batch or streaming.

    ``keep`` lists additional expressions to select from the raw columns.
    """
    if strict:
        df = df.where(_build_strict_cast_filter(source))
    return df.selectExpr(*_typed_columns(source), *keep).selectExpr(
        *_with_derived_columns(source)
    )


def get_staged_rows(feeds: Feeds, source: Source) -> DataFrame:
    """Return the rows of a source's staging view without publishing it."""
    return stage(feeds.raw(source), source)


def publish_view(
    warehouse: Warehouse, source: Source, strict: bool = False
) -> DataFrame:
    """Publish a source's staging view over its raw table in the same schema."""
    cast_query = f"SELECT {', '.join(_typed_columns(source))} FROM {warehouse.qualified(source.raw_name)}"
    if strict:
        cast_query += f" WHERE {_build_strict_cast_filter(source)}"
    query = f"SELECT {', '.join(_with_derived_columns(source))} FROM ({cast_query})"
    return warehouse.replace_view(source.view_name, query)


def publish_views(
    feeds: Feeds, sources: Iterable[Source], schema: str | None, strict: bool = False
) -> Warehouse:
    """Load the sources into a schema and publish a view over each. A scratch schema links to them instead."""
    warehouse = Warehouse.open(feeds.spark, schema)
    create_raw_table = feeds.load_into if schema else feeds.link_into

    def publish(source: Source) -> None:
        create_raw_table(warehouse, source)
        publish_view(warehouse, source, strict)

    run_concurrently(feeds.spark, publish, sources)
    return warehouse


def stg_brands(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Publish the staging view of brand master data."""
    return _publish_single_view(spark, sources, BRANDS, schema, strict=False)


def stg_stores(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of physical and online stores, with their opening dates."""
    return _publish_single_view(spark, sources, STORES, schema, strict)


def stg_products(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of products, with prices and costs as decimals."""
    return _publish_single_view(spark, sources, PRODUCTS, schema, strict)


def stg_customers(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of customer accounts, with their loyalty tiers and sign-up dates."""
    return _publish_single_view(spark, sources, CUSTOMERS, schema, strict)


def stg_orders(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of order headers from all channels, including cancelled orders."""
    return _publish_single_view(spark, sources, ORDERS, schema, strict)


def stg_order_items(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of order lines, with gross and net amounts as decimals."""
    return _publish_single_view(spark, sources, ORDER_ITEMS, schema, strict)


def stg_returns(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of returns and their refunds."""
    return _publish_single_view(spark, sources, RETURNS, schema, strict)


def stg_inventory(
    spark: SparkSession,
    sources: Sources,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the staging view of inventory snapshots, with the quantity available to sell."""
    return _publish_single_view(spark, sources, INVENTORY, schema, strict)


def _publish_single_view(
    spark: SparkSession,
    sources: Sources,
    source: Source,
    schema: str | None,
    strict: bool,
) -> DataFrame:
    return publish_views(Feeds(spark, sources), [source], schema, strict)[
        source.view_name
    ]


def _typed_columns(source: Source) -> list[str]:
    return [f"{parse_column(column)} AS {column}" for column in source.columns]


def _with_derived_columns(source: Source) -> list[str]:
    return [
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in DERIVED_COLUMNS.get(source, {}).items()
        ),
    ]


def _build_strict_cast_filter(source: Source) -> str:
    """Build cast assertions as a row filter, so an invalid value fails a query even if its column is not selected."""
    assertions = [
        f"assert_true(NOT {is_unreadable(column)}, "
        f"""'Unreadable value in {source.raw_name}.{column}: "' || {column} || '"') IS NULL"""
        for column in source.typed_columns
    ]
    return " AND ".join(assertions) or "true"
