"""Materialize the current rows once for reuse by all of a day's reports and models."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import INVENTORY, SOURCES
from tillroll.operators.frames import union_by_name
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.current import (
    get_current_rows,
    daily_tiers,
    returned_lines,
    snapshot_name,
    sold_lines,
    sold_orders,
    stock_counts,
)

_FACTS_FROM_RAW_ROWS = (daily_tiers, returned_lines, stock_counts)
_FACTS_FROM_CURRENT_ROWS = (sold_lines, sold_orders)


def snapshot_current_rows(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Write the current rows and the base facts for reports to a dedicated schema, and return the row counts.

    A report or model that uses this schema as its sources skips its largest shuffles. A schema that
    contains raw tables is rejected, since its readers would silently get stale rows.
    """
    feeds = Feeds(spark, sources)
    warehouse = Warehouse.open(spark, schema)
    if any(source.raw_name in warehouse for source in SOURCES):
        raise ValueError(
            f"{warehouse.name} holds raw tables. A snapshot needs a schema of its own."
        )

    base_tables = {
        snapshot_name(source.name): get_current_rows(feeds, source)
        for source in SOURCES
        if source is not INVENTORY
    }
    base_tables |= {
        snapshot_name(fact.__name__): fact(feeds) for fact in _FACTS_FROM_RAW_ROWS
    }
    warehouse.replace_tables(base_tables)
    snapshot_feeds = Feeds(spark, {name: warehouse[name] for name in base_tables})
    derived_tables = {
        snapshot_name(fact.__name__): fact(snapshot_feeds)
        for fact in _FACTS_FROM_CURRENT_ROWS
    }
    warehouse.replace_tables(derived_tables)
    return union_by_name(
        warehouse[name].selectExpr(f"'{name}' AS relation", "count(*) AS row_count")
        for name in [*base_tables, *derived_tables]
    )
