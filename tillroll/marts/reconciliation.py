"""Reconcile the marts against each other, the raw order lines and the previous release."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import sum_money, sum_units
from tillroll.functions.text import literal
from tillroll.marts.facts import DAILY_GRAIN
from tillroll.marts.tables import DAILY_SALES, RETURN_RATES, STORE_PERFORMANCE
from tillroll.model import BRANDS, IS_SALE, ORDER_ITEMS, ORDERS, STORES
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.feeds import Feeds, Sources
from tillroll.staging.current import SALES_MEASURES, sold_orders, join_current_columns
from tillroll.staging.views import get_staged_rows

# Marts that contain sales, each paired with its units-sold column.
_SALES_MARTS = {
    "daily": (DAILY_SALES, "unit_count"),
    "store": (STORE_PERFORMANCE, "unit_count"),
    "product": (RETURN_RATES, "units_sold"),
}


def reconcile_marts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compare units and net sales per brand across the daily, store and product marts, and flag whether they balance.

    The first two always match. The product mart uses the product's brand and ignores stores, so a
    discrepancy indicates products sold under another brand or orders from unknown stores.
    """
    feeds = Feeds(spark, sources)
    measures_df = union_by_name(
        mart.rows(feeds).selectExpr(
            "brand_id", f"{units_column} AS {label}_units", f"net_sales AS {label}_net"
        )
        for label, (mart, units_column) in _SALES_MARTS.items()
    )
    totals_df = aggregate_by(
        measures_df,
        ["brand_id"],
        **{f"{label}_units": sum_units(f"{label}_units") for label in _SALES_MARTS},
        **{f"{label}_net": sum_money(f"{label}_net") for label in _SALES_MARTS},
    )
    units_match = "daily_units = store_units AND store_units = product_units"
    return with_columns(
        totals_df,
        is_balanced=f"{units_match} AND daily_net = store_net AND store_net = product_net",
    )


def explain_dropped_lines(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report how many raw order lines the daily sales mart's joins drop, keep or duplicate, and why.

    ``paths`` counts the join paths from a key to a brand. It is propagated from brands to stores to
    orders, so the join fan-out is never materialized.
    """
    feeds = Feeds(spark, sources)
    brands_df = aggregate_by(feeds.raw(BRANDS), ["brand_id"], paths="count(*)")
    stores_df = aggregate_by(
        lookup_join(feeds.raw(STORES), brands_df, "brand_id", "left"),
        ["store_id"],
        paths=sum_units("paths"),
    )
    orders_df = aggregate_by(
        lookup_join(feeds.raw(ORDERS), stores_df, "store_id", "left"),
        ["order_id"],
        sales=f"count_if({IS_SALE})",
        paths=f"sum(paths) FILTER (WHERE {IS_SALE})",
    )
    lines_df = aggregate_by(
        get_staged_rows(feeds, ORDER_ITEMS),
        ["order_id"],
        line_count="count(*)",
        net="sum(net_amount)",
    )
    outcome_expr = """CASE
        WHEN sales IS NULL THEN 'no_order'
        WHEN sales = 0 THEN 'not_a_sale'
        WHEN paths IS NULL THEN 'no_store'
        WHEN paths = 0 THEN 'no_brand'
        WHEN paths = 1 THEN 'counted'
        ELSE 'multiplied'
    END"""
    return aggregate_by(
        lines_df.join(orders_df, "order_id", "left"),
        [f"{outcome_expr} AS fate"],
        line_count="sum(line_count)",
        line_net=sum_money("net"),
        joined_count=sum_units("line_count * paths"),
        joined_net=sum_money("net * paths"),
    )


def diff_daily_sales(
    spark: SparkSession, sources: Sources, released_at: str = "2025-12-01"
) -> DataFrame:
    """Return the daily sales rows that were added, removed or restated since a release.

    Both builds use current rows. The old build includes only the orders and lines loaded
    before ``released_at``. Unchanged groups are omitted.
    """
    feeds = Feeds(spark, sources)
    loaded_before_release = f"loaded_at < TIMESTAMP_NTZ {literal(released_at)}"
    release_feeds = Feeds(
        spark,
        {
            source.raw_name: feeds.raw(source).where(loaded_before_release)
            for source in (ORDERS, ORDER_ITEMS)
        },
    )
    orders_df = union_by_name(
        [
            with_columns(sold_orders(release_feeds), is_new="false"),
            with_columns(sold_orders(feeds), is_new="true"),
        ]
    )
    with_brand_df = join_current_columns(
        join_current_columns(orders_df, feeds, STORES, "brand_id"), feeds, BRANDS
    )

    sum_exprs = ", ".join(f"sum({name}) AS {name}" for name in SALES_MEASURES)
    build_totals_df = aggregate_by(
        with_brand_df,
        [*DAILY_GRAIN, "is_new"],
        figures=f"struct(count(*) AS order_count, {sum_exprs})",
    )
    comparison_df = aggregate_by(
        build_totals_df,
        DAILY_GRAIN,
        old="max(figures) FILTER (WHERE NOT is_new)",
        new="max(figures) FILTER (WHERE is_new)",
    )
    return comparison_df.where("old IS DISTINCT FROM new").selectExpr(
        *DAILY_GRAIN,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{build}.{measure} AS {build}_{measure}"
            for measure in ("order_count", "unit_count", "net_sales")
            for build in ("old", "new")
        ),
    )
