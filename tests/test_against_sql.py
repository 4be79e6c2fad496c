"""Test that every deterministic job matches its reference SQL query."""

import pytest

from tests.compare import assert_matches_sql
from tillroll.incremental import daily_sales, orders, tier_history
from tillroll.marts import reconciliation, tables
from tillroll.plans import loading
from tillroll.quality import consistency, failures, lateness
from tillroll.reports import customers, products, sales, stock
from tillroll.sources.warehouse import Warehouse
from tillroll.staging import snapshot, views
from tillroll.streaming import deliveries, latest, marts, monitors

# Jobs that need only one or a few Spark actions and are tested on every dataset.
QUERIES = [
    views.stg_brands,
    views.stg_stores,
    views.stg_products,
    views.stg_customers,
    views.stg_orders,
    views.stg_order_items,
    views.stg_returns,
    views.stg_inventory,
    tables.fct_daily_sales,
    tables.fct_store_performance,
    tables.fct_inventory_availability,
    tables.fct_return_rates,
    reconciliation.reconcile_marts,
    reconciliation.explain_dropped_lines,
    reconciliation.diff_daily_sales,
    consistency.audit_return_totals,
    consistency.audit_return_links,
    consistency.audit_inventory_grain,
    lateness.feed_lateness,
    loading.load_landed_files,
    sales.daily_sales_trend,
    sales.sales_cube,
    sales.order_volume_anomalies,
    sales.comparable_store_sales,
    products.margin_after_returns,
    products.top_products,
    products.product_abc_classes,
    products.return_reasons_and_lag,
    products.price_elasticity,
    customers.customer_lifetime_value,
    customers.cohort_retention,
    customers.loyalty_channel_mix,
    stock.stock_cover,
    stock.stockout_spells,
    stock.stock_at_sale,
    stock.sell_through,
]

# Multi-step jobs, mapped to the reference query for their final result.
LONG_JOBS = {
    failures.list_check_failures: "check_failures",
    orders.merge_landed_orders: "merge_landed_orders",
    daily_sales.refresh_daily_sales: "current_daily_sales",
    tier_history.customer_tier_history: "customer_tier_history",
    customers.link_customer_accounts: "link_customer_accounts",
    deliveries.stream_landed_files: "delivery_ledger",
    marts.stream_daily_sales: "fct_daily_sales",
    marts.stream_return_rates: "fct_return_rates",
    latest.stream_current_orders: "order_deliveries",
    latest.stream_stock_position: "stock_position",
    monitors.stream_line_quality: "line_quality",
    monitors.stream_unmatched_lines: "unmatched_lines",
}


def test_reports_read_only_snapshot_files_and_match_sql(spark, messy, schema):
    assert_matches_sql(
        snapshot.snapshot_current_rows(spark, messy, schema), messy, "snapshot_sizes"
    )
    for report in (
        sales.daily_sales_trend,
        products.margin_after_returns,
        products.return_reasons_and_lag,
        customers.loyalty_channel_mix,
        stock.sell_through,
    ):
        result_df = report(spark, Warehouse(spark, schema))
        assert all("/snapshot_" in file for file in result_df.inputFiles())
        assert_matches_sql(result_df, messy, report.__name__)
