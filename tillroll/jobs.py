"""Job registry. Each job takes a SparkSession and the sources, and returns a DataFrame."""

from tillroll.incremental import daily_sales, orders, tier_history
from tillroll.learning import (
    forecast,
    recommendations,
    repeat_purchase,
    returns,
    segments,
)
from tillroll.marts import reconciliation, tables
from tillroll.plans import build, loading, release, trial
from tillroll.quality import (
    audits,
    consistency,
    failures,
    lateness,
    profile,
    quarantine,
    stored_marts,
    suites,
)
from tillroll.reports import baskets, customers, products, sales, shelves, stock
from tillroll.staging import snapshot, views
from tillroll.streaming import deliveries, latest, marts, monitors

JOBS = (
    build.build,
    build.build_without_gate,
    build.build_from_csv_files,
    trial.trial_build,
    trial.sample_for_trial_build,
    release.promote_dev_to_prod,
    release.release,
    release.rerun_from_failed,
    loading.load_sources,
    loading.control_totals,
    loading.load_landed_files,
    views.stg_brands,
    views.stg_stores,
    views.stg_products,
    views.stg_customers,
    views.stg_orders,
    views.stg_order_items,
    views.stg_returns,
    views.stg_inventory,
    snapshot.snapshot_current_rows,
    tables.fct_daily_sales,
    tables.fct_store_performance,
    tables.fct_inventory_availability,
    tables.fct_return_rates,
    reconciliation.reconcile_marts,
    reconciliation.explain_dropped_lines,
    reconciliation.diff_daily_sales,
    suites.run_checks,
    suites.run_source_checks,
    suites.run_staging_checks,
    suites.run_mart_checks,
    suites.check_not_null,
    suites.check_unique,
    suites.check_relationships,
    suites.check_accepted_values,
    suites.check_non_negative,
    failures.list_check_failures,
    stored_marts.verify_stored_marts,
    audits.audit_sources,
    audits.audit_casts,
    audits.audit_primary_keys,
    audits.audit_foreign_keys,
    audits.audit_domains,
    audits.audit_order_lines,
    audits.audit_returns,
    audits.audit_inventory,
    audits.audit_brand_match,
    consistency.audit_return_totals,
    consistency.audit_return_links,
    consistency.audit_inventory_grain,
    lateness.feed_lateness,
    profile.profile_sources,
    quarantine.quarantine_sources,
    orders.merge_landed_orders,
    daily_sales.refresh_daily_sales,
    tier_history.customer_tier_history,
    sales.daily_sales_trend,
    sales.sales_cube,
    sales.order_volume_anomalies,
    sales.comparable_store_sales,
    sales.approx_order_value_quantiles,
    products.margin_after_returns,
    products.top_products,
    products.product_abc_classes,
    products.return_reasons_and_lag,
    products.price_elasticity,
    customers.customer_lifetime_value,
    customers.cohort_retention,
    customers.loyalty_channel_mix,
    customers.approx_active_customers,
    customers.link_customer_accounts,
    stock.stock_cover,
    stock.stockout_spells,
    stock.stock_at_sale,
    stock.sell_through,
    stock.stock_transfer_plan,
    stock.estimate_lost_sales,
    shelves.estimate_shelf_losses,
    baskets.basket_pairs,
    baskets.frequent_bundles,
    baskets.rank_anchor_products,
    returns.predict_line_returns,
    repeat_purchase.predict_repeat_purchase,
    forecast.forecast_daily_units,
    recommendations.recommend_products,
    segments.segment_customers,
    deliveries.stream_landed_files,
    marts.stream_daily_sales,
    marts.stream_return_rates,
    latest.stream_current_orders,
    latest.stream_stock_position,
    monitors.stream_line_quality,
    monitors.stream_unmatched_lines,
)

# Streaming jobs that can consume an inbox, keyed by the name of the corresponding backfill job.
STREAMS = {
    "stream_landed_files": deliveries.LiveDeliveries,
    "stream_daily_sales": marts.LiveDailySales,
    "stream_return_rates": marts.LiveReturnRates,
    "stream_current_orders": latest.LiveOrders,
    "stream_stock_position": latest.LiveStock,
    "stream_line_quality": monitors.LineQualityMonitor,
    "stream_unmatched_lines": monitors.UnmatchedLinesMonitor,
}
