"""Customer reports: lifetime value, cohort retention, loyalty tiers, active customers and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import (
    money_or_zero,
    sum_money,
    month_start,
    rounded_ratio,
)
from tillroll.model import CUSTOMERS, ORDER_ITEMS, RETURNS, STORES
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.current import (
    get_current_rows,
    customer_orders,
    daily_tiers,
    live_orders,
    aggregate_order_totals,
    sold_orders,
    join_current_columns,
)

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def customer_lifetime_value(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Write the customer mart: orders, net sales, refunds and lifetime value for all customers, including non-buyers.

    Refunds are aggregated per line, lines per order and orders per customer. Every join is therefore
    one-to-one, so neither multiple returns of a line nor the walk-in account can cause fan-out.
    """
    feeds = Feeds(spark, sources)
    refunds = aggregate_by(
        get_current_rows(feeds, RETURNS), ["order_item_id"], refund="sum(return_amount)"
    )
    order_totals = aggregate_order_totals(
        get_current_rows(feeds, ORDER_ITEMS).join(refunds, "order_item_id", "left"),
        refunds="sum(refund)",
    )
    customer_totals = aggregate_by(
        live_orders(feeds).join(order_totals, "order_id"),
        ["customer_id"],
        order_count="count(*)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        net_sales="sum(net_sales)",
        refunds="sum(refunds)",
    )
    customers = get_current_rows(feeds, CUSTOMERS).join(
        customer_totals, "customer_id", "left"
    )
    customer_metrics = customers.selectExpr(
        "customer_id",
        "brand_id",
        "loyalty_tier",
        "coalesce(order_count, 0) AS order_count",
        "first_order_date",
        "last_order_date",
        *(
            f"{money_or_zero(column)} AS {column}"
            for column in ("net_sales", "refunds")
        ),
    )
    mart = with_columns(
        customer_metrics,
        lifetime_value="net_sales - refunds",
        avg_order_value=rounded_ratio("net_sales", "order_count", 2),
    )
    return Warehouse.open(spark, schema).replace_table("customer_lifetime_value", mart)


def cohort_retention(spark: SparkSession, sources: Sources) -> DataFrame:
    """Group customers into cohorts by first order month and return the share of each cohort ordering per month."""
    orders = customer_orders(Feeds(spark, sources))
    monthly_orders = aggregate_by(
        orders,
        ["customer_id", f"{month_start('order_date')} AS month"],
        orders="count(*)",
    )
    cohort_activity = aggregate_by(
        with_columns(
            monthly_orders, cohort_month="min(month) OVER (PARTITION BY customer_id)"
        ),
        ["cohort_month", "bigint(months_between(month, cohort_month)) AS months_since"],
        active_customers="count(*)",
        order_count="sum(orders)",
    )
    cohorts_with_size = with_columns(
        cohort_activity,
        cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)",
    )
    return with_columns(cohorts_with_size, retention="active_customers / cohort_size")


def loyalty_channel_mix(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return monthly sales by channel and by the customer's loyalty tier as of the order date.

    Using the current tier would attribute purchases made in lower tiers to gold. Orders and tier
    changes are reduced to daily grain before being unioned into one timeline per customer, so even
    the walk-in account's window partition is bounded by the date range.
    """
    feeds = Feeds(spark, sources)
    # Wrap the tier in a struct so that a null tier still replaces the previous one in the forward fill.
    tiers = daily_tiers(feeds).selectExpr(
        "customer_id", "day", "struct(loyalty_tier) AS held"
    )
    sales = aggregate_by(
        sold_orders(feeds).where("order_date IS NOT NULL"),
        ["customer_id", "order_date AS day", "channel"],
        orders="count(*)",
        net="sum(net_sales)",
        discount="sum(total_discount)",
    )
    customer_window = "PARTITION BY customer_id ORDER BY day, orders NULLS FIRST ROWS UNBOUNDED PRECEDING"
    sales_with_tier = with_columns(
        union_by_name([tiers, sales]),
        held=f"last(held) IGNORE NULLS OVER ({customer_window})",
    ).where("orders > 0")
    channel_mix = aggregate_by(
        sales_with_tier,
        [
            f"{month_start('day')} AS sales_month",
            "held.loyalty_tier AS loyalty_tier",
            "channel",
        ],
        order_count="sum(orders)",
        customer_count="count(DISTINCT customer_id)",
        net_sales=sum_money("net"),
        total_discount=sum_money("discount"),
    )
    return with_columns(
        channel_mix,
        channel_share="order_count / sum(order_count) OVER (PARTITION BY sales_month, loyalty_tier)",
    )


def approx_active_customers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate each brand's distinct buyers per day, over the trailing 28 days, and to date.

    Orders are read once into a HyperLogLog sketch per brand and day. The longer periods are unions
    of those sketches, which avoids duplicating each order across 28 windows.
    """
    feeds = Feeds(spark, sources)
    daily_sketches = aggregate_by(
        join_current_columns(customer_orders(feeds), feeds, STORES, "brand_id").where(
            "brand_id IS NOT NULL"
        ),
        ["brand_id", "order_date"],
        order_count="count(*)",
        buyers=f"hll_sketch_agg(customer_id, {_SKETCH_PRECISION})",
    )

    def rolling_buyers_expr(preceding_days: str) -> str:
        window = f"PARTITION BY brand_id ORDER BY unix_date(order_date) RANGE {preceding_days} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(buyers) OVER ({window}))"

    return with_columns(
        daily_sketches,
        buyers_1d="hll_sketch_estimate(buyers)",
        buyers_28d=rolling_buyers_expr("27"),
        buyers_to_date=rolling_buyers_expr("UNBOUNDED"),
    ).drop("buyers")


def link_customer_accounts(
    spark: SparkSession, sources: Sources, placeholder_above: int = 20
) -> DataFrame:
    """Assign each account a ``person_id``: the lowest customer ID in its connected component of linked accounts.

    Accounts are linked if they match on email, or on first name, last name and city, ignoring case
    and surrounding spaces. A value shared by more than ``placeholder_above`` accounts, such as a
    point-of-sale dummy email, is treated as a placeholder and excluded from matching.
    """
    accounts = materialize(
        get_current_rows(Feeds(spark, sources), CUSTOMERS).selectExpr(
            "customer_id",
            *(
                f"nullif(lower(trim({name})), '') AS {name}"
                for name in ("email", "first_name", "last_name", "city")
            ),
        )
    )
    key_parts = with_columns(
        accounts,
        parts="explode(array(array(email), array(first_name, last_name, city)))",
    )
    match_keys = key_parts.where("array_compact(parts) = parts").selectExpr(
        "customer_id", "to_json(parts) AS value"
    )
    key_stats = aggregate_by(
        match_keys, ["value"], holders="count(*)", first_holder="min(customer_id)"
    )
    # Linking each account to the lowest ID with the same key gives the same components as linking all pairs.
    matches = lookup_join(
        match_keys,
        key_stats.where(f"holders BETWEEN 2 AND {placeholder_above}"),
        "value",
    )
    edges = matches.where("customer_id <> first_holder").selectExpr(
        "first_holder AS a", "customer_id AS b"
    )

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    identities = aggregate_by(
        components,
        ["component"],
        person_id="min(customer_id)",
        account_count="count(*)",
    )
    return accounts.join(
        lookup_join(components, identities, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(person_id, customer_id) AS person_id",
        "coalesce(account_count, 1) AS account_count",
    )
