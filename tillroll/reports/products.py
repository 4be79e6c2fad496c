"""Product reports: margin, top sellers, ABC classification, return reasons and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tillroll.functions.measures import money_or_zero, sum_money, month_start, sum_units
from tillroll.model import PRODUCTS, RETURNS
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_totals, summarize_histogram
from tillroll.sources.feeds import Feeds, Sources
from tillroll.staging.current import (
    get_current_rows,
    live_orders,
    returned_lines,
    sold_lines,
    join_current_columns,
)

_SALES_MONTH = f"{month_start('order_date')} AS sales_month"


def margin_after_returns(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute gross margin per month, product brand and category, after discounts, refunds and cost of goods.

    A return is booked in the month of its return date and also reverses its cost of goods.
    ``uncosted_lines`` counts the lines that overstate the margin because their cost is unknown.
    """
    feeds = Feeds(spark, sources)
    sales = sold_lines(feeds).selectExpr(
        "product_id", _SALES_MONTH, "net_amount", "quantity AS units", "true AS is_line"
    )
    returns = get_current_rows(feeds, RETURNS).selectExpr(
        "product_id",
        f"{month_start('return_date')} AS sales_month",
        "return_amount",
        "-quantity_returned AS units",
    )
    product_totals = aggregate_by(
        union_by_name([sales, returns]),
        ["product_id", "sales_month"],
        net_sales="sum(net_amount)",
        refunds="sum(return_amount)",
        units_kept="sum(CAST(units AS decimal(19,0)))",
        line_count="count_if(is_line)",
        without_quantity="count_if(is_line AND units IS NULL)",
    )
    category_totals = aggregate_by(
        join_current_columns(
            product_totals, feeds, PRODUCTS, "brand_id", "category", "unit_cost"
        ),
        ["sales_month", "brand_id", "category"],
        net_sales=sum_money("net_sales"),
        refunds=sum_money("refunds"),
        cost_of_goods=sum_money("units_kept * unit_cost"),
        uncosted_lines="sum(nvl2(unit_cost, without_quantity, line_count))",
    )
    margin_expr = "net_sales - refunds - cost_of_goods AS margin"
    return category_totals.selectExpr(
        "* EXCEPT (uncosted_lines)", margin_expr, "uncosted_lines"
    )


def top_products(spark: SparkSession, sources: Sources, top: int = 10) -> DataFrame:
    """Return the top products by net sales per month, brand and category, breaking ties by lowest product ID.

    Spark applies the rank limit in every task before the shuffle, so a large category stays cheap.
    """
    feeds = Feeds(spark, sources)
    monthly_sales = aggregate_by(
        sold_lines(feeds).where("order_date IS NOT NULL"),
        ["product_id", _SALES_MONTH],
        unit_count=sum_units("quantity"),
        net_sales=sum_money("net_amount"),
    )
    group_keys = ["sales_month", "brand_id", "category"]
    ranked_products = with_columns(
        join_current_columns(
            monthly_sales, feeds, PRODUCTS, "brand_id", "category", "sku"
        ),
        place=f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY net_sales DESC, product_id)",
    )
    return ranked_products.where(f"place <= {top}").selectExpr(
        *group_keys,
        "bigint(place) AS sales_rank",
        "product_id",
        "sku",
        "unit_count",
        "net_sales",
    )


def product_abc_classes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Classify products by cumulative share of their brand's net sales, to prioritize purchasing and stock control.

    In descending order of sales, class A covers the first 80% of the brand's sales, B the next 15%
    and C the rest. A product without positive net sales is class D and has no rank.
    """
    feeds = Feeds(spark, sources)
    sales = aggregate_by(sold_lines(feeds), ["product_id"], net="sum(net_amount)")
    products = (
        get_current_rows(feeds, PRODUCTS)
        .join(sales, "product_id", "left")
        .selectExpr(
            "product_id",
            "brand_id",
            f"{money_or_zero('net')} AS net_sales",
            "greatest(net, 0) AS earned",
        )
    )
    ranked_products = with_running_totals(
        products, "brand_id", [desc("net_sales"), asc("product_id")], "earned"
    )
    abc_class_expr = """CASE
        WHEN earned = 0 THEN 'D'
        WHEN 100 * (running_total - earned) < 80 * group_total THEN 'A'
        WHEN 100 * (running_total - earned) < 95 * group_total THEN 'B'
        ELSE 'C'
    END"""
    return ranked_products.selectExpr(
        "product_id",
        "brand_id",
        "net_sales",
        "if(earned > 0, position, NULL) AS sales_rank",
        "if(earned > 0, running_total, NULL) AS cumulative_net",
        f"{abc_class_expr} AS abc_class",
    )


def return_reasons_and_lag(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarize returns of sold lines per category, channel and reason, with each reason's share and lag in days.

    The order and product IDs come from the order line, not the return record. A return dated before
    its order is counted but excluded from the lag percentiles.
    """
    feeds = Feeds(spark, sources)
    lines = lookup_join(returned_lines(feeds), live_orders(feeds), "order_id")
    returns = lookup_join(
        get_current_rows(feeds, RETURNS).drop("order_id", "product_id"),
        lines,
        "order_item_id",
    )
    group_keys = ["category", "channel", "return_reason"]
    histogram = aggregate_by(
        join_current_columns(returns, feeds, PRODUCTS, "category", how="left"),
        [
            *group_keys,
            "if(return_date >= order_date, bigint(datediff(return_date, order_date)), NULL) AS days",
        ],
        frequency="count(*)",
        units="sum(quantity_returned)",
        amount="sum(return_amount)",
    )
    reason_stats = summarize_histogram(
        histogram,
        group_keys,
        "days",
        {"median_days": 50, "p90_days": 90},
        return_count="sum(frequency)",
        units_returned=sum_units("units"),
        refunds=sum_money("amount"),
    )
    share_expr = "return_count / sum(return_count) OVER (PARTITION BY category, channel) AS reason_share"
    return reason_stats.selectExpr(
        *group_keys,
        "return_count",
        "units_returned",
        "refunds",
        share_expr,
        "median_days",
        "p90_days",
    )


def price_elasticity(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate price elasticity per category: the percent change in a product's monthly units per 1% price increase.

    This is the least-squares slope of log units on log price after centering both per product, so
    only within-product variation is used. It is null if prices never changed.
    """
    feeds = Feeds(spark, sources)
    lines = sold_lines(feeds).where(
        "order_date IS NOT NULL AND quantity > 0 AND unit_price > 0"
    )
    monthly_observations = aggregate_by(
        lines,
        ["product_id", _SALES_MONTH],
        log_units="ln(sum(double(quantity)))",
        log_price="ln(sum(gross_amount) / sum(double(quantity)))",
    )
    product_stats = aggregate_by(
        monthly_observations,
        ["product_id"],
        observations="count(*)",
        covariation="regr_sxy(log_units, log_price)",
        variation="regr_sxx(log_units, log_price)",
    )
    return aggregate_by(
        join_current_columns(product_stats, feeds, PRODUCTS, "category"),
        ["category"],
        product_count="count(*)",
        observation_count="sum(observations)",
        elasticity="if(sum(variation) >= 1e-9, sum(covariation) / sum(variation), NULL)",
    )
