"""Estimate the sales lost to stock shortages per store and product."""

from pyspark.sql import DataFrame

from tillroll.functions.measures import MONEY_TYPE, sum_units
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.staging.current import STORE_PRODUCT_KEY


def shortfall(periods: DataFrame) -> DataFrame:
    """Estimate ``lost_units``, its standard error and ``lost_net_sales`` for each store-product pair with shortages.

    ``periods`` must have ``is_short``, ``days``, ``units``, ``net_sales`` and ``exposure``, the period's
    length in days of average demand. Demand is the pair's sales rate while in stock. A pair that was never
    in stock falls back to the product's rate in other stores. If that is also missing, the estimate is null.

    The estimate can be negative. Where stock had no effect, it varies around 0 and cancels out in
    totals; clipping it at 0 would report that noise as losses. The standard error assumes Poisson counts,
    scaled by the overdispersion of the pair's in-stock periods, which arises when customers buy
    several units at once. Lost units are valued at the product's average net price.
    """
    store_product_totals = aggregate_by(
        periods,
        STORE_PRODUCT_KEY,
        days_short=sum_units("if(is_short, days, 0)"),
        short="sum(if(is_short, exposure, 0))",
        stocked="sum(if(is_short, 0, exposure))",
        sold_while_short=sum_units("if(is_short, units, 0)"),
        sold_while_stocked=sum_units("if(is_short, 0, units)"),
        net_sales="sum(net_sales)",
        squares="sum(if(is_short, 0, try_divide(pow(units, 2), exposure)))",
        stocked_periods="count_if(NOT is_short AND exposure > 0)",
    )
    product_window = "OVER (PARTITION BY product_id)"
    pearson_chi_squared = (
        "try_divide(squares * stocked, sold_while_stocked) - sold_while_stocked"
    )
    demand_stats = with_columns(
        store_product_totals,
        seen_units=f"if(stocked > 0, sold_while_stocked, sum(sold_while_stocked) {product_window})",
        seen_days=f"nullif(if(stocked > 0, stocked, sum(stocked) {product_window}), 0)",
        price=f"try_divide(double(sum(net_sales) {product_window}), sum(sold_while_stocked + sold_while_short) {product_window})",
        dispersion=f"greatest(try_divide({pearson_chi_squared}, stocked_periods - 1), 1)",
    )
    poisson_variance = (
        "greatest(seen_units, 1) * pow(short / seen_days, 2) + abs(sold_while_short)"
    )
    return demand_stats.where("days_short > 0").selectExpr(
        *STORE_PRODUCT_KEY,
        "days_short",
        "seen_units / seen_days AS daily_demand",
        "sold_while_short",
        "daily_demand * short - sold_while_short AS lost_units",
        f"sqrt(dispersion * ({poisson_variance})) AS standard_error",
        f"CAST(lost_units * coalesce(price, 0) AS {MONEY_TYPE}) AS lost_net_sales",
    )
