"""Transformations that build the marts from staged data.

All follow inner join semantics: a null or unmatched join key drops a row, and a duplicate key
fans it out. The sales marts never materialize the fan-out. They count the rows per key and
weight the sums by that count, so an order duplicated a million times costs only one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.measures import MONEY_TYPE, money_or_zero, rounded_ratio
from tillroll.functions.wide_sums import WideSum, build_sum_aggregates
from tillroll.model import IS_SALE
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.staging.current import SALES_MEASURES

DAILY_GRAIN = ["order_date", "brand_id", "channel"]
DAILY_SALES_DDL = """
    order_date date, brand_id bigint, brand_name string, channel string, order_count bigint, unit_count bigint,
    gross_sales decimal(38,2), total_discount decimal(38,2), net_sales decimal(38,2), daily_sales_key string
"""
PRODUCT_COLUMNS = [
    "product_id",
    "sku",
    "product_name",
    "category",
    "brand_id",
    "brand_name",
]
PRODUCT_MEASURES = ["units_sold", "units_returned", "net_sales", "return_amount"]
IS_AVAILABLE = "coalesce(quantity_available > 0, false)"

# Map each sum to its input column.
_SALES_SUMS = {
    WideSum(name, is_money=column != "quantity"): column
    for name, column in SALES_MEASURES.items()
}
_SOLD_SUMS = {
    WideSum("units_sold", is_money=False): "quantity",
    WideSum("net_sales"): "net_amount",
}
_RETURNED_SUMS = {
    WideSum("units_returned", is_money=False): "quantity_returned",
    WideSum("return_amount"): "return_amount",
}


def daily_sales(
    order_items: DataFrame, orders: DataFrame, stores: DataFrame, brands: DataFrame
) -> DataFrame:
    """Aggregate orders, units, gross sales, discounts and net sales by date, store brand and channel."""
    return format_daily_sales(
        aggregate_daily_totals(
            _aggregate_per_order(order_items), orders, stores, brands
        )
    )


def aggregate_daily_totals(
    order_totals_df: DataFrame, orders: DataFrame, stores: DataFrame, brands: DataFrame
) -> DataFrame:
    """Roll up per-order totals (the split sales measures and an ``order_count`` of 0 or 1) to the daily grain."""
    headers_df = orders.join(stores.select("store_id", "brand_id"), "store_id")
    return _join_dimension(
        _roll_up(order_totals_df, headers_df, DAILY_GRAIN),
        brands,
        "brand_id",
        ["brand_name"],
    )


def format_daily_sales(totals_df: DataFrame) -> DataFrame:
    """Cast daily totals to the mart schema and add the surrogate key, which is null if any component is null."""
    return totals_df.selectExpr(
        "order_date",
        "brand_id",
        "brand_name",
        "channel",
        "order_count",
        "bigint(unit_count) AS unit_count",
        *(
            f"CAST({column} AS {MONEY_TYPE}) AS {column}"
            for column in ("gross_sales", "total_discount", "net_sales")
        ),
        "concat(string(order_date), '|', string(brand_id), '|', channel) AS daily_sales_key",
    )


def store_performance(
    order_items: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute all-time orders, units, sales and average order value for each store with sales.

    ``keep`` lists additional sales measures to include beyond the mart's own columns.
    """
    attributes = ["store_name", "store_type", "brand_id", "brand_name"]
    store_totals_df = _roll_up(_aggregate_per_order(order_items), orders, ["store_id"])
    return _join_dimension(
        store_totals_df, stores.join(brands, "brand_id"), "store_id", attributes
    ).selectExpr(
        "store_id",
        *attributes,
        "order_count",
        "bigint(unit_count) AS unit_count",
        "gross_sales",
        "net_sales",
        f"{rounded_ratio('net_sales', 'order_count', 2)} AS avg_order_value",
        *keep,
    )


def inventory_availability(
    inventory: DataFrame, stores: DataFrame, products: DataFrame, brands: DataFrame
) -> DataFrame:
    """Enrich each inventory snapshot row with store, store brand and product attributes and an in-stock flag."""
    # Only the product join may need a shuffle, so run it first while the rows are narrow. Join stores and brands
    # separately: Spark estimates their joined size as the product of their sizes, and would not broadcast it.
    with_products_df = inventory.join(products.drop("brand_id"), "product_id")
    enriched_df = with_products_df.join(stores, "store_id").join(brands, "brand_id")
    return enriched_df.selectExpr(
        "inventory_id",
        "snapshot_date",
        "store_id",
        "store_name",
        "store_type",
        "brand_id",
        "brand_name",
        "product_id",
        "sku",
        "product_name",
        "category",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        f"{IS_AVAILABLE} AS is_available",
    )


def return_rates(
    order_items: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Compute units sold and returned, net sales, refunds and return rate per product, including unsold products."""
    return format_return_rates(
        aggregate_product_movements(order_items, orders, returns), products, brands
    )


def aggregate_product_movements(
    order_items: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate sales and returns per product. Returns are counted regardless of the state of their order."""
    sales_df = aggregate_by(orders.where(IS_SALE), ["order_id"], copies="count(*)")
    sold_df = _split_measures(
        lookup_join(order_items, sales_df, "order_id"),
        _SOLD_SUMS,
        "product_id",
        "copies",
    )
    returned_df = _split_measures(returns, _RETURNED_SUMS, "product_id", "1L AS copies")
    subtotal_dfs = [
        aggregate_by(df, ["product_id", "copies"], **build_sum_aggregates(*measures))
        for df, measures in ((sold_df, _SOLD_SUMS), (returned_df, _RETURNED_SUMS))
    ]
    return aggregate_by(
        union_by_name(subtotal_dfs),
        ["product_id"],
        **_weighted_sum_exprs(*_SOLD_SUMS, *_RETURNED_SUMS),
    )


def format_return_rates(
    movements_df: DataFrame, products: DataFrame, brands: DataFrame
) -> DataFrame:
    """Left-join products to their movements and select the mart columns. The rate is null if no units were sold."""
    filled_df = lookup_join(
        products.join(brands, "brand_id"), movements_df, "product_id", "left"
    ).selectExpr(
        *PRODUCT_COLUMNS,
        *(
            f"coalesce(bigint({column}), 0) AS {column}"
            for column in ("units_sold", "units_returned")
        ),
        *(
            f"{money_or_zero(column)} AS {column}"
            for column in ("net_sales", "return_amount")
        ),
    )
    return with_columns(
        filled_df, return_rate=rounded_ratio("units_returned", "units_sold", 4)
    )


def _split_measures(
    df: DataFrame, measures: Mapping[WideSum, str], *keys: str
) -> DataFrame:
    part_exprs = [
        f"{expr} AS {name}"
        for measure, column in measures.items()
        for name, expr in measure.cut(column).items()
    ]
    return df.selectExpr(*keys, *part_exprs)


def _aggregate_per_order(order_items: DataFrame) -> DataFrame:
    return with_columns(
        aggregate_by(
            _split_measures(order_items, _SALES_SUMS, "order_id"),
            ["order_id"],
            **build_sum_aggregates(*_SALES_SUMS),
        ),
        order_count="1L",
    )


def _roll_up(
    order_totals_df: DataFrame, headers_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Sum per-order totals by header columns. Each order counts once per group, and its amounts once per header row."""
    sales_df = aggregate_by(
        headers_df.where(IS_SALE), ["order_id", *grain], copies="count(*)"
    )
    # Force a sort-merge join: both sides have a row per order, but their on-disk size could lead Spark to broadcast one.
    sold_df = sales_df.join(order_totals_df.hint("merge"), "order_id")
    subtotals_df = aggregate_by(
        sold_df,
        [*grain, "copies"],
        order_count="sum(order_count)",
        **build_sum_aggregates(*_SALES_SUMS),
    )
    return aggregate_by(
        subtotals_df,
        grain,
        order_count="sum(order_count)",
        **_weighted_sum_exprs(*_SALES_SUMS),
    )


def _weighted_sum_exprs(*measures: WideSum) -> dict[str, str]:
    return {measure.name: f"sum({measure.whole} * copies)" for measure in measures}


def _join_dimension(
    totals_df: DataFrame, dimension_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Join dimension attributes after the large shuffles, scaling amounts by the fan-out an earlier join would cause."""
    dimension_counts_df = aggregate_by(
        dimension_df, [key, *attributes], copies="count(*)"
    )
    return with_columns(
        lookup_join(totals_df, dimension_counts_df, key),
        **{name: f"{name} * copies" for name in SALES_MEASURES},
    )
