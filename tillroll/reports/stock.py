"""Inventory reports: days of cover, stockouts, sell-through, transfers and lost sales.

Stock snapshots and sales are first reduced to one row per store, product and day. The size of each
store-product window is then bounded by the number of days, regardless of order line volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.functions.measures import sum_units
from tillroll.marts.facts import IS_AVAILABLE
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.reports.shortfall import shortfall
from tillroll.sources.feeds import Feeds, Sources
from tillroll.staging.current import STORE_PRODUCT_KEY, sold_lines, stock_counts

_STORE_PRODUCT_WINDOW = "PARTITION BY store_id, product_id"
_COVER_DAYS = 28


def stock_cover(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute days of cover per store and product from the latest snapshot and its trailing 28 days of sales.

    The state is ``out`` with no stock, ``idle`` with no sales, ``low`` under two weeks of cover, and otherwise ``ok``.
    """
    timeline = _build_stock_timeline(Feeds(spark, sources))
    with_latest_date = with_columns(
        timeline, latest=f"max(snapshot_date) OVER ({_STORE_PRODUCT_WINDOW})"
    )
    latest_stock = aggregate_by(
        with_latest_date.where(
            f"datediff(latest, day) BETWEEN 0 AND {_COVER_DAYS - 1}"
        ),
        STORE_PRODUCT_KEY,
        snapshot_date="max(snapshot_date)",
        quantity_available="max_by(quantity_available, snapshot_date)",
        units_28d=sum_units("units"),
    )
    state_expr = f"""CASE
        WHEN NOT {IS_AVAILABLE} THEN 'out'
        WHEN units_28d <= 0 THEN 'idle'
        WHEN 2 * quantity_available < units_28d THEN 'low'
        ELSE 'ok'
    END"""
    cover_expr = f"if(quantity_available > 0 AND units_28d > 0, {_COVER_DAYS}D * quantity_available / units_28d, NULL)"
    return with_columns(latest_stock, days_of_cover=cover_expr, stock_state=state_expr)


def stockout_spells(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots per store and product, with its recovery date.

    A missing snapshot does not end a run. The recovery date is null if the latest snapshot is still out of stock.
    """
    date_window = f"OVER ({_STORE_PRODUCT_WINDOW} ORDER BY snapshot_date)"
    snapshots = with_columns(
        stock_counts(Feeds(spark, sources)),
        spell=f"sum(int({IS_AVAILABLE})) {date_window}",
        next_date=f"lead(snapshot_date) {date_window}",
    )
    stockouts = aggregate_by(
        snapshots.where(f"NOT {IS_AVAILABLE}"),
        [*STORE_PRODUCT_KEY, "spell"],
        first_out_date="min(snapshot_date)",
        last_out_date="max(snapshot_date)",
        out_counts="count(*)",
        recovered_date="max_by(next_date, snapshot_date)",
    )
    return with_columns(
        stockouts.drop("spell"),
        days_out="bigint(datediff(recovered_date, first_out_date))",
    )


def stock_at_sale(
    spark: SparkSession, sources: Sources, max_age_days: int = 14
) -> DataFrame:
    """As-of join each sold line to the latest earlier stock snapshot, and flag quantities above the available stock.

    Stock is counted at close of business, so a snapshot is valid from the next day through the next
    snapshot, for at most ``max_age_days``. The range join uses date bins of that width, so each line is
    compared with only a few snapshots and a hot product's lines are spread across bins.
    """
    feeds = Feeds(spark, sources)
    next_date = (
        f"lead(snapshot_date) OVER ({_STORE_PRODUCT_WINDOW} ORDER BY snapshot_date)"
    )
    snapshots = with_columns(
        stock_counts(feeds),
        holds_until=f"least({next_date}, snapshot_date + {max_age_days})",
    )

    def to_date_bin(date_expr: str) -> str:
        return f"unix_date({date_expr}) DIV {max_age_days}"

    binned_snapshots = snapshots.selectExpr(
        "store_id AS counted_store",
        "product_id AS counted_product",
        f"explode(sequence({to_date_bin('snapshot_date + 1')}, {to_date_bin('holds_until')})) AS stretch",
        "snapshot_date",
        "holds_until",
        "quantity_available",
    )
    join_condition = f"""
        store_id = counted_store AND product_id = counted_product AND {to_date_bin("order_date")} = stretch
        AND order_date > snapshot_date AND order_date <= holds_until
    """
    return (
        sold_lines(feeds)
        .join(binned_snapshots, expr(join_condition), "left")
        .selectExpr(
            "order_item_id",
            *STORE_PRODUCT_KEY,
            "order_date",
            "quantity",
            "snapshot_date",
            "quantity_available",
            "quantity > quantity_available AS above_stock",
        )
    )


def sell_through(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute units sold, sell-through rate and implied receipts between consecutive store-product snapshots.

    Negative ``implied_receipts`` indicate shrinkage: a stock loss not explained by sales. Snapshots
    with a null quantity on hand are skipped.
    """
    return with_columns(
        _get_sales_between_counts(Feeds(spark, sources), "quantity_on_hand").drop(
            "net_sales"
        ),
        implied_receipts="closing_units - opening_units + units_sold",
        sell_through_rate="if(units_sold + closing_units > 0, units_sold / (units_sold + closing_units), NULL)",
    )


def stock_transfer_plan(spark: SparkSession, sources: Sources) -> DataFrame:
    """Plan transfers of each product from stores with more than four weeks of stock to stores with less.

    Surpluses and deficits each get a running total, largest first, and every boundary in either total
    ends a transfer. This moves as much stock as possible in fewer transfers than stores, without a self-join.
    """
    cover = stock_cover(spark, sources).where("quantity_available IS NOT NULL")
    balances = with_columns(
        cover, balance="greatest(quantity_available, 0) - greatest(units_28d, 0)"
    ).where("balance <> 0")
    balance_window = (
        "PARTITION BY product_id, balance > 0 ORDER BY abs(balance) DESC, store_id"
    )
    boundaries = aggregate_by(
        with_columns(
            balances,
            mark=f"sum(CAST(abs(balance) AS decimal(19,0))) OVER ({balance_window})",
        ),
        ["product_id", "mark"],
        giver="max(store_id) FILTER (WHERE balance > 0)",
        taker="max(store_id) FILTER (WHERE balance < 0)",
    )
    descending_window = "OVER (PARTITION BY product_id ORDER BY mark DESC)"
    transfers = boundaries.selectExpr(
        "product_id",
        f"last(giver) IGNORE NULLS {descending_window} AS from_store_id",
        f"last(taker) IGNORE NULLS {descending_window} AS to_store_id",
        f"bigint(mark - lead(mark, 1, 0) {descending_window}) AS units",
    )
    return transfers.where("from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def estimate_lost_sales(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the lost units and net sales for each store and product that had a stockout.

    Snapshots are weekly, so exact stockout and restock dates are unknown. A period between snapshots
    is ``short`` if its opening stock is at most the store's usual sales of the product over that time.
    Classifying by closing stock would bias the estimate, since high-demand weeks tend to end out of stock.
    The loss is the sales deficit on short days relative to the rate on other days; see :func:`shortfall`.
    """
    window = f"OVER ({_STORE_PRODUCT_WINDOW})"
    period_sales = _get_sales_between_counts(
        Feeds(spark, sources), "quantity_available"
    )
    periods = with_columns(
        period_sales, days="datediff(snapshot_date, previous_date)", units="units_sold"
    )
    baseline_rate = f"try_divide(sum(if(opening_units > 0, units, 0)) {window}, sum(if(opening_units > 0, days, 0)) {window})"
    had_stockout = f"min(least(opening_units, closing_units)) {window} <= 0"
    is_short = (
        f"{had_stockout} AND opening_units <= greatest({baseline_rate} * days, 0)"
    )
    return shortfall(with_columns(periods, exposure="days", is_short=is_short))


def _get_sales_between_counts(feeds: Feeds, quantity_column: str) -> DataFrame:
    """Return opening stock, closing stock and sales between consecutive snapshots with a non-null ``quantity_column``."""
    date_window = f"OVER ({_STORE_PRODUCT_WINDOW} ORDER BY day)"
    running_totals = with_columns(
        _build_stock_timeline(feeds),
        units_to_date=f"coalesce(sum(units) {date_window}, 0)",
        net_to_date=f"coalesce(sum(net) {date_window}, 0)",
    )
    periods = running_totals.where(f"{quantity_column} IS NOT NULL").selectExpr(
        *STORE_PRODUCT_KEY,
        "snapshot_date",
        f"lag(snapshot_date) {date_window} AS previous_date",
        f"lag({quantity_column}) {date_window} AS opening_units",
        f"{quantity_column} AS closing_units",
        f"units_to_date - lag(units_to_date) {date_window} AS units_sold",
        f"net_to_date - lag(net_to_date) {date_window} AS net_sales",
    )
    return periods.where("previous_date IS NOT NULL")


def _build_stock_timeline(feeds: Feeds) -> DataFrame:
    """Union stock snapshots with sales aggregated by store, product and ``day``."""
    lines = sold_lines(feeds).where(
        "store_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"
    )
    sales = aggregate_by(
        lines,
        [*STORE_PRODUCT_KEY, "order_date AS day"],
        units="sum(quantity)",
        net="sum(net_amount)",
    )
    return union_by_name(
        [with_columns(stock_counts(feeds), day="snapshot_date"), sales]
    )
