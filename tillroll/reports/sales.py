"""Sales reports over time, by brand, channel and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.functions.measures import (
    money_or_zero,
    sum_money,
    month_start,
    rounded_ratio,
    sum_units,
    widen_units,
)
from tillroll.functions.text import literal
from tillroll.model import ORDER_ITEMS, PRODUCTS, STORES
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize
from tillroll.staging.current import (
    get_current_rows,
    live_orders,
    sold_orders,
    join_current_columns,
)

# At this accuracy, the quantile sketch's rank error is at most 0.1% of a group's orders.
_QUANTILE_ACCURACY = 1000
# Amounts below this limit round-trip through a double without losing cents.
_DOUBLE_PRECISION_LIMIT = 10**13


def daily_sales_trend(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return daily, trailing 7- and 28-day, month-to-date and prior-year net sales per brand, channel and sales day.

    The prior-year offset is 364 days to align weekdays. The windows run over daily aggregates and
    use calendar-day ranges, so days without sales still count toward the window length.
    """
    feeds = Feeds(spark, sources)
    orders = join_current_columns(
        sold_orders(feeds).where("order_date IS NOT NULL"), feeds, STORES, "brand_id"
    )
    daily_sales = aggregate_by(
        orders, ["brand_id", "channel", "order_date"], net_sales=sum_money("net_sales")
    )

    def rolling_sales_expr(start_offset: int, end_offset: int) -> str:
        frame = f"ORDER BY unix_date(order_date) RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"sum(net_sales) OVER (PARTITION BY brand_id, channel {frame})"

    month_window = f"PARTITION BY brand_id, channel, {month_start('order_date')} ORDER BY order_date"
    return with_columns(
        daily_sales,
        net_7d=rolling_sales_expr(6, 0),
        net_28d=rolling_sales_expr(27, 0),
        net_month_to_date=f"sum(net_sales) OVER ({month_window})",
        net_year_ago=rolling_sales_expr(364, 364),
    )


def sales_cube(spark: SparkSession, sources: Sources) -> DataFrame:
    """Build a cube of orders, units and net sales over month, store brand, channel and category.

    ``rolled_up`` is the grouping ID, which distinguishes subtotal nulls from real ones: bits 8, 4, 2 and 1
    mark the rolled-up dimensions. Order counts are exact without a distinct count per subtotal. Only
    category varies within an order, so when it is rolled up, each order counts only in its first category.
    """
    feeds = Feeds(spark, sources)
    measures = {
        "unit_count": sum_units(widen_units("quantity")),
        "net_sales": sum_money("net_amount"),
    }
    lines = join_current_columns(
        get_current_rows(feeds, ORDER_ITEMS), feeds, PRODUCTS, "category", how="left"
    )
    order_categories = with_columns(
        aggregate_by(lines, ["order_id", "category"], **measures),
        is_first="row_number() OVER (PARTITION BY order_id ORDER BY category) = 1",
    )
    base_aggregates = aggregate_by(
        join_current_columns(
            order_categories.join(live_orders(feeds), "order_id"),
            feeds,
            STORES,
            "brand_id",
            how="left",
        ),
        [
            f"{month_start('order_date')} AS sales_month",
            "brand_id",
            "channel",
            "category",
        ],
        with_category="count(*)",
        starting_here="count_if(is_first)",
        **{name: f"sum({name})" for name in measures},
    )
    dimensions = base_aggregates.columns[:4]
    cube = base_aggregates.cube(*dimensions).agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr(
            "if(grouping(category) = 1, sum(starting_here), sum(with_category)) AS order_count"
        ),
        *(expr(f"sum({name}) AS {name}") for name in measures),
    )
    return cube.selectExpr(
        "rolled_up",
        *dimensions,
        "order_count",
        "bigint(unit_count) AS unit_count",
        "net_sales",
    )


def order_volume_anomalies(
    spark: SparkSession,
    sources: Sources,
    first_day: str = "2024-01-01",
    last_day: str = "2025-12-31",
) -> DataFrame:
    """Compare each brand's daily order count with the median for the same weekday over the previous eight weeks.

    More than twice the median is a ``spike``, such as a flash sale, and less than half is a ``drop``,
    such as an outage. A median below 5 is too low to classify and gives ``too_few``. Days without
    orders count as 0 so that outages are detected. The first eight weeks are only used for the baseline.
    """
    feeds = Feeds(spark, sources)
    start_date = f"DATE {literal(first_day)}"
    end_date = f"DATE {literal(last_day)}"
    orders = join_current_columns(
        live_orders(feeds).where(f"order_date BETWEEN {start_date} AND {end_date}"),
        feeds,
        STORES,
        "brand_id",
    )
    daily_counts = aggregate_by(
        orders.where("brand_id IS NOT NULL"),
        ["brand_id", "order_date"],
        orders="count(*)",
    )

    # Fill date gaps: each row covers the missing days after it, and a brand's first row also covers those before it.
    brand_window = "OVER (PARTITION BY brand_id ORDER BY order_date)"
    date_ranges = with_columns(
        daily_counts,
        since=f"nvl2(lag(order_date) {brand_window}, order_date, {start_date})",
        until=f"coalesce(lead(order_date) {brand_window} - 1, {end_date})",
    )
    filled_counts = with_columns(
        date_ranges, day="explode(sequence(unix_date(since), unix_date(until)))"
    ).selectExpr(
        "brand_id",
        "date_from_unix_date(day) AS order_date",
        "if(day = unix_date(order_date), orders, 0) AS order_count",
    )
    weekday_window = "PARTITION BY brand_id, weekday(order_date) ORDER BY order_date"
    baseline_window = (
        f"OVER ({weekday_window} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"
    )
    counts_with_history = with_columns(
        filled_counts, past=f"sort_array(collect_list(order_count) {baseline_window})"
    )
    counts_with_baseline = with_columns(
        counts_with_history.where("size(past) = 8"), baseline="(past[3] + past[4]) / 2"
    ).drop("past")
    verdict_expr = """CASE
        WHEN baseline < 5 THEN 'too_few'
        WHEN order_count > 2 * baseline THEN 'spike'
        WHEN order_count < baseline / 2 THEN 'drop'
        ELSE 'normal'
    END"""
    return with_columns(counts_with_baseline, verdict=verdict_expr)


def comparable_store_sales(
    spark: SparkSession, sources: Sources, year: int = 2025
) -> DataFrame:
    """Compare year-over-year sales for stores open throughout both years, ranked within each brand.

    Newer stores are excluded so that store openings do not count as growth.
    """
    feeds = Feeds(spark, sources)
    is_prior_year = f"year(order_date) = {year - 1}"
    is_report_year = f"year(order_date) = {year}"
    sales = aggregate_by(
        sold_orders(feeds).where(f"year(order_date) IN ({year - 1}, {year})"),
        ["store_id"],
        prior_orders=f"count_if({is_prior_year})",
        year_orders=f"count_if({is_report_year})",
        prior_net=f"sum(net_sales) FILTER (WHERE {is_prior_year})",
        year_net=f"sum(net_sales) FILTER (WHERE {is_report_year})",
    )
    stores = get_current_rows(feeds, STORES).where(f"year(opened_date) < {year - 1}")
    store_metrics = stores.join(sales, "store_id", "left").selectExpr(
        "store_id",
        "brand_id",
        "store_type",
        *(f"coalesce({name}, 0) AS {name}" for name in ("prior_orders", "year_orders")),
        *(f"{money_or_zero(name)} AS {name}" for name in ("prior_net", "year_net")),
    )
    yoy_metrics = with_columns(
        store_metrics,
        sales_ratio=f"if(prior_net > 0, {rounded_ratio('year_net', 'prior_net', 4)}, NULL)",
    )
    rank_expr = "bigint(rank() OVER (PARTITION BY brand_id ORDER BY sales_ratio DESC))"
    return with_columns(yoy_metrics, brand_rank=f"nvl2(sales_ratio, {rank_expr}, NULL)")


def approx_order_value_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the exact min and max and approximate median, p90 and p99 of order value per store and channel.

    A few large orders skew the mart's average, so quantiles better describe a typical order. Sketches are
    merged across tasks, so an online store with half of all orders is never sorted in a single partition.
    """
    orders = sold_orders(Feeds(spark, sources)).where("net_sales IS NOT NULL")
    order_values = orders.selectExpr("struct(store_id, channel) AS outlet", "net_sales")
    summary = materialize(
        aggregate_by(
            order_values,
            ["outlet"],
            order_count="count(*)",
            min_value="min(net_sales)",
            cuts=f"percentile_approx(net_sales, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
            max_value="max(net_sales)",
        )
    )
    quantile_exprs = [
        f"cuts[{index}] AS {name}_value"
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return _restore_decimal_precision(summary, order_values).selectExpr(
        "outlet.*", "order_count", "min_value", *quantile_exprs, "max_value"
    )


def _restore_decimal_precision(
    summary: DataFrame, order_values: DataFrame
) -> DataFrame:
    """Replace quantiles too large for the sketch's double precision with the original decimal order values."""
    if summary.where(
        f"exists(cuts, cut -> abs(cut) >= {_DOUBLE_PRECISION_LIMIT})"
    ).isEmpty():
        return summary
    quantiles = summary.selectExpr(
        "outlet", "explode(array_distinct(CAST(cuts AS array<double>))) AS rounded"
    )
    matches = with_columns(order_values, rounded="double(net_sales)").join(
        quantiles, ["outlet", "rounded"]
    )
    decimal_lookup = aggregate_by(
        aggregate_by(matches, ["outlet", "rounded"], exact="min(net_sales)"),
        ["outlet"],
        original="map_from_entries(collect_list(struct(rounded, exact)))",
    )
    return with_columns(
        summary.join(decimal_lookup, "outlet"),
        cuts="transform(cuts, cut -> original[double(cut)])",
    )
