"""Estimate lost sales from the shelf feeds, which record stockouts per store and product at daily grain."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import literal
from tillroll.functions.typed import parse_column
from tillroll.marts.facts import IS_AVAILABLE
from tillroll.model import SHELF_LOG, SHELF_SALES
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.versions import get_latest_records
from tillroll.reports.shortfall import shortfall
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize
from tillroll.staging.current import STORE_PRODUCT_KEY, get_current_rows
from tillroll.staging.views import stage


def estimate_shelf_losses(
    spark: SparkSession,
    sources: Sources,
    first_day: str = "2026-02-02",
    last_day: str = "2026-05-24",
) -> DataFrame:
    """Estimate the units and net sales lost to stockouts per store and product, using the shelf feeds.

    A store-product pair is out of stock if its latest log entry as of that day shows nothing available.
    Days are weighted by weekday, since stockouts tend to fall on busy days. Backorders taken during
    a stockout do not count as lost. The output schema is that of :func:`shortfall`.
    """
    feeds = Feeds(spark, sources)
    periods = materialize(
        _aggregate_stock_periods(
            materialize(_build_stock_intervals(feeds, first_day, last_day)),
            get_current_rows(feeds, SHELF_SALES),
        )
    )
    weights = ", ".join(
        f"{weight!r}D"
        for weight in _compute_weekday_weights(periods.where("NOT is_short"))
    )
    return shortfall(
        with_columns(periods, exposure=f"days * array({weights})[weekday]")
    )


def _aggregate_stock_periods(intervals: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate days and sales by store, product, stock status and weekday, without exploding full intervals."""
    first_week = with_columns(
        intervals, day="explode(sequence(starts, least(ends, starts + 6)))"
    )
    weekday_counts = with_columns(first_week, days="datediff(ends, day) DIV 7 + 1")
    sales = lines.selectExpr(
        *STORE_PRODUCT_KEY, "sale_date AS day", "quantity", "net_amount"
    )
    # Materialized intervals are so small on disk that Spark might broadcast millions of them without the merge hint.
    interval_sales = sales.join(intervals.hint("merge"), STORE_PRODUCT_KEY).where(
        "day BETWEEN starts AND ends"
    )
    group_keys = [*STORE_PRODUCT_KEY, "is_short", "weekday(day) AS weekday"]
    return aggregate_by(
        union_by_name([weekday_counts, interval_sales]),
        group_keys,
        days="sum(days)",
        units="coalesce(sum(quantity), 0)",
        net_sales="sum(net_amount)",
    )


def _build_stock_intervals(feeds: Feeds, first_day: str, last_day: str) -> DataFrame:
    """Convert shelf log entries to validity intervals (``starts``, ``ends``, ``is_short``) clipped to the date range."""
    valid_entries = with_columns(
        feeds.raw(SHELF_LOG), changed_on=parse_column("change_date")
    ).dropna(subset=[*STORE_PRODUCT_KEY, "changed_on"])
    latest_entries = stage(
        get_latest_records(
            valid_entries, [*STORE_PRODUCT_KEY, "changed_on"], SHELF_LOG.version_order
        ),
        SHELF_LOG,
    )
    next_change = "lead(change_date) OVER (PARTITION BY store_id, product_id ORDER BY change_date)"
    intervals = with_columns(
        latest_entries,
        starts=f"greatest(change_date, DATE {literal(first_day)})",
        ends=f"least({next_change} - 1, DATE {literal(last_day)})",
    )
    return intervals.where("starts <= ends").selectExpr(
        *STORE_PRODUCT_KEY, f"NOT {IS_AVAILABLE} AS is_short", "starts", "ends"
    )


def _compute_weekday_weights(stocked: DataFrame) -> list[float]:
    """Return each weekday's unit sales relative to an average in-stock day for the same store-product pairs.

    The list starts on Monday. Weekdays without usable data default to 1.
    """
    store_product_window = "OVER (PARTITION BY store_id, product_id)"
    expected_sales = with_columns(
        stocked,
        usual=f"days * sum(units) {store_product_window} / sum(days) {store_product_window}",
    )
    weights = aggregate_by(
        expected_sales, ["weekday"], weight="try_divide(sum(units), sum(usual))"
    ).where("weight >= 0")
    return list((dict.fromkeys(range(7), 1.0) | dict(weights.collect())).values())
