"""Measure late-arriving data in the feeds, which determines the lookback window a refresh needs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import month_start
from tillroll.functions.typed import parse_column
from tillroll.model import INVENTORY, ORDERS, RETURNS
from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.operators.ranking import summarize_histogram
from tillroll.sources.feeds import Feeds, Sources

# Event feeds mapped to their event date column.
_EVENT_DATE_COLUMNS = {
    ORDERS: "order_date",
    RETURNS: "return_date",
    INVENTORY: "snapshot_date",
}


def feed_lateness(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count rows loaded more than a day after their event, with p99 and maximum lag, per feed and load month.

    The 99th percentile is exact. It is computed from a histogram of lag in days, which stays small.
    """
    feeds = Feeds(spark, sources)
    arrivals = union_by_name(
        feeds.raw(source).selectExpr(
            f"'{source.raw_name}' AS table_name",
            f"{month_start('date(loaded_at)')} AS load_month",
            f"bigint(datediff(date(loaded_at), {parse_column(column)})) AS lag_days",
            "loaded_at",
        )
        for source, column in _EVENT_DATE_COLUMNS.items()
    )
    group_keys = ["table_name", "load_month"]
    histogram = aggregate_by(
        arrivals,
        [*group_keys, "lag_days"],
        frequency="count(*)",
        loaded_at="max(loaded_at)",
    )
    count_exprs = {
        "row_count": "sum(frequency)",
        "undated_count": "sum(if(lag_days IS NULL, frequency, 0))",
        "late_count": "sum(if(lag_days > 1, frequency, 0))",
    }
    max_exprs = {"max_lag_days": "max(lag_days)", "last_loaded_at": "max(loaded_at)"}
    monthly_stats = summarize_histogram(
        histogram,
        group_keys,
        "lag_days",
        {"p99_lag_days": 99},
        **count_exprs,
        **max_exprs,
    )
    return monthly_stats.select(*group_keys, *count_exprs, "p99_lag_days", *max_exprs)
