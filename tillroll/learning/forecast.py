"""Forecast daily units per brand and channel.

A forecast is the product of the series' recent level, a day-of-week factor and a seasonal index from the
previous year. Seasonality is estimated across the whole chain, because small series have too little data
on their own. Every step is an aggregation over days, so all series are fitted at once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import sum_units
from tillroll.functions.text import is_one_of
from tillroll.learning.scoring import report_metrics
from tillroll.model import ALLOWED_VALUES, STORES
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, generate_folder_path, write_table
from tillroll.staging.current import sold_orders, join_current_columns

_SERIES_KEYS = ["brand_id", "channel"]
# Exactly 52 weeks, so that a one-year lag falls on the same weekday.
_YEAR_DAYS = 364
# The seasonal index is smoothed over this many days on either side of the lagged date.
_SMOOTHING_DAYS = 14
# Lookback windows for the level and for the mean baseline that the forecast is compared with.
_LEVEL_DAYS = 84
_BASELINE_DAYS = 28


def forecast_daily_units(
    spark: SparkSession,
    sources: Sources,
    first_day: str = "2024-01-01",
    cutoff: str = "2025-09-30",
    horizon_days: int = 28,
    folder: str | None = None,
) -> DataFrame:
    """Train on ``first_day`` to ``cutoff`` and return each series' forecast and actual units over the horizon.

    The quality report compares the error with a baseline that predicts each series' mean over the last 28 days.
    """
    feeds = Feeds(spark, sources)
    folder = folder or generate_folder_path(spark, "forecast")
    start = date.fromisoformat(first_day)
    end = date.fromisoformat(cutoff)
    date_filter = (
        f"order_date BETWEEN DATE '{start}' AND DATE '{end + timedelta(horizon_days)}'"
    )
    orders = sold_orders(feeds).where(
        f"{date_filter} AND {is_one_of('channel', ALLOWED_VALUES['channel'])}"
    )
    orders_with_brand = join_current_columns(orders, feeds, STORES, "brand_id").where(
        "brand_id IS NOT NULL"
    )
    # Days are offsets from the cutoff: 0 and below are history, 1 and above are the forecast horizon.
    day_expr = f"datediff(order_date, DATE '{end}') AS day"
    sales = materialize(
        aggregate_by(
            orders_with_brand, [*_SERIES_KEYS, day_expr], units=sum_units("unit_count")
        )
    )

    history = sales.where("day <= 0")
    seasonality = write_table(
        _compute_chain_seasonality(history, (start - end).days, horizon_days),
        f"{folder}/model/pattern",
    )
    levels = write_table(_levels(history, seasonality), f"{folder}/model/levels")
    horizon = with_columns(levels, day=f"explode(sequence(1, {horizon_days}))").join(
        seasonality, "day"
    )
    forecasts = horizon.join(sales, [*_SERIES_KEYS, "day"], "left").selectExpr(
        *_SERIES_KEYS,
        f"DATE '{end}' + day AS forecast_date",
        "coalesce(units, 0) AS actual_units",
        "level * expected AS forecast_units",
        "recent_mean",
    )
    scores = write_table(forecasts, f"{folder}/scores")
    errors = scores.selectExpr(
        "count(*) AS row_count",
        "sum(abs(forecast_units - actual_units)) AS absolute_error",
        "sum(abs(recent_mean - actual_units)) AS baseline_error",
    )
    report_metrics(errors, folder)
    return scores.drop("recent_mean")


def _compute_chain_seasonality(
    history: DataFrame, first_day: int, horizon_days: int
) -> DataFrame:
    """Return chain-wide ``expected`` units for recent and future days, with actual ``chain_units`` for past days."""
    calendar = history.sparkSession.range(
        first_day, horizon_days + 1, numPartitions=1
    ).selectExpr("int(id) AS day")
    total_expr = "if(day <= 0, greatest(sum(double(units)), 0), NULL)"
    daily_totals = with_columns(
        aggregate_by(
            union_by_name([calendar, history]), ["day"], chain_units=total_expr
        ),
        weekday_mean="avg(chain_units) OVER (PARTITION BY pmod(day, 7))",
    )
    # Each past day contributes to a four-week window one year later. The median is robust to flash sales and outages.
    window_expr = f"sequence(day + {_YEAR_DAYS - _SMOOTHING_DAYS}, day + {_YEAR_DAYS + _SMOOTHING_DAYS})"
    ratio_expr = "try_divide(chain_units, weekday_mean) AS strength"
    lagged_ratios = daily_totals.selectExpr(
        f"explode({window_expr}) AS day", ratio_expr
    )
    seasonal_indices = aggregate_by(
        lagged_ratios, ["day"], season="nullif(median(strength), 0)"
    )
    return (
        daily_totals.where(f"day > -{_LEVEL_DAYS}")
        .join(seasonal_indices, "day", "left")
        .selectExpr(
            "day",
            "chain_units",
            "coalesce(weekday_mean, 0) * coalesce(season, 1) AS expected",
        )
    )


def _levels(history: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Compute each series' ``level``: its recent share of chain units times the chain's actual-to-expected ratio."""
    series = aggregate_by(
        history,
        _SERIES_KEYS,
        recent_units=f"greatest(sum(if(day > -{_LEVEL_DAYS}, double(units), 0)), 0)",
        recent_mean=f"sum(if(day > -{_BASELINE_DAYS}, double(units), 0)) / {_BASELINE_DAYS}",
    )
    recent = with_columns(series, day=f"explode(sequence({1 - _LEVEL_DAYS}, 0))").join(
        seasonality, "day"
    )
    level_expr = "try_divide(max(recent_units), sum(chain_units)) * median(try_divide(chain_units, expected))"
    return aggregate_by(
        recent, [*_SERIES_KEYS, "recent_mean"], level=f"coalesce({level_expr}, 0)"
    )
