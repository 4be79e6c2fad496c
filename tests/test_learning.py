"""Test the models for holdout accuracy, data leakage and robustness to messy input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import rows_of, query_sql_records
from tillroll.learning.forecast import forecast_daily_units
from tillroll.learning.recommendations import recommend_products
from tillroll.learning.repeat_purchase import predict_repeat_purchase
from tillroll.learning.returns import (
    ReturnModel,
    build_line_attributes,
    predict_line_returns,
)
from tillroll.learning.segments import segment_customers
from tillroll.model import SOURCES
from tillroll.operators.frames import with_columns
from tillroll.sources.feeds import Feeds

CUTOFF = date(2025, 9, 30)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def override_columns(spark, folder, **overrides):
    """Return the raw tables with the given columns of each source replaced by expressions."""
    feeds = Feeds(spark, folder)
    return {
        source.raw_name: with_columns(
            feeds.raw(source), **overrides.get(source.name, {})
        )
        for source in SOURCES
    }


def without_later_sales(spark, folder):
    status_expr = (
        f"if(try_cast(order_date AS date) > '{CUTOFF}', 'cancelled', order_status)"
    )
    return override_columns(spark, folder, orders={"order_status": status_expr})


def test_return_probabilities_meet_auc_and_calibration_thresholds(
    spark, medium, tmp_path
):
    result = predict_line_returns(spark, medium, folder=str(tmp_path))
    scores = result.toArrow().to_pandas()
    returned_ids = {
        row["order_item_id"] for row in query_sql_records(medium, "current_returns")
    }
    holdout = [
        line
        for line in query_sql_records(medium, "sold_lines")
        if (line["order_date"] or date.min) >= date(2025, 7, 1)
    ]
    expected_labels = [
        (line["order_item_id"], line["order_item_id"] in returned_ids)
        for line in holdout
    ]
    assert rows_of(result.drop("return_probability")) == expected_labels

    auc = area_under_roc(scores.return_probability, scores.was_returned)
    assert auc >= 0.63
    assert scores.return_probability.mean() == pytest.approx(
        scores.was_returned.mean(), abs=0.03
    )
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)

    lines = build_line_attributes(Feeds(spark, medium)).where(
        "order_date >= '2025-07-01'"
    )
    rescored = ReturnModel.load(spark, f"{tmp_path}/model").score(lines)
    assert rows_of(rescored.select("order_item_id", "return_probability")) == rows_of(
        result.drop("was_returned")
    )


def test_return_probabilities_ignore_holdout_returns_and_returned_status(spark, small):
    masked_tables = override_columns(
        spark,
        small,
        returns={
            "order_item_id": "if(try_cast(return_date AS date) >= '2025-07-01', NULL, order_item_id)"
        },
        orders={"order_status": "replace(order_status, 'returned', 'completed')"},
    )
    scores, masked_scores = (
        dict(rows_of(predict_line_returns(spark, s).drop("was_returned")))
        for s in (small, masked_tables)
    )
    assert scores == pytest.approx(masked_scores, abs=2e-6)


def test_repeat_probabilities_are_accurate_and_ignore_holdout_orders(spark, medium):
    scores = (
        predict_repeat_purchase(spark, medium)
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    orders = pd.DataFrame(query_sql_records(medium, "live_orders")).dropna(
        subset=["customer_id", "order_date"]
    )
    assert scores.past_orders.to_dict() == Counter(
        orders.customer_id[orders.order_date <= CUTOFF]
    )
    assert (
        scores.ordered_again
        == scores.index.isin(orders.customer_id[orders.order_date > CUTOFF])
    ).all()
    assert area_under_roc(scores.repeat_probability, scores.ordered_again) >= 0.78
    assert scores.repeat_probability.mean() == pytest.approx(
        scores.ordered_again.mean(), abs=0.07
    )

    masked_scores = predict_repeat_purchase(
        spark, without_later_sales(spark, medium)
    ).drop("past_orders", "ordered_again")
    assert dict(rows_of(masked_scores)) == pytest.approx(
        scores.repeat_probability.to_dict(), abs=2e-6
    )


def test_forecast_beats_trailing_mean_and_ignores_holdout_sales(spark, medium):
    brand_by_store = {
        store["store_id"]: store["brand_id"]
        for store in query_sql_records(medium, "current_stores")
    }
    units = Counter()
    for line in query_sql_records(medium, "sold_lines"):
        units[
            brand_by_store.get(line["store_id"]), line["channel"], line["order_date"]
        ] += (line["quantity"] or 0)

    rows = rows_of(forecast_daily_units(spark, medium))
    assert set(Counter(row[:2] for row in rows).values()) == {28}
    error = baseline_error = 0
    for brand, channel, day, actual, forecast in rows:
        assert actual == units[brand, channel, day]
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(units[brand, channel, CUTOFF - timedelta(n)] for n in range(28)) / 28
            - actual
        )
    assert error < 0.9 * baseline_error

    masked_rows = rows_of(
        forecast_daily_units(spark, without_later_sales(spark, medium))
    )
    assert [row[-1] for row in masked_rows] == pytest.approx([row[-1] for row in rows])


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_recommends_ten_unpurchased_products_per_customer_and_beats_popularity_baseline(
    spark, data_sets, data
):
    folder = data_sets[data]
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for line in query_sql_records(folder, "sold_lines"):
        if None not in (line["customer_id"], line["product_id"], line["order_date"]):
            (train if line["order_date"] <= CUTOFF else holdout)[
                line["customer_id"]
            ].add(line["product_id"])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    for customer, *recommendation in rows_of(recommend_products(spark, folder)):
        recommendations[customer].append(recommendation)

    assert recommendations.keys() <= train.keys()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = best_seller_hits = 0
    for customer, purchased in train.items():
        unpurchased = [product for product in best_sellers if product not in purchased]
        products = {product for _, product, _ in recommendations[customer]}
        scores = [score for *_, score in recommendations[customer]]
        assert [rank for rank, *_ in recommendations[customer]] == list(
            range(1, len(products) + 1)
        )
        assert len(products) == len(unpurchased[:10]) and products <= set(unpurchased)
        assert scores == sorted(scores, reverse=True)
        hits += len(products & holdout[customer])
        best_seller_hits += len(holdout[customer].intersection(unpurchased[:10]))
    if data == "medium":
        assert hits > 2 * best_seller_hits


def test_segments_are_compact_and_centroids_are_saved(spark, medium, tmp_path):
    customers = (
        segment_customers(spark, medium, folder=str(tmp_path)).toArrow().to_pandas()
    )
    lines = pd.DataFrame(query_sql_records(medium, "sold_lines")).dropna(
        subset=["customer_id", "order_date"]
    )
    expected_rfm = {
        customer: (
            (date(2025, 12, 31) - group.order_date.max()).days,
            group.order_id.nunique(),
            group.net_amount.sum(),
        )
        for customer, group in lines[lines.order_date <= date(2025, 12, 31)].groupby(
            "customer_id"
        )
    }
    assert {
        row[0]: row[1:4] for row in customers.itertuples(index=False)
    } == expected_rfm
    log_features = np.log1p(
        customers[["recency_days", "order_count", "net_sales"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.35 * (scaled_features**2).to_numpy().sum()
    )
    saved_centroids = np.array(
        rows_of(spark.read.parquet(f"{tmp_path}/model/centres"))
    )[:, 1:]
    assert saved_centroids == pytest.approx(centroids.to_numpy(), abs=0.05)


@pytest.mark.parametrize(
    ("model", "ceiling"),
    [
        (predict_line_returns, 1),
        (predict_repeat_purchase, 1),
        (forecast_daily_units, math.inf),
        (segment_customers, 4),
    ],
)
def test_model_handles_messy_and_empty_input(spark, messy, empty, model, ceiling):
    scores = [row[-1] for row in model(spark, messy).collect()]
    assert scores and all(
        math.isfinite(score) and 0 <= score <= ceiling for score in scores
    )
    assert model(spark, empty).isEmpty()
