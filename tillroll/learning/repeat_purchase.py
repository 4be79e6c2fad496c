"""Predict which customers will order again and which are likely to churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning.scoring import LogisticModel, evaluate_classifier, report_metrics
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, generate_folder_path, write_table
from tillroll.staging.current import customer_orders

# Point-in-time customer features. "age" is the number of days since an order, or null for orders after the as-of date.
_FEATURES = {
    "log_days_idle": "log1p(min(age))",
    "years_idle": "least(min(age) / 365, 1)",
    "log_days_known": "log1p(least(max(age), 365))",
    "log_orders_last_quarter": "log1p(count_if(age < 91))",
    "log_orders_last_year": "log1p(count_if(age < 365))",
    "log_fading_orders": "log1p(sum(exp(-age / 180)))",
    "log_order_rate": "ln(count(age) / (max(age) + 91))",
}


def predict_repeat_purchase(
    spark: SparkSession,
    sources: Sources,
    cutoff: str = "2025-09-30",
    horizon_days: int = 92,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each customer who ordered by ``cutoff`` orders again in the next ``horizon_days``.

    The model is trained on features as of one horizon before the cutoff, labelled with the orders
    placed from then up to the cutoff. Later orders are only used to report ``ordered_again``.
    """
    folder = folder or generate_folder_path(spark, "repeat_model")
    scoring_date = date.fromisoformat(cutoff)
    training_date = scoring_date - timedelta(horizon_days)
    features = materialize(
        build_customer_features(
            customer_orders(Feeds(spark, sources)),
            [training_date, scoring_date],
            horizon_days,
        )
    )

    model = LogisticModel.fit(
        features.where(f"as_of = DATE '{training_date}'"),
        list(_FEATURES),
        "ordered_again",
    )
    model.save(spark, f"{folder}/model")
    scored = features.where(f"as_of = DATE '{scoring_date}'").selectExpr(
        "customer_id",
        "past_orders",
        "ordered_again",
        f"{model.probability} AS repeat_probability",
    )
    scores = write_table(scored, f"{folder}/scores")
    report_metrics(
        evaluate_classifier(scores, "repeat_probability", "ordered_again"), folder
    )
    return scores


def build_customer_features(
    orders: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Compute the features and ``ordered_again`` label for each ``as_of`` date and customer who had ordered by then."""
    date_literals = ", ".join(f"DATE '{day}'" for day in as_of_dates)
    orders_as_of = with_columns(orders, as_of=f"explode(array({date_literals}))")
    return aggregate_by(
        with_columns(
            orders_as_of,
            age="if(order_date <= as_of, datediff(as_of, order_date), NULL)",
        ),
        ["as_of", "customer_id"],
        past_orders="count(age)",
        ordered_again=f"any(datediff(order_date, as_of) BETWEEN 1 AND {horizon_days})",
        **_FEATURES,
    ).where("past_orders > 0")
