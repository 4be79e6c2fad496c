"""Predict which order lines will be returned."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.functions.text import literal
from tillroll.learning.scoring import LogisticModel, evaluate_classifier, report_metrics
from tillroll.model import PRODUCTS, RETURNS
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, generate_folder_path, write_table
from tillroll.staging.current import get_current_rows, sold_lines, join_current_columns

# Smoothing prior for the return rate of each category and channel: one return in this many lines.
_PRIOR_LINES = 10
# Pseudo-count that shrinks a product's or customer's lift towards neutral until its expected returns outweigh it.
_PRIOR_RETURNS = 2
_HISTORY_KEYS = ("product_id", "customer_id")

# Features available at the time of sale. Order status is excluded because it leaks the label.
_SALE_FEATURES = {
    "log_price": "log1p(greatest(unit_price, 0))",
    "is_discounted": "double(coalesce(discount_amount > 0, false))",
    "is_marked_down": "double(coalesce(unit_price < list_price, false))",
}
_FEATURES = [
    "segment_log_odds",
    *(f"{key}_lift" for key in _HISTORY_KEYS),
    *_SALE_FEATURES,
]


@dataclass(frozen=True)
class ReturnModel:
    """Model holding return rates per category and channel, product and customer return stats, and regression weights."""

    segment_rates: DataFrame
    records: dict[str, DataFrame]
    regression: LogisticModel

    @classmethod
    def fit(cls, lines: DataFrame, path: str) -> "ReturnModel":
        """Train on line attributes with a boolean ``came_back`` label and save the model to ``path``."""
        spark = lines.sparkSession
        rate_expr = f"(count_if(came_back) + 1) / (count(*) + {_PRIOR_LINES})"
        segment_rates = write_table(
            aggregate_by(lines, ["segment"], segment_rate=rate_expr), f"{path}/segment"
        )
        lines_with_rates = lookup_join(lines, segment_rates, "segment")

        def write_return_stats(key: str) -> DataFrame:
            stats_expr = (
                "struct(count_if(came_back) AS returned, sum(segment_rate) AS expected)"
            )
            return write_table(
                aggregate_by(lines_with_rates, [key], **{f"{key}_record": stats_expr}),
                f"{path}/{key}",
            )

        return_stats = dict(
            zip(
                _HISTORY_KEYS,
                run_concurrently(spark, write_return_stats, _HISTORY_KEYS),
                strict=True,
            )
        )
        # Leave-one-out: exclude each line from its own product and customer stats to avoid target leakage.
        examples = _with_features(
            lines,
            segment_rates,
            return_stats,
            own_share=("int(came_back)", "segment_rate"),
        )
        regression = LogisticModel.fit(
            materialize(examples.select(*_FEATURES, "came_back")),
            _FEATURES,
            "came_back",
        )
        regression.save(spark, f"{path}/weights")
        return cls(segment_rates, return_stats, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReturnModel":
        """Load a model saved by :meth:`fit`."""
        return_stats = {
            key: spark.read.parquet(f"{path}/{key}") for key in _HISTORY_KEYS
        }
        return cls(
            spark.read.parquet(f"{path}/segment"),
            return_stats,
            LogisticModel.load(spark, f"{path}/weights"),
        )

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``return_probability`` to lines from :func:`build_line_attributes`."""
        features = _with_features(lines, self.segment_rates, self.records)
        return features.selectExpr(
            *lines.columns, f"{self.regression.probability} AS return_probability"
        )


def build_line_attributes(feeds: Feeds) -> DataFrame:
    """Select the sold order lines with the attributes that the model is allowed to use."""
    lines = join_current_columns(
        sold_lines(feeds),
        feeds,
        PRODUCTS,
        "category",
        "unit_price AS list_price",
        how="left",
    )
    return lines.selectExpr(
        "order_item_id",
        "order_date",
        *_HISTORY_KEYS,
        "string(struct(category, channel)) AS segment",
        *(f"{expr} AS {name}" for name, expr in _SALE_FEATURES.items()),
    )


def predict_line_returns(
    spark: SparkSession,
    sources: Sources,
    first_scored_day: str = "2025-07-01",
    folder: str | None = None,
    settling_days: int = 30,
) -> DataFrame:
    """Predict the return probability of each line sold on or after ``first_scored_day``, alongside the actual outcome.

    Training uses only lines and returns dated before that day. Nearly all returns occur within
    ``settling_days``, so more recent lines have incomplete labels and are excluded. Set it to 0
    to train on all earlier lines.
    """
    feeds = Feeds(spark, sources)
    folder = folder or generate_folder_path(spark, "return_model")
    cutoff_expr = f"DATE {literal(first_scored_day)}"
    returns = aggregate_by(
        get_current_rows(feeds, RETURNS),
        ["order_item_id"],
        early_returns=f"count_if(return_date < {cutoff_expr})",
    )
    lines = materialize(
        build_line_attributes(feeds).join(returns, "order_item_id", "left")
    )

    training_lines = lines.where(f"order_date < {cutoff_expr} - {settling_days}")
    model = ReturnModel.fit(
        with_columns(training_lines, came_back="coalesce(early_returns > 0, false)"),
        f"{folder}/model",
    )
    scored = model.score(lines.where(f"order_date >= {cutoff_expr}"))
    scores = write_table(
        scored.selectExpr(
            "order_item_id",
            "early_returns IS NOT NULL AS was_returned",
            "return_probability",
        ),
        f"{folder}/scores",
    )
    report_metrics(
        evaluate_classifier(scores, "return_probability", "was_returned"), folder
    )
    return scores


def _with_features(
    lines: DataFrame,
    segment_rates: DataFrame,
    return_stats: dict[str, DataFrame],
    own_share: tuple[str, str] = ("0", "0"),
) -> DataFrame:
    """Add lift and log-odds features, subtracting each line's ``own_share`` of the actual and expected return counts."""
    lines = lookup_join(lines, segment_rates, "segment", "left").fillna(
        {"segment_rate": 1 / _PRIOR_LINES}
    )
    own_returned, own_expected = own_share
    for key, stats in return_stats.items():
        returned_expr = f"{key}_record.returned - {own_returned} + {_PRIOR_RETURNS}"
        expected_expr = f"{key}_record.expected - {own_expected} + {_PRIOR_RETURNS}"
        lift_expr = f"coalesce(ln(({returned_expr}) / ({expected_expr})), 0)"
        lines = with_columns(
            lookup_join(lines, stats, key, "left"), **{f"{key}_lift": lift_expr}
        )
    return with_columns(lines, segment_log_odds="ln(segment_rate / (1 - segment_rate))")
