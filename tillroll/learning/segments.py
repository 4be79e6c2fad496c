"""Segment customers by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import sum_money
from tillroll.functions.text import literal
from tillroll.learning.scoring import report_metrics
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, generate_folder_path
from tillroll.sources.records import create_small_df
from tillroll.staging.current import sold_orders

_RFM_COLUMNS = ("recency_days", "order_count", "net_sales")
# K-means can converge to a poor local optimum, so it is run with several seeds and the best fit is kept.
_SEEDS = (1, 2, 3)


def segment_customers(
    spark: SparkSession,
    sources: Sources,
    as_of: str = "2025-12-31",
    segments: int = 5,
    folder: str | None = None,
) -> DataFrame:
    """Cluster customers with k-means. Segments are numbered from 0 in ascending order of spend.

    Each feature is log-transformed and standardised, so that neither its scale nor a few very
    large accounts dominate the result. The scaling parameters and centroids are saved.
    """
    folder = folder or generate_folder_path(spark, "segments")
    as_of_expr = f"DATE {literal(as_of)}"
    rfm = materialize(
        aggregate_by(
            sold_orders(Feeds(spark, sources)).where(
                f"customer_id IS NOT NULL AND order_date <= {as_of_expr}"
            ),
            ["customer_id"],
            recency_days=f"bigint(datediff({as_of_expr}, max(order_date)))",
            order_count="count(*)",
            net_sales=sum_money("net_sales"),
        )
    )
    points = _standardise(rfm, f"{folder}/model/scaling")
    centroids = _fit_centroids(points, segments)
    ddl = f"segment int, {', '.join(f'{column} double' for column in _RFM_COLUMNS)}"
    rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    create_small_df(spark, rows, ddl).write.parquet(f"{folder}/model/centres")

    distance_exprs = [
        f"struct({_squared_distance(centroid)} AS distance, {segment} AS segment)"
        for segment, *centroid in rows
    ]
    assigned = with_columns(
        points, nearest=f"array_min(array({', '.join(distance_exprs)}))"
    )
    unexplained_variance_expr = f"try_divide(sum(nearest.distance), sum({_squared_distance([0.0] * len(_RFM_COLUMNS))}))"
    report_metrics(
        assigned.selectExpr(
            "count(*) AS row_count", f"{unexplained_variance_expr} AS unexplained_share"
        ),
        folder,
    )
    return assigned.select(*rfm.columns, "nearest.segment")


def _standardise(rfm: DataFrame, path: str) -> DataFrame:
    """Add a ``point`` array of log features with zero mean and unit variance, and save the scaling to ``path``."""
    log_exprs = [f"log1p(greatest({column}, 0))" for column in _RFM_COLUMNS]
    moments = rfm.selectExpr(
        *(
            f"array(nvl(avg({expr}), 0), nvl(stddev_pop({expr}), 0))"
            for expr in log_exprs
        )
    ).first()
    scaling = [
        (column, mean, stddev)
        for column, (mean, stddev) in zip(_RFM_COLUMNS, moments, strict=True)
    ]
    create_small_df(
        rfm.sparkSession, scaling, "measure string, mean double, deviation double"
    ).write.parquet(path)
    z_score_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments, strict=True)
    ]
    return with_columns(rfm, point=f"array({', '.join(z_score_exprs)})")


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    if points.isEmpty():
        return [[0.0] * len(_RFM_COLUMNS)]
    vectors = points.select(array_to_vector("point").alias("features"))
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed, tol=0.01).fit(vectors),
        _SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )


def _squared_distance(centroid: Sequence[float]) -> str:
    """Return a SQL expression for the squared Euclidean distance between ``point`` and a centroid."""
    return " + ".join(
        f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centroid)
    )
