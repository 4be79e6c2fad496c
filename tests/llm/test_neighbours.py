"""Tests for nearest-neighbour search, using brute force as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import rows_of
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tillroll.llm import neighbours, queries
from tillroll.llm.kd_tree import KdTree, SpatialPartitioner
from tillroll.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tillroll.llm.vector_index import Projection, VectorIndex
from tillroll.sources.folders import materialize
from tillroll.sources.records import create_small_df


def create_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "vec_id long, embedding array<float>")


def compute_recall(neighbours_df: DataFrame, points: np.ndarray, k: int = 20) -> float:
    """Return recall@k with every twentieth point as a query. Also asserts that ranks and scores are exact."""
    scores = points[::20].astype(float) @ points.astype(float).T
    rows, hits = rows_of(neighbours_df), 0
    for query_idx, query_scores in enumerate(scores):
        query_scores[20 * query_idx] = -math.inf
        top_k = rows[query_idx * k : (query_idx + 1) * k]
        assert [row[:2] for row in top_k] == [
            (20 * query_idx, rank + 1) for rank in range(k)
        ]
        expected_scores = sorted(query_scores[[row[2] for row in top_k]], reverse=True)
        assert [score for *_, score in top_k] == pytest.approx(
            expected_scores, rel=1e-12
        )
        hits += len(
            {row[2] for row in top_k}.intersection(np.argsort(-query_scores)[:k])
        )
    return hits / (k * len(scores))


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_meets_recall_target_across_multiple_shards_and_blocks(spark, spread_of_norms):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3_000, 32)) * rng.lognormal(0, spread_of_norms, (3_000, 1))
    ).astype(np.float32)
    df = create_vectors_df(spark, list(enumerate(points.tolist())))
    neighbours_df = find_nearest_neighbours(
        df,
        df.where("vec_id % 20 = 0"),
        SearchConfig(shard_rows=1_100, block_queries=60),
    )
    assert compute_recall(neighbours_df, points) >= 0.95


def test_similar_embeddings_job_meets_recall_target(spark, medium):
    rows = sorted(read_table_rows(medium, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            queries.similar_embeddings(spark, medium),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.95
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = create_vectors_df(spark, [(vec_id, [0.5, 0.25, 2.0]) for vec_id in range(900)])
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id IN (1, 700)"), SearchConfig(k=3, shard_rows=400)
    )
    assert [row[2] for row in rows_of(neighbours_df)] == [0, 2, 3, 0, 1, 2]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
        (12, [1.0]),
        (13, [-3.0]),
        (14, [1.0, 1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, [*enumerate(invalid), (None, [5.0, 5.0]), *valid])
    )
    expected = [
        (10, 1, 11, -2.0),
        (11, 1, 10, -2.0),
        (12, 1, 13, -3.0),
        (13, 1, 12, -3.0),
    ]
    assert rows_of(find_nearest_neighbours(df, df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            find_nearest_neighbours(
                create_vectors_df(spark, []), create_vectors_df(spark, [])
            )
        )
        == []
    )


def test_early_termination_skips_most_points_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (2_000, 32)
    )
    shard = pa.table(
        {
            "id": np.arange(2_000),
            "vector": list(points / np.linalg.norm(points, axis=1)[:, None]),
        }
    )
    shard = shard.append_column("radius", [np.ones(2_000)]).append_column(
        "floor", [np.full(2_000, -np.inf)]
    )
    original_fn = neighbours._inner_products
    pair_counts = []
    monkeypatch.setattr(
        neighbours,
        "_inner_products",
        lambda *args: pair_counts.append(len(args[1])) or original_fn(*args),
    )
    result = neighbours._search_shard(shard, shard[::20], SearchConfig())
    assert result.num_rows == 100 * 20 and sum(pair_counts) < 0.1 * 100 * 2_000


def test_queries_probe_few_shards_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 32)).repeat(80, axis=0) + rng.normal(
        0, 0.05, (8_000, 32)
    )
    points = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)
    original_fn, probe_counts = neighbours._visit, []
    monkeypatch.setattr(
        neighbours,
        "_visit",
        lambda *args: probe_counts.append(args[1].count()) or original_fn(*args),
    )
    df = create_vectors_df(spark, list(enumerate(points.tolist())))
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), SearchConfig(shard_rows=300)
    )
    assert (
        compute_recall(neighbours_df, points) >= 0.95
        and sum(probe_counts) < 0.2 * 400 * 32
    )


def test_many_identical_vectors_do_not_cause_shard_skew(spark):
    vector_expr = (
        "transform(sequence(1, 8), n -> if(id % 3 = 0, 1D, sin(hash(id, n)))) AS vector"
    )
    projected_df = Projection().add_to(spark.range(9_000).selectExpr("id", vector_expr))
    index = VectorIndex(materialize(projected_df), Projection(), shard_rows=500)
    max_shard_rows, total_rows = (
        index.rows.groupBy("shard")
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    assert max_shard_rows <= 600 and total_rows == 9_000


def test_query_in_empty_region_searches_other_regions(spark):
    df = create_vectors_df(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(40)])
    queries_df = create_vectors_df(
        spark, [(100, [-1.0, -2.0]), (101, [2.0, -1.0]), (102, [-2.0, 1.0])]
    )
    neighbours_df = find_nearest_neighbours(
        df, queries_df, SearchConfig(k=1, shard_rows=10)
    )
    assert rows_of(neighbours_df) == [
        (100, 1, 0, -5.0),
        (101, 1, 0, 0.0),
        (102, 1, 0, 0.0),
    ]


def test_spatial_partitioner_is_balanced_and_order_independent():
    sample = np.random.default_rng(4).normal(size=(512, 5))
    regions = SpatialPartitioner(sample, levels=4).of(sample)
    assert np.bincount(regions).tolist() == [32] * 16
    assert (SpatialPartitioner(sample[::-1], levels=4).of(sample) == regions).all()


def test_ring_query_returns_exactly_the_points_between_radii():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(500, 4))
    centres = rng.normal(size=(9, 4))
    leaves = KdTree(points, leaf_size=8).ring(
        centres, np.full(9, 1.0), np.full(9, 3.0), np.arange(9)
    )
    squared_distances = np.square(centres[:, None] - points).sum(axis=2)
    expected = np.argwhere((squared_distances > 1) & (squared_distances <= 3)).tolist()
    assert (
        sorted(pair for leaf in leaves for pair in np.transpose(leaf).tolist())
        == expected
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)
