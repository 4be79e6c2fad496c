"""Approximate nearest neighbours by inner product, using stable projections (Sun, Wang, Qin, Zhang and Lin, 2014).

A Gaussian projection reduces the vectors to a few dimensions, which a kd-tree can index. A projected
squared distance is the true one times a chi-square variable, so a query scores candidates in order of
projected distance and stops once any point that beats its k-th best would, with the configured
confidence, already have been seen.

Each query first searches its home shard. Its k-th best score there is a lower bound, and the query is
then routed only to the regions that the stopping test cannot prune. A task processes one shard and
one block of queries, so its size is bounded even when many vectors are identical.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
)

from tillroll.llm.kd_tree import KdTree
from tillroll.llm.vector_index import Projection, VectorIndex, to_matrix
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.sources.folders import materialize

# Squared search radius in the projected space: its initial value and maximum growth factor per iteration.
_INITIAL_RADIUS = 0.05
_RADIUS_GROWTH_FACTOR = 3.0
_PAIRS_PER_BATCH = 1024
# Keeps exact duplicates of the query (distance 0) inside the search radius despite floating-point error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-``k`` search that finds each true neighbour with probability at least ``confidence``."""

    k: int = 20
    confidence: float = 0.97
    projection: Projection = Projection()
    shard_rows: int = 16_384
    block_queries: int = 4_096

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "k must be at least 1, and the confidence between 0 and 1."
            )

    def stopping_radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected radius that contains a point at each cosine with probability ``confidence``."""
        return self._stretch * (2 - 2 * cosines) + _ROUNDING_TOLERANCE

    @cached_property
    def _stretch(self) -> float:
        return chi_square_quantile(self.confidence, self.projection.dimensions)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, neighbour id and exact inner product ``score`` in double precision.

    Both inputs need an integer id and a vector. Each query searches the vectors of the same dimension,
    excluding its own id. Ties are broken by the smaller id. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Duplicate ids keep
    the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    valid_dfs = (
        _prepare_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    vectors_df, queries_df = (
        materialize(search.projection.add_to(df)) for df in valid_dfs
    )
    index = VectorIndex(vectors_df, search.projection, search.shard_rows)
    home_queries = index.place(queries_df).withColumn("floor", lit(-math.inf))
    home_hits = materialize(_visit(index, home_queries, search))
    hits = union_by_name(
        [
            home_hits,
            _visit(
                index,
                _route_to_candidate_shards(index, home_queries, home_hits, search),
                search,
            ),
        ]
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.where(col("rank") <= search.k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF with ``dof`` degrees of freedom by bisection."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors_df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _route_to_candidate_shards(
    index: VectorIndex,
    home_queries: DataFrame,
    home_hits: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Route each query to every other shard that may improve on ``home_hits``, with score lower bound ``floor``."""
    kth_scores = aggregate_by(
        home_hits,
        ["query_id AS id"],
        kth_best=f"if(count(*) = {search.k}, min(score), NULL)",
    )
    bounded_queries = home_queries.join(kth_scores, "id", "left").selectExpr(
        "id",
        "vector",
        "dimensions",
        "norm",
        "direction",
        "shard AS home",
        "coalesce(kth_best, floor) AS floor",
    )
    candidate_shards = materialize(
        index.within_reach(bounded_queries, search.stopping_radius)
    )
    return candidate_shards.join(bounded_queries, "id").where(
        "shard IS DISTINCT FROM home"
    )


def _visit(index: VectorIndex, visits: DataFrame, search: SearchConfig) -> DataFrame:
    """Run each query against the shard it was routed to. Shards are replicated once per query block."""

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, search)

    # Small enough to broadcast: one row per queried region.
    block_counts = broadcast(
        aggregate_by(
            visits,
            ["region"],
            blocks=f"ceil(count(*) / max(shards) / {search.block_queries})",
        )
    )
    vectors_df = with_columns(
        index.rows.join(block_counts, "region"),
        block="explode(sequence(0L, blocks - 1))",
    )
    queries_df = with_columns(
        visits.join(block_counts, "region"), block="pmod(xxhash64(id, 'block'), blocks)"
    )
    group_keys = ["dimensions", "shard", "block"]
    by_shard = vectors_df.select(*group_keys, "id", "vector", "radius").groupBy(
        *group_keys
    )
    by_block = (
        queries_df.where("shard IS NOT NULL")
        .select(*group_keys, "id", "vector", "floor")
        .groupBy(*group_keys)
    )
    return by_shard.cogroup(by_block).applyInArrow(
        search_group, "query_id long, id long, score double"
    )


class _TopK:
    """Running top-k rows per query. Rows are indexed in ascending id order, so ties go to the smaller index."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.rows = np.full((queries, k), -1)

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        kth_score = self.scores[query, -1]
        is_better = (score > kth_score) | (
            (score == kth_score) & (row < self.rows[query, -1])
        )
        changed = np.unique(query[is_better])
        k = self.rows.shape[1]
        query = np.concatenate([query[is_better], np.repeat(changed, k)])
        row = np.concatenate([row[is_better], self.rows[changed].ravel()])
        score = np.concatenate([score[is_better], self.scores[changed].ravel()])
        order = np.lexsort((row, -score, query))
        top_indices = order[
            np.searchsorted(query[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.rows[changed] = score[top_indices], row[top_indices]


def _search_shard(shard: pa.Table, block: pa.Table, search: SearchConfig) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    (ids, points), (query_ids, queries) = _as_arrays(shard.sort_by("id")), _as_arrays(
        block
    )
    (norms, directions), (query_norms, centres) = search.projection.of(
        points
    ), search.projection.of(queries)
    radius = shard["radius"][0].as_py()
    min_scores = block["floor"].to_numpy()
    tree = KdTree(search.projection.on_sphere(directions, norms / radius))

    top_k = _TopK(len(queries), search.k)
    unseen_counts = np.full(len(queries), len(points))
    inner = np.full(len(queries), -np.inf)
    outer = np.full(len(queries), _INITIAL_RADIUS)
    active = np.arange(len(queries))
    while len(active):
        for query, row in tree.ring(centres, inner, outer, active):
            unseen_counts -= np.bincount(query, minlength=len(queries))
            scores = _inner_products(queries, query, points, row)
            is_eligible = (query_ids[query] != ids[row]) & (scores >= min_scores[query])
            top_k.offer(query[is_eligible], row[is_eligible], scores[is_eligible])
        stopping_radii = search.stopping_radius(
            np.maximum(top_k.scores[:, -1], min_scores) / query_norms / radius
        )
        active = active[
            (outer[active] < stopping_radii[active]) & (unseen_counts[active] > 0)
        ]
        inner = outer
        outer = np.minimum(outer * _RADIUS_GROWTH_FACTOR, stopping_radii)

    query, rank = np.nonzero(top_k.rows >= 0)
    hits = {
        "query_id": query_ids[query],
        "id": ids[top_k.rows[query, rank]],
        "score": top_k.scores[query, rank],
    }
    return pa.table(hits)


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_matrix(table["vector"])


def _inner_products(
    queries: np.ndarray, query: np.ndarray, points: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the exact inner product of each pair, in batches that fit the CPU cache."""
    scores = np.empty(len(row))
    for start in range(0, len(row), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.take(query[batch], axis=0),
            points.take(row[batch], axis=0),
        )
    return scores
