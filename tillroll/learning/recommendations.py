"""Recommend products based on what similar customers buy.

Customers are clustered by label propagation on the customer-product graph, so the number of clusters
scales with the catalogue. Every step is a join and an aggregation over purchases, which avoids
generating product pairs or a customer-product cross join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tillroll.functions.text import literal
from tillroll.learning.scoring import report_metrics
from tillroll.operators.frames import (
    explode_range,
    with_columns,
    union_by_name,
    aggregate_by,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, generate_folder_path, write_table
from tillroll.staging.current import sold_products

_PURCHASE_KEYS = ["customer_id", "product_id"]
# Salting factor: the product at rank n gets roughly this many replicas divided by n.
_TOP_PRODUCTS_REPLICAS = 256
_PROPAGATION_STEPS = 2
# Maximum number of products collected into one row per customer. Longer histories are handled with joins.
_SHORT_HISTORY = 256
# Key of the ranking across all customers, stored alongside the per-cluster rankings.
_GLOBAL_RANKING_KEY = "'everyone'"


def recommend_products(
    spark: SparkSession,
    sources: Sources,
    cutoff: str = "2025-09-30",
    picks: int = 10,
    folder: str | None = None,
) -> DataFrame:
    """Write the top ``picks`` unpurchased products for each customer with a purchase on or before ``cutoff``.

    Products bought by the customer's cluster score above 1, according to their popularity in the cluster.
    Chain-wide best sellers fill any remaining slots with scores below 1. The quality report counts
    the recommendations bought after the cutoff and compares them with a best-seller baseline.
    """
    folder = folder or generate_folder_path(spark, "recommendations")
    lines = sold_products(Feeds(spark, sources)).where(
        "customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    cutoff_expr = f"DATE {literal(cutoff)}"
    purchases = materialize(
        aggregate_by(
            lines,
            _PURCHASE_KEYS,
            times=f"count_if(order_date <= {cutoff_expr})",
            later=f"any(order_date > {cutoff_expr})",
        )
    )
    history = purchases.where("times > 0").selectExpr(
        *_PURCHASE_KEYS, "log1p(times) AS liking"
    )

    clusters = write_table(_cluster_customers(history), f"{folder}/model/tastes")
    rankings = write_table(_rank_products(history, clusters), f"{folder}/model/charts")
    shortlists = materialize(
        _build_shortlists(
            history, clusters.where(f"bought <= {_SHORT_HISTORY}"), rankings, picks
        )
    )
    heavy_buyers = clusters.where(f"bought > {_SHORT_HISTORY}")
    long_histories, _ = split_by_bloom_filter(
        history, heavy_buyers.select("customer_id")
    )
    candidates = materialize(
        _get_top_unpurchased_products(long_histories, heavy_buyers, rankings, picks)
    )
    recommendations = write_table(
        union_by_name(
            [_explode_with_rank(shortlists, "chosen"), _best(candidates, picks)]
        ),
        f"{folder}/recommendations",
    )

    best_sellers = union_by_name(
        [
            _explode_with_rank(shortlists, "best_sellers"),
            _best(candidates.where(f"chart = {_GLOBAL_RANKING_KEY}"), picks),
        ]
    )
    predictions = union_by_name(
        [
            with_columns(recommendations, is_model="true"),
            with_columns(best_sellers, is_model="false"),
        ]
    )
    hits = predictions.join(purchases.where("later"), _PURCHASE_KEYS, "left_semi")
    metrics = hits.selectExpr(
        "count_if(is_model) AS hits", "count_if(NOT is_model) AS best_seller_hits"
    )
    report_metrics(metrics, folder)
    return recommendations


def _cluster_customers(history: DataFrame) -> DataFrame:
    """Return each customer's cluster label (``taste``, a product id) and distinct product count (``bought``).

    Every product starts in its own cluster. Labels then propagate by weighted vote, alternating
    between products to customers and customers to products. A product's vote is weighted by its
    cluster purity, so one that everyone buys, such as a carrier bag, has almost no influence.

    All iterations form one query plan, so that they reuse the shuffles of the history.
    """
    customer_count = history.select("customer_id").distinct().count()
    tf_idf_expr = f"log1p(count(*)) * ln({customer_count + 1} / count(*))"
    products = with_columns(
        aggregate_by(history, ["product_id"], clarity=tf_idf_expr), taste="product_id"
    )

    def assign_customer_labels(products: DataFrame) -> DataFrame:
        votes = lookup_join(history, products, "product_id").selectExpr(
            "customer_id", "taste", "liking * clarity AS vote"
        )
        # There is one vote per customer and product, so map-side aggregation would barely reduce the shuffle.
        return _select_top_label(
            votes.repartition("customer_id"), "customer_id", "vote"
        )

    for _ in range(_PROPAGATION_STEPS):
        customers = assign_customer_labels(products).select("customer_id", "taste")
        products = _select_top_label(
            lookup_join(history, customers, "customer_id"), "product_id", "liking"
        )
    return assign_customer_labels(products).selectExpr(
        "customer_id", "taste", "ballots AS bought"
    )


def _select_top_label(votes: DataFrame, key: str, weight: str) -> DataFrame:
    """Return each key's top-weighted label (``taste``), its weight share (``clarity``) and the vote count (``ballots``)."""
    label_totals = aggregate_by(
        votes, [key, "taste"], support=f"round(sum({weight}), 9)", ballots="count(*)"
    )
    return aggregate_by(
        label_totals,
        [key],
        taste="max(struct(support, taste)).taste",
        clarity="try_divide(max(support), sum(support))",
        ballots="sum(ballots)",
    )


def _rank_products(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rank products per cluster and globally, returning their ``score`` and ``position`` in each ranking (``chart``)."""
    entries = with_columns(
        lookup_join(history, clusters, "customer_id"),
        chart=f"explode(array(string(taste), {_GLOBAL_RANKING_KEY}))",
    )
    score_expr = f"if(chart = {_GLOBAL_RANKING_KEY}, count(*) / (count(*) + 1), 1 + round(sum(liking), 6))"
    scored = materialize(
        aggregate_by(entries, ["chart", "product_id"], score=score_expr)
    )
    ranked = with_running_totals(
        scored, "chart", [desc("score"), asc("product_id")], "score"
    )
    return ranked.select("chart", "position", "product_id", "score")


def _build_shortlists(
    history: DataFrame, clusters: DataFrame, rankings: DataFrame, picks: int
) -> DataFrame:
    """Return recommendations (``chosen``) and unpurchased ``best_sellers`` in one row per short-history customer.

    Each ranking's top products are collected into one row to avoid shuffling a row per customer and position.
    Products in a cluster's ranking always outscore the best sellers, which therefore only fill remaining slots.
    """
    entries_expr = "sort_array(collect_list(struct(position, product_id, score)))"
    top_products = aggregate_by(
        rankings.where(f"position <= {_SHORT_HISTORY + picks}"),
        ["chart"],
        head=entries_expr,
    )
    global_top = top_products.where(f"chart = {_GLOBAL_RANKING_KEY}").selectExpr(
        "head AS common_head"
    )
    customer_products = aggregate_by(
        history.join(clusters, "customer_id"),
        ["customer_id", "string(taste) AS chart"],
        owned="collect_list(product_id)",
    )

    def select_unpurchased(column: str) -> str:
        candidates_expr = f"slice({column}, 1, size(owned) + {picks})"
        return f"slice(filter({candidates_expr}, entry -> NOT array_contains(owned, entry.product_id)), 1, {picks})"

    joined = lookup_join(
        customer_products, top_products.hint("merge"), "chart"
    ).crossJoin(global_top.hint("broadcast"))
    candidates = with_columns(
        joined,
        favourites=select_unpurchased("head"),
        best_sellers=select_unpurchased("common_head"),
    )
    fallback_expr = "filter(best_sellers, entry -> NOT array_contains(favourites.product_id, entry.product_id))"
    return candidates.selectExpr(
        "customer_id",
        f"slice(favourites || {fallback_expr}, 1, {picks}) AS chosen",
        "best_sellers",
    )


def _explode_with_rank(shortlists: DataFrame, column: str) -> DataFrame:
    entries = shortlists.selectExpr(
        "customer_id", f"posexplode({column}) AS (place, entry)"
    )
    return entries.selectExpr(
        "customer_id", "place + 1L AS pick_rank", "entry.product_id", "entry.score"
    )


def _get_top_unpurchased_products(
    history: DataFrame, clusters: DataFrame, rankings: DataFrame, picks: int
) -> DataFrame:
    """Return the top products of each customer's cluster ranking and the global ranking, excluding past purchases.

    For a customer who has bought n products, the top ``picks`` unpurchased ones are always within
    the first n + ``picks`` positions, so the rest can be skipped. The top positions are hot keys,
    so the join is salted: those rows are replicated and customers are hashed across the replicas.
    """
    customer_rankings = clusters.selectExpr(
        "customer_id",
        "bought",
        f"explode(array(string(taste), {_GLOBAL_RANKING_KEY})) AS chart",
    )
    replicas_expr = f"({_TOP_PRODUCTS_REPLICAS} DIV position + 1)"
    salted_positions = with_columns(
        explode_range(customer_rankings, f"bought + {picks}", "position"),
        copy=f"pmod(xxhash64(customer_id), {replicas_expr})",
    )
    replicated = with_columns(
        rankings, copy=f"explode(sequence(0L, {replicas_expr} - 1))"
    )
    # Spark's size estimate ignores rows added by explode, so without the hint it might broadcast salted_positions.
    candidates = salted_positions.join(
        replicated.hint("merge"), ["chart", "position", "copy"]
    ).select(*_PURCHASE_KEYS, "chart", "score")
    return candidates.join(history, _PURCHASE_KEYS, "left_anti")


def _best(candidates: DataFrame, picks: int) -> DataFrame:
    ranked = with_columns(
        aggregate_by(candidates, _PURCHASE_KEYS, score="max(score)"),
        place="row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)",
    )
    top_ranked = ranked.where(f"place <= {picks}")
    return top_ranked.selectExpr(
        "customer_id", "bigint(place) AS pick_rank", "product_id", "score"
    )
