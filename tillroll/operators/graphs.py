"""Iterative graph algorithms. Intermediate results are materialized to truncate lineage and survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import materialize, scratch_folder, write_table

# Broadcast the scores (16 bytes each) for up to this many nodes to avoid shuffling the edges.
_MAX_BROADCAST_NODES = 2_000_000
# Above that threshold, the iterations within a job reuse a single shuffle of the edges.
_ITERATIONS_PER_JOB = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is relabelled with the lowest-hash
    node among itself and its neighbours, and the resulting self-loops are dropped. The graph shrinks by a
    constant fraction per iteration, so even a long chain needs only a logarithmic number of iterations.
    """
    with scratch_folder(edges_df.sparkSession) as folder:
        return materialize(
            _contract_graph(write_table(edges_df, f"{folder}/edges"), folder)
        )


def _contract_graph(edges_df: DataFrame, folder: str) -> DataFrame:
    mapping_dfs = []
    for iteration in count():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        representatives_df = aggregate_by(
            neighbours_df,
            ["node"],
            component=f"min_by(other, xxhash64({iteration}, other))",
        )
        mapping_df = write_table(representatives_df, f"{folder}/names_{iteration}")
        mapping_dfs.append(mapping_df)
        for endpoint in ("a", "b"):
            edges_df = lookup_join(
                edges_df,
                mapping_df.selectExpr(
                    f"node AS {endpoint}", f"component AS new_{endpoint}"
                ),
                endpoint,
            )
        contracted_df = edges_df.where("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges_df = write_table(contracted_df.distinct(), f"{folder}/edges_{iteration}")
        if edges_df.isEmpty():
            break

    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        resolved_df = lookup_join(
            mapping_df,
            labels_df.selectExpr("node AS component", "component AS final"),
            "component",
            "left",
        )
        labels_df = resolved_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    cliques_df: DataFrame,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``item`` in an undirected graph. Scores sum to 1.

    ``nodes_df`` holds each ``item`` with its ``total_weight``, and ``edges_df`` holds ``(item, other, weight)``
    in both directions. ``cliques_df`` holds ``(basket, item)`` and implies an edge of weight 1 between every
    pair of items in a basket. Those edges are never materialized. Instead, contributions are summed per
    basket (the ``is_pot`` rows), and each member receives the basket total minus its own contribution.

    Transitions are partitioned by receiver, so each task aggregates its own receivers and an iteration
    shuffles about one partial sum per node rather than one per node and task.
    """
    node_count = nodes_df.count()
    uniform_score = 1 / max(node_count, 1)
    basket_edges_df = cliques_df.selectExpr("item", "basket", "1L AS weight")
    self_corrections_df = cliques_df.selectExpr(
        "item", "item AS other", "-1L AS weight"
    )
    weighted_edges_df = lookup_join(
        union_by_name([edges_df, basket_edges_df, self_corrections_df]),
        nodes_df,
        "item",
    )
    normalized_edges_df = weighted_edges_df.selectExpr(
        "item",
        "coalesce(basket, other) AS receiver",
        "basket IS NOT NULL AS is_pot",
        "weight / total_weight AS share",
    )
    transitions_df = materialize(normalized_edges_df.hint("rebalance", "receiver"))

    members_df = cliques_df.selectExpr("basket AS pot", "item")
    basket_join_condition = expr("receiver = pot AND is_pot")
    scores_df = nodes_df.selectExpr("item", f"{uniform_score}D AS score")
    for iteration in range(1, iterations + 1):
        if node_count <= _MAX_BROADCAST_NODES:
            scores_df = scores_df.hint("broadcast")
        contributions_df = aggregate_by(
            lookup_join(transitions_df, scores_df, "item"),
            ["receiver", "is_pot"],
            amount="sum(score * share)",
        )
        scores_df = aggregate_by(
            contributions_df.join(members_df, basket_join_condition, "left"),
            ["if(is_pot, item, receiver) AS item"],
            score=f"{(1 - damping) * uniform_score}D + {damping}D * sum(amount)",
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            scores_df = materialize(scores_df)
    return scores_df
