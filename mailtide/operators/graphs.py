"""Iterative graph operators. Each iteration is checkpointed to shared storage, so a lost executor costs one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from mailtide.operators.joins import skew_join
from mailtide.storage.scratch import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with its `component`, identified by one member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node with
    the lowest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so even a long chain takes a logarithmic number of iterations.
    """
    edge_state = IterationState(_deduplicate_edges(edges.toDF("low", "high")))
    contractions = []
    while edge_state.count:
        representatives = materialize(
            _min_hash_neighbours(edge_state.rows, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted = edge_state.rows
        for endpoint in ("low", "high"):
            joined = skew_join(
                contracted,
                representatives.toDF(endpoint, "leader"),
                endpoint,
                keys_like=edge_state.rows,
            )
            contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edge_state.advance(_deduplicate_edges(contracted))

    labels = contractions.pop() if contractions else materialize(edge_state.rows)
    edge_state.discard()
    for representatives in reversed(contractions):
        with_labels = skew_join(
            representatives, labels.toDF("leader", "final"), "leader", "left"
        )
        labels = with_labels.select("node", coalesce("final", "leader"))
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("low", "high").alias("low"),
        greatest("low", "high").alias("high"),
    ]
    return edges.filter(col("low") != col("high")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    low_has_min_hash = xxhash64("low", lit(seed)) < xxhash64("high", lit(seed))
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_has_min_hash, col("low")).otherwise(col("high")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64("offer", lit(seed))).alias("leader")
    )


def bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the bipartite k-core: the largest subgraph in which every node has at least `min_degree` edges.

    `edges` must have two columns and distinct rows. Each iteration removes the nodes below `min_degree`
    and decrements their neighbours' degrees, until there are none left to remove. An iteration rewrites
    only the degrees; the edges are rewritten once half of them have been removed.
    """
    below_min_degree = col("degree") < min_degree
    edge_state = IterationState(edges)
    endpoints = edge_state.rows.select(
        posexplode(array(*edges.columns)).alias("side", "node")
    )
    degrees = IterationState(
        endpoints.groupBy("side", "node").agg(count("*").alias("degree")),
        weak=count_if(below_min_degree),
        ends=F.sum("degree"),
    )

    def filter_incident_edges(df: DataFrame, nodes: DataFrame, side: int) -> DataFrame:
        side_nodes = nodes.filter(col("side") == side).select(
            col("node").alias(edges.columns[side])
        )
        return skew_join(
            df, side_nodes, edges.columns[side], "left_semi", keys_like=edge_state.rows
        )

    def get_remaining_edges() -> DataFrame:
        return filter_incident_edges(
            filter_incident_edges(edge_state.rows, degrees.rows, 0), degrees.rows, 1
        ).select(*edges.columns)

    while degrees.figures["weak"]:
        degree_updates = degrees.rows.filter(~below_min_degree)
        for side, other_side in ((0, 1), (1, 0)):
            removed_edges = filter_incident_edges(
                edge_state.rows, degrees.rows.filter(below_min_degree), side
            )
            degree_updates = degree_updates.union(
                removed_edges.select(
                    lit(other_side), edges.columns[other_side], lit(-1)
                )
            )
        new_degrees = degree_updates.groupBy("side", "node").agg(
            F.sum("degree").alias("degree"), F.max("degree").alias("before")
        )
        degrees.advance(new_degrees.filter(col("before") > 0).drop("before"))
        if (degrees.figures["ends"] or 0) <= edge_state.count:
            edge_state.advance(get_remaining_edges())
    return get_remaining_edges()
