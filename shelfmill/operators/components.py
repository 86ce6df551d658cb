"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every node selects the node with the lowest seeded hash within two hops as its leader, and the
graph is contracted onto those leaders. A hub and all its neighbours merge at once and a path shrinks by a constant
factor, so the iteration count is logarithmic in the size of the largest component and the graph shrinks each time.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup, join_lookups
from shelfmill.runtime import materialize_with_count


def connected_components(edges_df: DataFrame) -> Lookup:
    """Return a (node, component) lookup for every node connected to another in the two-column `edges_df`.

    Each component is identified by one of its nodes.
    """
    pairs_df = edges_df.toDF("a", "b").filter(F.col("a") != F.col("b"))
    graph_df, n_edges = materialize_with_count(
        pairs_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()
    )
    if n_edges == 0:
        return Lookup.of(graph_df.toDF("node", "component"))

    contractions = []
    for seed in count():
        leaders = _choose_leaders(graph_df, seed)
        contractions.append(leaders)
        endpoint_lookups = {
            "node": leaders,
            "neighbour": leaders.renamed(node="neighbour", leader="other"),
        }
        labelled_df = join_lookups(graph_df, endpoint_lookups, "inner")
        contracted_df = labelled_df.filter(F.col("leader") != F.col("other")).select(
            "leader", "other"
        )
        graph_df, n_edges = materialize_with_count(
            contracted_df.toDF("node", "neighbour").distinct()
        )
        if n_edges == 0:
            break

    components = contractions.pop()
    for contraction in reversed(contractions):
        resolved_df = (
            components.renamed(leader="last")
            .renamed(node="leader")
            .join(contraction.rows, ["leader"])
        )
        components = Lookup.of(
            resolved_df.select("node", F.coalesce("last", "leader").alias("leader"))
        )
    return components.renamed(leader="component")


def _choose_leaders(edges_df: DataFrame, seed: int) -> Lookup:
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("leader")
        )
        for name in edges_df.columns
    )
    one_hop = Lookup.of(
        edges_df.groupBy("neighbour").agg(
            F.min(F.least(node_rank, neighbour_rank)).alias("best")
        )
    )
    two_hop_df = (
        one_hop.join(edges_df, ["neighbour"], "inner")
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )
    return Lookup.of(two_hop_df.select("node", "best.leader"))


def label_components(
    nodes_df: DataFrame, node_col: str, weight_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add the group_name and group_size of each node's connected component in `edges_df`.

    A group is named after its node with the highest `weight_col`, with ties broken by the smallest node id. An
    isolated node forms its own group.
    """
    components = connected_components(edges_df).renamed(node=node_col)
    representative = F.min(F.struct(-F.col(weight_col), F.col(node_col)))[node_col]
    groups = Lookup.of(
        components.join(nodes_df, [node_col], "inner")
        .groupBy("component")
        .agg(representative.alias("group_name"), F.count("*").alias("group_size"))
    )
    labelled_df = nodes_df.join(
        groups.join(components.rows, ["component"], "inner"), node_col, "left"
    )
    return labelled_df.select(
        *nodes_df.columns,
        F.coalesce("group_name", node_col).alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
