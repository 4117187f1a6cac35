"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import join_skewed_lookup
from doorstep.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node of the undirected graph ``edges(a, b)``.

    Each iteration maps every node to the node with the smallest hash among itself and its
    neighbours. This shrinks the graph by a constant factor on average, so even a long chain
    converges in a logarithmic number of iterations, each on less data than the last.
    """
    remaining_edges, mappings = edges, []
    while True:
        mapping = materialize(
            _choose_representatives(remaining_edges, seed=len(mappings)), "leaders"
        )
        mappings.append(mapping)
        remaining_edges, edge_count = materialize_with_count(
            _contract_edges(remaining_edges, mapping), "edges"
        )
        if edge_count == 0:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = join_skewed_lookup(mapping, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
