"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from chartlake.operators.joins import lookup_join
from chartlake.runtime import scratch_space, write_scratch

# Takes edges (`node`, `other`) and a seed, and maps each `node` to a representative (`into`) in the same component.
MergeRule = Callable[[DataFrame, int], DataFrame]


def merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbors."""
    ranks = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"), least(*ranks).alias("lowest")
    )
    return candidates.groupBy("node").agg(F.min("lowest")["node"].alias("into"))


def connected_components(
    edges: DataFrame, merge_rule: MergeRule = merge_into_neighbours
) -> DataFrame:
    """Label each `node` of a two-column edge table with its `component`, identified by a representative node.

    The graph is contracted until no edges remain. New random ranks in each iteration remove a constant fraction
    of the nodes, even on a long path, so the iteration count is logarithmic. High-degree nodes only take part in
    aggregations and lookup joins. Nodes with only self-loops are omitted.
    """
    with scratch_space(edges.sparkSession) as checkpoint:
        remaining_edges, merge_maps = (
            checkpoint(_drop_self_loops(edges.toDF("node", "other"))),
            [],
        )
        while not remaining_edges.isEmpty():
            merge_maps.append(checkpoint(merge_rule(remaining_edges, len(merge_maps))))
            remaining_edges = checkpoint(
                _drop_self_loops(_contract_edges(remaining_edges, merge_maps[-1]))
            )
        labels = (merge_maps.pop() if merge_maps else remaining_edges).toDF(
            "node", "component"
        )
        for merge_map in reversed(merge_maps):
            labeled = lookup_join(merge_map, labels, {"into": "node"})
            labels = labeled.select(
                "node", coalesce("component", "into").alias("component")
            )
        return write_scratch(labels)


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's `component`. An isolated node forms its own component."""
    labeled = lookup_join(nodes, connected_components(edges), {node_col: "node"})
    return labeled.withColumn("component", coalesce("component", node_col))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("other"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their representatives from `merge_map`."""
    for endpoint in ("node", "other"):
        edges = (
            lookup_join(edges, merge_map, {endpoint: "node"})
            .withColumn(endpoint, col("into"))
            .drop("into")
        )
    return edges
