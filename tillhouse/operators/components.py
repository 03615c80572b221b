"""Connected components by randomized contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). In each pass, every node is assigned to the node with the lowest hash among itself and
its neighbors. This shrinks any graph by a constant factor in expectation, so even long chains take
a logarithmic number of passes. A component drops out once it has contracted to a single node.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import MaterializeFn, materialize


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    materialize_fn: MaterializeFn = materialize,
    ordered_passes: int = 0,
) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, a member node's ID.

    The first `ordered_passes` passes pick the lowest node ID instead of the lowest hash, which
    contracts a star of any size in one pass. A few such passes help when most edges point to the
    lowest ID in their neighborhood.
    """
    current_edges = edges.select(
        col(src_col).alias("node"), col(dst_col).alias("neighbour")
    )
    remaining_edge_count = count_if(
        col("component") != col("neighbour_component")
    ).alias("links_left")
    labels_by_pass = []
    for seed in count():
        observation = Observation()
        # Write each pass to shared storage to truncate the lineage and survive executor loss.
        labeled_edges = _merge_neighbours(
            current_edges, seed if seed >= ordered_passes else None
        )
        materialized_edges = materialize_fn(
            labeled_edges.observe(observation, remaining_edge_count)
        )
        labels_by_pass.append(materialized_edges.select("node", "component").distinct())
        if observation.get["links_left"] == 0:
            break
        current_edges = materialized_edges.selectExpr(
            "component AS node", "neighbour_component AS neighbour"
        )

    labels = labels_by_pass.pop()
    while labels_by_pass:
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(labels_by_pass.pop(), final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return each edge in both directions, with the components this pass assigns its endpoints."""
    node = col("node")
    neighbour = col("neighbour")
    reversed_edge = struct(neighbour.alias("node"), node.alias("neighbour"))
    symmetric_edges = (
        edges.filter(node != neighbour)
        .select(inline(array(struct(node, neighbour), reversed_edge)))
        .distinct()
    )

    def build_sort_key(endpoint: Column) -> Column:
        node_hash = lit(0) if seed is None else xxhash64(endpoint, lit(seed))
        return struct(node_hash.alias("lot"), endpoint.alias("id"))

    sort_keys = build_sort_key(node), build_sort_key(neighbour)
    node_labels = symmetric_edges.groupBy("node").agg(
        F.min(least(*sort_keys))["id"].alias("component")
    )
    neighbour_labels = node_labels.selectExpr(
        "node AS neighbour", "component AS neighbour_component"
    )
    return lookup_join(
        lookup_join(symmetric_edges, node_labels, ["node"]),
        neighbour_labels,
        ["neighbour"],
    ).drop("neighbour")
