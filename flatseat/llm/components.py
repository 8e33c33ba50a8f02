"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges are
stored as (high, low) with high > low. Both steps preserve connectivity without increasing the edge
count. Each component converges to a star around its smallest node in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.llm.frames import broadcast_if_small
from flatseat.sources.workspace import Scratch


def connected_components(
    input_edges: DataFrame, scratch: Scratch, max_neighbours: int = 100_000
) -> DataFrame:
    """Label each node (`id`) that has an edge with its smallest reachable node (`component`).

    `input_edges` has two integer columns and is read more than once. Edge direction and duplicates
    do not matter, and self-loops and edges with a null endpoint are ignored. The result is backed by
    `scratch`. A task never has to collect more than about `max_neighbours` edges for one node.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = edges.filter(F.col("high") > F.col("low"))
    while True:
        nodes = scratch.cache(_summarize_nodes(edges))
        node_count, converged_count = nodes.agg(
            F.count("*"), F.count_if("settled")
        ).first()
        if converged_count == node_count:
            return nodes.select(
                F.col("node").alias("id"), F.col("least").alias("component")
            )
        nodes = broadcast_if_small(nodes, node_count)
        edges = scratch.stage(
            _small_star(_large_star(edges, nodes), nodes, max_neighbours)
        )


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's minimum neighbour (including itself) and edge count to smaller nodes.

    In a star every node is `settled`: it has no smaller neighbour, or a single neighbour.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count_if(F.col("low") < F.col("node")).alias("smaller"),
        (F.min("low") == F.max("low")).alias("settled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "least")
    return edges.join(min_neighbours, "low").select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame, max_neighbours: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    To limit skew, a high-degree node's neighbours are hashed into buckets. The node keeps one edge
    per bucket, and the next step merges them.
    """
    num_buckets = F.ceil(F.col("smaller") / max_neighbours).alias("slices")
    joined_edges = edges.join(
        nodes.select(F.col("node").alias("high"), num_buckets), "high"
    )
    stars = joined_edges.groupBy(
        "high", F.pmod(F.xxhash64("low"), F.col("slices")).alias("slice")
    ).agg(F.min("low").alias("least"), F.collect_set("low").alias("lows"))
    leaves = F.array_append(F.array_remove("lows", F.col("least")), F.col("high"))
    return stars.select(F.explode(leaves).alias("high"), F.col("least").alias("low"))
