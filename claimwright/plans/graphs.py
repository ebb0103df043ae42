"""Graph algorithms whose iteration count is logarithmic in the path length."""

from itertools import count

from pyspark.sql import DataFrame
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
    when,
    xxhash64,
)

from claimwright.plans.staging import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(node, neighbour)`` edges.

    The component id is an arbitrary member node. Each iteration contracts the graph by merging every node
    into the lowest-hash node among itself and its neighbours. Chains shrink by about half and high-degree
    nodes are aggregated before the shuffle, so total work is a small multiple of the input size.
    """
    edges = materialize(_both_ways(input_edges))
    mappings: list[DataFrame] = []
    for seed in count():
        if edges.isEmpty():
            break
        candidates = [
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
            )
            for endpoint in ("node", "neighbour")
        ]
        mapping = materialize(
            edges.groupBy("node").agg(
                F.min(least(*candidates))["id"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = (
            edges.filter(col("node") < col("neighbour"))
            .join(mapping, "node")
            .join(mapping.toDF("neighbour", "other"), "neighbour")
            .select(col("component").alias("node"), col("other").alias("neighbour"))
        )
        edges = materialize(_both_ways(contracted))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, one per node, to ``(node, root, depth)`` by pointer jumping.

    The root is the first id without a parent; root and depth are null if the path leads into a cycle.
    Each iteration doubles the distance covered. The shortest unresolved path to a root always resolves
    in the next iteration, so if an iteration resolves nothing, all remaining paths lead into cycles.
    """
    edges = materialize(edges)
    non_root_nodes = edges.select(
        col("node").alias("parent"), lit(True).alias("goes_on")
    )
    paths = edges.join(non_root_nodes, "parent", "left").select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("long").alias("depth"),
        col("goes_on").isNull().alias("ended"),
    )
    resolved_depth = 0
    while True:
        paths = materialize(paths)
        newly_resolved_count, unresolved_count = paths.agg(
            count_if(col("ended") & (col("depth") > resolved_depth)),
            count_if(~col("ended")),
        ).first()
        if not newly_resolved_count or not unresolved_count:
            return paths.select(
                "node",
                *(when(col("ended"), col(c)).alias(c) for c in ("root", "depth"))
            )
        resolved_depth = max(1, 2 * resolved_depth)
        ancestor_paths = paths.toDF("root", "far_root", "far_depth", "far_ended")
        extended_paths = (
            paths.filter(~col("ended"))
            .join(ancestor_paths, "root")
            .select("node", "far_root", col("depth") + col("far_depth"), "far_ended")
        )
        paths = paths.filter("ended").union(extended_paths)


def _both_ways(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("node") != col("neighbour"))
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return without_self_loops.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    ).distinct()
