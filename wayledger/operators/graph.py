"""Graph algorithms as iterative joins that run to convergence regardless of graph depth.

Each iteration is materialized in the shared scratch directory, which truncates the query plan and
limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wayledger.operators.joins import lookup, salt, salted_lookup
from wayledger.operators.reshape import explode_records, union_all
from wayledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one member's id.

    `edges` has two non-null id columns; direction, duplicates and self-loops are ignored.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration relabels
    every node with the member of its neighbourhood that has the lowest hash. This shrinks any graph
    by a constant factor, so even a chain needs only O(log n) iterations.
    The first iteration ranks by raw id, which immediately contracts any star centred on its lowest id.
    Edges are salted to spread those of high-degree nodes across tasks.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges.toDF("one", "other")))
    while not edges.isEmpty():
        edges = edges.withColumn("lot", salt(edges, "one", "other"))
        mapping = materialize(_select_representatives(edges, step=len(mappings)))
        mappings.append(mapping.filter("is_first_lot").select("node", "component"))
        for endpoint in ("one", "other"):
            edges = lookup(
                edges, mapping.drop("is_first_lot"), {endpoint: "node", "lot": "lot"}
            )
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        edges = materialize(_normalize_edges(edges))
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse order, since later ones are smaller.
    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "later")
        components = salted_lookup(
            mapping, next_mapping, "component", "node", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(step)) if step else col(node_col)

    src, dst = col("one"), col("other")
    candidate = when(rank("one") < rank("other"), src).otherwise(dst)
    candidates = edges.select(
        "lot", candidate.alias("offer"), explode_records([{"node": src}, {"node": dst}])
    )
    representative = min_by("offer", rank("offer"))
    node_window = Window.partitionBy("node")
    return (
        candidates.groupBy("node", "lot")
        .agg(representative.alias("offer"))
        .select(
            "node",
            "lot",
            representative.over(node_window).alias("component"),
            (col("lot") == F.min("lot").over(node_window)).alias("is_first_lot"),
        )
    )


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Label each `node` with its `component` in a functional graph (one outgoing edge per node).

    `pointers` has two non-null id columns, source and target. Each component is a cycle with trees
    leading into it. Pointer jumping runs until every pointer ends on a cycle, so the iteration count
    depends on tree depth rather than size; only the cycles need `connected_components`.
    """
    pointers = successors = materialize(pointers.toDF("node", "end"))
    previous_count = None
    while True:
        two_hop = salted_lookup(
            successors, successors.toDF("end", "beyond"), "end", spread_by="node"
        )
        successors = materialize(two_hop.select("node", col("beyond").alias("end")))
        endpoints = successors.select(col("end").alias("node")).distinct()
        if (endpoint_count := endpoints.count()) == previous_count:
            break
        previous_count = endpoint_count

    cycles = connected_components(pointers.join(endpoints, "node")).toDF("end", "cycle")
    labelled = salted_lookup(successors, cycles, "end", "node", "left")
    return labelled.select("node", coalesce("cycle", "end").alias("component"))


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Find shortest paths from each `source` to every other reachable `target` by breadth-first search.

    `edges` has two non-null columns, source and target. `hops` is the shortest path length and
    `first_hop` is the smallest first hop among those paths. Only the pairs in the current frontier
    are expanded, once each, so paths are never enumerated.
    """
    edges = edges.toDF("source", "target").filter(col("source") != col("target"))
    edges = materialize(edges.distinct())
    next_edges = edges.toDF("via", "beyond")
    frontiers = [edges.withColumns({"hops": lit(1), "first_hop": col("target")})]
    while not frontiers[-1].isEmpty():
        reachable = (
            frontiers[-1]
            .join(
                next_edges,
                (col("target") == col("via")) & (col("source") != col("beyond")),
            )
            .groupBy("source", col("beyond").alias("target"))
            .agg(
                lit(len(frontiers) + 1).alias("hops"),
                F.min("first_hop").alias("first_hop"),
            )
        )
        unvisited = reachable.join(
            union_all(frontiers), ["source", "target"], "left_anti"
        )
        frontiers.append(materialize(unvisited))
    return union_all(frontiers)
