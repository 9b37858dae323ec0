"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    SALT,
    join_null_safe,
    look_up,
    explode_salts,
    salt_bitmask,
    with_salt,
)
from orderloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node in a two-column edge list.

    The label is one of the component's nodes. In each round, every node picks the node with the smallest hash within
    two hops and is mapped to that node's own pick; the edges are then rewritten to connect the targets. For any graph
    shape, a round removes a constant fraction of the nodes on average, so a chain of n edges takes about log n rounds
    of decreasing size. Targets are selected by aggregation and every join is salted, so a high-degree node causes no
    skew and is contracted in one round.
    """
    edges = _distinct_edges(edge_list.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = _select_contraction_targets(edges, seed=len(mappings))
        mappings.append(mapping.select("node", "target"))
        for endpoint in ("a", "b"):
            joined = edges.join(
                explode_salts(mapping).withColumnRenamed("node", endpoint),
                [endpoint, SALT],
            )
            edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = _distinct_edges(edges)
    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "a AS target")
    )
    for mapping in reversed(mappings):
        labels = _resolve_targets(mapping, labels)
    return labels.select("node", F.col("target").alias("component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return with_salt(materialize(canonical_edges.distinct(), "edges"), ["a", "b"])


def _select_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the contraction target and the bitmask of edge salts for every node that has an edge."""

    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", SALT)
    best = F.min(F.least(hash_node("node"), hash_node("neighbour"))).alias("best")
    candidates = join_null_safe(
        arcs,
        explode_salts(arcs.groupBy("neighbour").agg(best, salt_bitmask())),
        ["neighbour", SALT],
    )
    targets = materialize(
        candidates.groupBy("node").agg(
            F.min("best")["node"].alias("target"), salt_bitmask()
        ),
        "choices",
    )
    return materialize(_resolve_targets(targets, targets), "moves")


def _resolve_targets(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Replace each target with its own target in `next_mapping`, if it has one."""
    next_targets = next_mapping.selectExpr("node AS target", "target AS further")
    joined = look_up(mapping, next_targets, ["target"], ["node"], "left")
    return joined.withColumn("target", F.coalesce("further", "target")).drop("further")
