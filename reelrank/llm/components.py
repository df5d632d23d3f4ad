"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.workspace import checkpoint

# The graph shrinks round by round, and the partitions it is kept in with it.
PARTITION_EDGES, LEAST_PARTITIONS = 200_000, 8


def _rank(node: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("hash"), node.alias("n"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), a component being its smallest node.

    Each round hooks every node to the neighbour with the smallest hash and
    goes on with the graph of those, which shrinks by a constant factor on
    average whatever the shape of the graph. Hashes change every second round:
    a star is gone after two, and no labelling makes a long chain slow. A node
    with very many neighbours costs one map-side combined minimum. Edges with a
    null end and edges from a node to itself are ignored.
    """
    edges = checkpoint(edges.where("a != b").select("a", "b").distinct())
    count = edges.count()
    partitions = LEAST_PARTITIONS + count // PARTITION_EDGES
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = labels.withColumn("root", F.col("node")).coalesce(partitions)
    rounds = 0
    while count:
        left = LEAST_PARTITIONS + count // PARTITION_EDGES
        edges = edges.coalesce(left)
        seed = rounds // 2
        both = edges.union(edges.select("b", "a"))
        hook = checkpoint(
            both.groupBy("a").agg(F.min(_rank(F.col("b"), seed)).alias("nearest"))
            .select(F.col("a").alias("root"), F.least("nearest", _rank(F.col("a"), seed))["n"].alias("to"))
            .coalesce(left)
        )
        labels = labels.join(hook, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        if rounds % 4 == 3:
            labels = checkpoint(labels.coalesce(partitions))
        edges = checkpoint(
            edges.join(hook.toDF("a", "x"), "a").join(hook.toDF("b", "y"), "b").where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
            .coalesce(left)
        )
        count = edges.count()
        rounds += 1
    labels = checkpoint(labels.coalesce(partitions))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
