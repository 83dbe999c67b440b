"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

#: A graph with fewer edges per task is dealt to no more tasks than run at once.
EDGES_PER_TASK = 1 << 16


def _to_least(edges: DataFrame, tasks: int) -> DataFrame:
    """Connect what each ``a`` is connected to, and ``a``, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(least, "a")
    return moved.select("a", "b", "m").coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``edges``, a table of two columns of node numbers.

    Alternates between linking each node's larger neighbours and its smaller
    ones to the least neighbour, until all nodes point at their component. The
    number of steps grows with the logarithm of the graph's size. Self-loops and
    repeated edges change nothing; no node's neighbours are ever gathered. Small
    graphs are kept in few partitions, as every step shuffles several times and
    each task of a shuffle leaves files of its own.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = materialize(edges.filter("a > b").distinct())
    state = None
    while (now := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != state:
        state = now
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, now[0] // EDGES_PER_TASK)
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, tasks).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _to_least(large.filter("a > b"), tasks)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b"))
        )
        edges = materialize(small.filter("a > b").distinct().coalesce(tasks))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
