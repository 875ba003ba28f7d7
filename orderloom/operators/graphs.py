"""Graph traversal to arbitrary depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import attach, union_by_name
from orderloom.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``root``, with ``root`` the smaller of the two. Root
    nodes get no output row. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow the single ``target`` of each ``node`` until reaching a node with no outgoing edge.

    Returns ``node``, its terminal node ``end`` and the distance in ``hops``; the last two are null
    if the path enters a cycle. Pointer jumping doubles the distance covered in each iteration. If
    an iteration resolves no new path, all remaining paths lead into cycles.
    """
    non_terminal = edges.select(
        F.col("node").alias("target"), F.lit(False).alias("done")
    )
    paths = attach(edges, non_terminal, "target", "left").select(
        "node", "target", F.lit(1).alias("hops"), F.col("done").isNull().alias("done")
    )
    prev_unresolved_count = None
    while True:
        paths = materialize(paths)
        unresolved_count = paths.where(~F.col("done")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        paths = _jump_pointers(paths)
    is_resolved = F.col("done")
    return paths.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "done").alias("onward"),
    )
    return attach(paths, successors, "target", "left").select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
        F.coalesce("onward.done", "done").alias("done"),
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = attach(edges, min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = attach(edges, _find_min_neighbours(edges), "node")
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    nodes = union_by_name(
        edges.select("node"), edges.select(F.col("root").alias("node")).distinct()
    )
    return nodes.groupBy("node").count().where(F.col("count") > 1).isEmpty()
