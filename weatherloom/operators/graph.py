"""Connected components of an undirected graph held as DataFrames.

Randomised contraction: in every round each node moves to the member of its closed neighbourhood
with the smallest hash of (round, node), and the edges are rewritten between those
representatives.  A fixed share of the nodes disappears per round on average whatever the shape of
the graph, so long chains also finish in a logarithmic number of rounds.  The loop ends only when
no edge is left.  Every round is written to the session's checkpoint folder, so a lost executor
repeats the current round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank(round_no: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(round_no), F.col(node)).alias("h"), F.col(node).alias("n"))


def linked_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) for every node that has an edge.

    Edges with a null end and edges from a node to itself link nothing and are ignored.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    left = (ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True))
    moves: list[DataFrame] = []
    while not left.isEmpty():
        round_no = len(moves)
        best = left.groupBy("a").agg(F.min(_rank(round_no, "b")).alias("m"))
        move = best.select("a", F.least("m", _rank(round_no, "a"))["n"].alias("to"))
        move = move.checkpoint(eager=True)
        moves.append(move)
        left = (left.join(move, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
                .join(move, "a").where(F.col("x") != F.col("to"))
                .select(F.col("x").alias("a"), F.col("to").alias("b"))
                .distinct().checkpoint(eager=True))
    if not moves:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    root = moves[-1]
    for move in reversed(moves[:-1]):
        later = root.select(F.col("a").alias("to"), F.col("to").alias("end"))
        root = move.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    root = root.checkpoint(eager=True)
    # A representative need not have a row of its own in `root` as "a", so it is counted too.
    smallest = root.groupBy("to").agg(F.min("a").alias("low"))
    return (root.join(smallest, "to")
            .select(F.col("a").alias("id"), F.least("low", "to").alias("component_id")))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``, ``component_id`` (smallest node id in its component) and ``component_size``."""
    ids = nodes.select(F.col(node).alias("id")).where(F.col("id").isNotNull()).distinct()
    labels = (ids.join(linked_components(edges, src, dst), "id", "left")
              .select("id", F.coalesce("component_id", "id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component_id")
            .select(F.col("id").alias(node), "component_id", "component_size"))
