"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the links (a, b), with one root for each component.

    In each round every node moves to whichever of itself and its neighbours
    has the least random rank, and links join the places moved to. The graph shrinks
    by a constant factor at least, also where it is a long chain, and no
    component has to fit into a task.
    """
    moves: list[DataFrame] = []
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while True:
        turn = F.lit(len(moves))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda node: F.struct(F.xxhash64(node, turn).alias("rank"), F.col(node).alias("node"))
        move = both.groupBy("a").agg(F.min(F.least(rank("a"), rank("b"))).alias("to")).select("a", F.col("to.node").alias("to"))
        moves.append(materialize(move, "moves"))
        first = moves[-1].select("a", F.col("to").alias("new_a"))
        second = moves[-1].select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        moved = links.join(first, "a").join(second, "b").where("new_a != new_b")
        links = materialize(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break

    def follow(placed: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("a").alias("root"), "to")
        return placed.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))

    return reduce(follow, moves[1:], moves[0].select(F.col("a").alias("node"), F.col("to").alias("root")))
