"""Connected components of a graph given by its links, in a number of rounds that grows with the
logarithm of the longest chain.

In every round each node moves to the first node of its neighbourhood (itself included) in some order,
and the links are redrawn between the places moved to. The first order is that of the nodes themselves,
which settles stars around a small node at once; later orders are by a new hash, which shrinks any
graph by a constant factor on average. A node with very many links is aggregated before the
shuffle and meets a table with one row per node, so adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Links hold in both directions. Links of a node with itself and with NULL are ignored.
    """
    folder = run_dir(links.sparkSession, "components")
    links = _stored(links.select("a", "b").where("a != b").distinct(), f"{folder}/links-0")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves)

        def rank(node: str):
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn else F.lit(0)).alias("h"), F.col(node).alias("n"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("r")).select("a", F.least("r", rank("a")).alias("r"))
        move = _stored(first.select(F.col("a").alias("node"), F.col("r.n").alias("to")), f"{folder}/moves-{turn}")
        moves.append(move)
        redrawn = (
            links.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = _stored(redrawn, f"{folder}/links-{turn + 1}")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    place = moves.pop()
    while moves:
        later = place.select(F.col("node").alias("to"), F.col("to").alias("end"))
        place = _stored(
            moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")),
            f"{folder}/places-{len(moves)}",
        )
    smallest = place.groupBy("to").agg(F.min("node").alias("component"))
    return _stored(place.join(smallest, "to").select("node", "component"), f"{folder}/components")
