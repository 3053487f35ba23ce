"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``, any ordered type).

    In each round every node takes the name of its smallest neighbour, if smaller than its own, and links
    move along. A chain shrinks by a constant factor a round if names are in no order along it,
    so begin names with a hash. All nodes of a component end with the same name, one of their own.
    """
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    names = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        moves = materialize(both.groupBy("node").agg(F.least("node", F.min("near")).alias("name")))
        if names is None:
            names = moves.select("node", F.col("name").alias("component"))
        else:
            further = moves.select(F.col("node").alias("component"), "name")
            names = names.join(further, "component", "left").select("node", F.coalesce("name", "component").alias("component"))
        names = materialize(names)
        of_a, of_b = (moves.select(F.col("node").alias(c), F.col("name").alias(f"new_{c}")) for c in "ab")
        moved = links.join(of_a, "a").join(of_b, "b").where("new_a != new_b")
        links = materialize(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    return names if names is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
