"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two star operations until every node points at the smallest one of
    its component: first larger neighbours are hooked to a node's smallest
    neighbour, then smaller ones. The number of rounds grows with the logarithm
    of the nodes; each round is written to the shared folder. So are the smallest
    neighbours before they are joined: Spark can then split a node with very many links.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        now = stored(_hook_smaller(_hook_larger(now)), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the whole edge set."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "smallest")
    hooked = both.where("b > a").join(smallest, "a")
    return hooked.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Edges point from the larger to the smaller node here."""
    smallest = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    hooked = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hooked.union(smallest).distinct()
