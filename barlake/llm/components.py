"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import checkpoint_dir


ROWS_PER_PART = 500_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_minimum(edges: DataFrame, only_larger: bool, parts: int) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    The smallest neighbour is an aggregate that is joined back, so a node with very many
    neighbours is never gathered in one place.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = edges.join(least, "a")
    if only_larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select("b", "low").union(least.select("a", "low")).toDF("a", "b")
    return linked.where("a != b").coalesce(parts).distinct().coalesce(parts)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every linked node.

    ``links`` has two columns of comparable ids. Every round first links each node's larger
    neighbours to the smallest one, then its smaller neighbours, which about halves the
    distances; it ends when each node links straight to its root. Null ids are left out.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    parts = edges.count() // ROWS_PER_PART + 1  # links are few and narrow: no more partitions than they fill
    edges = edges.coalesce(parts)
    seen = None
    while True:
        edges = _to_minimum(_both_ways(edges), only_larger=True, parts=parts)
        edges = _to_minimum(edges, only_larger=False, parts=parts).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
        seen = now
