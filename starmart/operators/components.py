"""Connected components of a graph held as an edge table.

Rounds of two star operations replace each node's links by links to the smallest node it can see, so every
component shrinks to a star around its smallest node in about log(n) rounds, whatever its diameter.  A
round is made of minimum aggregates (combined before the shuffle) and equi-joins (a hub's links can be
split over tasks); no node's neighbours are ever gathered in one place.  The edges are written to the
shared checkpoint folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that is not the smallest of its component.

    ``edges`` has two columns of one orderable type; direction, repeats, self-links and links with a NULL
    end do not matter.  ``component`` is the smallest node reachable.  Nodes without a row are their own.
    """
    left, right = edges.columns
    current = materialize(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct(),
        "components")
    digest = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == digest or seen[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        digest = seen
        current = materialize(_small_star(_large_star(current)), "components")
