"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes with the smallest node they can reach: ``node``, ``root``.

    ``links`` has two columns of node numbers, in any direction and with
    repeats; links with a null end are ignored.  Only nodes other than the
    roots are returned, so nodes without links are absent.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node around it.  Rounds grow with the logarithm of the
    longest chain; each is written to the shared folder, so a lost executor
    costs no earlier round.
    """
    first, second = links.columns
    ends = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
    stars = materialize(ends.where("node <> root").distinct(), "components")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        # Larger neighbours go under the smallest node around.
        larger = (both.join(smallest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        # Smaller neighbours, and the node itself, go under the smallest of them.
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        hung = larger.join(lowest, "node").where("root > low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        own = lowest.select("node", F.col("low").alias("root"))
        stars = materialize(hung.unionAll(own).distinct(), "components")
    return stars


def _digest(stars: DataFrame) -> tuple:
    """Row count and order-free checksum of the links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
