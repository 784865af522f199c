"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.session import ensure_checkpoint_dir


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Move links to the smallest neighbour: those of larger neighbours, or those of smaller ones."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    moved = links.join(least, F.col("a") == F.col("n"))
    moved = (moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else
             moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                 least.select(F.col("n").alias("a"), F.col("m").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has one smaller than itself: ``node, root``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Each pass moves links towards smaller nodes until every component is a star, in a number of
    passes that grows with the logarithm of the graph. No node's neighbours meet in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
             .checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = _point_to_least(_point_to_least(links, True), False).checkpoint()
