"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import staged


def _to_least(links: DataFrame) -> DataFrame:
    """Each node and its linked nodes, with the least node among them all."""
    least = staged(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """The least node of the component of every node (``node``, ``root``) in links (``a``, ``b``).

    Two steps take turns until nothing changes: every node links its larger neighbours
    to the least node it knows, then its smaller ones and itself. The number of turns
    grows with the logarithm of the longest chain. Each turn is written, so a lost
    executor costs one turn at most.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = _to_least(staged(large, "large-star"))
        small = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(small.unionByName(near.select("a", F.col("least").alias("b"))).distinct(), "small-star")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
