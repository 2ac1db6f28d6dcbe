"""Mixing of sources to target weights, measured in words.

Documents get hash-random keys; within each source they are taken in key order
until the source's exact budget is reached, going round again (an epoch) where
the budget is larger than the source. Null texts have no words and null sources
form a source of their own, ordered last. Reruns give the same mix. Columns other
than the three that are named are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import count_words, staged

#: Weights dealt to the sources in order, from the start again when they run out.
WEIGHTS = (5, 2, 1)
#: Key ranges per source; a prefix sum runs inside one of them.
RANGES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """Words to take from each source, given one row per source with its ``source_size``.

    All sources together get as many words as they hold, shared by weight. No target
    exceeds ``most_epochs`` times its source; what is above goes to the others by
    weight. With sources ordered by size per weight, those that reach their limit
    come first, and the level that the rest share follows from sums over the order.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = F.row_number().over(in_order) - 1
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
    rows = rows.withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
    rows = rows.withColumn("fill", F.col("limit") / F.col("weight"))
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    done = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("limit").over(done), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    rows = rows.withColumn("shared", level)
    return rows.select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("shared")).alias("target")
    )


def mix(
    docs: DataFrame, weights=WEIGHTS, most_epochs: int = 3, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Words taken from every document, with its source's size and target.

    ``taken`` counts repeats. The document at a source's cut is taken in part, so that
    the source's words equal its target, rounded; ``copies`` has whole documents, with
    the one at the cut in if at least half of it fits.
    """
    rows = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            count_words(F.col(text_col)).alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        ).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")),
        "mix",
    ).withColumn("span", F.pmod(F.floor(F.col("key") / F.lit(2.0**64 / RANGES)), F.lit(RANGES)).cast("int"))
    parts = rows.groupBy("source", "span").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    plan = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"].alias("of"), F.col("span").alias("part"), "offset", "source_size", "target"
    )
    inside = Window.partitionBy("source", "span").orderBy("key", "doc_id", "text_crc32")
    rows = rows.withColumn(
        "ahead", F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("part")))
    budget = F.round("target").cast("long")
    whole = F.greatest(F.col("source_size"), F.lit(1))
    epochs = F.floor(budget / whole)
    room = F.greatest(budget - epochs * whole - F.col("offset") - F.col("ahead"), F.lit(0))
    part = F.least(room, F.col("size"))
    return rows.select(
        "doc_id", "source", "text_crc32", "size", "source_size", "target",
        (epochs * F.col("size") + part).cast("long").alias("taken"),
        (epochs + F.when((F.col("size") > 0) & (2 * part >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
    )
