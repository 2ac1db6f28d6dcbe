"""Exact duplicates by deterministic block naming.

A text, with every white-space run made one space, is cut into fixed-size blocks.
The distinct blocks are sorted into integer names, then the distinct pairs of
neighbouring names are, and so on, until one name is left for each document. Equal
names mean equal texts: blocks are told apart by their content, not by a hash alone.

Null texts count as empty and equal each other. Repeated rows are copies like any
other. A null id never names a group that has another id. Only the id and the text
are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import GAP, staged

BLOCK_BYTES = 4096
#: Buckets in which distinct values are sorted; the bucket is part of the name.
BUCKETS = 1024


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def _named(values: DataFrame, *columns: str) -> DataFrame:
    """An integer ``name`` for each distinct value: its rank within a bucket, and the bucket."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    order = Window.partitionBy("bucket").orderBy(*columns)
    return values.withColumn("bucket", bucket).select(
        *columns, (F.row_number().over(order).cast("long") * BUCKETS + F.col("bucket")).alias("name")
    )


def _block_names(blocks: DataFrame) -> DataFrame:
    """Names of all blocks as (row, place, name).

    Blocks meet by a 64-bit hash, and their contents are compared there. Names then go
    back by the hash alone, except where it stands for several contents.
    """
    contents = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("contents"))
    contents = contents.select(
        "hash", F.posexplode(F.transform("contents", lambda c: F.when(F.size("contents") > 1, c))).alias("nth", "content")
    )
    names = staged(contents, "block-contents")
    ranked = _named(names.select("hash", "nth"), "hash", "nth")
    clashes = names.where(F.col("content").isNotNull())
    places = blocks.select("row", "place", "hash")
    if clashes.isEmpty():
        places = places.withColumn("nth", F.lit(0))
    else:
        told = blocks.join(clashes.withColumnRenamed("content", "block"), ["hash", "block"], "left")
        places = told.select("row", "place", "hash", F.coalesce("nth", F.lit(0)).alias("nth"))
    return places.join(ranked, ["hash", "nth"]).select("row", "place", "name")


def identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = BLOCK_BYTES, hash_of=F.xxhash64,
) -> DataFrame:
    """One row per document: its text's name, digest and byte count.

    Texts are equal exactly where (``n_blocks``, ``name``) are. ``hash_of`` brings equal
    blocks together and may clash.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).cast("binary").alias("bytes"))
    last = F.greatest(F.octet_length("bytes") - 1, F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / block_bytes).cast("int"))
    cut = F.transform(starts, lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))
    blocks = text.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("bytes", 256).alias("text_sha256"), cut.alias("cut")
    ).select("row", "doc_id", "text_sha256", F.size("cut").alias("n_blocks"), F.posexplode("cut").alias("place", "block"))
    # Written once, so that row numbers stay the same in everything that follows.
    blocks = staged(blocks.withColumn("hash", hash_of("block")), "blocks")
    rows = blocks.where("place = 0").select("row", "doc_id", "text_sha256", "n_blocks")
    names = staged(_block_names(blocks), "block-names")
    done = [names.where("place = 0")]
    longest = blocks.agg(F.max("place")).first()[0] or 0
    while longest:
        # Only documents with more than one name left go on; a lone last name pairs with null.
        longest //= 2
        going = names.join(names.where("place = 1").select("row"), "row", "left_semi")
        pairs = going.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        ranked = _named(pairs.select("left", "right").distinct(), "left", "right")
        names = staged(pairs.join(ranked, ["left", "right"]).select("row", "place", "name"), "pair-names")
        done.append(names.where("place = 0"))
    level = F.ceil(F.log2(F.col("n_blocks").cast("double"))).cast("int")
    final = done[0].withColumn("level", F.lit(0))
    for at, part in enumerate(done[1:], 1):
        final = final.unionByName(part.withColumn("level", F.lit(at)))
    rows = rows.withColumn("level", level).join(final.select("row", "level", "name"), ["row", "level"]).drop("level")
    return staged(rows, "identities")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Groups of equal texts: the id that stays, the group's size, and whether this row stays.

    Exactly one row of each group stays: one with the smallest id.
    """
    rows = identities(docs, id_col, text_col, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("row")))
    groups = rows.groupBy("n_blocks", "name").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    # With a written table on each side of the join, Spark can split the rows of a very large group.
    groups = staged(groups, "copy-groups")
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )
