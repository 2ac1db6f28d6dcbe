"""Assignment of documents to output shards by jump consistent hashing.

The shard follows from the key and the shard count alone, without a ring table.
When one shard is appended, about one key in (count + 1) moves, and only into the
new shard. Null keys are one key and share a shard, as repeated keys do; a null
text counts as empty. Only the key and the text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import staged

#: Multiplier of the 64-bit linear congruential generator that draws the jumps.
MULTIPLIER = "2862933555777941757"
#: Two to the 64th: generator states are unsigned 64-bit numbers.
MODULUS = "18446744073709551616"
#: Jumps tried before the full search; a key needs about ln(shards) + 1.
USUAL_JUMPS = 12


def jump_shard(key: Column, shards: int) -> Column:
    """Shard number, 0 to shards - 1, of an unsigned 64-bit key given as decimal(20,0)."""
    start = F.struct(key.cast("decimal(20,0)").alias("key"), F.lit(-1).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        drawn = state["key"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1).cast("decimal(1,0)")
        drawn = (drawn % F.lit(MODULUS).cast("decimal(20,0)")).cast("decimal(20,0)")
        high = F.floor(drawn / F.lit(2**33)).cast("long")
        ahead = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / (high + 1).cast("double"))).cast("long")
        moved = F.struct(drawn.alias("key"), state["next"].alias("shard"), ahead.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    few = F.aggregate(F.sequence(F.lit(1), F.lit(USUAL_JUMPS)), start, jump)
    # Every jump goes at least one shard further, so this many always end the search.
    rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), few, jump)
    return F.when(few["next"] >= shards, few["shard"]).otherwise(rest["shard"]).cast("int")


def key_of(*columns: Column) -> Column:
    """A well-mixed unsigned 64-bit key from any columns."""
    mixed = F.xxhash64(*columns).cast("decimal(20,0)")
    return F.when(mixed < 0, mixed + F.lit(MODULUS).cast("decimal(20,0)")).otherwise(mixed).cast("decimal(20,0)")


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", blocks: int = 256
) -> DataFrame:
    """Shard, position within the shard and shard after growth by one, per document.

    Positions run without gaps from 0. They come from row numbers within ``blocks``
    hash blocks of each shard plus the rows of the blocks before, so no task sorts a
    whole shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        key_of(F.col(id_col)).alias("key"),
    )
    rows = rows.select(
        "doc_id", "size", "text_crc32",
        jump_shard(F.col("key"), shards).alias("shard"),
        jump_shard(F.col("key"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("key", "text_crc32", "size"), F.lit(blocks)).cast("int").alias("block"),
    )
    rows = staged(rows, "shards")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"), "grown_shard"
    )
