"""Importance resampling: documents drawn to look like a target text collection.

Features are runs of words, hashed into buckets by CRC-32. A bucket gains where the
target uses it more than the corpus does; a document's weight is the mean gain of its
features. With a Gumbel draw added, the highest scores are a sample without replacement
in proportion to the exponential of the weights.

The checksum is linear: every byte adds a fixed 32-bit number that depends on the byte and
on its distance from the end of the feature. These numbers come from one table, and an
exclusive-or over each feature's span gives all checksums of a portion of text at once.

Only A to Z are lower-cased. Null and blank texts have no features, weight 0 and are not
drawn. Repeated rows are documents of their own, ranked next to each other. Documents
without an id are ranked last among equal scores. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import portions, staged

BLOCK = 256
#: Pieces of spans looked up at a time, to bound memory.
CHUNK = 1 << 16
#: Bytes of words once A to Z are lower-cased: digits, letters and all beyond ASCII.
IN_WORD = np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])


def _position_table() -> np.ndarray:
    """What a byte adds to a checksum, by its distance from the end."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = last >> 1 ^ np.where(last & 1, np.uint32(0xEDB88320), np.uint32(0))
    rows = [last]
    for _ in range(BLOCK - 1):
        rows.append(rows[-1] >> 8 ^ last[rows[-1] & 255])
    return np.array(rows)


POSITIONS = _position_table()


def _moved(state: np.ndarray, by: int) -> np.ndarray:
    """Checksum states after ``by`` zero bytes, from 4 up to BLOCK."""
    return np.bitwise_xor.reduce([POSITIONS[by - 1 - i, state >> (8 * i) & 255] for i in range(4)])


def _start_table() -> np.ndarray:
    """What the checksum's initial state becomes over a span, by the span's length."""
    states = [np.uint32(0xFFFFFFFF)]
    for _ in range(BLOCK):
        states.append(states[-1] >> 8 ^ POSITIONS[0, states[-1] & 255])
    return np.array(states, np.uint32)


STARTS = _start_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the non-empty spans of some bytes; spans may overlap.

    A span longer than the table is cut into blocks counted from its end; the state after
    each block is folded into the next.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    blocks = -(-(ends - starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(starts)), blocks)
    until = ends[span] - BLOCK * (blocks[span] - 1 - np.arange(len(span)) + first[span])
    since = np.maximum(starts[span], until - BLOCK)
    sums = np.empty(len(span), np.uint32)
    for at in range(0, len(span), CHUNK):
        end, sizes = until[at : at + CHUNK], (until - since)[at : at + CHUNK]
        edges = np.cumsum(sizes) - sizes
        distance = np.repeat(edges + sizes, sizes) - 1 - np.arange(sizes.sum())
        added = POSITIONS[distance, data[np.repeat(end, sizes) - 1 - distance]]
        sums[at : at + CHUNK] = np.bitwise_xor.reduceat(added, edges)
    state = sums[first] ^ STARTS[(until - since)[first]]
    for block in range(1, blocks.max()):
        more = np.flatnonzero(blocks > block)
        state[more] = _moved(state[more], BLOCK) ^ sums[first[more] + block]
    return state ^ np.uint32(0xFFFFFFFF)


def features(texts: list[bytes | None], longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and text number of every run of up to ``longest`` words, and each text's number of words."""
    joined = b"\n".join(text or b"" for text in texts).lower()
    data = np.frombuffer(joined, np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.array([len(text or b"") + 1 for text in texts])
    of = np.searchsorted(np.cumsum(sizes), starts, "right")
    if longest > 1:
        # One space between words, so that every run of words is one span.
        spaced = np.append(np.where(inside, data, np.uint8(32)), np.uint8(32))
        kept = np.append(inside, False)
        kept[ends] = True
        data = spaced[kept]
        ends = np.cumsum(ends - starts + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    found, owners = [], []
    for size in range(1, longest + 1):
        runs = np.flatnonzero(of[size - 1 :] == of[: len(of) - size + 1]) if len(of) >= size else np.empty(0, int)
        found.append(checksums(data, starts[runs], ends[runs + size - 1]))
        owners.append(of[runs])
    return np.concatenate(found), np.concatenate(owners), np.bincount(of, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Features per bucket over all rows of ``texts`` (``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in portions(batches):
            counts += np.bincount(features(batch["text"].to_pylist(), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used])})

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    return rows.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """Log ratio of the target's and the corpus's smoothed shares of every bucket, in floored thousandths."""
    both = corpus.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))).unionByName(
        corpus.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t")))
    counts = both.groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t"))
    counts = staged(counts, "bucket-counts")
    totals = counts.agg(F.sum("s").alias("S"), F.sum("t").alias("T")).first()
    ratio = (F.col("t") + 1) * (totals["S"] + buckets) / ((F.col("s") + 1) * (totals["T"] + buckets))
    return counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def weigh(docs: DataFrame, gains: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Number of words and features of every document, and its mean gain, floored.

    The gains, one number per bucket, go to every task.
    """
    table = np.zeros(buckets)
    for bucket, gain in gains.collect():
        table[bucket] = gain
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, of, words = features(batch["text"].to_pylist(), longest)
            count = np.bincount(of, minlength=len(batch))
            total = np.bincount(of, shared.value[found % buckets], len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words), pa.array(count), pa.array((total // np.maximum(count, 1)).astype(np.int64))],
                ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document's weight and score towards the texts of ``target``, and its rank if it is drawn.

    ``percent`` hundredths of the documents with ``min_words`` words are drawn, by score and
    then by id. Scores are whole thousandths, so that ranks follow from the documents per
    score and the places within one, without a global sort.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(
        bucket_counts(docs, buckets, longest), bucket_counts(target.select(F.col(text_col).alias("text")), buckets, longest), buckets)
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    rows = staged(weigh(docs, gains, buckets, longest).withColumn("score", F.col("weight") + luck), "weighed")
    rows = rows.withColumn("large", F.col("n_words") >= min_words)
    higher = Window.orderBy(F.col("score").desc())
    places = rows.where("large").groupBy("score").count().select(
        F.col("score").alias("of"), (F.sum("count").over(higher) - F.col("count")).alias("above"),
        F.floor(percent * F.sum("count").over(Window.partitionBy()) / 100).alias("wanted"))
    place = F.row_number().over(Window.partitionBy("score", "large").orderBy(F.col("doc_id").asc_nulls_last(), "weight"))
    ranked = rows.withColumn("place", place).join(
        places.where("above < wanted"), (F.col("score") == F.col("of")) & F.col("large"), "left")
    rank = (F.col("above") + F.col("place")).cast("long")
    return ranked.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("wanted"), rank).alias("rank"))
