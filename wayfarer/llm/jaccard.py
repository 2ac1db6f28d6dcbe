"""Near-duplicate texts: a Jaccard join on word shingles with a token-group matrix.

Documents with the same shingles are one node. Nodes are partitioned into groups of
similar ones, bounded in size. The matrix says which tokens each group has; its tokens are
minhash bands, of which two linked documents share one but for a chance below one in a
billion. Only pairs of groups with a common token are opened. There each document is first held
against the union of the other group's shingles, which bounds its overlap with any member,
and only then against the members, exactly. Very large sets of near copies are so spread
over many pairs of groups; each pair reports no more links than join its documents.

Texts are lower-cased in A to Z. Null and blank texts have no shingles and link with
nothing. Repeated rows are one node. A null id never names a component that has another id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import staged
from wayfarer.llm.links import components

#: Minimum hashes that make one band, and the accepted chance of missing a link.
BAND_ROWS = 5
MISS = 1e-9
#: Shingles in a group, about; a longer document is a group of its own.
GROUP_SHINGLES = 100_000
#: Shingles hashed at a time, to bound memory on very long texts.
CHUNK = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def shingles(text: str | None, size: int, codes: WordCodes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    mixed = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ values[i : i + runs]) * ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def bands_for(percent: int) -> int:
    """Bands needed so that texts of this similarity share one with a chance of 1 - MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def bands(tokens: np.ndarray, count: int) -> np.ndarray:
    """One hash per band of the least values under ``BAND_ROWS`` hash functions each."""
    seeds = np.random.default_rng(1).integers(1, 2**63, (2, count * BAND_ROWS, 1), np.uint64)
    least = np.full(count * BAND_ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), CHUNK):
        hashed = (tokens[at : at + CHUNK] ^ seeds[0]) * (seeds[1] | np.uint64(1))
        least = np.minimum(least, hashed.min(axis=1))
    mixed = np.arange(count, dtype=np.uint64)
    for row in least.reshape(count, BAND_ROWS).T:
        mixed = (mixed ^ row) * ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Digest and bands of every document's shingles, with a row number that is fixed once written."""
    count = bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = WordCodes()
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(t.as_py(), size, codes) for t in part["text"]]
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"], "doc_id": part["doc_id"], "text_hash": part["text_hash"],
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "kin": pa.array([int(s[0] >> np.uint64(1)) if len(s) else None for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "bands": pa.array([bands(s, count).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                })

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("*", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    return staged(rows.mapInArrow(
        run, f"row long, doc_id {kind}, text_hash long, n long, kin long, digest binary, bands array<long>"
    ), "shingle-bands")


def open_groups(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that join the documents of two groups, or of one with itself.

    A document is compared with a group's members only if its overlap with the union of
    their shingles is large enough for a link.
    """
    nodes, side = table["node"].to_numpy(), table["side"].to_numpy()
    codes = WordCodes()
    sets = [shingles(text.as_py(), size, codes) for text in table["text"]]
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    last = side.max()
    members = np.flatnonzero(side == last)
    inside = np.concatenate([place[starts[m] : starts[m + 1]] for m in members])
    edges = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
    union = np.zeros(len(tokens), bool)
    union[inside] = True
    root = list(range(len(nodes)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for q in np.flatnonzero(side == 0):
        own = place[starts[q] : starts[q + 1]]
        if 100 * union[own].sum() < percent * sizes[q]:
            continue
        held = np.zeros(len(tokens), bool)
        held[own] = True
        common = np.add.reduceat(held[inside], edges, dtype=np.int64)
        linked = common * (100 + percent) >= percent * (sizes[q] + sizes[members])
        for m in members[linked]:
            a, b = top(q), top(m)
            if a != b:
                root[a] = b
                links.append((nodes[q], nodes[m]))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def near_copies(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of linked texts that every document belongs to; one row per input row.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the least id of the component,
    and exactly one row of it is ``first``. ``text_hash`` tells rows with the same id apart.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = _sets(texts, size, percent)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    classes = staged(
        sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), least.alias("least")), "shingle-classes"
    )
    # Texts with the same least shingle hash are kin: a set of near copies has few such hashes.
    nodes = staged(
        sets.join(classes.select(F.col("node").alias("row")), "row", "left_semi").select(
            F.col("row").alias("node"), "doc_id", "text_hash", "n", "kin", "bands"
        ), "nodes")
    # Near copies of near copies join the same kin, so that they fill few groups.
    tokens = nodes.select("node", "kin", F.explode("bands").alias("token"))
    least_kin = staged(tokens.groupBy("token").agg(F.min("kin").alias("least_kin")), "token-kin")
    kin = tokens.join(least_kin, "token").groupBy("node").agg(F.min("least_kin").alias("kin"))
    nodes = staged(nodes.drop("kin").join(kin, "node"), "kin")
    parts = nodes.groupBy("kin").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("long").alias("parts"))
    parts = staged(parts.where("parts > 1"), "large-kin")
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    nodes = staged(
        nodes.join(parts, "kin", "left").select(
            "node", "doc_id", "text_hash", F.xxhash64("kin", part).alias("group"), "bands"
        ), "groups"
    )
    matrix = nodes.select("group", F.explode("bands").alias("token")).groupBy("token", "group").agg(
        F.count(F.lit(1)).alias("docs")
    )
    matrix = staged(matrix, "token-groups")
    other = matrix.select("token", F.col("group").alias("other"))
    pairs = matrix.join(other, "token").where("group < other or (group = other and docs > 1)")
    pairs = staged(pairs.select("group", "other").distinct(), "group-pairs")
    sides = pairs.select("group", "other", F.posexplode(F.array_distinct(F.array("group", "other"))).alias("side", "of"))
    opened = nodes.select("node", "doc_id", "text_hash", F.col("group").alias("of")).join(sides, "of")
    opened = opened.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    opened = texts.join(opened, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    links = opened.select("group", "other", "side", "node", "text").groupBy("group", "other").applyInArrow(
        lambda table: open_groups(table, size, percent), "a long, b long"
    )
    roots = components(links)
    classes = staged(
        classes.join(roots, "node", "left").select("digest", "least", F.coalesce("root", "node").alias("root")), "rooted"
    )
    named = staged(classes.groupBy("root").agg(F.min("least").alias("first")), "components")
    classes = classes.join(named, "root").select("digest", "first")
    rows = sets.select("row", "doc_id", "text_hash", "n", "digest").join(staged(classes, "named-classes"), "digest", "left")
    return rows.select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n") == 0) | (F.col("row") == F.col("first.row"))).alias("first"),
    )
