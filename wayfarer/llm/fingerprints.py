"""Near copies by SimHash fingerprints, found with a Golay code.

A text's fingerprint has 64 bits; each is set if it is set in over half the hashes of the
text's word shingles. Texts are linked when their fingerprints differ in at most three bits.

Three errors leave one quarter of the fingerprint whole, and one half of the rest with at
most one error. The perfect binary Golay code gives every 23 bits one codeword within three
errors. Under the codewords of a half and of its neighbours at one error, two such halves
always meet, so quarter and codeword make the keys of a join. What meets is verified.
Links within a group are only as many as join it. Groups that are too large for one task are
joined by their common neighbours instead, at a cost in proportion to their size.

Texts are lower-cased in A to Z. Null and blank texts have the fingerprint zero and are
linked like any other. Repeated rows are alike. A null id names a component only if it has no
other. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import portions, staged
from wayfarer.llm.links import components

ERRORS = 3
SEED = 42
#: Shingles hashed at a time, to bound memory on very long texts.
CHUNK = 1 << 16
#: Fingerprints under one key that are compared directly.
GROUP = 20_000
#: Fingerprints under one key up to which all pairs are looked at.
FEW = 16

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def _remainders() -> np.ndarray:
    """Remainders modulo the generator of words whose lower 11 bits are zero, by their upper 12."""
    single, value = [], 1 << 10
    for _ in range(12):
        value <<= 1
        value ^= GENERATOR if value >> 11 else 0
        single.append(value)
    upper = np.arange(1 << 12)
    return np.bitwise_xor.reduce([np.where(upper >> i & 1, r, 0) for i, r in enumerate(single)])


REMAINDERS = _remainders()


def _syndromes(words: np.ndarray) -> np.ndarray:
    return words & 0x7FF ^ REMAINDERS[words >> 11]


def _corrections() -> np.ndarray:
    """The error of at most three bits behind every syndrome."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_syndromes(errors)] = errors
    return table


CORRECTIONS = _corrections()
NEIGHBOURS = np.array([0, *(1 << b for b in range(23))])


def codewords(words: np.ndarray) -> np.ndarray:
    """Numbers, 0 to 4095, of the codewords nearest to 23-bit words."""
    return (words ^ CORRECTIONS[_syndromes(words)]) >> 11


def keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, and the place of the fingerprint that each belongs to.

    Fingerprints with up to three different bits share a key.
    """
    found, owners = [], []
    for quarter in range(4):
        turned = marks if not quarter else marks << np.uint64(16 * quarter) | marks >> np.uint64(64 - 16 * quarter)
        whole = (turned >> np.uint64(48)).astype(np.int64)
        for half in range(2):
            segment = (turned >> np.uint64(24 * half)).astype(np.int64) & 0x7FFFFF
            near = np.sort(codewords(segment[:, None] ^ NEIGHBOURS), axis=1)
            of, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
            found.append((2 * quarter + half) << 28 | whole[of] << 12 | near[of, column])
            owners.append(of)
    return np.concatenate(found), np.concatenate(owners)


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The bits that are set in over half the hashes of the runs of ``size`` words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, runs, CHUNK):
        part = words[at : at + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > runs))


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """The fingerprint of every text as a signed 64-bit number (``mark``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            marks = np.array([fingerprint(text, size) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, mark long")


def _spanning(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the close ones among some fingerprints, each reached once."""
    left, queue = marks, []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        close = np.bitwise_count(left ^ at) <= ERRORS
        if close.any():
            yield np.full(close.sum(), at), left[close]
            queue += list(left[close])
            left = left[~close]


def _joined(key: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """Links within groups of fingerprints; rows are sorted by their group's key."""
    edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
    sizes = np.diff(edges)
    few = np.repeat(sizes <= FEW, sizes)
    pairs = [(np.empty(0, np.uint64),) * 2]
    for apart in range(1, min(FEW, sizes.max(initial=0))):
        one, other = marks[:-apart], marks[apart:]
        close = (key[:-apart] == key[apart:]) & few[apart:] & (np.bitwise_count(one ^ other) <= ERRORS)
        pairs.append((one[close], other[close]))
    for group in np.flatnonzero(sizes > FEW):
        pairs += _spanning(marks[edges[group] : edges[group + 1]])
    both = np.unique(np.stack([np.concatenate(side) for side in zip(*pairs)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in np.ascontiguousarray(both)], ["a", "b"])


def close_pairs(marks: DataFrame, group: int = GROUP) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints (``mark``) with at most three different bits.

    Fingerprints under a key that more than ``group`` share come out alone, without ``b``.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["mark"].to_numpy()
            key, of = keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[of])], ["key", "mark"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, marks, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy()])
            marks = np.concatenate([marks, batch["mark"].to_numpy().view(np.uint64)])
            last = np.searchsorted(key, key[-1]) if len(key) else 0
            if last and key[0] == crowded:
                until = np.searchsorted(key, crowded, "right")
                yield _alone(marks[:until])
                key, marks, last = key[until:], marks[until:], last - until
            if last > 0:
                yield _joined(key[:last], marks[:last])
                key, marks = key[last:], marks[last:]
            if len(key) > group or (len(key) and key[0] == crowded):
                yield _alone(marks)
                crowded, key, marks = key[0], key[:0], marks[:0]
        yield _joined(key, marks)

    keyed = marks.select("mark").mapInArrow(spread, "key long, mark long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def _alone(marks: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(marks.view(np.int64)), pa.nulls(len(marks), pa.int64())], ["a", "b"])


def common_neighbours(marks: DataFrame) -> DataFrame:
    """The links of ``close_pairs`` for crowded fingerprints, without comparing any two.

    Up to three different bits mean a common neighbour that is one bit or less from one
    fingerprint and two or less from the other. All that are near a neighbour link to the
    least fingerprint next to it.
    """
    masks = {n: np.array([sum(1 << b for b in bits) for bits in combinations(range(64), n)], np.uint64) for n in range(3)}

    def around(masks: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    own = batch["mark"].slice(at, 500).to_numpy().view(np.uint64)
                    near = (own[:, None] ^ masks).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(near.view(np.int64)), pa.array(np.repeat(own, len(masks)).view(np.int64))], ["near", "mark"])

        return marks.mapInArrow(run, "near long, mark long")

    hubs = staged(around(np.concatenate([masks[0], masks[1]])).groupBy("near").agg(F.min("mark").alias("hub")), "hubs")
    links = around(np.concatenate(list(masks.values()))).join(hubs, "near")
    return links.where("mark != hub").select(F.col("mark").alias("a"), F.col("hub").alias("b")).distinct()


def near_copies(docs: DataFrame, size: int = 3, group: int = GROUP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every document and the least id of those it is linked with, directly or not."""
    rows = staged(fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), size), "fingerprints")
    classes = staged(rows.groupBy("mark").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    found = staged(close_pairs(classes, group), "close-fingerprints")
    links, crowded = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("mark")).distinct()
    if not crowded.isEmpty():
        links = links.unionByName(common_neighbours(staged(crowded, "crowded")))
    classes = classes.join(components(links), F.col("mark") == F.col("node"), "left")
    classes = staged(classes.select("mark", "least", F.coalesce("root", "mark").alias("root")), "fingerprint-roots")
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(classes.join(named, "root").select("mark", "component_id"), "fingerprint-components")
    return rows.join(named, "mark").select("doc_id", "mark", "component_id")
