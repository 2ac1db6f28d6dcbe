"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts counted over all training documents. The chance of
a byte is its share in the longest context; a byte not seen there escapes to the next
shorter one, where the bytes already ruled out are excluded. A document's score is the
sum of its bytes' log10 chances, with one end symbol.

Tables are as large as the corpus makes them and are never sent whole to a task.
Documents are dealt into blocks of similar size, and each block gets only those entries
that its own texts use.

Null and empty texts have no words; their score is that of the end alone. Repeated rows
are each counted and scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import staged

#: Bytes of context that the longest predictions use.
ORDER = 5
#: Bytes of text in a block, about; one task holds one block.
BLOCK_BYTES = 64_000_000
#: Bytes of text whose contexts are counted at a time.
CHUNK_BYTES = 4_000_000
#: Marks the start and end of a text; no UTF-8 text has this byte.
EDGE = b"\xff"
#: Key of the token that ends every text.
END = 0
WORDS, CONTEXTS = 0, 1


def contexts(text: bytes, order: int = ORDER) -> np.ndarray:
    """For every byte of a text and its end: the byte with the ``order`` bytes before it, as one integer."""
    data = np.frombuffer(EDGE * order + text + EDGE, np.uint8).astype(np.int64)
    n = len(text) + 1
    grams = np.zeros(n, np.int64)
    for i in range(order + 1):
        grams = (grams << 8) | data[i : i + n]
    return grams


def word_key(word: bytes) -> int:
    """A 64-bit name of a word; among ten million words two share one with a chance of 3 in a million."""
    return xxhash.xxh3_64_intdigest(word) - 2**63 or 1


def _lowered(texts: pa.ChunkedArray) -> Iterator[bytes]:
    return ((t.as_py() or "").encode().lower() for t in texts)


def _entries(table: pa.Table, order: int) -> Iterator[pa.RecordBatch]:
    """What a block's texts use of the words and contexts, each with its count in training texts."""
    block = table["block"][0].as_py()
    words: list[Counter] = [Counter(), Counter()]
    found: list[list[np.ndarray]] = [[], []]
    waiting: list[list[np.ndarray]] = [[], []]
    size = [0, 0]

    def count(held: int) -> None:
        if waiting[held]:
            grams, counts = np.unique(np.concatenate(waiting[held]), return_counts=True)
            found[held].append(np.stack([grams, counts * (1 - held)]))
            waiting[held].clear()
            size[held] = 0

    for text, held in zip(_lowered(table["text"]), table["held_out"].to_pylist()):
        words[held].update(text.split())
        words[held][b""] += 1
        waiting[held].append(contexts(text, order))
        size[held] += len(text)
        if size[held] > CHUNK_BYTES:
            count(held)
    count(0)
    count(1)
    grams, counts = np.concatenate(found[0] + found[1], axis=1)
    grams, back = np.unique(grams, return_inverse=True)
    counts = np.bincount(back, counts).astype(np.int64)
    names = list(words[0].keys() | words[1].keys())
    for kind, keys, n in (
        (WORDS, [word_key(w) if w else END for w in names], [words[0][w] for w in names]),
        (CONTEXTS, grams, counts),
    ):
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(keys), block), pa.int32()), "kind": pa.array(np.full(len(keys), kind), pa.int8()),
            "key": pa.array(keys, pa.int64()), "n": pa.array(n, pa.int64()),
        })


def byte_chances(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The chance of the last byte of every ``key`` after the bytes before it.

    ``counts`` has each key's occurrences ``n`` in training texts, 0 for keys that only
    other texts use. Each distinct byte seen in a context gives half a count to the escape.
    """
    shorter = None
    for length in range(1, order + 2):
        mask = (1 << (8 * length)) - 1
        level = counts.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("n").alias("n"))
        if shorter is None:
            level = level.withColumn("below", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", F.col("key").bitwiseAND(F.lit(mask >> 8))).join(
                shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("below")), "suffix"
            )
        same = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        level = level.select(
            "key", "n", "below",
            F.sum("n").over(same).alias("total"),
            F.sum(seen.cast("long")).over(same).alias("kinds"),
            F.sum(F.when(seen, F.col("below")).otherwise(0.0)).over(same).alias("excluded"),
        )
        escaped = F.col("kinds") / (2 * F.col("total")) * F.col("below") / F.greatest(1 - F.col("excluded"), F.lit(1e-9))
        shorter = level.select(
            "key",
            F.when(F.col("total") == 0, F.col("below")).when(seen, (F.col("n") - 0.5) / F.col("total")).otherwise(escaped).alias("chance"),
        )
    return shorter


def _scores(texts: pa.Table, entries: pa.Table, order: int, total: int, distinct: int) -> pa.Table:
    """Scores of a block's documents from the entries that its texts use."""
    kind, key, value = (entries[c].to_numpy() for c in ("kind", "key", "value"))
    by_key = [np.argsort(key[kind == k]) for k in (WORDS, CONTEXTS)]
    keys = [key[kind == k][o] for k, o in enumerate(by_key)]
    values = [value[kind == k][o] for k, o in enumerate(by_key)]
    known: dict[bytes, int] = {}

    def count(word: bytes) -> int:
        if word not in known:
            known[word] = int(values[WORDS][np.searchsorted(keys[WORDS], word_key(word) if word else END)])
        return known[word]

    rows = []
    for text in _lowered(texts["text"]):
        counts = np.array([count(w) for w in text.split()] + [count(b"")])
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1))).sum()
        # Sorted, neighbouring look-ups fall close together in the table.
        score = values[CONTEXTS][np.searchsorted(keys[CONTEXTS], np.sort(contexts(text, order)))].sum()
        rows.append((len(counts), int((counts > 0).sum()), float(base), float(score)))
    made = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
    return pa.table([texts["doc_id"], texts["held_out"], *made],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score(
    docs: DataFrame, held_out: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Log10 chances of every text, from a model of the texts that are not held out.

    ``base_score`` is that of a smoothed word-frequency model over the same tokens.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int").alias("block"),
    )

    def entries_of(table: Iterator[pa.RecordBatch]) -> pa.Table:
        return pa.Table.from_batches(_entries(table, order))

    used = staged(rows.groupBy("block").applyInArrow(entries_of, "block int, kind byte, key long, n long"), "text-entries")
    counts = staged(used.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where(F.col("kind") == WORDS).select("kind", "key", F.col("n").cast("double").alias("value"))
    total, distinct = words.agg(F.sum("value"), F.count(F.when(F.col("value") > 0, 1))).first()
    total, distinct = int(total or 0), int(distinct or 0)
    chances = byte_chances(counts.where(F.col("kind") == CONTEXTS).select("key", "n"), order)
    chances = chances.select(F.lit(CONTEXTS).cast("byte").alias("kind"), "key", F.log10("chance").alias("value"))
    values = staged(words.unionByName(chances), "corpus-values")
    entries = used.select("block", "kind", "key").join(values, ["kind", "key"])

    def scores_of(texts: pa.Table, entries: pa.Table) -> pa.Table:
        return _scores(texts, entries, order, total, distinct)

    kind = dict(rows.dtypes)["doc_id"]
    scored = rows.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(
        scores_of, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
