"""How filters of a corpus overlap, and what each removes at every place of every order.

Documents become rows of a sparse document-term matrix. Tasks build its shards in
compressed rows with a dictionary of their own; one global dictionary then gives every
word the same number in all shards. Row sums are word counts and stored entries distinct
words, which decide the filters A and B. The other filters' marks travel with the rows.
Documents that fail the same filters behave alike in every order, so the orders are
worked out on counts per set of failed filters.

A null text is empty and a null part is the empty string. Of repeated rows with equal ids
none is a copy of the other; a row without an id is no copy either. A document is good or
toxic if any of its labels says so. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import portions, staged

#: Short texts, repetitive texts, capitals, symbols, copies.
FILTERS = "ABCDE"
SYMBOLS = re.compile(rb"[#$%&*|]")
#: Matrix entries in a shard, about.
SHARD_ENTRIES = 250_000


class Terms(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _shard(terms: Terms, rows: list[tuple], first: int, kinds: list[pa.DataType]) -> pa.RecordBatch:
    """One shard of the matrix as a single record."""
    names = ["doc_id", "part", "capitals", "symbols", "digest"]
    kinds = [*kinds, pa.bool_(), pa.bool_(), pa.binary()]
    documents = pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    starts = np.cumsum([0, *(len(r[-1]) for r in rows)], dtype=np.int32)
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([first], pa.int64()), "documents": whole(documents), "starts": whole(pa.array(starts)),
        "terms": whole(pa.array(np.concatenate([r[-2] for r in rows]).astype(np.int32))),
        "counts": whole(pa.array(np.concatenate([r[-1] for r in rows]).astype(np.int32))),
        "words": whole(pa.array(list(terms), pa.binary())),
    })


def term_matrix(docs: DataFrame, max_capitals: int = 10, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """Shards of the document-term matrix of ``docs`` (``doc_id``, ``part``, ``text``).

    Entries of document i are those from ``starts[i]`` to ``starts[i + 1]`` in ``terms`` and
    ``counts``; equal terms are equal words in all shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rows, entries, first, kinds = Terms(), [], 0, 0, []
        for batch in portions(batches):
            kinds = [batch["doc_id"].type, batch["part"].type]
            for row, doc_id, part, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "part", "text"))):
                text = text or b""
                codes = np.fromiter(map(terms.__getitem__, text.split()), np.int64)
                own, counts = np.unique(codes, return_counts=True)
                characters = np.frombuffer(text, np.uint8)
                capitals = np.count_nonzero(characters - np.uint8(65) < 26)
                size = np.count_nonzero(characters & 0xC0 != 0x80)
                first = first if rows else row
                rows.append((doc_id, part, 100 * capitals > max_capitals * size, bool(SYMBOLS.search(text)),
                             blake2b(text, digest_size=16).digest(), own, counts))
                entries += len(own)
                if entries >= shard_entries:
                    yield _shard(terms, rows, first, kinds)
                    terms, rows, entries = Terms(), [], 0
        if rows:
            yield _shard(terms, rows, first, kinds)

    columns = dict(docs.dtypes)
    row = f"doc_id:{columns['doc_id']},part:string,capitals:boolean,symbols:boolean,digest:binary"
    rows = docs.select("doc_id", "part", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    shards = staged(rows.mapInArrow(
        run, f"shard long, documents array<struct<{row}>>, starts array<int>, terms array<int>, counts array<int>, words array<binary>"
    ), "term-shards")
    local = shards.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = staged(local.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "dictionary")
    numbers = local.join(dictionary, "word").groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("numbers"))
    numbered = F.transform("terms", lambda term: F.get("numbers", term))
    return shards.drop("words").join(numbers, "shard", "left").withColumn("terms", numbered).drop("numbers")


def _measured(matrix: DataFrame) -> DataFrame:
    """Every document of the matrix with its row sum and its number of entries."""

    def measure(document: Column, at: Column) -> Column:
        start = F.get("starts", at)
        entries = F.get("starts", at + 1) - start
        total = F.aggregate(F.slice("counts", start + 1, entries), F.lit(0).cast("long"), lambda s, n: s + n)
        return F.struct(
            *[document[c].alias(c) for c in ("doc_id", "part", "capitals", "symbols", "digest")],
            total.alias("n_words"), entries.alias("n_distinct"))

    return matrix.select(F.inline(F.transform("documents", measure)))


def failures(docs: DataFrame, labels: DataFrame, min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10) -> DataFrame:
    """Documents per part and set of failed filters, with how many of them are good and toxic.

    ``failed`` lists the letters of the filters. A fails under ``min_words`` words, B under
    ``min_distinct`` hundredths of distinct words, C over ``max_capitals`` hundredths of
    capitals, D with a symbol, E when a document with a smaller id has the same text.
    """
    rows = _measured(term_matrix(docs, max_capitals))
    failed = F.concat(
        F.when(F.col("n_words") < min_words, "A").otherwise(""),
        F.when(100 * F.col("n_distinct") < min_distinct * F.col("n_words"), "B").otherwise(""),
        F.when(F.col("capitals"), "C").otherwise(""), F.when(F.col("symbols"), "D").otherwise(""))
    rows = rows.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed"), "digest")
    said = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    rows = rows.join(said, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    # Counted per id first, then per text: large groups of copies shrink before they meet.
    texts = rows.groupBy(*alike, "doc_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*alike).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))), F.lit(0)).alias("named"),
        F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("n_least"))
    first = F.col("least") == F.min("least").over(Window.partitionBy("digest"))
    texts = texts.withColumn("copies", F.col("named") - F.when(first, F.col("n_least")).otherwise(0))
    split = F.array(
        F.struct(F.col("failed"), (F.col("n") - F.col("copies")).alias("n")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), F.col("copies").alias("n")))
    return texts.select("part", "good", "toxic", F.inline(split)).where("n > 0").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
          **limits) -> DataFrame:
    """What every filter removes at every step of every order of the filters, per part.

    ``redundant`` counts documents that fail the step's filter but went earlier, and
    ``unique_fails`` those that fail no other filter. ``shapley`` is what the filter removes,
    summed over all orders: of a document's failed filters each comes first equally often.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(part_col).alias("part"), F.col(text_col).alias("text"))
    groups = staged(failures(docs, labels, **limits), "filter-failures")
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = groups.withColumn("filter_order", F.explode(orders))
    left_at = F.array_min(F.transform(F.array_remove(F.split("failed", ""), ""), lambda f: F.instr(F.col("filter_order"), f)))
    steps = steps.withColumn("left_at", left_at).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    fails, here = F.contains("failed", own), F.coalesce(F.col("left_at") == F.col("step"), F.lit(False))
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")
    share = (F.col("n") * factorial(len(FILTERS)) / F.greatest(F.length("failed"), F.lit(1))).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("left_at").isNull() | (F.col("left_at") > F.col("step"))).alias("kept"),
        total(here).alias("removed"),
        total(fails & (F.col("left_at") < F.col("step"))).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"))
