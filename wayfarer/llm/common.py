"""Pieces the corpus operators share: word rules, written intermediate tables, match positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.session import work_dir

#: Words are runs of characters other than the space and the ASCII controls tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; no words for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.size(words_of(text)).cast("long")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared work folder and read it back.

    This cuts the lineage: after a lost executor, only what follows the written
    table is computed again, and the work before it is never repeated.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/{purpose}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of record batches in portions of about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def keep_chosen(docs: DataFrame, report: DataFrame, chosen: Column, id_col: str, mark: Column, mark_col: str) -> DataFrame:
    """The whole rows of documents that a report chose.

    Rows are found by id and by a mark of their text (``mark`` here, ``mark_col`` in the
    report), so ids may repeat. Of rows that are alike in both, one stays.
    """
    rows = docs.select(F.struct("*").alias("input"), F.col(id_col).alias("id"), mark.alias("mark"))
    wanted = report.where(chosen).select(F.col("doc_id").alias("chosen_id"), F.col(mark_col).alias("chosen_mark"))
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & F.col("mark").eqNullSafe(F.col("chosen_mark"))
    kept = rows.join(wanted, same, "left_semi")
    if not report.groupBy("doc_id", mark_col).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["id", "mark"])
    return kept.select("input.*")


def match_spans(text: Column, pattern: str | Column, keep=None) -> Column:
    """Start and end (exclusive, in code points) of every leftmost non-overlapping match.

    ``keep`` takes a matched string and tells whether its span is returned. Texts
    without a match cost one pass of the pattern.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), hits.alias("hit"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        wanted = pair["hit"].isNotNull() & (keep(pair["hit"]) if keep else F.lit(True))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(wanted, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    found = F.aggregate(pairs, empty, add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty["spans"])
