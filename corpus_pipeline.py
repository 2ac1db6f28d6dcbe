"""A corpus from documents to token ids, in stages.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it to the
shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import identity, jaccard, mixing, pieces, quality
from wayfarer.llm.common import keep_chosen, staged
from wayfarer.llm.jobs import model_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.judge(docs, whole=True).where("kept").select("input.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    report = identity.exact_copies(docs)
    mark = F.sha2(identity.normalised(F.col("text")).cast("binary"), 256)
    return keep_chosen(docs, report, F.col("kept"), "doc_id", mark, "text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    report = staged(jaccard.near_copies(docs, size=5, percent=80), "near-copies")
    return keep_chosen(docs, report, F.col("first"), "doc_id", F.xxhash64("text"), "text_hash")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, some not at all."""
    plan = mixing.mix(docs).groupBy("doc_id", "text_crc32").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    plan = plan.where("copies > 0").withColumnsRenamed({"doc_id": "of", "text_crc32": "with_text"})
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("input"), F.col("doc_id").alias("id"), F.crc32(text).alias("crc"))
    rows = rows.join(plan, F.col("id").eqNullSafe(F.col("of")) & (F.col("crc") == F.col("with_text")))
    return rows.select("input", F.explode(F.sequence(F.lit(1), "copies"))).select("input.*")


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, their number, and the length of the text they decode to."""
    return pieces.encode(
        docs, model_path(), lambda codec, ids: (ids, len(ids), len(codec.decode(ids))),
        "ids array<int>, n_tokens long, n_chars long",
    )


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
