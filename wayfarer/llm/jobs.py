"""Runnable corpus jobs: each reads whole tables from a folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    extraction, filter_audit, fingerprints, identity, jaccard, licenses, mixing, pieces, quality, resampling, scoring, secrets,
    sharding,
)

SHARDS = 40
#: Licence phrases that always count, by label.
LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text measures, broken rules and the verdict for every document.

    ``base_failed`` marks texts under 50 words or with more than half their words in
    repeated three-word windows; these are never kept.
    """
    rows = quality.judge(_documents(spark, root))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts per known form, their digest, and all spans."""
    rows = secrets.find_secrets(_documents(spark, root))
    known = list(secrets.KNOWN)
    return rows.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in known],
        F.sha2(secrets.span_list(*known), 256).alias("base_sha256"),
        secrets.span_list(*known, "random").alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard for every document by its id alone, and the shard it has when one more is added."""
    rows = sharding.assign_shards(_documents(spark, root), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their target weights."""
    rows = mixing.mix(_documents(spark, root))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", "copies")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, with the places of the fixed phrases."""
    rows = licenses.scan(_documents(spark, root), LICENSE_PHRASES)
    return rows.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts every document belongs to, and which one of it stays."""
    return identity.exact_copies(_documents(spark, root))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learnt from about four fifths of them.

    A document is held out from learning where the checksum of its id leaves 1 when
    divided by 5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    rows = scoring.score(_documents(spark, root), held_out)
    return rows.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    rows = jaccard.near_copies(_documents(spark, root), size=3, percent=90)
    return rows.select("doc_id", "n_shingles", "component_id")


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def _digests(codec: pieces.Codec, ids: list[int]) -> tuple[int, str, str]:
    listed = ",".join(map(str, ids)).encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return pieces.encode(
        _documents(spark, root), model_path(), _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(spark.read.parquet(f"{root}/pages.parquet"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters keep, remove and lose per language, step by step in every order."""
    return filter_audit.audit(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark's texts, with every document's score."""
    rows = resampling.resample(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits from another of the group."""
    rows = fingerprints.near_copies(_documents(spark, root))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
