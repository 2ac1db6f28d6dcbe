"""Structured Streaming for landed feeds.

Payload files landing in a folder are read with the file source, parsed with
the same loaders as the batch jobs and appended, one folder per micro-batch,
to a change log beside a base table (merge-on-read).  A micro-batch that is
replayed after a restart rewrites its own log folder, so redelivery and
replays change nothing; the current table is the base and the log reduced by
the batch job's upsert rule, which is why late rows resolve exactly as in
batch.  Writing each micro-batch as new files keeps the per-batch cost
proportional to the batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators import upkeep
from wayfarer.sources import feeds as loaders
from wayfarer.tables import SCHEMAS


def landing_waves(payloads: DataFrame, waves: int = 4) -> list[DataFrame]:
    """Split payloads into ``waves`` consecutive landed_at ranges (approximate quantiles)."""
    qs = payloads.agg(F.percentile_approx("landed_at", [i / waves for i in range(1, waves)]).alias("q")).collect()[0]["q"]
    bounds = [None] + list(qs or []) + [None]
    out = []
    for i in range(waves):
        lo, hi = bounds[i], bounds[i + 1]
        part = payloads
        if lo is not None:
            part = part.filter(F.col("landed_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("landed_at") <= F.lit(hi))
        out.append(part)
    return out


def land(wave: DataFrame, landing: str) -> None:
    """Append one wave of payload files to the landing folder, in landed_at order."""
    wave.orderBy("landed_at").write.mode("append").parquet(landing)


def take_landed(spark: SparkSession, landing: str, checkpoint: str, take: Callable[[DataFrame, int], None],
                files_per_batch: int | None = None) -> int:
    """Give ``take`` every payload file that landed since the checkpoint, and stop.

    They come as one micro-batch, whose files are read side by side, or in micro-batches
    of ``files_per_batch`` files. Returns the number of micro-batches run.
    """
    src = spark.readStream.schema(SCHEMAS["payloads"])
    if files_per_batch:
        src = src.option("maxFilesPerTrigger", files_per_batch)
    src = src.parquet(landing)
    batches = []

    def sink(df: DataFrame, batch_id: int) -> None:
        take(df, batch_id)
        batches.append(batch_id)

    q = src.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return len(batches)


def stream_feed(spark: SparkSession, landing: str, log_dir: str, checkpoint: str,
                parse: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> int:
    """Process every payload file now in ``landing`` (Trigger.availableNow) and stop.

    ``parse`` turns a micro-batch of payload rows into table rows (it must keep
    the columns that order competing rows, e.g. landed_at).  Returns the number
    of micro-batches run.  Call again after more files land: the checkpoint
    resumes where the last run stopped.
    """
    def take(df: DataFrame, batch_id: int) -> None:
        parse(df).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return take_landed(spark, landing, checkpoint, take, files_per_batch)


ANSWER_SCHEMA = T.StructType([f for f in SCHEMAS["payloads"] if f.name in ("event_id", "fetched_at", "landed_at", "body")])


def _log(spark: SparkSession, log_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(f"{log_dir}/{name}")


def stream_itineraries(spark: SparkSession, landing: str, log_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> int:
    """Log the newest usable itinerary answer of each event in every micro-batch, with its options and legs.

    The order of answers is logged beside the rows, so that :func:`current_itineraries` can
    replace an event's whole set whatever came first. Answers that failed, can't be read or
    offer nothing are skipped.
    """
    def take(df: DataFrame, batch_id: int) -> None:
        folder = lambda name: f"{log_dir}/{name}/batch_id={batch_id}"
        answers = loaders.usable_itineraries(df).select(*ANSWER_SCHEMA.fieldNames())
        answers.write.mode("overwrite").parquet(folder("answers"))
        answers = spark.read.schema(ANSWER_SCHEMA).parquet(folder("answers")).withColumns(
            {"feed": F.lit("routes"), "http_status": F.lit(200), "request_key": F.col("event_id")})
        loaders.load_route_options(answers).write.mode("overwrite").parquet(folder("route_options"))
        loaders.load_route_legs(answers).write.mode("overwrite").parquet(folder("route_legs"))

    return take_landed(spark, landing, checkpoint, take, files_per_batch)


def current_itineraries(spark: SparkSession, options: DataFrame, legs: DataFrame, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored options and legs with the logged answers applied: an answered event keeps only its newest answer's."""
    newest = _log(spark, log_dir, "answers", ANSWER_SCHEMA).groupBy("event_id").agg(
        F.max_by("batch_id", F.struct("fetched_at", "landed_at", "body")).alias("batch_id"))
    fresh = _log(spark, log_dir, "route_options", SCHEMAS["route_options"]).join(newest, ["event_id", "batch_id"], "left_semi")
    fresh_legs = _log(spark, log_dir, "route_legs", SCHEMAS["route_legs"]).join(fresh, ["option_id", "batch_id"], "left_semi")
    gone = options.join(newest, "event_id", "left_semi").select("option_id").unionByName(fresh.select("option_id"))
    return (options.join(newest, "event_id", "left_anti").unionByName(fresh.select(*options.columns)),
            legs.join(gone, "option_id", "left_anti").unionByName(fresh_legs.select(*legs.columns)))


def current_table(spark: SparkSession, base: DataFrame, log_dir: str, keys: list[str], order: list[Column],
                  log_schema) -> DataFrame:
    """The base table with every logged micro-batch applied by the upsert rule."""
    try:
        log = spark.read.schema(log_schema).parquet(log_dir)
        log = log.drop("batch_id") if "batch_id" in log.columns else log
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return base  # no micro-batch has been logged yet
    return upkeep.upsert(base, log, keys, order)
