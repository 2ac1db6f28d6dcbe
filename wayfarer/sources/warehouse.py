"""A folder of versioned Parquet tables.

Plain Parquet cannot be updated in place, and a path being read must never be
overwritten, so every write of a table goes to a new version folder
``{root}/{table}/v{n}`` and readers take the highest version.  Appends (the
audit log) add files to a single folder.  Writing a table also cuts the
lineage of the plan that produced it, so a lost executor re-reads Parquet
instead of recomputing the whole job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.tables import SCHEMAS


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        p = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("v") and n[1:].isdigit() and self._fs.exists(self._Path(f"{st.getPath()}/_SUCCESS")):
                out.append(int(n[1:]))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name)) or self._fs.exists(self._Path(f"{self.root}/{name}/log/_SUCCESS"))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or SCHEMAS.get(name)
        vs = self._versions(name)
        if vs:
            return self.spark.read.parquet(f"{self.root}/{name}/v{vs[-1]}")
        log = f"{self.root}/{name}/log"
        if self._fs.exists(self._Path(log)):
            return self.spark.read.schema(schema).parquet(log) if schema else self.spark.read.parquet(log)
        if schema is None:
            raise FileNotFoundError(f"{self.root}/{name}")
        return self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of a table and return a scan of it."""
        vs = self._versions(name)
        path = f"{self.root}/{name}/v{(vs[-1] + 1) if vs else 1}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.parquet(path)

    def upsert_partitioned(self, name: str, updates: DataFrame, keys: list[str], order: list, columns: list[str],
                           part_col: str = "date", seed: DataFrame | None = None) -> DataFrame:
        """Upsert into a date-partitioned table, rewriting only the partitions the updates touch.

        ``columns`` are the table's columns; ``updates`` carries them, ``part_col``
        and whatever ``order`` needs.  The first call seeds the table from
        ``seed`` (a full write, once).  Later calls read only the touched
        partitions (partition pruning), merge them with the updates into a new
        staging folder, and swap them into the live table with a dynamic
        partition overwrite, so a batch costs the days it touches rather than
        the whole history.  Returns a scan of the live table.
        """
        from wayfarer.operators.upkeep import upsert

        cols = [c for c in columns if c != part_col] + [part_col]
        live = f"{self.root}/{name}/live"
        # A table without rows has no file to take the schema from.
        table = self.spark.read.schema(updates.select(*cols).schema)
        if not self._fs.exists(self._Path(f"{live}/_SUCCESS")):
            base = updates.select(*cols).limit(0)
            if seed is not None:
                base = upsert(seed.select(*cols), base, keys + [part_col])
            base.write.mode("errorifexists").partitionBy(part_col).parquet(live)
        touched = [r[0] for r in updates.select(part_col).distinct().collect()]
        if not touched:
            return table.parquet(live)
        current = table.parquet(live).filter(F.col(part_col).isin(touched)).select(*cols)
        merged = upsert(current, updates, keys + [part_col], order)
        staging = f"{self.root}/{name}/staging-{uuid.uuid4().hex[:12]}"
        merged.write.mode("errorifexists").partitionBy(part_col).parquet(staging)
        (self.spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).parquet(live))
        return table.parquet(live)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}/log")
        self._fs.create(self._Path(f"{self.root}/{name}/log/_SUCCESS"), True).close()


def audit_row(spark: SparkSession, source: str, rows: int, duration_ms: int, status: str,
              error_msg: str | None = None) -> DataFrame:
    """One pipeline_runs row for a stage execution."""
    schema = SCHEMAS["pipeline_runs"]
    df = spark.createDataFrame([(str(uuid.uuid4()), source, int(rows), int(max(duration_ms, 0)), status, error_msg)],
                               T.StructType(schema.fields[:-1]))
    return df.withColumn("ran_at", F.current_timestamp())


class Timer:
    def __enter__(self):
        self.t0 = time.monotonic()
        return self

    def __exit__(self, *exc):
        self.ms = int((time.monotonic() - self.t0) * 1000)
        return False
