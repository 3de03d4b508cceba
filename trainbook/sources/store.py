"""Stored tables that later runs bring up to date.

A stored table is two ordinary Parquet tables partitioned by run:

    <path>/rows/run=<n>/    all rows of the keys that run n changed
    <path>/keys/run=<n>/    these keys, written last

A reader takes each key's rows from the newest run that lists it, so a run
counts once its keys are there, unchanged keys are never written again, and a
key listed without rows is gone. A repeated run replaces its own partitions
and nothing else, which makes retries safe. One writer at a time.

Earlier runs are kept; removing them is a retention decision for the owner of
the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable job state (`spark.checkpoint.dir`)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/trainbook/checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trainbook/{name}-{uuid.uuid4().hex[:12]}"


def matching(df: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose `on` columns (null equals null) are, or with `left_anti` are not, in `keys`."""
    named = keys.select(*[F.col(k).alias(f"_{k}") for k in on])
    return df.join(named, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in on], how)


class RunTable:
    """A stored table whose rows belong to `keys`; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, *keys: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys or ["subject_id"])

    def _part(self, name: str, before: int | None = None) -> DataFrame | None:
        """`rows` or `keys` of all runs, or of those before `before`; None while there are none."""
        try:
            df = self.spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        return df if before is None else df.where(F.col("run") < before)

    def last_run(self) -> int:
        """Number of the newest run that changed anything; 0 if there is none."""
        keys = self._part("keys")
        return 0 if keys is None else keys.agg(F.max("run")).first()[0]

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The table's rows, optionally as they were before a run or for the keys in `only`; None if never written."""
        rows, keys = self._part("rows", before), self._part("keys", before)
        if rows is None or keys is None:
            return None
        if only is not None:
            keys = matching(keys, only, self.keys)
        newest = keys.groupBy(*self.keys).agg(F.max("run").alias("run"))
        return matching(rows, newest, [*self.keys, "run"]).drop("run")

    def write(self, rows: DataFrame, run: int, changed: DataFrame | None = None) -> None:
        """Store `rows` as all rows of the keys in `changed` (default: the keys they have)."""
        keys = (rows if changed is None else changed).select(*self.keys).distinct()
        for name, df in (("rows", rows), ("keys", keys)):
            (df.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run").parquet(f"{self.path}/{name}"))

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], run: int) -> None:
        """Replace the rows of the keys in `updates` by `combine(their stored rows, updates)`."""
        changed = updates.select(*self.keys).distinct()
        self.write(combine(self.read(run, changed), updates), run, changed)
