"""Run folders for written tables, sinks and stream checkpoints.

Every run gets a fresh folder under a shared root: the folder the cluster
names in spark.checkpoint.dir, unless the caller passes another. Jobs only
replace tables inside their own run folder, never a folder they did not make.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


class Workspace:
    """A fresh folder of one run, holding its tables, sinks and checkpoints."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
        self.root = f"{base}/cardflow-{label}-{stamp}-{uuid.uuid4().hex[:10]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_parquet(self, df, name: str):
        """Write df as a Parquet table of this run and return it read back."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
