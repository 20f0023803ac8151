"""An exactly-once keyed table for ``foreachBatch`` sinks.

Each micro-batch writes a complete new version of the table into ``version=<epoch>``
under the table folder, derived only from the newest committed version before that
epoch and the batch itself. A batch replayed after a failure therefore rewrites the same
version with the same content, and readers only ever see committed versions (Spark's
``_SUCCESS`` marker). The table is a per-key summary (one row per rep and day, or per
deal), far smaller than the event stream feeding it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    root, fs = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in committed_versions(spark, table_path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(_version_path(table_path, versions[-1]))


def _version_path(table_path: str, version: int) -> str:
    return os.path.join(table_path, f"version={version:012d}")


def write_version(df: DataFrame, table_path: str, version: int) -> DataFrame:
    """Write the whole table as ``version`` and return it as written."""
    target = _version_path(table_path, version)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


class VersionedKeyedSink:
    """``foreachBatch`` target: ``merge(previous_or_None, batch) -> new table``."""

    def __init__(self, table_path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        self.table_path = table_path
        self.merge = merge

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_latest(spark, self.table_path, before=epoch_id)
        write_version(self.merge(previous, batch), self.table_path, epoch_id)
