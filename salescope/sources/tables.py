"""Scans of the extract folder: one parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import CRM_SCHEMAS


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` inside the extract folder ``path``."""
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract. CRM tables use their declared schema; others keep the file schema.

    Parquet scans push filters and column pruning into the reader, so callers select
    and filter freely after this call.
    """
    reader = spark.read
    schema = CRM_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(path, name))


class Tables:
    """Lazy accessor for the extracts in one folder: ``Tables(spark, path).task``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.path, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)


def read_table_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one extract as a file stream with its declared schema, oldest files first.

    A batch holds all files that have arrived, or at most ``files_per_trigger``.

    A folder of arriving parquet files is streamed as is; a single-file extract is
    streamed from its parent folder restricted to that file name."""
    location = table_path(path, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(CRM_SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
    return reader.parquet(location)
