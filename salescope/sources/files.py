"""File sources and sinks: CSV in and out, sorted report writes, dated partition publishes."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Tokens read as missing in text cells of CSV extracts, the common spreadsheet set.
DEFAULT_NA_VALUES = ("NA", "N/A", "NULL", "null", "NaN", "nan", "", "#N/A", "None")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system the path names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             na_values: Iterable[str] = DEFAULT_NA_VALUES, strict: bool = False) -> DataFrame:
    """Read a CSV with a header; with ``strict``, a value that doesn't fit its type is an error.

    With ``NA`` among ``na_values``, numeric columns that use it for missing values parse as
    numbers; the remaining tokens are turned into NULL in text columns afterwards.
    With a declared ``schema`` nothing is inferred (the production setting).
    """
    na_values = tuple(na_values)
    reader = spark.read.option("header", True).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if "NA" in na_values:
        reader = reader.option("nullValue", "NA")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = [t for t in na_values if t != "NA"]
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not tokens or not text_cols:
        return df
    return df.withColumns({
        c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in text_cols
    })


def csv_sink(df: DataFrame, path: str, single_file: bool = False, missing: str = "") -> None:
    """Write CSV with a header and no index column, keeping leading and trailing spaces.
    Missing values are written as ``missing``.
    ``single_file`` is for small outputs only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("nullValue", missing)
     .csv(path))


def write_sorted_report(df: DataFrame, path: str, order: list) -> None:
    """Write a report in its stated order.

    ``orderBy`` range-partitions the rows, so output part files are in order and each
    one is sorted; readers that list parts by name get the report order back.
    """
    df.orderBy(*order).write.mode("overwrite").parquet(path)


def publish_partition(df: DataFrame, path: str, partition_col: str, value: object) -> None:
    """Make ``df`` the whole content of one partition of the table at ``path``.

    A rerun for the same value replaces that partition, also when there are no rows any more,
    and leaves every other one untouched.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(os.path.join(path, f"{partition_col}={value}"))
