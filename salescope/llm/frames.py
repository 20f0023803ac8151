"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def without(df: DataFrame, *names: str) -> list[Column]:
    """All columns of ``df`` but those that an operator is about to add, in any letter case."""
    taken = {n.lower() for n in names}
    return [df[c] for c in df.columns if c.lower() not in taken]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def saved(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation and an input whose
    order may change between runs can't give two different answers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def rows_near_ids(rows: DataFrame, ids: DataFrame, buckets: int = 256) -> DataFrame:
    """All rows whose ``id`` is in ``ids``, and few others, without moving any.

    A bitmap of hashed ids, of at most ``buckets`` rows of 4 KB, goes to every task and drops
    nearly all other rows in place. The caller's own join by id drops the rest; an exact join
    here would first shuffle every whole text.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(buckets * 32768)) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))
    byte = F.expr("conv(hex(substring(bitmap, cast(bit div 8 AS int) + 1, 1)), 16, 10)").cast("int")
    near = (rows.withColumn("bucket", F.bitmap_bucket_number(slot)).withColumn("bit", F.bitmap_bit_position(slot))
            .join(F.broadcast(bitmaps), "bucket").where(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 AS int))")) != 0))
    return near.select(*rows.columns)
