"""Turn raw documents into training sequences, stage by stage.

Each stage takes all documents that the one before it kept and returns a table of the same
columns; the last returns the pieces of the packed sequences. The first also gives each row a
key of its own, since ids may be missing or occur twice. Between stages the documents are
written as Parquet to the shared checkpoint folder, so a stage that fails can start again from
whole files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.frames import read_documents, saved
from salescope.llm.line_dedup import drop_common_lines
from salescope.llm.quality_rules import judge_quality
from salescope.llm.secret_scan import scan_secrets
from salescope.llm.sequence_packing import pack_documents
from salescope.llm.signature_join import similar_documents
from salescope.llm.tokenizer_words import tokenizer_file
from salescope.session import checkpoint_dir

ROW_KEY = "row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, written once so that the keys can't change."""
    if ROW_KEY in docs.columns:
        return docs
    path = f"{checkpoint_dir(spark)}/keyed-{uuid.uuid4().hex}"
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the text's length as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType)).select(*like.columns)


def keep_ordinary(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are too short, repetitive or unlike others of their source."""
    docs = _keyed(spark, docs)
    rejected = judge_quality(docs, id_col=ROW_KEY).where("NOT kept").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(rejected, ROW_KEY, "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; every document stays."""
    return _measured(drop_common_lines(docs), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest id.

    Rows without an id come last; of rows with the same id, one stays.
    """
    docs = _keyed(spark, docs)
    groups = similar_documents(docs, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    members = saved(groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW_KEY}")
    others = members.join(kept, ROW_KEY, "left_anti").select(ROW_KEY)
    return docs.join(others, ROW_KEY, "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret; every document stays."""
    return _measured(scan_secrets(docs, mask="[SECRET]"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all tokens into training sequences of equal length."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_ordinary),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_each),
    ("secret scan", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces.

    The documents that each stage kept stay below the checkpoint folder, for inspection.
    """
    docs, folder = read_documents(spark, sf_dir), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (name, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
