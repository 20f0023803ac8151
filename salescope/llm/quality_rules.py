"""Tell ordinary documents from junk by how far their text statistics lie from the rest.

Each language and source has its own centre and covariance, estimated from its most central
three quarters (minimum covariance determinant), so that junk doesn't shape the measure that
is to find it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from salescope.llm.frames import read_documents, saved, without
from salescope.llm.text_blocks import WHITE_SPACE, TextBlock, mix, shingles, text_blocks

#: Smallest spread of each transformed statistic that is taken for real. A statistic that is
#: nearly constant in a group would otherwise reject documents for a trifle.
FLOORS = {"word_length": 0.12, "symbols": 0.05, "capitals": 0.07, "marks": 0.05, "repeats": 0.15, "same_lines": 0.2}
#: Squared distance beyond which a document is rejected; for normal data about one in 10^6.
CUTOFF = 40.0
CENTRAL_SHARE = 0.75
STEPS = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _table("#*$%&|<>")
CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = _table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
LINE_FEED = _table("\n")


def _repeats(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more in their row, and which of these aren't the first."""
    key = mix(code + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order], later[order] = same[:-1] | same[1:], same[:-1]
    return twice, later


def count_text(block: TextBlock) -> list[np.ndarray]:
    """The numbers named in ``COUNTS`` for each text of a block."""
    inside = ~WHITE_SPACE[block.data]
    words = block.words()
    codes, at = shingles(block.codes(words.start, words.end), words, 3)
    at = at[_repeats(codes, words.row[at])[0]]
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[at + k] = True

    lines = block.words(LINE_FEED)
    filled = np.concatenate(([0], np.cumsum(inside)))
    real = filled[lines.end] > filled[lines.start]
    row = lines.row[real]
    again = _repeats(block.codes(lines.start[real], lines.end[real]), row)[1]

    def per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(block))

    return [words.per_row, block.count(inside & ((block.data & 0xC0) != 0x80)), block.count(SYMBOLS[block.data]),
            per_text(row[again]), per_text(words.row[covered]), block.count(CAPITALS[block.data]),
            block.count(MARKS[block.data]), per_text(row)]


def _count_rows(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(at)):
            rows = batch.slice(block.offset, len(block))
            columns = [c for k, c in enumerate(rows.columns) if k != at]
            names = [n for k, n in enumerate(rows.schema.names) if k != at]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in count_text(block))],
                                             names=[*names, *COUNTS])


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by the counts named in ``COUNTS``; null counts as an empty text."""
    rows = docs.select(*without(docs, *COUNTS))
    at = rows.columns.index(text_col)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != text_col]
                       + [f"{c} bigint" for c in COUNTS])
    return rows.mapInArrow(lambda batches: _count_rows(batches, at), schema)


def _features() -> dict[str, Column]:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "marks": F.sqrt(F.col("n_marks") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "same_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
    }


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariance: pd.Series) -> pd.Series:
    """Inverse of each symmetric matrix, with the least spread of each statistic added."""
    least = np.diag(np.square(list(FLOORS.values())))
    return covariance.map(lambda c: np.linalg.inv(np.reshape(c, least.shape) + least).ravel())


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from ``centre`` under ``inverse``."""
    size = len(FLOORS)
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((gap[i] * gap[j] * F.col("inverse")[size * i + j] * (1 if i == j else 2)
                for i in range(size) for j in range(i, size)), F.lit(0.0))


def central_shape(rows: DataFrame, share: float = CENTRAL_SHARE, steps: int = STEPS) -> DataFrame:
    """Centre and inverse covariance of the most central rows of each (``g1``, ``g2``).

    ``rows`` has the array ``x``. From the medians on, each step measures all rows, takes the
    nearest ``share`` of each group and estimates anew from these. Every step is a grouped sum
    over all rows, so no group is ever gathered; only one row for each group is kept.
    """
    size, group = len(FLOORS), ["g1", "g2"]
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(size)))
    flat = F.array(*(F.lit(0.0) for _ in range(size * size)))
    shape = saved(rows.groupBy(*group).agg(medians.alias("centre")).withColumn("inverse", _inverse(flat)))
    for _ in range(steps):
        measured = with_shape(rows, shape).withColumn("d", _distance())
        near = measured.groupBy(*group).agg(F.percentile_approx("d", share).alias("most"))
        central = measured.drop("centre", "inverse").join(
            near.select(F.col("g1").alias("h1"), F.col("g2").alias("h2"), "most"),
            F.col("g1").eqNullSafe(F.col("h1")) & F.col("g2").eqNullSafe(F.col("h2"))).where("d <= most")
        means = F.array(*(F.avg(F.col("x")[i]) for i in range(size)))
        spread = F.array(*(F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in range(size) for j in range(size)))
        shape = saved(central.groupBy(*group).agg(means.alias("centre"), spread.alias("spread"))
                      .select(*group, "centre", _inverse("spread").alias("inverse")))
    return shape


def with_shape(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Give each row the centre and inverse covariance of its group, null groups too."""
    own = shape.select(F.col("g1").alias("k1"), F.col("g2").alias("k2"), "centre", "inverse")
    return rows.join(own, rows.g1.eqNullSafe(own.k1) & rows.g2.eqNullSafe(own.k2), "left").drop("k1", "k2")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Text statistics of each document and whether it is ``kept``.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.
    A document fails outright with under 50 words, or if over half its words lie in three-word
    runs that it repeats. Such documents don't shape the groups. The others are kept within
    ``cutoff`` of the centre of their language and source.

    A null or empty text has no words and fails. Null languages or sources form groups of
    their own. Repeated rows are judged alike, each with a row of its own. Other columns are
    left out.
    """
    counted = text_statistics(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("g1"),
                                          F.col(source_col).alias("g2"), F.col(text_col).alias("text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = saved(counted.withColumn("base_failed", failed).withColumn("x", F.array(*_features().values())))
    shape = central_shape(rows.where(~F.col("base_failed")).select("g1", "g2", "x"))
    judged = with_shape(rows, shape).withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff)
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Word and symbol counts of every document, and whether it is fit for training."""
    return judge_quality(read_documents(spark, path)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
