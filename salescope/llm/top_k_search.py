"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Vectors are stored in blocks, dimension by dimension. While the remaining lengths are still
long, hardly any candidate can be ruled out, so the first dimensions are added up for many
queries at once. Then each query adds a few dimensions at a time; a candidate goes as soon as
even its best possible rest (the product of the remaining lengths) can't bring it among the top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
STEP = 8
SHARED = 0.75
QUERIES_AT_ONCE = 64
SCALE = 256


def _to_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Scale and round vectors to integers and store them column by column."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            vectors = part.column(1)
            sizes = vectors.value_lengths().to_numpy()
            values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
            row = np.repeat(np.arange(len(part)), sizes)
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            columns = np.zeros((max(1, sizes.max(initial=0)), len(part)), np.int64)
            columns[place, row] = values
            yield pa.RecordBatch.from_arrays([pa.array([part.column(0).to_numpy().astype(np.int64).tobytes()], pa.binary()),
                                              pa.array([columns.tobytes()], pa.binary())], names=["ids", "columns"])


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector after every step of dimensions, and a millionth of
    the whole length to cover rounding."""
    squares = columns ** 2
    left = np.sqrt(np.array([squares[at:].sum(0) for at in range(0, len(columns) + STEP, STEP)]))
    return left + 1e-6 * left[0]


def best_in_block(score: np.ndarray, start: int, query: np.ndarray, query_left: np.ndarray, columns: np.ndarray,
                  left: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all candidates that can be among the ``k`` best, ties included.

    ``score`` has the product of the dimensions before ``start`` for each candidate."""
    score = score.take(alive)
    for at in range(start, len(columns), STEP):
        if len(alive) > k:
            # the k that lead so far reach their whole scores in any case
            lead = np.argpartition(score, -k)[-k:]
            sure = (score[lead] + query[at:] @ columns[at:, alive[lead]]).min()
            stay = np.flatnonzero(score + left[at // STEP].take(alive) * query_left[at // STEP] >= sure)
            alive, score = alive.take(stay), score.take(stay)
        score = score + query[at:at + STEP] @ columns[at:at + STEP].take(alive, 1)
    return alive, score


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_ids, query_columns, ids, columns in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
            query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
            whole = [np.frombuffer(query_columns, np.int64).reshape(-1, len(query_ids)), np.frombuffer(columns, np.int64).reshape(-1, len(ids))]
            size = min(map(len, whole))  # a missing dimension adds nothing to a product
            whole = [x[:size] for x in whole]
            queries, columns = (x.astype(float) for x in whole)
            query_left, left, found = _remaining(queries), _remaining(columns), []
            if query_left[0].max() * left[0].max() >= 2 ** 53:  # below, doubles hold every sum exactly
                queries, columns = whole
            start = int(SHARED * size) // STEP * STEP
            for first in range(0, len(query_ids), QUERIES_AT_ONCE):
                scores = queries[:start, first:first + QUERIES_AT_ONCE].T @ columns[:start]
                for at, score in enumerate(scores, first):
                    own = query_ids[at]
                    place, score = best_in_block(score, start, queries[:, at], query_left[:, at], columns, left, np.flatnonzero(ids != own), k)
                    top = np.lexsort((ids[place], -score))[:k]
                    found.append((np.full(len(top), own), ids[place[top]], score[top].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components become ``floor(256 * x)``, so scores are exact integers; they must fit 64 bits.
    Ties go to the smaller id. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Rows with a null id, a null vector, or a null or non-finite component take no part. A
    query never finds its own id. Vectors of unequal length count as padded with zeros. With
    fewer than ``k`` candidates all are returned; with none, the query has no rows. Other
    columns are ignored.

    Blocks of queries are dealt to shards of candidate blocks; only the best of each pair of
    blocks go on to be ranked.
    """
    spark = vectors.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(df: DataFrame, rows: int) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        usable = df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        return usable.select(F.col(id_col).cast("bigint"), value).mapInArrow(
            lambda batches: _to_blocks(batches, rows), "ids binary, columns binary")

    dealt = blocks(vectors, block_rows).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    asked = blocks(queries, block_rows // 8).select(
        F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    pairs = asked.join(dealt, "shard").select("query_ids", "query_columns", "ids", "columns")
    best = pairs.mapInArrow(lambda batches: _search(batches, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all embeddings."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


#: The same result in plain SQL over a view ``embeddings``, comparing every pair.
EMBEDDING_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
