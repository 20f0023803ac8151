"""Rank all documents for short texts by the words that they share, exactly.

Each task takes its documents block by block and works through a query term by term, the rarest
first. A document gets an accumulator when one of its terms comes up; once all terms still to come
couldn't bring a new document among the best, no more are opened, and the open ones are completed.
The best scores found so far carry over from block to block, so later blocks open few or none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescope.llm.frames import read_documents
from salescope.llm.text_blocks import TextBlock, text_blocks

#: Bytes of query texts that are searched for in one pass over the documents. Their terms and
#: weights go to every task.
QUERY_BYTES = 1 << 20
BEST = 20
#: Everything but ASCII letters and digits and non-ASCII characters separates terms.
BREAK = np.ones(256, bool)
BREAK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms(block: TextBlock) -> tuple:
    block = block.lowered()
    words = block.words(BREAK)
    return words, block.codes(words.start, words.end)


@dataclass
class Queries:
    """Distinct terms of a set of queries, and each query's terms with their repeats."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        codes = [np.zeros(0, np.uint64)] * len(texts)
        for block in text_blocks(pa.array(texts, pa.string())):
            words, found = _terms(block)
            for row in range(len(block)):
                codes[block.offset + row] = found[words.first[row]:words.first[row + 1]]
        vocabulary = np.unique(np.concatenate(codes))
        counted = [np.unique(np.searchsorted(vocabulary, c), return_counts=True) for c in codes]
        return cls(vocabulary, [t for t, _ in counted], [n for _, n in counted])

    def rarest_first(self, weight: np.ndarray) -> None:
        for k, terms in enumerate(self.terms):
            order = np.argsort(-weight[terms], kind="stable")
            self.terms[k], self.repeats[k] = terms[order], self.repeats[k][order]


@dataclass
class Postings:
    """Terms of a block of documents that occur in queries: which documents hold each, how often."""

    length: np.ndarray
    start: np.ndarray
    doc: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, vocabulary: np.ndarray) -> Postings:
        words, codes = _terms(block)
        place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
        known = vocabulary[place] == codes
        pair, times = np.unique(place[known] * len(block) + words.row[known], return_counts=True)
        term, doc = np.divmod(pair, len(block))
        return cls(words.per_row, np.searchsorted(term, np.arange(len(vocabulary) + 1)), doc, times)


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; documents with any term (place -1); all terms (place -2)."""
    holding, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            postings = Postings.of(block, vocabulary)
            holding += np.diff(postings.start)
            filled += np.count_nonzero(postings.length)
            total += int(postings.length.sum())
    place = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((place, [-1, -2])), pa.int64()),
                                      pa.array(np.concatenate((holding[place], [filled, total])), pa.int64())], names=["place", "n"])


def best_in_block(terms: np.ndarray, repeats: np.ndarray, postings: Postings, score: np.ndarray, highest: np.ndarray, least: int,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that can be among the ``k`` best of a query, with their scores.

    ``score`` is what each posting adds for one mention in the query, ``highest`` the greatest of
    each term. Scores below ``least`` don't matter.
    """
    rest = np.cumsum((repeats * highest[terms])[::-1])[::-1]
    total = np.zeros(len(postings.length), np.int64)
    opening = True
    for term, mentions, most in zip(terms.tolist(), repeats.tolist(), rest.tolist(), strict=True):
        if opening and most < least:
            if not total.any():
                break
            opening = False
        part = slice(postings.start[term], postings.start[term + 1])
        doc, gain = postings.doc[part], mentions * score[part]
        if not opening:
            open_ = total[doc] > 0
            doc, gain = doc[open_], gain[open_]
        total[doc] += gain
        if opening and len(total) >= k and most - mentions * highest[term] < total.max():
            least = max(least, int(np.partition(total, -k)[-k]))
    found = np.flatnonzero(total >= max(least, 1))
    return found, total[found]


class Ranking:
    """The best documents of each query so far; a missing id comes after all others."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, [1] * queries
        self.best = [np.zeros((0, 3), np.int64)] * queries

    def add(self, query: int, missing: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate((self.best[query], np.column_stack((-score, missing, ids))))
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))[:self.k]]
        self.best[query] = rows
        if len(rows) == self.k:
            self.least[query] = int(-rows[-1, 0])


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, filled: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    ranking = Ranking(len(queries.terms), k)
    for batch in batches:
        missing = batch.column(0).is_null().to_numpy(zero_copy_only=False).astype(np.int64)
        ids = batch.column(0).fill_null(0).to_numpy()
        for block in text_blocks(batch.column(1)):
            postings = Postings.of(block, queries.vocabulary)
            if not len(postings.doc):
                continue
            size = 75 + 25 * postings.length * filled // total
            score = 1_000_000_000 * postings.times // (1000 * postings.times + 12 * size[postings.doc])
            held = np.diff(postings.start)
            score *= np.repeat(weight, held)
            highest = np.zeros(len(weight), np.int64)
            highest[held > 0] = np.maximum.reduceat(score, postings.start[:-1][held > 0])
            for query, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats, strict=True)):
                doc, found = best_in_block(terms, repeats, postings, score, highest, ranking.least[query], k)
                if len(doc):
                    ranking.add(query, missing[block.offset + doc], ids[block.offset + doc], found)
    rows = np.concatenate([np.zeros((0, 3), np.int64), *ranking.best])
    query = np.repeat(np.arange(len(ranking.best)), list(map(len, ranking.best)))
    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(rows[:, 2], mask=rows[:, 1] > 0), pa.array(-rows[:, 0])],
                                     names=["query", "doc_id", "score"])


def _blocks(queries: DataFrame, size: int) -> Iterator[list[Row]]:
    """The queries in blocks of about ``size`` bytes, one after the other."""
    block, held = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        held += len((row["text"] or "").encode())
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, item_col: str = "item_id", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` the item's id and ``text``. Terms are runs of
    letters and digits (any character beyond ASCII counts as one), A-Z lower-cased. A term counts
    more the fewer documents hold it, and a document more the more often it holds the term for its
    length. All is whole numbers, so scores are exact; ties go to the smaller id, a null id last.

    A null or empty text has no terms: such a document matches nothing, such a query has no rows. A
    query gets fewer rows if fewer documents share a term with it. Repeated documents and repeated
    queries are ranked one by one. Other columns are ignored.

    Queries are taken in blocks of bounded size, each in two passes over the documents: one counts
    the terms, one ranks. Every task returns its ``k`` best documents of each query.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    item = StructField("item_id", queries.schema[item_col].dataType)
    found = spark.createDataFrame([], StructType([item, StructField("rank", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())]))
    for block in _blocks(queries.select(F.col(item_col).alias("item_id"), "text"), query_bytes):
        asked = Queries.of([row["text"] for row in block])
        if not len(asked.vocabulary):
            continue
        shared = spark.sparkContext.broadcast(asked.vocabulary)
        counted = rows.select("text").mapInArrow(lambda b, words=shared: _count(b, words.value), "place bigint, n bigint")
        counts = {row["place"]: row["n"] for row in counted.groupBy("place").agg(F.sum("n").alias("n")).collect()}
        filled, total = counts.get(-1, 0), counts.get(-2, 0)
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(place, 0) + 1))) for place in range(len(asked.vocabulary))])
        asked.rarest_first(weight)
        task = spark.sparkContext.broadcast((asked, weight, filled, total))
        best = rows.mapInArrow(lambda b, task=task: _search(b, *task.value, k), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(place, row["item_id"]) for place, row in enumerate(block)], StructType([StructField("query", LongType()), item]))
        found = found.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found.withColumn("rank", F.col("rank").cast("int"))


def benchmark_matches(spark: SparkSession, path: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, to judge what a corpus gives away."""
    return rank_documents(read_documents(spark, path), spark.read.parquet(f"{path}/benchmark.parquet"))
