"""Pack token streams of documents into training sequences of one length.

All documents are laid end to end and the stream is cut every ``length`` tokens, so only the
last sequence needs padding. Where a document lies in the stream follows from two sums: the
tokens before it in its partition, and the tokens of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.frames import read_documents, saved
from salescope.llm.tokenizer_words import byte_level_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1


def _tokenize(batches: Iterator[pa.RecordBatch], definition: str, separator: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document, and how many tokens stand before it in this partition."""
    encoder = byte_level_encoder(definition)
    end, part, before = np.array([separator], "<u2").tobytes(), TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500)
            ids = [encoder.encode(t.as_py()) + end for t in rows.column(1)]
            lengths = np.array([len(x) // 2 for x in ids])
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([part] * len(rows), pa.int32()), pa.array(starts),
                                              pa.array(lengths), pa.array(ids, pa.binary())],
                                             names=["doc_id", "part", "before", "doc_tokens", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each part of a document that falls into one sequence."""
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500)
            place, tokens = (rows.column(n).to_numpy() for n in ("place", "doc_tokens"))
            first, last = place // length, (place + tokens - 1) // length
            row = np.repeat(np.arange(len(rows)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            begin = np.maximum(place[row], sequence * length)
            end = np.minimum(place[row] + tokens[row], (sequence + 1) * length)
            start = begin - place[row]
            ids = rows.column("ids").to_pylist()
            pieces = [np.frombuffer(ids[r], "<u2", n, 2 * s).astype("<u4").tobytes()
                      for r, s, n in zip(row, start, end - begin, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, (
                start, end - begin, tokens[row], sequence, begin - sequence * length)), pa.array(pieces, pa.binary())], names=names)


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """Cut the tokens of all documents, each followed by ``separator``, into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (little-endian unsigned 32-bit). Every token lies in exactly one piece; every sequence but
    the last is full. ``definition`` is a byte-level tokenizer's JSON text with fewer than
    65,536 ids. Other columns are left out.

    A null or empty text is the separator alone. Repeated rows and ids are packed one by one,
    null ids too. No documents give no rows.

    Token ids are computed once and kept, so the offsets hold if a task runs again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = saved(rows.mapInArrow(lambda batches: _tokenize(batches, shared.value, separator),
                                   "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary"))
    # One row for each input partition, so this small table can be summed up and broadcast.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", "doc_tokens", "ids", (F.col("before") + F.col("earlier")).alias("place"))
    return placed.mapInArrow(lambda batches: _cut(batches, length),
                             "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                             "offset bigint, ids binary")


def fill_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad: int = 0) -> DataFrame:
    """Join pieces into ``sequence_id`` and ``ids``, ready to train on.

    A short sequence is padded to ``length``, unless its own length is a power of two. A
    sequence has at most ``length`` pieces, so its group is small.
    """
    whole = (pieces.groupBy("sequence_id")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n"))
             .withColumn("ids", F.expr("aggregate(parts, X'', (all, x) -> concat(all, x.ids))")))
    padding = F.expr(f"unhex(repeat('{pad.to_bytes(4, 'little').hex()}', cast({length} - n AS int)))")
    full = F.expr("bit_count(n) = 1")
    return whole.select("sequence_id", F.when(full, F.col("ids")).otherwise(F.concat("ids", padding)).alias("ids"))


def document_packing(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with its checksum."""
    pieces = pack_documents(read_documents(spark, path), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
