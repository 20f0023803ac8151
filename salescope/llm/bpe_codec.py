"""Encode texts into BPE token ids and back, with a compiled lexicon of the corpus's words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from salescope.llm.frames import read_documents, without
from salescope.llm.tokenizer_words import TextEncoder, WordCutter, tokenizer_file, word_cutter
from salescope.llm.word_transducer import WordTransducer, compile_words

#: Words in the lexicon. It is built on the driver and sent to every worker, so it is bounded;
#: the words that it lacks are merged where they occur.
LEXICON_WORDS = 65_536
#: Documents whose ids are held at once.
ROWS = 500


def _count_words(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    cutter = word_cutter(WordCutter, definition)
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            counts.update(cutter.cut(text.as_py() or ""))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])


def frequent_words(docs: DataFrame, definition: str, text_col: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ties in word order."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    counts = docs.select(text_col).mapInArrow(lambda b: _count_words(b, shared.value), "word string, n bigint")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


@cache
def _encoder(definition: str, lexicon: bytes) -> TextEncoder:
    cutter, known = word_cutter(WordCutter, definition), WordTransducer(lexicon)

    def look_up(word: str) -> list[int]:
        ids = known.find(word)
        return cutter.merge(word) if ids is None else ids

    return TextEncoder(cutter, look_up)


def _encode(batches: Iterator[pa.RecordBatch], at: int, definition: str, lexicon: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition, lexicon)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            ids = [encoder.encode(t.as_py()) for t in rows.column(at)]
            ends = np.cumsum([0, *(len(x) // 2 for x in ids)])
            values = np.frombuffer(b"".join(ids), "<u2").astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "token_ids"])


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, as the tokenizer itself gives them.

    ``definition`` is the tokenizer's JSON text. The lexicon holds the most frequent words of
    these very documents, so a first pass counts all words. A null or empty text has no ids;
    special tokens that stand in a text get their own id. Repeated rows are encoded one by
    one, no documents give no rows, and a column called ``token_ids`` is replaced.
    """
    cutter = word_cutter(WordCutter, definition)
    lexicon = compile_words({w: cutter.merge(w) for w in frequent_words(docs, definition, text_col, lexicon_words)})
    shared = docs.sparkSession.sparkContext.broadcast((definition, lexicon))
    rows = docs.select(*without(docs, "token_ids"))
    at = rows.columns.index(text_col)
    schema = StructType([*rows.schema, StructField("token_ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(lambda batches: _encode(batches, at, *shared.value), schema)


def _decode(batches: Iterator[pa.RecordBatch], at: int, tokens: list[str]) -> Iterator[pa.RecordBatch]:
    table = pa.array(tokens)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            ids = rows.column(at)
            ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pc.binary_join(words, " ")], names=[*rows.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids, special tokens included; null gives an empty text.

    Tokens are joined by a space, as for every tokenizer whose file names no decoder.
    """
    tokenizer = word_cutter(WordCutter, definition).tokenizer
    if tokenizer.decoder is not None:
        raise ValueError("this tokenizer has a decoder of its own")
    shared = encoded.sparkSession.sparkContext.broadcast([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    rows = encoded.select(*without(encoded, "decoded"))
    at = rows.columns.index(ids_col)
    schema = StructType([*rows.schema, StructField("decoded", StringType())])
    return rows.mapInArrow(lambda batches: _decode(batches, at, shared.value), schema)


def corpus_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Per document: number of tokens, and hashes of its ids and of the text decoded from them."""
    definition = tokenizer_file("word_bpe_49k.json")
    encoded = encode_texts(read_documents(spark, path).select("doc_id", "text"), definition)
    decoded = decode_ids(encoded.select("doc_id", "token_ids"), definition)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
