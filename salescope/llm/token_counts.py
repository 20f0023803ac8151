"""Count the tokens of whole texts without keeping any ids.

Texts of a task are taken in batches of about equal bytes, whatever their number. A long text
is first cut where no token can cross, so that neither it nor a batch needs much memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salescope.llm.frames import read_documents, without
from salescope.llm.tokenizer_words import REMEMBERED, WordCutter, tokenizer_file, word_cutter

#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 20
#: Characters after which a text is cut at the next safe place.
PIECE_CHARS = 1 << 16
#: Token limit of the standard training window.
TOKEN_LIMIT = 512
#: A byte-level tokenizer starts a new word before white space that follows something else, and
#: between a full stop or comma of Chinese and Japanese texts and a letter.
SAFE_PLACE = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[、。，！？])(?=[぀-ヿ㐀-鿿])")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe place after every ``size`` characters, if there is one."""
    start = 0
    while len(text) - start > size:
        place = SAFE_PLACE.search(text, start + size)
        if place is None:
            break
        yield text[start:place.start()]
        start = place.start()
    yield text[start:]


class TokenCounter:
    """Numbers of tokens; those of frequent words stay known between batches."""

    def __init__(self, definition: str):
        self._cutter = word_cutter(WordCutter, definition)
        if self._cutter.tokenizer.normalizer is not None:
            raise ValueError("texts can only be cut safely for a tokenizer that leaves them as they are")
        if any(re.search(r"\s", token) for token in self._cutter.special):
            raise ValueError("a special token with white space could be cut in two")
        self._known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> list[int]:
        words = [self._cutter.cut(piece) for piece in pieces]
        known = self._known
        new = list({word for found in words for word in found if word not in known})
        lengths = dict(zip(new, map(len, self._cutter.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        if len(known) + len(new) <= REMEMBERED:
            known.update(lengths)
            lengths = known
        else:
            lengths = known | lengths
        return [sum(map(lengths.__getitem__, found)) for found in words]


@cache
def _counter(definition: str) -> TokenCounter:
    """One counter for each Python worker, so that words stay known between tasks."""
    return TokenCounter(definition)


def _count(batches: Iterator[pa.RecordBatch], at: int, definition: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition)
    for batch in batches:
        texts, total = batch.column(at), np.zeros(len(batch), np.int64)
        rows, pieces, held = [], [], 0
        for row, text in enumerate(texts):
            for piece in safe_pieces(text.as_py() or ""):
                rows.append(row)
                pieces.append(piece)
                held += len(piece)
                if held >= BATCH_BYTES:
                    np.add.at(total, rows, counter.count(pieces))
                    rows, pieces, held = [], [], 0
        if pieces:
            np.add.at(total, rows, counter.count(pieces))
        size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, size, pa.array(total)], names=[*batch.schema.names, "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``definition`` is the JSON text of a byte-level tokenizer; its special tokens count as one
    where they stand in a text. A null or empty text has no bytes and no tokens. Repeated rows
    are counted one by one, no documents give no rows, and columns with these names are replaced.
    """
    TokenCounter(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(*without(docs, "n_bytes", "n_tokens"))
    at = rows.columns.index(text_col)
    schema = StructType([*rows.schema, StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(lambda batches: _count(batches, at, shared.value), schema)


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than one training window."""
    counted = count_tokens(read_documents(spark, path).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
