"""Find licence notices with a positional index of their rarest words.

Each notice is known by a few of its own words that are rarest in the corpus. Where one of
them stands in a file, it says where the whole notice would have to begin; the other words
are then compared in place, and the notice's key phrase must stand there word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salescope.llm.frames import read_documents, without
from salescope.llm.text_blocks import TextBlock, Words, text_blocks

#: Phrases that alone tell the licence.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wording of licence notices: label, mandatory key phrase, words of the notice.
NOTICES = [
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy "
     "of this software and associated documentation files"),
    ("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "redistribute it and or modify it under the terms of the gnu general public license "
     "as published by the free software foundation"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or "
     "without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
]
#: Rare words by which each notice is looked up.
INDEXED_WORDS = 4
#: Share of a notice's words that must stand in their places.
MIN_SHARE = 0.6

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

VOCABULARY = sorted({w for text in [*PHRASES, *(k for _, k, _ in NOTICES), *(t for _, _, t in NOTICES)] for w in text.split()})
TERM = {word: at for at, word in enumerate(VOCABULARY)}


def _vocabulary_codes() -> tuple[np.ndarray, np.ndarray]:
    block = next(text_blocks(pa.array([" ".join(VOCABULARY)])))
    words = block.words(SEPARATORS)
    codes = block.codes(words.start, words.end)
    order = np.argsort(codes)
    return codes[order], order


def licence_terms(block: TextBlock, known: tuple[np.ndarray, np.ndarray]) -> tuple[Words, np.ndarray]:
    """All words of a block, and for each its place in ``VOCABULARY`` or -1."""
    block = block.lowered()
    words = block.words(SEPARATORS)
    codes, order = known
    own = block.codes(words.start, words.end)
    at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
    return words, np.where(codes[at] == own, order[at], -1)


def _count_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _vocabulary_codes()
    for batch in batches:
        files = np.zeros(len(VOCABULARY), np.int64)
        for block in text_blocks(batch.column(0)):
            words, term = licence_terms(block, known)
            hit = term >= 0
            pairs = np.unique(words.row[hit] * len(VOCABULARY) + term[hit])
            files += np.bincount(pairs % len(VOCABULARY), minlength=len(files))
        yield pa.RecordBatch.from_arrays([pa.array(VOCABULARY), pa.array(files)], names=["word", "files"])


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of each licence word over all documents."""
    counts = docs.select(text_col).mapInArrow(_count_files, "word string, files bigint").groupBy("word").agg(F.sum("files").alias("files"))
    files = {row.word: row.files for row in counts.collect()}  # one row for each word of the vocabulary
    most = max(files.values(), default=0)
    return {w: math.log((1 + most) / (1 + files.get(w, 0))) for w in VOCABULARY}


@dataclass
class Phrase:
    """Terms that must stand side by side, found from the rarest of them."""

    terms: np.ndarray
    anchor: int

    @classmethod
    def of(cls, text: str, rarity: dict[str, float]) -> Phrase:
        words = text.split()
        return cls(np.array([TERM[w] for w in words]), max(range(len(words)), key=lambda k: rarity[words[k]]))

    def places(self, words: Words, term: np.ndarray) -> np.ndarray:
        start = np.flatnonzero(term == self.terms[self.anchor]) - self.anchor
        start = start[(start >= 0) & (start + len(self.terms) <= len(term))]
        for k, wanted in enumerate(self.terms):
            start = start[term[start + k] == wanted]
        return start[words.row[start] == words.row[start + len(self.terms) - 1]]


def _notice_places(text: str, key: Phrase, rarity: dict[str, float], words: Words, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key phrases that belong to a notice, and the share of its words found in place."""
    wanted = np.array([TERM[w] for w in text.split()])
    rare = sorted(range(len(wanted)), key=lambda k: -rarity[VOCABULARY[wanted[k]]])[:INDEXED_WORDS]
    keys = key.places(words, term)
    if not len(keys):
        return keys, np.zeros(0)
    start = np.unique(np.concatenate([np.flatnonzero(term == wanted[k]) - k for k in rare]))
    place = start[:, None] + np.arange(len(wanted))
    # A notice may begin before the file does; the places outside the file just don't match
    near = np.searchsorted(keys, start)
    near = np.minimum(near, len(keys) - 1)
    holds = (keys[near] >= start) & (keys[near] + len(key.terms) <= start + len(wanted))
    start, place, found = start[holds], place[holds], keys[near[holds]]
    inside = (place >= 0) & (place < len(term))
    place = np.where(inside, place, 0)
    share = (inside & (term[place] == wanted) & (words.row[place] == words.row[found][:, None])).mean(1)
    good = share >= MIN_SHARE
    return found[good], share[good]


def scan_block(block: TextBlock, rarity: dict[str, float], known: tuple[np.ndarray, np.ndarray]) -> list[list]:
    """For each text: words, phrase places, first and last of them, labels of both kinds, score."""
    words, term = licence_terms(block, known)
    size = len(block)
    places: list[list[int]] = [[] for _ in range(size)]
    base, labels = [set() for _ in range(size)], [set() for _ in range(size)]
    score = np.zeros(size)
    for text, label in PHRASES.items():
        for at in Phrase.of(text, rarity).places(words, term):
            row = words.row[at]
            places[row].append(int(at - words.first[row]))
            base[row].add(label)
            labels[row].add(label)
            score[row] = 1.0
    for label, key, text in NOTICES:
        found, share = _notice_places(text, Phrase.of(key, rarity), rarity, words, term)
        for at, part in zip(found, share, strict=True):
            row = words.row[at]
            labels[row].add(label)
            score[row] = max(score[row], part)
    return [words.per_row.tolist(), [len(p) for p in places], [min(p, default=None) for p in places], [max(p, default=None) for p in places],
            [",".join(sorted(x)) for x in base], [",".join(sorted(x)) for x in labels], score.tolist()]


RESULT = StructType([*(StructField(n, LongType()) for n in ("n_words", "n_base", "first_word", "last_word")),
                     StructField("base_labels", StringType()), StructField("labels", StringType())]).add("score", "double")


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by the licence notices found in it.

    Adds ``n_words``, ``n_base`` (places of the phrases in ``PHRASES``), ``first_word`` and
    ``last_word`` (their smallest and largest first word, from 0, else null), ``base_labels``
    (of phrases), ``labels`` (of notices too) and ``score``, the largest share of a notice or
    phrase that stands in place. Columns of these names are replaced, others stay.

    A null or empty text has no words and no labels. Each repeated row gets the same answer.
    Rarity is measured over all documents in a pass of its own.
    """
    rarity = word_rarity(docs, text_col)
    rows = docs.select(*without(docs, *RESULT.names))
    at = rows.columns.index(text_col)
    schema = StructType([*(f for f in rows.schema if f.name != text_col), *RESULT])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary_codes()
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                own = [c for k, c in enumerate(batch.slice(block.offset, len(block)).columns) if k != at]
                found = [pa.array(c, kind) for c, kind in zip(scan_block(block, rarity, known), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*own, *found], names=schema.names)

    return rows.mapInArrow(scan, schema)


def licence_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licences(read_documents(spark, path).select("doc_id", "text"))
