"""Score texts with a language model learnt from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.context_tree import DEPTH, ContextTree, at_depth, text_events
from salescope.llm.frames import read_documents, saved
from salescope.llm.text_blocks import text_blocks

#: Contexts of up to so many bytes form one small tree, of at most 65,793 contexts. Those that
#: continue them form its branches, which are built apart.
SHARED_DEPTH = 2
#: Events whose branches are built together.
BRANCH_EVENTS = 1 << 16
#: Most frequent words, whose counts every task holds. The counts of others are joined.
KNOWN_WORDS = 1 << 16
#: Most frequent bytes after their contexts, whose chances every task holds. Those of others are joined.
KNOWN_EVENTS = 1 << 19
BLOCK_BYTES = 4 << 20
#: Bits of a 64-bit number that an event of ``DEPTH`` bytes and one more leaves free.
TEXT_BITS = 64 - 8 * (DEPTH + 1)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    code, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return code, np.bincount(where, np.concatenate([n for _, n in parts]), len(code)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and each byte after its context, occurs in a batch: in training (``n``) and at all.

    Words of texts that are held out aren't counted."""
    for batch in batches:
        for held_out in (False, True):
            texts = batch.filter(pc.equal(batch.column(0), held_out)).column(1)
            found_words, found_events = [], []
            for block in text_blocks(texts, BLOCK_BYTES):
                block = block.lowered()
                words = block.words()
                if not held_out:
                    found_words.append(np.unique(block.codes(words.start, words.end), return_counts=True))
                found_events.append(np.unique(text_events(block, words)[0], return_counts=True))
            for is_word, found in ((True, found_words), (False, found_events)):
                if found:
                    code, n = _merged(found)
                    yield pa.RecordBatch.from_arrays([pa.array([is_word] * len(code)), pa.array(code.view(np.int64)), pa.array(n * (not held_out)), pa.array(n)],
                                                     names=["is_word", "code", "n", "seen"])


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Events in order with their counts, cut where the first bytes of the context change."""
    kept: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        kept = [np.concatenate((old, new.to_numpy())) for old, new in zip(kept, batch.columns, strict=True)]
        if len(kept[0]) >= BRANCH_EVENTS:
            branch = kept[0] >> 8 * (DEPTH - SHARED_DEPTH)
            cut = np.searchsorted(branch, branch[-1])
            if cut:
                yield kept[0][:cut].view(np.uint64), kept[1][:cut], kept[2][:cut]
                kept = [x[cut:] for x in kept]
    if len(kept[0]):
        yield kept[0].view(np.uint64), kept[1], kept[2]


def _part(event: np.ndarray, n: np.ndarray, depths: range) -> tuple[np.ndarray, np.ndarray]:
    """The events that occur in training, at several depths."""
    event, n = event[n > 0], n[n > 0]
    return np.concatenate([at_depth(event, d) for d in depths]), np.tile(n, len(depths))


def _branch_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for event, n, _ in _branches(batches):
        if n.any():
            node, length = ContextTree(*_part(event, n, range(SHARED_DEPTH + 1, DEPTH + 1))).branch_lengths
            node, where = np.unique(node, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(np.bincount(where, length))], names=["node", "length"])


def _chances(batches: Iterator[pa.RecordBatch], above: ContextTree) -> Iterator[pa.RecordBatch]:
    for event, n, seen in _branches(batches):
        tree = ContextTree(*_part(event, n, range(SHARED_DEPTH + 1, DEPTH + 1)), above)
        yield pa.RecordBatch.from_arrays([pa.array(event.view(np.int64)), pa.array(seen), pa.array(tree.log_probability(event))], names=["code", "n", "value"])


def _fetched(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of a small table, without a Python object for each."""
    code, value = (column.to_numpy() for column in table.toArrow().columns)
    return code.view(np.uint64), value


def _event_chances(counts: DataFrame) -> DataFrame:
    """The log-probability of every byte after its context (``value``), by the tree of all contexts in training."""
    start = F.shiftright("code", 8 * (DEPTH - SHARED_DEPTH))
    events = saved(counts.withColumn("start", start).repartition("start").sortWithinPartitions("code").select("code", "n", "seen"))
    lengths = events.mapInArrow(_branch_lengths, "node bigint, length double").groupBy("node").agg(F.sum("length")).orderBy("node")
    symbol = F.col("code").bitwiseAND(F.lit(0xFF))
    short = F.shiftleft(F.shiftright("code", 8 * (DEPTH + 1 - SHARED_DEPTH)), 8 * (DEPTH + 1 - SHARED_DEPTH)) + symbol
    top = events.where("n > 0").groupBy(short).agg(F.sum("n"))
    above = ContextTree(*_part(*_fetched(top), range(SHARED_DEPTH + 1)), below=_fetched(lengths))
    shared = counts.sparkSession.sparkContext.broadcast(above)
    return saved(events.mapInArrow(lambda batches: _chances(batches, shared.value), "code bigint, n bigint, value double"))


def _most_frequent(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in order, and values of the rows with the largest ``n``: at most so many, and all or none of those with equal ``n``."""
    sizes = table.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    chosen = sizes["n"].to_numpy()[np.cumsum(sizes["count"].to_numpy()) <= most]
    code, value = _fetched(table.where(F.col("n") >= int(chosen[-1]) if len(chosen) else F.lit(False)).select("code", "value"))
    order = np.argsort(code)
    return code[order], value[order]


def _looked_up(code: np.ndarray, which: np.ndarray, row: np.ndarray, times: np.ndarray, size: int, known: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """Per text: how many of its codes ``code[which]`` are known, the sum of their values, and all other codes."""
    found, value = np.zeros(len(code), bool), np.zeros(len(code))
    if len(known[0]):
        at = np.minimum(np.searchsorted(known[0], code), len(known[0]) - 1)
        found = known[0][at] == code
        value = np.where(found, known[1][at], 0.0)
    other = np.flatnonzero(~found[which])
    other = other.repeat(times[other])
    other = other[np.argsort(row[other], kind="stable")]
    ends = np.concatenate(([0], np.cumsum(np.bincount(row[other], minlength=size))))
    return [pa.array(np.bincount(row, found[which] * times, size).astype(np.int64)), pa.array(np.bincount(row, value[which] * times, size)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(code[which[other]].view(np.int64)))]


def _grouped(event: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct events, and for each event of a text its place among them, its text and how often it occurs there.

    Events leave ``TEXT_BITS`` free for their text, and plain numbers sort several times faster than with their places."""
    both, times = np.unique(event << np.uint64(TEXT_BITS) | text.astype(np.uint64), return_counts=True)
    code = both >> np.uint64(TEXT_BITS)
    new = np.concatenate((np.ones(min(1, len(code)), bool), code[1:] != code[:-1]))
    return code[new], np.cumsum(new) - 1, (both & np.uint64((1 << TEXT_BITS) - 1)).astype(np.int64), times


def _score(batches: Iterator[pa.RecordBatch], known_words: tuple, known_events: tuple) -> Iterator[pa.RecordBatch]:
    """Per text: tokens, sums over frequent words and events, and the codes of all others."""
    for part in (batch.slice(at, 1 << TEXT_BITS) for batch in batches for at in range(0, batch.num_rows, 1 << TEXT_BITS)):
        for block in text_blocks(part.column(2), BLOCK_BYTES):
            rows, block = part.slice(block.offset, len(block)), block.lowered()
            words = block.words()
            code, which = np.unique(block.codes(words.start, words.end), return_inverse=True)
            frequent, log_count, rare = _looked_up(code, which, words.row, np.ones(len(which), np.int64), len(block), known_words)
            _, score, rare_events = _looked_up(*_grouped(*text_events(block, words)), len(block), known_events)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(words.per_row + 1), score, rare_events, frequent, log_count, rare],
                names=["doc_id", "held_out", "n_tokens", "score", "rare_events", "frequent", "log_count", "rare"])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                known_words: int = KNOWN_WORDS, known_events: int = KNOWN_EVENTS) -> DataFrame:
    """Log-probability of every text under a model of all texts that aren't ``held_out``.

    Texts are lower-cased (A-Z) and taken as words and one end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies, 0.1 added to each count) and ``score``, the
    context tree's log10 probability of the text.

    A null or empty text is an end alone. Repeated rows and ids are scored one by one and all
    count in training. With nothing to learn from, every bit has the same chance. Other
    columns are left out.

    The model knows every word and every context of the training texts. Every task holds the
    most frequent ones; the rest is joined, so ``known_words`` and ``known_events`` change no result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    counts = saved(rows.select("held_out", "text").mapInArrow(_count, "is_word boolean, code bigint, n bigint, seen bigint")
                   .groupBy("is_word", "code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    events = _event_chances(counts.where(~F.col("is_word")).select("code", "n", "seen"))
    words = counts.where("is_word").select("code", "n", F.log10(F.col("n") + 0.1).alias("value"))
    shared = docs.sparkSession.sparkContext.broadcast((_most_frequent(words, known_words), _most_frequent(events, known_events)))

    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    texts = rows.where(~F.col("held_out")).count()
    n_train = total.n + texts
    norm = float(np.log10(n_train + 0.1 * (total.v + (texts > 0) + 1)))
    end = float(np.log10(texts + 0.1))

    scored = saved(rows.mapInArrow(
        lambda batches: _score(batches, *shared.value),
        "doc_id bigint, held_out boolean, n_tokens bigint, score double, rare_events array<bigint>, frequent bigint, log_count double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))

    def joined(codes: str, table: DataFrame, found: str, more: str) -> DataFrame:
        each = scored.select("row", F.explode(codes).alias("code")).join(table.select("code", "value"), "code", "left")
        return each.groupBy("row").agg(F.count("value").alias(found), F.sum(F.coalesce("value", F.log10(F.lit(0.1)))).alias(more))

    return (scored.join(joined("rare", words, "found", "more"), "row", "left").join(joined("rare_events", events, "_", "more_score"), "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("found", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_count") + F.coalesce("more", F.lit(0.0)) + F.lit(end) - F.col("n_tokens") * F.lit(norm)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))


def model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of all documents, learning from nine tenths of them."""
    return score_texts(read_documents(spark, path), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
