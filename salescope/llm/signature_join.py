"""Join documents whose word sequences overlap, exactly, by means of signature trees.

Two documents link if their sets of word shingles have a Jaccard similarity of at least a
given percentage. Equal sets are one document from the start. Documents can only link if they
share one of their rarest shingles, so they meet in groups by such shingles. In each group a
tree of signatures (bitmaps of the shingles below a node, and the range of their numbers)
tells which documents could overlap enough; only for these are the whole sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.frames import read_documents, rows_near_ids, saved
from salescope.llm.text_blocks import TextBlock, mix, shingles, text_blocks

#: Words whose frequency tells which shingles are rare; all others count as rare.
KNOWN_WORDS = 65_536
SIGNATURE_BITS = 2048
LEAF = 32
#: Documents in one block of a large group. No more than two blocks are compared in one piece.
GROUP_ROWS = 4096
#: Groups of a document that tell whether another one met it earlier, and those of them in which
#: documents are first tied together.
FIRST_GROUPS = 8
TYING_GROUPS = 3


def _word_codes(block: TextBlock) -> tuple:
    block = block.lowered()
    words = block.words()
    return words, block.codes(words.start, words.end)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [_word_codes(block)[1] for block in text_blocks(batch.column(0))]
        word, n = np.unique(np.concatenate(codes or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def frequent_words(docs: DataFrame, size: int = KNOWN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the most frequent words in order, and the logarithm of their count.

    A table of how many words have each count tells above which count there are at most ``size``."""
    counts = saved(docs.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    steps = F.floor(64 * F.log2("n"))
    widths = sorted(counts.groupBy(steps.alias("step")).count().collect(), reverse=True)
    above = [row["step"] for row, total in zip(widths, np.cumsum([row["count"] for row in widths]), strict=True) if total <= size]
    top = counts.where(steps >= (above[-1] if above else 1 << 20)).toPandas()
    code = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(code)
    # whole steps, so that rounding can't order shingles differently elsewhere
    return code[order], np.round(8 * np.log2(top["n"].to_numpy(np.int64)[order])).astype(np.int32)


def shingle_sets(block: TextBlock, width: int, known: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text in code order, and how frequent their words are.

    A text with fewer than ``width`` words has one shingle, its whole sequence.
    """
    words, codes = _word_codes(block)
    shingle, at = shingles(codes, words, width)
    weight = np.zeros(len(shingle), np.int32)
    if known is not None and len(known[0]):
        place = np.minimum(np.searchsorted(known[0], codes), len(known[0]) - 1)
        own = np.where(known[0][place] == codes, known[1][place], 0).astype(np.int32)
        weight = sum(own[at + k] for k in range(width)) if len(at) else weight
    first = np.searchsorted(at, words.first)
    for row, count in enumerate(words.per_row):
        if 0 < count < width:
            whole = np.zeros(1, np.uint64)
            for code in codes[words.first[row]:words.first[row + 1]]:
                whole = mix(whole * np.uint64(31) + code)
            yield whole + np.uint64(count), np.zeros(1, np.int32)
        else:
            found, where = np.unique(shingle[first[row]:first[row + 1]], return_index=True)
            yield found, weight[first[row]:first[row + 1]][where]


def signature(found: np.ndarray) -> bytes:
    bits = np.zeros(SIGNATURE_BITS, bool)
    bits[(found >> np.uint64(40)) % np.uint64(SIGNATURE_BITS)] = True
    return np.packbits(bits).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, known: tuple) -> Iterator[pa.RecordBatch]:
    """For each text: number of shingles, a code of the whole set, its rarest ones, signature."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            size, set_a, set_b, rare, bits = [], [], [], [], []
            for found, weight in shingle_sets(block, width, known):
                # of two sets that overlap enough, each has one of these in common with the other
                least = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                size.append(len(found))
                set_a.append(found.sum(dtype=np.uint64))
                set_b.append(mix(found).sum(dtype=np.uint64))
                rare.append(found[np.argsort(weight, kind="stable")[:least]].view(np.int64))
                bits.append(signature(found))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), pa.array(np.concatenate(rare)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.offset, len(block)), pa.array(size, pa.int64()), *(pa.array(np.array(s, np.uint64).view(np.int64)) for s in (set_a, set_b)),
                 lists, pa.array(bits, pa.binary())], names=["id", "n", "set_a", "set_b", "rare", "bits"])


def _can_overlap(shared: np.ndarray, extra: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may link that have ``shared`` signature bits in common.

    ``extra`` is by how many a set exceeds its own bits. Each bit that the other set lacks stands
    for a shingle that it lacks, so at most ``shared + extra`` shingles are in both.
    """
    most = np.minimum(shared + extra, np.minimum(size_a, size_b))
    return (100 + percent) * most >= percent * (size_a + size_b)


class SignatureTree:
    """Documents of one group in leaves of similar size, under nodes of combined signatures."""

    def __init__(self, size: np.ndarray, part: np.ndarray, bits: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((part, size))
        self.size, self.part, self.bits = size[self.order], part[self.order], bits[self.order]
        self.extra = self.size - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        at = np.arange(0, len(size), LEAF)
        level = (np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.size, at), np.maximum.reduceat(self.size, at),
                 np.maximum.reduceat(self.extra, at), np.minimum.reduceat(self.part, at), np.maximum.reduceat(self.part, at))
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), 8)
            level = tuple(f.reduceat(x, at) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), level, strict=True))
            self.levels.append(level)

    def _worth(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Node pairs below which some documents may link and aren't in one part already."""
        bits, low, high, extra, first, last = self.levels[depth]
        shared = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(extra[a], extra[b]), np.minimum(high[a], high[b]))
        one_part = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
        return ((100 + self.percent) * most >= self.percent * (low[a] + low[b])) & ~one_part

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of documents in different parts that may link, leaf pair by leaf pair."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            stay = self._worth(depth, a, b)
            a, b = a[stay], b[stay]
            if depth:
                below = len(self.levels[depth - 1][0])
                a, b = (np.repeat(a, 64) * 8 + np.tile(np.repeat(np.arange(8), 8), len(a)), np.repeat(b, 64) * 8 + np.tile(np.arange(8), 8 * len(b)))
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        for one, other in zip(a, b, strict=True):
            x, y = (np.arange(k * LEAF, min((k + 1) * LEAF, len(self.size))) for k in (one, other))
            x, y = np.repeat(x, len(y)), np.tile(y, len(x))
            apart = (x < y) & (self.part[x] != self.part[y])
            x, y = x[apart], y[apart]
            shared = np.bitwise_count(self.bits[x] & self.bits[y]).sum(1, dtype=np.int64)
            good = _can_overlap(shared, np.minimum(self.extra[x], self.extra[y]), self.size[x], self.size[y], self.percent)
            yield self.order[x[good]], self.order[y[good]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows into tables that each hold whole groups."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        group = rows.column("group").to_numpy()
        cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest is not None and len(rest):
        yield rest


class _Closest:
    """The most similar partner of each document in one group, by their signatures."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.score, self.partner = np.zeros(len(bits)), np.full(len(bits), -1)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        shared = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64)
        score = shared / np.bitwise_count(self.bits[a] | self.bits[b]).sum(1, dtype=np.int64)
        order = np.argsort(score, kind="stable")  # the last of equal places stays: the highest score
        for one, other in ((a[order], b[order]), (b[order], a[order])):
            best, partner = np.zeros(len(self.score)), np.full(len(self.score), -1)
            best[one], partner[one] = score[order], other
            better = best > self.score
            self.score[better], self.partner[better] = best[better], partner[better]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(self.partner >= 0)
        return found, self.partner[found]


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of ids that may link. Unless ``every`` is set, each document gives its closest partner only.

    Near copies meet in dozens of groups. A pair is left to an earlier group if both name it among
    their first ones; the first group that two documents share always gives the pair.
    """
    for rows in _groups(batches):
        group, ids, size, part, shingle = (rows.column(c).to_numpy() for c in ("group", "id", "n", "part", "shingle"))
        bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        first = rows.column("first").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

        def here(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            earlier = np.zeros(len(a), bool)
            for k in range(first.shape[1]):
                own = first[a, k]
                earlier |= (own < shingle[a]) & (first[b] == own[:, None]).any(1)
            return ~earlier

        edge = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
        count = np.diff(edge)
        two = edge[:-1][count == 2]
        shared = np.bitwise_count(bits[two] & bits[two + 1]).sum(1, dtype=np.int64)
        extra = np.minimum(*(size[x] - np.bitwise_count(bits[x]).sum(1, dtype=np.int64) for x in (two, two + 1)))
        two = two[_can_overlap(shared, extra, size[two], size[two + 1], percent) & (part[two] != part[two + 1])]
        two = two[here(two, two + 1)]
        found = [(ids[two], ids[two + 1])]
        for start, end in zip(edge[:-1][count > 2], edge[1:][count > 2], strict=True):
            closest = _Closest(bits[start:end])
            for a, b in SignatureTree(size[start:end], part[start:end], bits[start:end], percent).pairs():
                if every:
                    stay = here(start + a, start + b)
                    found.append((ids[start + a[stay]], ids[start + b[stay]]))
                elif len(a):
                    closest.add(a, b)
            if not every:
                a, b = closest.pairs()
                found.append((ids[start + a], ids[start + b]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], width: int, every: int) -> Iterator[pa.RecordBatch]:
    """The size of each text's set, and those of its shingles whose code ``every`` divides."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            whole = [found for found, _ in shingle_sets(block, width)]
            part = [found[found % np.uint64(every) == 0].view(np.int64) for found in whole]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, part)]), pa.int32()), pa.array(np.concatenate(part)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.offset, len(block)), pa.array(list(map(len, whole)), pa.int64()), lists],
                                             names=["id", "n", "shingles"])


def _links(docs: DataFrame, pairs: DataFrame, width: int, percent: int, every: int = 1) -> DataFrame:
    """The pairs that can still link after comparing every so many of their shingles.

    A shingle of one set that the other lacks is missing from the overlap, whichever are
    compared; so a part of the sets rules out most pairs, and the whole sets decide.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(rows_near_ids(docs, wanted).mapInArrow(lambda b: _sets(b, width, every), "id bigint, n bigint, shingles array<bigint>"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    most = F.least(F.col("n_a") - F.size("x") + shared, F.col("n_b") - F.size("y") + shared)
    return saved(both.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _paired_blocks(parts: DataFrame, rows: int) -> DataFrame:
    """Deal the members of each ``group`` into pieces where all members of different parts meet.

    The largest part and the rest are each cut into blocks of about ``rows`` members. A piece
    holds a block of the rest with one of the largest part or with another of the rest, so its
    size doesn't grow with the group. Groups of a single part are left out.
    """
    sizes = (parts.groupBy("group", "part").count().groupBy("group")
             .agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.max("count").alias("n_main"),
                  F.sum("count").alias("n"), F.count("*").alias("parts")).where("parts > 1"))
    blocks = sizes.select("group", "main", F.ceil(F.col("n_main") / rows).alias("m"), F.ceil((F.col("n") - F.col("n_main")) / rows).alias("k"))
    dealt = parts.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("part") == F.col("main"), F.col("m")).otherwise(F.col("k"))))
    with_rest = F.expr("transform(sequence(0L, k - 1), j -> own * k + j)")
    with_main = F.expr("transform(sequence(0L, m - 1), i -> i * k + own)")
    among_rest = F.expr("transform(filter(sequence(0L, k - 1), j -> j <> own), j -> (m + least(j, own)) * k + greatest(j, own))")
    piece = F.when(F.col("part") == F.col("main"), with_rest).otherwise(F.concat(with_main, among_rest))
    return dealt.select("group", "id", "part", F.explode(piece).alias("piece"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words, A-Z lower-cased) and
    ``component_id``, the smallest id that can be reached over links. A link joins two texts
    whose shingle sets have at least ``percent`` per cent of their union in common. No link
    between different texts is lost; copies are one text and need no links.

    A null, empty or blank text has no shingles and links with nothing, not even its like.
    Rows without an id belong to no component. Texts that share an id count as linked. Other
    columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    shared_words = rows.sparkSession.sparkContext.broadcast(frequent_words(rows))
    described = rows.mapInArrow(lambda b: _describe(b, width, percent, shared_words.value),
                                "id bigint, n bigint, set_a bigint, set_b bigint, rare array<bigint>, bits binary")
    same = ["n", "set_a", "set_b"]
    own = saved(described.select("id", *same))
    texts = own.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("first"))
    kinds = saved(described.join(texts.select(F.col("first").alias("id"), *same), ["id", *same]).dropDuplicates(["id", *same])
                  .select("id", "n", "rare", "bits"))

    # dealt out once; counting and keeping the members that aren't alone both use it
    rare = kinds.select("id", F.explode("rare").alias("group")).repartition("group")
    counts = (rare.groupBy("group").agg(F.count("*").alias("members"), F.min("id").alias("least"), F.expr("bit_xor(xxhash64(id))").alias("who"))
              .where("members > 1"))
    # near copies share most of their shingles; one group for each set of members is enough
    groups = counts.groupBy("members", "least", "who").agg(F.min("group").alias("group")).drop("who")
    met = saved(rare.join(groups, "group"))
    # near copies have mostly the same groups, and so mostly the same first ones
    own_first = F.slice(F.concat(F.sort_array(F.collect_list("group")), F.array_repeat(F.lit(2**63 - 1), FIRST_GROUPS)), 1, FIRST_GROUPS)
    signatures = saved(kinds.select("id", "n", "bits").join(met.groupBy("id").agg(own_first.alias("first")), "id"))

    def candidates(members: DataFrame, every: bool) -> DataFrame:
        """Bring the members of each group, or of each piece of a large one, together."""
        sorted_groups = (members.join(signatures, "id")
                         .select(F.xxhash64("group", "piece").alias("group"), "id", "n", "part", "bits", "first", F.col("group").alias("shingle"))
                         .repartition("group").sortWithinPartitions("group"))
        return saved(sorted_groups.mapInArrow(lambda b: _candidates(b, percent, every), "a bigint, b bigint").where("a <> b").distinct())

    def verified(pairs: DataFrame) -> DataFrame:
        return _links(rows, _links(rows, pairs, width, percent, every=8), width, percent)

    # First tie each document to its closest partner in a few groups. Large groups are dealt out in
    # pieces, and each piece gets the group's least member, so that the pieces hang together.
    pieces = F.ceil(F.col("members") / GROUP_ROWS)
    everywhere = F.sequence(F.lit(0).cast("bigint"), pieces - 1)
    own_piece = F.array(F.pmod(F.xxhash64("id"), pieces))
    few = met.join(signatures.select("id", F.explode(F.slice("first", 1, TYING_GROUPS)).alias("group")), ["id", "group"])
    dealt = few.withColumn("piece", F.explode(F.when(F.col("id") == F.col("least"), everywhere).otherwise(own_piece)))
    links = verified(candidates(dealt.withColumn("part", F.col("id")), every=False))
    tied = connected_components(links)

    # Then compare what is still apart.
    parts = (met.join(tied.withColumnRenamed("node", "id"), "id", "left")
             .select("group", "id", F.coalesce("component", "id").alias("part")))
    more = verified(candidates(_paired_blocks(parts, GROUP_ROWS), every=True))

    linked = connected_components(tied.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    final = (texts.join(linked, F.col("first") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first").alias("component")))
    empty = own.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component"))
    grouped = own.where("n > 0 AND id IS NOT NULL").join(final, same).select("id", "n", "component").union(empty)
    return grouped.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Documents grouped by texts that share nine tenths of their three-word sequences."""
    return similar_documents(read_documents(spark, path), width=3, percent=90)
