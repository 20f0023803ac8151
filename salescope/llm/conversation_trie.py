"""The tree of common beginnings of conversations.

Conversations that start with the same turns share the nodes of these turns, so that a training or
serving job needs to process each shared beginning once. The tree tells how much that saves below
every node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.frames import saved
from salescope.llm.tree_contraction import subtree_sums

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _pair(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` in its conversation, the ``node`` that it leads to and the one before.

    A node is 128 bits: the exclusive or of hashes of each turn and its place. Conversations are
    dealt out in ordered pieces, so a very long one spans many tasks; small tables of the pieces'
    totals tell what came before each.
    """
    turn = F.col("turn").asc_nulls_first()
    rows = saved(turns.repartitionByRange("conv_id", turn, "code_a", "code_b").withColumn("piece", F.spark_partition_id()))
    piece = ["conv_id", "piece"]
    so_far = Window.partitionBy(*piece).orderBy(turn, "code_a", "code_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    skipped = rows.groupBy(*piece).count().select(*piece, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("skipped"))
    placed = saved(rows.withColumn("at", F.row_number().over(so_far)).join(skipped, piece).withColumn("depth", F.col("at") + F.col("skipped"))
                   .withColumns({"a": F.xxhash64("depth", "code_a"), "b": F.xxhash64("code_b", "depth")}).drop("at", "skipped"))
    before = placed.groupBy(*piece).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        *piece, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"))
    in_order = Window.partitionBy(*piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = placed.withColumns({f"to_{c}": F.bit_xor(c).over(in_order) for c in "ab"}).join(before, piece)
    to = [F.col(f"to_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"]
    return full.select("conv_id", "depth", "words", _pair(*to).alias("node"),
                       _pair(*(t.bitwiseXOR(F.col(c)) for t, c in zip(to, "ab", strict=True))).alias("parent"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the ids of each node, for rows sorted by node and id; a node may give several."""
    for batch in batches:
        a, b, ids = (batch.column(k).to_numpy() for k in range(3))
        start = np.flatnonzero(np.concatenate(([len(ids) > 0], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(ids)])
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, start[1:])] if len(start) else []
        yield pa.RecordBatch.from_arrays([pa.array(a[start]), pa.array(b[start]), pa.array(ids[start]), pa.array(texts, pa.string())],
                                         names=["a", "b", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts joined by commas; only the running hash is held."""
    node, running = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
            if (a, b) == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                out.append((*node, running.hexdigest()))
            node, running = (a, b), hashlib.sha256(ids.encode())
        yield _digests(out)
    if node is not None:
        yield _digests([(*node, running.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], names=["a", "b", "digest"])


def _ends(last: DataFrame) -> DataFrame:
    """``node`` and a hash of the ids of all conversations that end there, in order.

    The ids of a node are first joined in many tasks; one task then hashes these few long texts.
    """
    ids = last.select("node.a", "node.b", "conv_id")
    texts = (ids.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
             .mapInArrow(_join_ids, "a bigint, b bigint, first bigint, ids string"))
    digests = (texts.repartition("a", "b").sortWithinPartitions("a", "b", "first")
               .mapInArrow(_digest, "a bigint, b bigint, digest string"))
    return digests.select(_pair(F.col("a"), F.col("b")).alias("node"), F.col("digest").alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name ids
    (``conv_id``) of which some have no turns. A node of depth d stands for the first d turns of all
    conversations that share them; the root has depth 0 and all conversations. Columns:

    * ``conv_id``, the smallest of its conversations, which with ``depth`` names the node, and
      ``parent_conv_id``, that of the node above (null for the root);
    * ``n_convs`` and ``n_children``; ``n_leaves``, the childless nodes at or below it;
    * ``saved_tokens``: words that need no second processing if every turn at or below the node is
      processed once instead of once for each conversation;
    * ``ends_sha256``: SHA-256 of the ids that end here, ascending and joined by commas.

    A null role or text is empty. Turns go by number, null first; equal numbers in a fixed order,
    and a repeated row is a turn of its own. Rows without ``conv_id`` take no part; without any
    conversation there is no node. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("code_a"),
        F.xxhash64(F.lit(1), text, role).alias("code_b"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    paths = saved(_paths(known))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        last = every.join(last, "conv_id", "full")
    last = saved(last.select("conv_id", F.coalesce("node", _root()).alias("node")))
    root = last.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs",
        F.lit(0).alias("words"))
    nodes = saved(paths.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                            F.count("*").alias("n_convs"), F.min("words").alias("words")).unionByName(root))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    full = saved(nodes.join(children, "node", "left").fillna(0, ["n_children", "alone"]))

    # Below a node of a single conversation there is one chain with one end and nothing to save,
    # so such chains are raked as a whole, and the rounds run over shared nodes.
    shared = full.where("n_convs > 1 OR parent IS NULL").select(
        "node", "parent", "depth", F.when(F.col("n_children") == 0, 1).otherwise(F.col("alone")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (full.join(above, "parent", "left").join(subtree_sums(shared, "n_leaves", "saved_tokens"), "node", "left")
            .join(_ends(last), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
