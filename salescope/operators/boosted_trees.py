"""Boosted regression trees, each model fitted in one task and applied to any number of rows.

A thousand small trees mean thousands of steps that each wait for the one before. As cluster jobs
they take a good part of a second apiece, however few rows there are; within one task they take
milliseconds. So the cluster finds the bins of each feature and packs the rows into a few dozen bytes
each, and one task per model learns from all of them. The models of a cross-validation run side by
side, and predictions are spread over the cluster.

Trees are grown level by level on binned features for squared error, with shrunken leaf values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values by which a batch describes the distribution of a feature.
STEPS = 1024
#: Most combinations of bins that the features of one unit may have; at least the bins of one feature.
PATTERNS = 256
#: Rows whose errors are added up at once.
PASS_ROWS = 1 << 17
#: Rows that go through all trees together.
BLOCK_ROWS = 1 << 11
#: Rows that are sent down a level together, so that what is known of them stays in the processor's cache.
MOVE_ROWS = 1 << 14
TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, gain array<double>, leaf array<double>, start double"


@dataclass
class TreeParams:
    """Settings of boosted trees; the standard ones are the full price recipe."""

    trees: int = 1000
    depth: int = 6
    rate: float = 0.1
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    seed: int = 9
    bins: int = 64
    shrinkage: float = 1.0

    def __post_init__(self):
        if not 2 <= self.bins <= 256:
            raise ValueError("a feature can have 2 to 256 bins")


def _cut_points(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Places between neighbouring values, at most ``bins - 1`` of them, evenly filled."""
    found, where = np.unique(values, return_inverse=True)
    if len(found) > bins:
        upto = np.cumsum(np.bincount(where, counts, len(found)))
        found = np.unique(found[np.searchsorted(upto, np.rint(np.linspace(0, upto[-1] - 1, bins)), side="right")])
    return (found[1:] + found[:-1]) / 2


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The feature arrays of a batch, one row each."""
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature's values in a batch and how often they occur; many values are given by evenly filled steps."""
    for batch in batches:
        if batch.num_rows:
            found = []
            for column in _matrix(batch).T:
                value, n = np.unique(column, return_counts=True)
                if len(value) > STEPS:
                    upto = np.cumsum(n)
                    at = np.unique(np.searchsorted(upto, np.linspace(0, upto[-1] - 1, STEPS), side="right"))
                    value, n = value[at], np.diff(upto[at], prepend=0)
                found.append((value, n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(found)), pa.int32()), *(pa.array([x[k] for x in found], pa.list_(t)) for k, t in enumerate((pa.float64(), pa.int64())))],
                names=["feature", "value", "n"])


def _merged_cuts(batches: Iterator[pa.RecordBatch], bins: int) -> Iterator[pa.RecordBatch]:
    """Cut points of the features whose summaries lie in this task."""
    parts: dict[int, list] = {}
    for batch in batches:
        for feature, value, n in zip(batch.column(0).to_pylist(), *(batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2)), strict=True):
            parts.setdefault(feature, []).append((value, n))
    cuts = [_cut_points(*(np.concatenate(x) for x in zip(*found, strict=True)), bins) for found in parts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(cuts, pa.list_(pa.float64()))], names=["feature", "cuts"])


def _binned(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows with a byte for each feature that has several cut points, and a bit for each other one."""
    narrow = np.array([len(c) < 2 for c in cuts])
    limit = np.array([c[0] if len(c) else np.inf for c in cuts])[narrow]
    for batch in batches:
        rows = _matrix(batch) if batch.num_rows else np.zeros((0, len(cuts)))
        wide = [np.searchsorted(cuts[k], rows[:, k]).astype(np.uint8) for k in np.flatnonzero(~narrow)]
        packed = np.column_stack([np.packbits(rows[:, narrow] > limit, axis=1), *wide])
        ends = np.arange(len(rows) + 1, dtype=np.int32) * packed.shape[1]
        data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(packed))])
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), data], names=["id", "label", "bins"])


class _Grower:
    """Training rows, packed so that few passes over them count the bins of all features.

    Features whose bins occur in few combinations, such as the indicators of a category, share a
    unit: a row has one pattern in it. Where rows are many, the patterns of two units are counted
    together, and the sums over either give the counts of the other.
    """

    def __init__(self, packed: np.ndarray, cuts: list[np.ndarray], params: TreeParams):
        self.params = params
        narrow = [k for k, c in enumerate(cuts) if len(c) < 2]
        byte = {k: (len(narrow) + 7) // 8 + i for i, k in enumerate(k for k, c in enumerate(cuts) if len(c) > 1)}
        bit = {k: divmod(i, 8) for i, k in enumerate(narrow)}

        def bins(k: int) -> np.ndarray:
            return packed[:, byte[k]] if k in byte else packed[:, bit[k][0]] >> np.uint8(7 - bit[k][1]) & np.uint8(1)

        units: list[tuple[np.ndarray, dict[int, np.ndarray]]] = []  # each row's pattern; each pattern's bin by feature
        for k in sorted((k for k, c in enumerate(cuts) if len(c)), key=lambda k: -len(cuts[k])):
            size, own = len(cuts[k]) + 1, bins(k)
            if units:
                pattern, members = units[-1]
                joint = pattern * np.int64(size) + own
                seen = np.flatnonzero(np.bincount(joint))
                if len(seen) <= PATTERNS:
                    place = np.zeros(seen[-1] + 1, np.uint16)
                    place[seen] = np.arange(len(seen))
                    units[-1] = place[joint], {f: b[seen // size] for f, b in members.items()} | {k: seen % size}
                    continue
            units.append((own.astype(np.uint16), {k: np.arange(size)}))
        self.patterns = np.array([pattern for pattern, _ in units], np.uint8).reshape(len(units), len(packed))
        self.by_row = np.ascontiguousarray(self.patterns.T).ravel()
        self.sizes = [len(next(iter(members.values()))) for _, members in units]
        self.pairs = [self.patterns[u] * np.uint16(self.sizes[u + 1]) + self.patterns[u + 1] for u in range(0, len(units) - 1, 2)]

        # Cut points feature by feature, and at the end one that has all rows on its left.
        start = np.cumsum([0, *map(len, cuts)])
        self.feature = np.append(np.repeat(np.arange(len(cuts)), np.diff(start)), 0)
        self.threshold = np.concatenate([*cuts, [np.inf]])
        self.unit = np.zeros(len(self.feature), np.int64)
        self.left = np.ones((len(self.feature), PATTERNS), bool)
        self.tables, order = [], []
        for u, (_, members) in enumerate(units):
            for k, b in members.items():
                self.unit[start[k]:start[k + 1]] = u
                self.left[start[k]:start[k + 1], :len(b)] = b <= np.arange(len(cuts[k]))[:, None]
            own = np.concatenate([np.arange(start[k], start[k + 1]) for k in members])
            self.tables.append((len(order), len(order) + len(own), self.left[own, :len(b)].T.astype(float)))
            order += own.tolist()
        self.order = np.argsort([*order, len(order)])  # from unit by unit to feature by feature

    def _counts(self, rows: np.ndarray, node: np.ndarray, width: int, weights: np.ndarray, used: list[bool]) -> Iterator[tuple[int, np.ndarray]]:
        """Each unit in use, with the weight of its patterns in each node."""
        def counted(patterns: np.ndarray, *sizes: int) -> np.ndarray:
            place, size = patterns.take(rows), math.prod(sizes)
            return np.bincount(node * size + place if width > 1 else place, weights, width * size).reshape(width, *sizes)

        for u, size in enumerate(self.sizes):
            pair = u - u % 2
            if used[pair:pair + 2] == [True, True] and width * math.prod(self.sizes[pair:pair + 2]) <= len(rows):
                if u == pair:
                    both = counted(self.pairs[u // 2], *self.sizes[u:u + 2])
                yield u, both.sum(2 - u % 2)
            elif used[u]:
                yield u, counted(self.patterns[u], size)

    def _left_sums(self, rows: np.ndarray, node: np.ndarray, width: int, weights: np.ndarray, row: float, used: list[bool]) -> np.ndarray:
        """Rows, and the sum of their errors, left of each cut point of the units in use, in each node."""
        out = np.zeros((2, width, len(self.feature)))
        for at in range(0, max(1, len(node)), PASS_ROWS):
            chosen, nodes = rows[at:at + PASS_ROWS], node[at:at + PASS_ROWS].astype(np.uint32)
            own, sums = weights.take(chosen), np.zeros(out.shape[1:])
            for u, counted in self._counts(chosen, nodes, width, own, used):
                begin, end, table = self.tables[u]
                sums[:, begin:end] = counted @ table
            sums[:, -1] = counted.sum(1) if any(used) else np.bincount(nodes, own, width)
            found = np.rint(sums / row)
            out += found, sums - found * row
        return out.take(self.order, 2)

    def _move(self, node: np.ndarray, cut: np.ndarray, small: np.ndarray, picked: np.ndarray) -> np.ndarray:
        """Send all rows down a level, in place; returns the picked ones that are now in the smaller half of their node."""
        unit, side, units = self.unit[cut], self.left.shape[1], len(self.sizes)
        right = ~self.left[cut]
        turns = (right + 2 * (right == small[:, None])).astype(np.uint8).ravel()  # 1: to the right, 2: to the smaller half
        first, found = np.arange(min(MOVE_ROWS, len(node))) * units, []
        for at in range(0, len(node), MOVE_ROWS):
            own = node[at:at + MOVE_ROWS]
            place = unit.take(own, mode="clip")
            place += first[:len(own)]
            pattern = self.by_row[at * units:].take(place, mode="clip") if units else 0
            np.multiply(own, side, out=place)
            place += pattern
            turn = turns.take(place, mode="clip")
            own += own
            own += turn & 1
            found.append(np.flatnonzero((turn & picked[at:at + MOVE_ROWS]) > 1) + at)
        return np.concatenate(found)

    def grow(self, error: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple:
        """Split features, thresholds and gains in breadth-first order, leaf values, each row's leaf."""
        p = self.params
        # One sum counts rows and adds up their errors as whole numbers; it is exact in a double.
        bits = max(1, min(len(rows), PASS_ROWS)).bit_length()
        row, step = 2.0**(52 - bits), (np.abs(error).max() or 1) / 2.0**(50 - 2 * bits)
        weights = np.rint(error / step) + row
        barred = ~np.isin(self.feature, features)
        used = np.bincount(self.unit[:-1], ~barred[:-1], len(self.sizes)).astype(bool).tolist()
        picked = np.zeros(len(error), np.uint8)
        picked[rows] = 2
        node, nodes = np.zeros(len(error), np.int64), []
        sums = self._left_sums(rows, node[:len(rows)], 1, weights, row, used)
        for level in range(p.depth):
            width = 1 << level
            if level:  # count the smaller half of each split; the other half is the rest
                parents = np.arange(width // 2)
                counted = self._left_sums(chosen, node.take(chosen) >> 1, width // 2, weights, row, used)
                halves = np.empty((2, width // 2, 2, len(self.feature)))
                halves[:, parents, small], halves[:, parents, 1 - small] = counted, sums - counted
                sums = halves.reshape(2, width, -1)
            n_left, error_left = sums[0], sums[1] * step
            n_all, error_all = n_left[:, -1:], error_left[:, -1:]
            n_right = n_all - n_left
            gain = (error_left**2 / (n_left + p.shrinkage) + (error_all - error_left)**2 / (n_right + p.shrinkage)
                    - error_all**2 / (n_all + p.shrinkage))
            gain[(n_left < 1) | (n_right < 1) | barred] = 0
            gain[:, -1] = 1e-12  # no useful split: all rows go left
            cut = gain.argmax(1)
            sizes = np.column_stack([x[np.arange(width), cut] for x in (n_left, n_right)])
            nodes.append((self.feature[cut], self.threshold[cut], np.where(np.isinf(self.threshold[cut]), 0, gain.max(1))))
            small = sizes.argmin(1)
            chosen = self._move(node, cut, small, picked)
        leaf = p.rate * np.bincount(node, np.where(picked, error, 0), 1 << p.depth) / (sizes.ravel() + p.shrinkage)
        return (*(np.concatenate(x) for x in zip(*nodes, strict=True)), leaf, node)


def _learn(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], params: TreeParams) -> Iterator[pa.RecordBatch]:
    """Trees fitted on all rows (id, label, bins) of the task."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy(), np.frombuffer(b"".join(b.column(2).to_pylist()), np.uint8).reshape(b.num_rows, -1))
             for b in batches if b.num_rows]
    ids, label, packed = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    order = np.lexsort((label, ids))
    label, grower, chance = label[order], _Grower(packed[order], cuts, params), np.random.default_rng(params.seed)
    del packed
    start = label.mean()
    error, out = label - start, []
    for tree in range(params.trees):
        picked = np.flatnonzero(chance.random(len(label)) < params.row_fraction)
        features = np.sort(chance.permutation(len(cuts))[:max(1, round(params.feature_fraction * len(cuts)))])
        *nodes, leaf, place = grower.grow(error, picked, features)
        error = error - leaf[place]
        out.append((tree, *(x.tolist() for x in (*nodes, leaf)), start))
    names = ["tree", "feature", "threshold", "gain", "leaf", "start"]
    types = [pa.int32(), pa.list_(pa.int32()), *[pa.list_(pa.float64())] * 3, pa.float64()]
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=names)


@dataclass
class BoostedTrees:
    """Fitted trees: one row of each array for every tree."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray
    start: float

    @classmethod
    def fit(cls, matrix: DataFrame, params: TreeParams) -> BoostedTrees:
        """Learn from all rows of ``id``, ``label`` and ``features`` (numbers, none missing)."""
        rows = matrix.select("id", "label", "features")
        found = (rows.mapInArrow(_summary, "feature int, value array<double>, n array<bigint>").repartition("feature")
                 .mapInArrow(lambda b: _merged_cuts(b, params.bins), "feature int, cuts array<double>").toPandas())
        if found.empty:
            raise ValueError("no rows to learn from")
        cuts = [np.array(c, float) for c in found.sort_values("feature")["cuts"]]
        packed = rows.mapInArrow(lambda b: _binned(b, cuts), "id bigint, label double, bins binary")
        return cls._of(packed.repartition(1).mapInArrow(lambda b: _learn(b, cuts, params), TREE_SCHEMA))

    @classmethod
    def _of(cls, trees: DataFrame) -> BoostedTrees:
        table = trees.toPandas().sort_values("tree")
        return cls(*(np.array(table[c].tolist()) for c in ("feature", "threshold", "gain", "leaf")), float(table["start"].iloc[0]))

    def first(self, trees: int) -> BoostedTrees:
        """The model as it was after so many trees."""
        return BoostedTrees(self.feature[:trees], self.threshold[:trees], self.gain[:trees], self.leaf[:trees], self.start)

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The prediction for each row of features; few rows at a time, so that they stay in the processor's cache."""
        total = np.full(len(rows), self.start)
        for begin in range(0, len(rows), BLOCK_ROWS):
            block, out = rows[begin:begin + BLOCK_ROWS], total[begin:begin + BLOCK_ROWS]
            cells, at = np.ascontiguousarray(block.T).ravel(), np.arange(len(block))
            for feature, threshold, leaf in zip(self.feature * len(block), self.threshold, self.leaf, strict=True):
                node = np.zeros(len(block), np.int64)
                while node[0] < len(feature):  # all leaves are equally deep
                    right = cells.take(feature.take(node) + at) > threshold.take(node)
                    node += node + 1 + right
                out += leaf.take(node - len(feature))
        return total

    def predict(self, features: Column, spark: SparkSession) -> Column:
        """The prediction for a column of feature arrays."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predicted(rows: pd.Series) -> pd.Series:
            return pd.Series(shared.value.values(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

        return predicted(features)

    def importances(self, features: int) -> np.ndarray:
        """Each feature's share of the total split gain."""
        gain = np.bincount(self.feature.ravel(), self.gain.ravel(), features)
        return gain / (gain.sum() or 1)

    def save(self, path: str, spark: SparkSession) -> None:
        rows = [(k, *(x[k].tolist() for x in (self.feature, self.threshold, self.gain, self.leaf)), self.start) for k in range(len(self.leaf))]
        spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> BoostedTrees:
        return cls._of(spark.read.parquet(path))
