"""Boosted trees: all rows learn, and the packed counts give the splits that a plain search finds."""

import numpy as np
import pytest

from salescope.operators import boosted_trees as bt


def _rows(size: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers and the forty indicators of a category; the label depends on all of them."""
    chance = np.random.default_rng(3)
    numbers, kind = chance.normal(size=(size, 2)).round(1), chance.integers(0, 40, size)
    return np.column_stack([numbers, np.eye(40)[kind]]), numbers[:, 0] + (kind == 7) * 2 + chance.normal(0, 0.1, size)


def _fitted(spark, rows, label, **params) -> bt.BoostedTrees:
    data = [(i, float(y), x.tolist()) for i, (x, y) in enumerate(zip(rows, label, strict=True))]
    return bt.BoostedTrees.fit(spark.createDataFrame(data, "id bigint, label double, features array<double>"), bt.TreeParams(**params))


def _grower(rows: np.ndarray) -> bt._Grower:
    cuts = [bt._cut_points(column, np.ones(len(column)), 64) for column in rows.T]
    wide = [np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True) if len(c) > 1]
    narrow = [column > c[0] for c, column in zip(cuts, rows.T, strict=True) if len(c) == 1]
    return bt._Grower(np.column_stack([np.packbits(np.column_stack(narrow), axis=1), *wide]).astype(np.uint8), cuts, bt.TreeParams())


def test_indicators_of_a_category_are_counted_in_one_pass():
    rows, _ = _rows()
    assert len(_grower(rows).patterns) == 3


def test_first_split_is_the_best_one(spark):
    rows, label = _rows()
    model = _fitted(spark, rows, label, trees=1, depth=1, row_fraction=1.1, feature_fraction=1.0, bins=256, rate=1.0)
    error = label - label.mean()

    def gain(left: np.ndarray) -> float:
        return sum(error[side].sum()**2 / (side.sum() + 1) for side in (left, ~left)) - error.sum()**2 / (len(error) + 1)

    best = max(gain(column <= value) for column in rows.T for value in np.unique(column)[:-1])
    left = rows[:, model.feature[0, 0]] <= model.threshold[0, 0]
    assert model.gain[0, 0] == pytest.approx(best) == pytest.approx(gain(left))
    assert model.leaf[0] == pytest.approx([error[side].sum() / (side.sum() + 1) for side in (left, ~left)])


def test_sums_over_several_passes(monkeypatch):
    rows, label = _rows()
    error, every, features = label - label.mean(), np.arange(len(label)), np.arange(rows.shape[1])
    at_once = _grower(rows).grow(error, every, features)
    monkeypatch.setattr(bt, "PASS_ROWS", 70)
    for one, other in zip(at_once, _grower(rows).grow(error, every, features), strict=True):
        assert other == pytest.approx(one)


def test_units_are_counted_in_pairs_where_rows_are_many(monkeypatch):
    rows, _ = _rows(40_000)
    grower, chance, width, counted = _grower(rows), np.random.default_rng(5), 2, []
    node, weights = chance.integers(0, width, len(rows)).astype(np.uint32), chance.integers(0, 9, len(rows)).astype(float)
    plain = np.bincount
    monkeypatch.setattr(np, "bincount", lambda *given: counted.append(1) or plain(*given))
    found = dict(grower._counts(np.arange(len(rows)), node, width, weights, [True] * 3))
    monkeypatch.undo()
    assert len(counted) == 2 and sorted(found) == [0, 1, 2]
    for unit, pattern in enumerate(grower.patterns):
        assert found[unit].tolist() == [[weights[(node == n) & (pattern == k)].sum() for k in range(found[unit].shape[1])] for n in range(width)]


def test_predictions_block_by_block(monkeypatch):
    rows, chance = _rows()[0], np.random.default_rng(4)
    feature, leaf = chance.integers(0, rows.shape[1], (5, 7)), chance.normal(size=(5, 8))
    threshold = rows[chance.integers(0, len(rows), (5, 7)), feature]

    def walk(row: np.ndarray, tree: int) -> float:
        node = 0
        while node < 7:
            node = 2 * node + (2 if row[feature[tree, node]] > threshold[tree, node] else 1)
        return leaf[tree, node - 7]

    monkeypatch.setattr(bt, "BLOCK_ROWS", 70)
    found = bt.BoostedTrees(feature, threshold, np.zeros((5, 7)), leaf, 2.0).values(rows)
    assert found == pytest.approx([2 + sum(walk(row, tree) for tree in range(5)) for row in rows])


def test_repeated_rows_and_constant_columns(spark):
    model = _fitted(spark, np.array([[1.0, 5.0]] * 4 + [[2.0, 5.0]] * 4), [1.0] * 4 + [3.0] * 4, trees=60, row_fraction=1.1)
    assert model.values(np.array([[1.0, 5.0], [2.0, 5.0]])) == pytest.approx([1, 3], abs=0.02)
    with pytest.raises(ValueError, match="bins"):
        bt.TreeParams(bins=257)
    with pytest.raises(ValueError, match="no rows"):
        bt.BoostedTrees.fit(spark.createDataFrame([], "id bigint, label double, features array<double>"), bt.TreeParams())
