"""Exact quantiles from counted bounds equal numpy's interpolated quantiles."""

import numpy as np
import pytest

from salescope.operators import stats
from salescope.operators.stats import exact_column_quantiles


@pytest.mark.parametrize("few,accuracy", [(5_000, 10_000), (3, 20)])
def test_exact_quantiles_match_numpy(spark, monkeypatch, few, accuracy):
    monkeypatch.setattr(stats, "FEW", few)
    monkeypatch.setattr(stats, "ACCURACY", accuracy)
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(100, 30, 3000).round(2), np.full(500, 42.0), [1e9, -1e9]])
    rows = [(float(v),) for v in values] + [(None,)] * 10
    df = spark.createDataFrame(rows, "v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_column_quantiles(df, ["v"], probs)["v"]
    want = [float(np.quantile(values, p)) for p in probs]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_exact_quantiles_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_column_quantiles(empty, ["v"], [0.5]) == {"v": [None]}
    one = spark.createDataFrame([(3.5, 1), (None, 2)], "v double, w int")
    assert exact_column_quantiles(one, ["v", "w"], [0.25, 0.5]) == {"v": [3.5, 3.5], "w": [1.25, 1.5]}


def test_exact_quantiles_of_two_large_ties(spark, monkeypatch):
    # the median lies halfway between two values that fill the column
    monkeypatch.setattr(stats, "FEW", 3)
    df = spark.createDataFrame([(1.0 if k < 500 else 2.0,) for k in range(1000)], "v double")
    assert exact_column_quantiles(df, ["v"], [0.25, 0.5, 0.75]) == {"v": [1.0, 1.5, 2.0]}
