"""House profiling and cleaning, checked against brute-force pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from salescope.plans import house_profile as hp
from tests.compare import assert_same_rows


def _houses(folder):
    return pd.read_parquet(os.path.join(folder, "house_sale.parquet"))


def _missing(s: pd.Series) -> pd.Series:
    if s.dtype == object:
        return s.isna() | s.isin(["NA", ""])
    return s.isna()


def _train(folder):
    df = _houses(folder)
    return df[df["sale_price"].notna()]


def _num_cols(df):
    return [c for c in df.columns if df[c].dtype != object]


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_missing_report(spark, folder):
    got = hp.house_missing_report_job(spark, folder).collect()
    t = _train(folder)
    want = {c: int(_missing(t[c]).sum()) for c in t.columns if _missing(t[c]).sum() > 0}
    assert {r.column_name: r.missing_count for r in got} == want
    keys = [(-r.missing_count, r.column_name) for r in got]
    assert keys == sorted(keys)
    for r in got:
        assert _close(r.missing_fraction, want[r.column_name] / len(t))


def test_sparse_columns(spark, folder):
    t = _train(folder)
    want = {c for c in t.columns if c != "sale_price" and _missing(t[c]).mean() > 0.47}
    assert {r.column_name for r in hp.house_sparse_columns_job(spark, folder).collect()} == want


def test_numeric_describe(spark, folder):
    t = _train(folder)
    got = {r.column_name: r for r in hp.house_numeric_describe_job(spark, folder).collect()}
    assert set(got) == set(_num_cols(t))
    for c in _num_cols(t):
        x = t[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(x)
        if len(x):
            assert _close(r["mean"], x.mean()) and _close(r["min"], x.min()) and _close(r["max"], x.max())
            for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
                assert _close(r[name], float(np.quantile(x, p)))
        if len(x) >= 2:
            assert _close(r["std"], x.std(ddof=1))


def test_correlation_matrix(spark, sf001):
    t = _train(sf001)
    cols = _num_cols(t)
    got = {(r.col_a, r.col_b): r for r in hp.house_correlation_matrix_job(spark, sf001).collect()}
    assert len(got) == len(cols) ** 2
    for a, b in [("gr_liv_area", "sale_price"), ("lot_frontage", "sale_price"), ("id", "id"),
                 ("garage_yr_blt", "lot_frontage")]:
        both = t[[a, b]].dropna().astype(float) if a != b else t[[a]].dropna().astype(float)
        x, y = both[a], both[b] if a != b else both[a]
        want = float(np.corrcoef(x, y)[0, 1]) if len(x) >= 2 and x.std() > 0 and y.std() > 0 else None
        assert got[(a, b)].n_pairs == len(x)
        assert _close(got[(a, b)].r, want, 1e-9)
        assert _close(got[(b, a)].r, got[(a, b)].r, 1e-12)


def test_correlation_of_columns_with_gaps(spark):
    table = spark.createDataFrame(
        [(1, 2.0, None, 5, "x"), (2, 4.0, None, 5, "y"), (3, None, 7.0, 5, None), (3, None, 7.0, 5, None), (None, 9.0, None, None, "z")],
        "a long, b double, c double, d long, e string")
    matrix = hp.correlation_matrix(table)
    got = {(r.col_a, r.col_b): (r.n_pairs, r.r) for r in matrix.collect()}
    # b and c never meet; c and d are constant
    want = {"aa": (4, 1), "ab": (2, 1), "ac": (2, None), "ad": (4, None), "bb": (3, 1), "bc": (0, None), "bd": (2, None),
            "cc": (2, None), "cd": (2, None), "dd": (4, None)}
    assert got == {pair: pytest.approx(v) for (x, y), v in want.items() for pair in ((x, y), (y, x))}
    nothing = hp.correlation_matrix(table.limit(0)).collect()
    assert len(nothing) == 16 and {(r.n_pairs, r.r) for r in nothing} == {(0, None)}


def test_correlation_reads_the_table_once(spark, sf001):
    plan = hp.house_correlation_matrix_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_histogram_and_density_match_sql(spark, folder):
    assert_same_rows(hp.house_price_histogram_job(spark, folder), hp.HOUSE_PRICE_HISTOGRAM_SQL, folder)
    assert_same_rows(hp.house_price_density_job(spark, folder), hp.HOUSE_PRICE_DENSITY_SQL, folder,
                     digits=12)


def test_engineered_features_match_sql(spark, folder):
    assert_same_rows(hp.house_engineered_features_job(spark, folder), hp.HOUSE_ENGINEERED_FEATURES_SQL,
                     folder)


def _mode(s: pd.Series):
    s = s[~_missing(s)]
    if s.empty:
        return None
    counts = s.value_counts()
    top = counts[counts == counts.max()].index
    return min(top)


def test_top_value_share_and_modes(spark, folder):
    t = _train(folder)
    shares = {r.column_name: r for r in hp.house_top_value_share_job(spark, folder).collect()}
    centers = {r.column_name: r for r in hp.house_column_centers_job(spark, folder).collect()}
    for c in t.columns:
        if c == "id":
            continue
        s = t[c][~_missing(t[c])]
        want = s.value_counts().max() / len(s) if len(s) else None
        assert _close(shares[c].top_share, want)
        assert shares[c].near_constant == (want is not None and want > 0.95)
        m = _mode(t[c])
        if m is None:
            assert centers[c]["mode"] is None
        elif t[c].dtype == object:
            assert centers[c]["mode"] == m
        else:
            assert float(centers[c]["mode"]) == float(m)
            x = t[c].dropna().astype(float)
            assert _close(centers[c]["mean"], x.mean()) and _close(centers[c]["median"], x.median())


def test_fill_values(spark, folder):
    t = _train(folder)
    got = {r.column_name: r for r in hp.house_fill_values_job(spark, folder).collect()}
    assert set(got) == set(t.columns) - {"id", "sale_price"}
    for c, r in got.items():
        if t[c].dtype == object:
            assert r.kind == "mode" and r.fill_text == _mode(t[c]) and r.fill_number is None
        else:
            assert r.kind == "mean" and _close(r.fill_number, t[c].dropna().astype(float).mean())


def test_skew_outliers(spark, folder):
    t = _train(folder)
    got = {r.column_name: r for r in hp.house_skew_outliers_job(spark, folder).collect()}
    for c in _num_cols(t):
        x = t[c].dropna().astype(float).to_numpy()
        r = got[c]
        assert r.n == len(x)
        if len(x) == 0:
            continue
        m2 = ((x - x.mean()) ** 2).mean()
        m3 = ((x - x.mean()) ** 3).mean()
        assert _close(r.skewness, m3 / m2 ** 1.5 if m2 > 0 else None, 1e-6)
        q1, q3 = np.quantile(x, 0.25), np.quantile(x, 0.75)
        assert _close(r.q1, q1) and _close(r.q3, q3)
        assert r.outliers == int(((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum())


def test_approx_quantiles_within_rank_error(spark, folder):
    df = _houses(folder)
    got = hp.house_approx_quantiles_job(spark, folder).collect()
    assert got
    for r in got:
        x = np.sort(df[r.column_name].dropna().astype(float).to_numpy())
        n = len(x)
        ranks = np.nonzero(x == r.value)[0] + 1
        assert len(ranks) > 0
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_table_overview(spark, folder):
    df = _houses(folder)
    priced = df["sale_price"].notna()
    got = {r.column_name: r for r in hp.house_table_overview_job(spark, folder).collect()}
    assert set(got) == set(df.columns)
    for c in df.columns:
        ok = ~_missing(df[c])
        r = got[c]
        assert r.priced_rows == priced.sum() and r.unpriced_rows == (~priced).sum()
        assert r.priced_non_missing == (ok & priced).sum()
        assert r.unpriced_non_missing == (ok & ~priced).sum()
        assert r.priced_only == (r.priced_non_missing > 0 and r.unpriced_non_missing == 0)
    assert got["sale_price"].priced_only


def test_sentinel_mode_fill(spark, folder):
    t = _train(folder)
    got = {r.id: r for r in hp.house_sentinel_mode_fill_job(spark, folder).collect()}
    assert set(got) == set(t["id"])
    modes = {c: _mode(t[c]) for c in hp.MODE_FILL_COLUMNS}
    for row in t.itertuples(index=False):
        r = got[row.id]
        for c in hp.BASEMENT_COLUMNS + hp.GARAGE_COLUMNS:
            v = getattr(row, c)
            missing = v is None or (isinstance(v, float) and math.isnan(v)) or v in ("NA", "")
            want = ("no basement" if c.startswith("bsmt") else "no garage") if missing else v
            assert r[c] == want
        for c in hp.MODE_FILL_COLUMNS:
            v = getattr(row, c)
            missing = v is None or (isinstance(v, float) and math.isnan(v)) or v in ("NA", "")
            want = modes[c] if missing else v
            assert (r[c] == want) or (r[c] is not None and want is not None and float(r[c]) == float(want))


def test_feature_table_shape(spark, sf001):
    df = hp.house_feature_table_job(spark, sf001)
    assert df.count() == len(_houses(sf001))
    assert len(df.columns) == 58 + 2
    for c in hp.ENGINEERED:
        assert c in df.columns


def test_apply_fill_values(spark, sf001):
    houses = hp._houses(spark, sf001)
    train = hp.training_rows(houses)
    filled = hp.apply_fill_values(houses, hp.fill_values(train)).toPandas()
    t = _train(sf001)
    assert filled["alley"].isna().sum() == 0 or _mode(t["alley"]) is None
    assert filled["lot_frontage"].isna().sum() == 0
    row = filled[houses.toPandas()["lot_frontage"].isna().to_numpy()].iloc[0]
    assert _close(row["lot_frontage"], t["lot_frontage"].dropna().mean())
