"""Price model: held-out accuracy against a mean-price baseline, fold hygiene, and the
persisted artefacts of the submission run."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from salescope.plans import house_model as hm
from salescope.plans import house_profile as hp
from salescope.sources import read_table

QUICK = hm.TreeParams(trees=30)


@pytest.fixture(scope="module")
def houses(spark, sf001):
    return read_table(spark, sf001, "house_sale")


@pytest.fixture(scope="module")
def split(houses):
    train = hp.training_rows(houses)
    held = F.pmod(F.col("id"), F.lit(5)) == 0
    return train.filter(~held), train.filter(held)


def _baseline(fit_rows, scored):
    mean = fit_rows.agg(F.avg(F.log1p("sale_price"))).first()[0]
    return scored.agg(F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("label"), 2)))).first()[0]


def _rmse(scored):
    return scored.agg(hm.log_rmse(scored)).first()[0]


def test_preprocessor_matrix(spark, houses, split):
    fit_raw, _ = split
    feats = hm.prepared_features(fit_raw, fit_raw)
    prep = hm.fit_preprocessor(feats)
    m = prep.transform(feats)
    width = len(prep.feature_names())
    rows = m.select(hm.vector_to_array("features").alias("f")).collect()
    assert all(len(r.f) == width for r in rows)
    assert all(math.isfinite(x) for r in rows for x in r.f)
    # numbers are centred on the training rows
    for i in range(len(prep.numeric)):
        assert abs(sum(r.f[i] for r in rows) / len(rows)) < 1e-6


def test_unseen_category_gives_zeros(spark, split):
    fit_raw, held_raw = split
    prep = hm.fit_preprocessor(hm.prepared_features(fit_raw, fit_raw))
    odd_house = held_raw.limit(1).withColumn("neighborhood", F.lit("Nowhere Town"))
    m = prep.transform(hm.prepared_features(odd_house, fit_raw))
    row = m.select(hm.vector_to_array("features").alias("f")).first()
    names = prep.feature_names()
    assert all(row.f[i] == 0.0 for i, n in enumerate(names) if n.startswith("neighborhood="))


@pytest.mark.parametrize("kind", ["linear", "trees"])
def test_base_models_beat_mean(spark, split, kind):
    fit_raw, held_raw = split
    feats = hm.prepared_features(fit_raw, fit_raw)
    prep = hm.fit_preprocessor(feats)
    matrix, held = prep.transform(feats), prep.transform(hm.prepared_features(held_raw, fit_raw))
    scored = hm.linear_estimator().fit(matrix).transform(held) if kind == "linear" else hm.apply_trees(held, hm.fit_trees(matrix, QUICK))
    assert _rmse(scored) <= 0.8 * _baseline(fit_raw, scored)


def test_stack_beats_mean_and_saves(spark, split, scratch_dir):
    fit_raw, held_raw = split
    model = hm.fit_price_model(fit_raw, QUICK)
    scored = model.predict_log(held_raw)
    assert _rmse(scored) <= 0.8 * _baseline(fit_raw, scored)
    model.save(os.path.join(scratch_dir, "model"), spark)
    for part in ["cleaning", "preprocessing", "trees", "linear", "meta"]:
        assert os.path.isdir(os.path.join(scratch_dir, "model", part))
    loaded = hm.Preprocessor.load(os.path.join(scratch_dir, "model", "preprocessing"), spark)
    assert loaded.feature_names() == model.prep.feature_names()


def test_out_of_fold_never_sees_its_fold(spark, split):
    fit_raw, _ = split
    feats = hm.prepared_features(fit_raw, fit_raw)
    prep = hm.fit_preprocessor(feats)
    matrix = prep.transform(feats)
    oof = hm.out_of_fold(matrix, QUICK)
    rows = oof.collect()
    assert len(rows) == fit_raw.count()
    assert all(r.fold == r.id % 5 for r in rows)
    # refitting fold 0's models by hand gives the same out-of-fold predictions
    with_fold = matrix.withColumn("fold", F.pmod("id", F.lit(5)))
    trees = hm.fit_trees(with_fold.filter("fold != 0"), QUICK)
    held = hm.apply_trees(with_fold.filter("fold = 0"), trees).select("id", "prediction").collect()
    by_id = {r.id: r.oof_trees for r in rows}
    for r in held:
        assert abs(by_id[r.id] - r.prediction) < 1e-9


def test_no_models_for_a_fold_without_houses(split, monkeypatch):
    fits, fit_trees = [], hm.fit_trees
    monkeypatch.setattr(hm, "fit_trees", lambda *given: fits.append(1) or fit_trees(*given))
    fit_raw, held_raw = split  # without ids divisible by five, so the first of five folds is empty
    model = hm.fit_price_model(fit_raw, hm.TreeParams(trees=5))
    assert len(fits) == 5 and model.predict_log(held_raw).count() == held_raw.count()


def test_submission_csv(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    hm.write_price_submission(spark, sf001, out, hm.TreeParams(trees=10))
    parts = glob.glob(os.path.join(out, "submission", "*.csv"))
    assert parts
    with open(parts[0]) as f:
        assert f.readline().strip() == "Id,SalePrice"
    prices = spark.read.option("header", True).csv(os.path.join(out, "submission"))
    unpriced = read_table(spark, sf001, "house_sale").filter(F.col("sale_price").isNull()).count()
    assert prices.count() == unpriced
    assert prices.filter(F.col("SalePrice").cast("double") <= 0).count() == 0
    # the saved model gives the same prices
    houses = read_table(spark, sf001, "house_sale").filter(F.col("sale_price").isNull())
    again = hm.predictions_to_prices(hm.PriceModel.load(os.path.join(out, "model"), spark).predict_log(houses))
    assert {int(r.Id): float(r.SalePrice) for r in prices.collect()} == pytest.approx({r.id: r.sale_price for r in again.collect()})
