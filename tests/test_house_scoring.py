"""Pricing a CSV file with a saved model: nothing is fitted, and each house stands alone."""

import os

import pytest
from pyspark.sql import functions as F

from salescope.operators.boosted_trees import BoostedTrees, TreeParams
from salescope.plans import house_model as hm
from salescope.plans.house_scoring import price_csv, read_houses, train_from_csv
from salescope.sources import csv_sink, read_table


@pytest.fixture(scope="module")
def houses(spark, sf001):
    return read_table(spark, sf001, "house_sale")


def prices(df):
    return {r.id: r.sale_price for r in df.collect()}


def test_a_saved_model_prices_a_file(spark, houses, scratch_dir, monkeypatch):
    priced, new, model = (os.path.join(scratch_dir, name) for name in ("priced", "new", "model"))
    unpriced = houses.where("sale_price IS NULL").drop("sale_price")
    csv_sink(houses.where("sale_price IS NOT NULL"), priced, missing="NA")
    csv_sink(unpriced, new, missing="NA")
    fitted = train_from_csv(spark, priced, model, TreeParams(trees=15))
    monkeypatch.setattr(BoostedTrees, "fit", None)
    monkeypatch.setattr(hm, "fit_price_model", None)
    monkeypatch.setattr(hm, "linear_estimator", None)
    found = prices(price_csv(spark, new, model))
    assert len(found) == unpriced.count() and all(0 < p < float("inf") for p in found.values())
    assert found == pytest.approx(prices(hm.predictions_to_prices(fitted.predict_log(unpriced))))
    # other columns first, other rows, empty fields for missing values
    part = os.path.join(scratch_dir, "part")
    csv_sink(unpriced.where("id % 3 = 0").orderBy(F.desc("id")).select(*reversed(unpriced.columns)), part)
    again = prices(price_csv(spark, part, model))
    assert len(again) > 10 and again == pytest.approx({k: found[k] for k in again})


def test_declared_types(spark, houses, scratch_dir):
    path = os.path.join(scratch_dir, "houses")
    csv_sink(houses, path, missing="NA")
    read = read_houses(spark, path)
    assert {f.name: f.dataType for f in read.schema} == {f.name: f.dataType for f in houses.schema}
    literal_na = [F.when(F.col(c) != "NA", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in houses.dtypes]
    assert read.exceptAll(houses.select(*literal_na)).count() == 0


def test_a_value_of_the_wrong_type_ends_the_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    csv_sink(spark.createDataFrame([("1", "large")], "id string, lot_area string"), path)
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_houses(spark, path).collect()
