"""House-price model: preprocessing, least squares, boosted trees and their stack.

Recipe, fitted on priced houses with the label ``log1p(sale_price)``:

* cleaning (``house_profile``): drop mostly-missing columns plus ``garage_cars`` and
  ``total_bsmt_sf``, sentinel and mode fills, seven engineered features;
* numbers: training median for missing values, then centring and scaling by the
  population deviation (a constant column is divided by 1);
* categories: ``Missing`` for missing values, then one indicator per training value in
  alphabetical order (unseen values give all zeros);
* base models: 1,000 boosted regression trees (depth 6, rate 0.1, 0.8 row and feature sampling,
  seed 9) and least squares with intercept; a least-squares meta model is fitted on their
  out-of-fold predictions (fold = id mod k) and the bases are refitted on all rows.

Fitted statistics are small (one value per column, one list of categories per text
column); the feature matrix stays distributed and is persisted while models train on it.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from salescope.functions.sqltext import ident, literal, select_sql
from salescope.operators.boosted_trees import BoostedTrees, TreeParams
from salescope.operators.stats import exact_column_quantiles
from salescope.plans import house_profile as hp
from salescope.session import ensure_checkpoint_dir
from salescope.sources import Tables, csv_sink

MISSING = "Missing"
FOLDS = 5


def linear_estimator() -> LinearRegression:
    """Unpenalised least squares with intercept; collinear indicators are allowed (the
    solver falls back from the normal equations to quasi-Newton when they are singular)."""
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False)


# Preprocessing -----------------------------------------------------------------------------

@dataclass
class Preprocessor:
    """Fitted preprocessing: medians, means and deviations per number, categories per text."""
    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names

    def source_feature(self) -> list[str]:
        """Input feature of each model column (all indicators of a category map to it)."""
        out = list(self.numeric)
        for c in self.categorical:
            out += [c] * len(self.categories[c])
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """id, label (when priced) and the feature vector, built in one JVM projection."""
        cols = []
        for c in self.numeric:
            x = f"coalesce(CAST({ident(c)} AS DOUBLE), CAST({literal(self.medians[c])} AS DOUBLE))"
            cols.append(f"({x} - {literal(float(self.means[c]))}) / {literal(float(self.scales[c]))}")
        for c in self.categorical:
            v = f"coalesce({ident(c)}, {literal(MISSING)})"
            cols += [f"CAST({v} = {literal(cat)} AS DOUBLE)" for cat in self.categories[c]]
        label = f"log1p({ident(hp.LABEL)})" if hp.LABEL in df.columns else "CAST(NULL AS DOUBLE)"
        arr = select_sql(df, [ident(hp.ID), f"{label} AS label", f"array({', '.join(cols)}) AS _f"])
        return arr.select(hp.ID, "label", array_to_vector("_f").alias("features"))

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps(self.__dict__),)], "spec string").coalesce(1) \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> Preprocessor:
        return cls(**json.loads(spark.read.json(path).first()["spec"]))


def split_roles(features: DataFrame) -> tuple[list[str], list[str]]:
    """Categorical = text columns; everything else but id and label is numeric."""
    cat = [f.name for f in features.schema.fields if isinstance(f.dataType, StringType)]
    num = [f.name for f in features.schema.fields
           if f.name not in (hp.ID, hp.LABEL) and f.name not in cat]
    return num, cat


def fit_preprocessor(train_features: DataFrame) -> Preprocessor:
    """Three steps over training rows: medians, then mean and population deviation
    of the imputed numbers, then the sorted category lists."""
    num, cat = split_roles(train_features)
    prep = Preprocessor(num, cat)
    prep.medians = {c: q[0] for c, q in exact_column_quantiles(train_features, num, (0.5,)).items()}
    imputed = {c: f"coalesce(CAST({ident(c)} AS DOUBLE), CAST({literal(prep.medians[c])} AS DOUBLE))"
               for c in num}
    row = select_sql(train_features, [f"avg({imputed[c]}) AS a{i}" for i, c in enumerate(num)]
                     + [f"stddev_pop({imputed[c]}) AS s{i}" for i, c in enumerate(num)]).first()
    prep.means = {c: row[f"a{i}"] if row[f"a{i}"] is not None else 0.0 for i, c in enumerate(num)}
    prep.scales = {c: row[f"s{i}"] if row[f"s{i}"] else 1.0 for i, c in enumerate(num)}
    row = select_sql(train_features, [
        f"array_sort(collect_set(coalesce({ident(c)}, {literal(MISSING)}))) AS c{i}"
        for i, c in enumerate(cat)]).first() if cat else {}
    prep.categories = {c: list(row[f"c{i}"]) for i, c in enumerate(cat)}
    return prep


def prepared_features(houses: DataFrame, train_raw: DataFrame) -> DataFrame:
    """Clean houses with cleaning learnt from ``train_raw``; booleans become numbers."""
    return cleaned_features(houses, hp.fit_cleaning(train_raw))


def cleaned_features(houses: DataFrame, cleaning: dict) -> DataFrame:
    feats = hp.apply_cleaning(houses, cleaning)
    bools = [f.name for f in feats.schema.fields if isinstance(f.dataType, BooleanType)]
    return feats.withColumns({c: F.col(c).cast("double") for c in bools})


# The stack ------------------------------------------------------------------------------

def fit_trees(matrix: DataFrame, params: TreeParams = TreeParams()) -> BoostedTrees:
    return BoostedTrees.fit(matrix.select(F.col(hp.ID).alias("id"), "label", vector_to_array("features").alias("features")), params)


def apply_trees(matrix: DataFrame, trees: BoostedTrees, name: str = "prediction") -> DataFrame:
    return matrix.withColumn(name, trees.predict(vector_to_array("features"), matrix.sparkSession))


@dataclass
class PriceModel:
    cleaning: dict
    prep: Preprocessor
    trees: BoostedTrees
    linear: LinearRegressionModel
    meta: LinearRegressionModel | None

    def predict_log(self, houses: DataFrame) -> DataFrame:
        """id and log-scale prediction of each house."""
        m = self.prep.transform(cleaned_features(houses, self.cleaning))
        base = _base_predictions(m, self.trees, self.linear)
        if self.meta is None:
            return base.select(hp.ID, "label", F.col("pred_trees").alias("prediction"))
        return self.meta.transform(_meta_features(base)).select(hp.ID, "label", "prediction")

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps(self.cleaning), self.meta is not None)], "spec string, stacked boolean") \
            .coalesce(1).write.mode("overwrite").json(os.path.join(path, "cleaning"))
        self.prep.save(os.path.join(path, "preprocessing"), spark)
        self.trees.save(os.path.join(path, "trees"), spark)
        self.linear.write().overwrite().save(os.path.join(path, "linear"))
        if self.meta is not None:
            self.meta.write().overwrite().save(os.path.join(path, "meta"))

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> PriceModel:
        """A model written by ``save``, ready to predict."""
        saved = spark.read.json(os.path.join(path, "cleaning")).first()
        return cls(json.loads(saved["spec"]), Preprocessor.load(os.path.join(path, "preprocessing"), spark),
                   BoostedTrees.load(os.path.join(path, "trees"), spark),
                   LinearRegressionModel.load(os.path.join(path, "linear")),
                   LinearRegressionModel.load(os.path.join(path, "meta")) if saved["stacked"] else None)


def _base_predictions(matrix: DataFrame, trees, linear) -> DataFrame:
    return linear.transform(apply_trees(matrix, trees, "pred_trees")).withColumnRenamed("prediction", "pred_linear")


def _meta_features(df: DataFrame, trees_col: str = "pred_trees", linear_col: str = "pred_linear"):
    return df.withColumn("features", array_to_vector(F.array(trees_col, linear_col)))


def parallel_map(fn, items, workers: int):
    """Run independent model fits as concurrent Spark jobs from driver threads (each fit
    is a series of small jobs, so several keep the cluster busy)."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def _fold_parts(with_fold: DataFrame, tree_params: TreeParams, folds: int):
    """One function per fold fitting both base models on the other folds and predicting it.

    A fold without rows has nothing to predict and needs no models; houses left out by their id
    modulo the same number leave one such fold."""
    def fold_predictions(k: int) -> DataFrame:
        fit_rows = with_fold.filter(F.col("fold") != k)
        held = with_fold.filter(F.col("fold") == k)
        trees = fit_trees(fit_rows, tree_params)
        linear = linear_estimator().fit(fit_rows)
        return _base_predictions(held, trees, linear).select(
            hp.ID, "fold", "label", F.col("pred_trees").alias("oof_trees"),
            F.col("pred_linear").alias("oof_linear"))
    filled = sorted(r["fold"] for r in with_fold.select("fold").dropna().distinct().collect())
    return [lambda k=k: fold_predictions(k) for k in filled or range(folds)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold(matrix: DataFrame, tree_params: TreeParams, folds: int = FOLDS) -> DataFrame:
    """Predictions of both base models for every training row from models fitted on the
    other folds (fold = id mod folds); the folds are fitted concurrently."""
    with_fold = matrix.withColumn("fold", F.pmod(F.col(hp.ID), F.lit(folds)).cast("int")).persist()
    parts = parallel_map(lambda task: task(), _fold_parts(with_fold, tree_params, folds), folds)
    return _materialize(_union(parts), with_fold)


def _materialize(df: DataFrame, *release: DataFrame) -> DataFrame:
    """Cut the lineage of a small result into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    for r in release:
        r.unpersist()
    return out


def fit_price_model(train_raw: DataFrame, tree_params: TreeParams = TreeParams(),
                    stacked: bool = True, folds: int = FOLDS) -> PriceModel:
    """Fit cleaning, preprocessing and the (stacked) models on priced houses."""
    cleaning = hp.fit_cleaning(train_raw)
    feats = cleaned_features(train_raw, cleaning)
    prep = fit_preprocessor(feats)
    matrix = prep.transform(feats).persist()
    meta = None
    refits = [lambda: fit_trees(matrix, tree_params), lambda: linear_estimator().fit(matrix)]
    if stacked:
        # The fold fits and the full refits are independent: run them all at once.
        with_fold = matrix.withColumn("fold", F.pmod(F.col(hp.ID), F.lit(folds)).cast("int")).persist()
        fold_tasks = _fold_parts(with_fold, tree_params, folds)
        done = parallel_map(lambda task: task(), fold_tasks + refits, len(fold_tasks) + len(refits))
        oof = _materialize(_union(done[:-2]), with_fold)
        trees, linear = done[-2:]
        meta = linear_estimator().fit(_meta_features(oof, "oof_trees", "oof_linear"))
    else:
        trees, linear = parallel_map(lambda task: task(), refits, 2)
    matrix.unpersist()
    return PriceModel(cleaning, prep, trees, linear, meta)


def predictions_to_prices(pred: DataFrame) -> DataFrame:
    return pred.select(F.col(hp.ID).alias("id"), F.expm1("prediction").alias("sale_price"))


def log_rmse(pred: DataFrame) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))


# Evaluation ------------------------------------------------------------------------------

def holdout_log_rmse(houses: DataFrame, tree_params: TreeParams = TreeParams(), folds: int = FOLDS,
                     holdout_mod: int = 5) -> DataFrame:
    """Fit the stack without priced houses whose id mod 5 is 0 and score them against a
    mean-of-fit-rows baseline."""
    train = hp.training_rows(houses)
    held = train.filter(F.pmod(F.col(hp.ID), F.lit(holdout_mod)) == 0)
    fit_rows = train.filter(F.pmod(F.col(hp.ID), F.lit(holdout_mod)) != 0)
    model = fit_price_model(fit_rows, tree_params, True, folds)
    mean_label = fit_rows.agg(F.avg(F.log1p(hp.LABEL))).first()[0]
    scored = model.predict_log(held)
    row = scored.agg(F.count(F.lit(1)).alias("n"), log_rmse(scored).alias("rmse"),
                     F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("label"), 2))).alias("base")).first()
    spark = houses.sparkSession
    return spark.createDataFrame(
        [(row["n"], row["rmse"], row["base"], row["rmse"] / row["base"] if row["base"] else None)],
        "n_holdout bigint, log_rmse double, baseline_rmse double, ratio double")


def cross_validation(houses: DataFrame, tree_params: TreeParams = TreeParams(),
                     folds: int = FOLDS) -> DataFrame:
    """Cross-validated log error of the whole recipe (cleaning included) per fold."""
    train = hp.training_rows(houses)

    def evaluate(k: int) -> tuple:
        in_fold = F.pmod(F.col(hp.ID), F.lit(folds)) == k
        fit_rows, held = train.filter(~in_fold), train.filter(in_fold)
        model = fit_price_model(fit_rows, tree_params, True, folds)
        mean_label = fit_rows.agg(F.avg(F.log1p(hp.LABEL))).first()[0]
        scored = model.predict_log(held)
        r = scored.agg(F.count(F.lit(1)).alias("n"), log_rmse(scored).alias("rmse"),
                       F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("label"), 2))).alias("base")).first()
        return (k, fit_rows.count(), r["n"], r["rmse"], r["base"])

    rows = parallel_map(evaluate, range(folds), folds)
    return houses.sparkSession.createDataFrame(
        rows, "fold int, n_train bigint, n_test bigint, log_rmse double, baseline_rmse double")


GRID_DEPTHS = (3, 6)
GRID_RATES = (0.05, 0.1)
GRID_TREES = (100, 300)


def gbt_grid_search(houses: DataFrame, folds: int = 3) -> DataFrame:
    """Mean cross-validated log error of boosted trees over the grid (fold = id mod 3).

    Preprocessing is learnt once from the priced houses. A boosted model's first k trees
    are exactly the model trained with k trees, so for each depth, rate and fold one model
    with the most trees is fitted and cut back for every smaller count of the grid."""
    train = hp.training_rows(houses)
    feats = prepared_features(train, train)
    prep = fit_preprocessor(feats)
    matrix = prep.transform(feats).withColumn(
        "fold", F.pmod(F.col(hp.ID), F.lit(folds)).cast("int")).persist()

    def fold_errors(point: tuple[int, float, int]) -> list[float]:
        depth, rate, k = point
        model = fit_trees(matrix.filter(F.col("fold") != k), TreeParams(trees=max(GRID_TREES), depth=depth, rate=rate))
        scored = matrix.filter(F.col("fold") == k)
        for trees in GRID_TREES:
            scored = apply_trees(scored, model.first(trees), f"after_{trees}")
        return list(scored.agg(*(F.sqrt(F.avg(F.pow(F.col(f"after_{t}") - F.col("label"), 2))) for t in GRID_TREES)).first())

    points = [(d, r, k) for d in GRID_DEPTHS for r in GRID_RATES for k in range(folds)]
    errors: dict[tuple[int, float, int], list[float]] = {}
    for (depth, rate, _), found in zip(points, parallel_map(fold_errors, points, len(points)), strict=True):
        for trees, error in zip(GRID_TREES, found, strict=True):
            errors.setdefault((depth, rate, trees), []).append(error)
    matrix.unpersist()
    results = [(*point, sum(found) / folds) for point, found in sorted(errors.items())]
    order = sorted(range(len(results)), key=lambda i: (results[i][3], i))
    ranks = {i: pos + 1 for pos, i in enumerate(order)}
    return houses.sparkSession.createDataFrame(
        [(*result, ranks[i]) for i, result in enumerate(results)],
        "max_depth int, learning_rate double, num_trees int, mean_log_rmse double, rank int")


def feature_importance(houses: DataFrame, tree_params: TreeParams = TreeParams()) -> DataFrame:
    """Gain-based importance per input feature (indicators of a category summed), ranked."""
    train = hp.training_rows(houses)
    feats = prepared_features(train, train)
    prep = fit_preprocessor(feats)
    sources = prep.source_feature()
    imp = fit_trees(prep.transform(feats), tree_params).importances(len(sources))
    totals: dict[str, float] = {}
    for name, v in zip(sources, imp, strict=True):
        totals[name] = totals.get(name, 0.0) + float(v)
    s = sum(totals.values()) or 1.0
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    return houses.sparkSession.createDataFrame(
        [(f, v / s, i + 1) for i, (f, v) in enumerate(ordered)],
        "feature string, importance double, rank int")


# Jobs over an extract folder -------------------------------------------------------------

def _houses(spark: SparkSession, path: str) -> DataFrame:
    return Tables(spark, path).house_sale


def _unpriced(houses: DataFrame) -> DataFrame:
    return houses.filter(F.col(hp.LABEL).isNull())


def house_preprocessed_matrix_job(spark, path):
    houses = _houses(spark, path)
    train = hp.training_rows(houses)
    prep = fit_preprocessor(prepared_features(train, train))
    return prep.transform(prepared_features(houses, train)).select(
        hp.ID, "label", vector_to_array("features").alias("features"))


def house_linear_baseline_job(spark, path):
    houses = _houses(spark, path)
    train = hp.training_rows(houses)
    feats = prepared_features(train, train)
    prep = fit_preprocessor(feats)
    model = linear_estimator().fit(prep.transform(feats))
    scored = model.transform(prep.transform(prepared_features(_unpriced(houses), train)))
    return predictions_to_prices(scored)


def house_boosted_trees_job(spark, path):
    houses = _houses(spark, path)
    train = hp.training_rows(houses)
    feats = prepared_features(train, train)
    prep = fit_preprocessor(feats)
    model = fit_trees(prep.transform(feats))
    scored = apply_trees(prep.transform(prepared_features(_unpriced(houses), train)), model)
    return predictions_to_prices(scored)


def house_stacked_oof_job(spark, path):
    houses = _houses(spark, path)
    train = hp.training_rows(houses)
    feats = prepared_features(train, train)
    prep = fit_preprocessor(feats)
    return out_of_fold(prep.transform(feats), TreeParams()).select(
        hp.ID, "fold", "label", "oof_trees", "oof_linear")


def house_price_submission_job(spark, path):
    houses = _houses(spark, path)
    model = fit_price_model(hp.training_rows(houses))
    return predictions_to_prices(model.predict_log(_unpriced(houses)))


def write_prices(prices: DataFrame, out: str) -> None:
    """Write ``id`` and ``sale_price`` as CSV with the header Id,SalePrice."""
    csv_sink(prices.select(F.col("id").alias("Id"), F.col("sale_price").alias("SalePrice")), out)


def write_price_submission(spark: SparkSession, path: str, out: str, tree_params: TreeParams = TreeParams()) -> None:
    """Fit the stack, save it under ``out/model`` and write the prices to ``out/submission``."""
    houses = _houses(spark, path)
    model = fit_price_model(hp.training_rows(houses), tree_params)
    model.save(os.path.join(out, "model"), spark)
    write_prices(predictions_to_prices(model.predict_log(_unpriced(houses))), os.path.join(out, "submission"))


def house_cross_validation_job(spark, path):
    return cross_validation(_houses(spark, path))


def house_gbt_grid_search_job(spark, path):
    return gbt_grid_search(_houses(spark, path))


def house_feature_importance_job(spark, path):
    return feature_importance(_houses(spark, path))


def house_holdout_log_rmse_job(spark, path):
    return holdout_log_rmse(_houses(spark, path))

