"""Price new houses from a CSV file with a saved model, in two runs that share only its folder.

``train_from_csv`` fits and saves the model once. ``price_csv`` loads it and fits nothing: every
statistic that cleaning, preprocessing and the models need was saved, so a house's price depends on
its own columns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from salescope.operators.boosted_trees import TreeParams
from salescope.plans import house_model as hm
from salescope.plans import house_profile as hp
from salescope.sources import csv_scan

MISSING = ("NA", "")
WHOLE_NUMBERS = frozenset("""
id ms_sub_class lot_area overall_qual overall_cond year_built year_remod_add bsmt_full_bath bsmt_half_bath full_bath
half_bath bedroom_abv_gr kitchen_abv_gr tot_rms_abv_grd fireplaces pool_area misc_val mo_sold yr_sold""".split())
NUMBERS = frozenset("""
lot_frontage mas_vnr_area bsmt_fin_sf_1 bsmt_fin_sf_2 bsmt_unf_sf total_bsmt_sf first_flr_sf second_flr_sf
low_qual_fin_sf gr_liv_area garage_yr_blt garage_cars garage_area wood_deck_sf open_porch_sf enclosed_porch
three_ssn_porch screen_porch sale_price""".split())


def read_houses(spark: SparkSession, path: str) -> DataFrame:
    """Houses from CSV files with a header, in any order of columns; ``NA`` and empty fields are missing.

    Types are declared, not guessed, since a column that is empty in one file must not change its
    type. A value that doesn't fit its type ends the run.
    """
    names = spark.read.option("header", True).csv(path).columns
    types = [LongType() if n in WHOLE_NUMBERS else DoubleType() if n in NUMBERS else StringType() for n in names]
    return csv_scan(spark, path, StructType([StructField(n, t) for n, t in zip(names, types, strict=True)]), MISSING, strict=True)


def train_from_csv(spark: SparkSession, priced: str, model: str, params: TreeParams = TreeParams()) -> hm.PriceModel:
    """Fit the whole recipe on a file of priced houses and save it in the folder ``model``."""
    fitted = hm.fit_price_model(hp.training_rows(read_houses(spark, priced)), params)
    fitted.save(model, spark)
    return fitted


def price_csv(spark: SparkSession, houses: str, model: str) -> DataFrame:
    """``id`` and ``sale_price`` of every house in a file, by the model saved in the folder ``model``."""
    return hm.predictions_to_prices(hm.PriceModel.load(model, spark).predict_log(read_houses(spark, houses)))
