"""Profiling and cleaning of the house-sale table, the price model's input.

Training rows are houses with a sale price; the others are to be priced. In text columns
a missing value is NULL or the literal text ``NA`` or the empty string.

Every statistic for every column is an expression in one aggregate pass (no job per
column); value frequencies (modes, top shares) are computed as a distributed count per
(column, value) rather than buffered in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from salescope.functions.sqltext import ident, literal, select_sql, stack_rows
from salescope.operators.stats import exact_column_quantiles
from salescope.sources import Tables

LABEL = "sale_price"
ID = "id"
TEXT_MISSING = ("NA", "")
SPARSE_THRESHOLD = 0.47
NEAR_CONSTANT = 0.95
HIST_BINS = 50
DENSITY_POINTS = 200
APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Cleaning recipe: sentinel fills for missing basement and garage categories, and four
# sparse columns filled with their most frequent training value.
BASEMENT_COLUMNS = ("bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type_1", "bsmt_fin_type_2")
GARAGE_COLUMNS = ("garage_type", "garage_finish", "garage_qual", "garage_cond")
NO_BASEMENT = "no basement"
NO_GARAGE = "no garage"
MODE_FILL_COLUMNS = ("lot_frontage", "garage_yr_blt", "mas_vnr_area", "electrical")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(LABEL).isNotNull())


class ColumnKinds:
    """Column types of a frame, read from the JVM once (each ``df.schema`` is a round trip)."""

    def __init__(self, df: DataFrame):
        self.types = {f.name: f.dataType for f in df.schema.fields}

    def is_text(self, c: str) -> bool:
        return isinstance(self.types[c], StringType)

    def is_numeric(self, c: str) -> bool:
        return isinstance(self.types[c], NumericType)

    def type_name(self, c: str) -> str:
        return self.types[c].simpleString()


def missing_sql(kinds: ColumnKinds, c: str) -> str:
    """SQL test: NULL, or 'NA' / '' in text columns."""
    q = ident(c)
    if kinds.is_text(c):
        return f"({q} IS NULL OR {q} IN ('NA', ''))"
    return f"({q} IS NULL)"


def present_sql(kinds: ColumnKinds, c: str) -> str:
    """SQL value when present, NULL when missing."""
    return f"CASE WHEN NOT {missing_sql(kinds, c)} THEN {ident(c)} END"


def _dbl(c: str) -> str:
    return f"CAST({ident(c)} AS DOUBLE)"


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: type, priced and unpriced row counts and non-missing values in each group."""
    kinds = ColumnKinds(df)
    cols = list(kinds.types)
    priced = f"({ident(LABEL)} IS NOT NULL)"
    aggs = [f"count_if({priced}) AS _p", f"count_if(NOT {priced}) AS _u"]
    for i, c in enumerate(cols):
        ok = f"NOT {missing_sql(kinds, c)}"
        aggs += [f"count_if({priced} AND {ok}) AS _pn{i}", f"count_if(NOT {priced} AND {ok}) AS _un{i}"]
    rows = [[("column_name", literal(c)), ("data_type", literal(kinds.type_name(c))),
             ("priced_rows", "_p"), ("unpriced_rows", "_u"),
             ("priced_non_missing", f"_pn{i}"), ("unpriced_non_missing", f"_un{i}")]
            for i, c in enumerate(cols)]
    out = stack_rows(select_sql(df, aggs), rows)
    return out.withColumn("priced_only", (F.col("priced_non_missing") > 0)
                          & (F.col("unpriced_non_missing") == 0))


def _constant(value: float | None) -> str:
    return f"CAST({literal(value)} AS DOUBLE)"


def numeric_describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric column."""
    cols = numeric_columns(df)
    quartiles = exact_column_quantiles(df, cols, (0.25, 0.5, 0.75))
    aggs = []
    for i, c in enumerate(cols):
        x = _dbl(c)
        aggs += [f"count({x}) AS n{i}", f"avg({x}) AS m{i}", f"stddev_samp({x}) AS s{i}",
                 f"min({x}) AS lo{i}", f"max({x}) AS hi{i}"]
    rows = []
    for i, c in enumerate(cols):
        p25, p50, p75 = (_constant(q) for q in quartiles[c])
        rows.append([("column_name", literal(c)), ("count", f"n{i}"), ("mean", f"m{i}"), ("std", f"s{i}"),
                     ("min", f"lo{i}"), ("p25", p25), ("p50", p50), ("p75", p75), ("max", f"hi{i}")])
    return stack_rows(select_sql(df, aggs), rows)


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns over rows where both are present.

    Each row gives its two values for every unordered pair (r is symmetric), grouped by pair:
    a few sums per group, where one aggregate over all pairs would have thousands, too many
    for Spark to compile into one loop. A zero-variance side gives NULL."""
    cols = numeric_columns(df)
    values = select_sql(df, [f"array({', '.join(map(_dbl, cols))}) AS v"])
    both = (values.select("v", F.posexplode("v").alias("i", "x"))
            .select("i", "x", F.posexplode("v").alias("j", "y"))
            .filter("i <= j AND x IS NOT NULL AND y IS NOT NULL"))
    sums = both.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = F.array(*map(F.lit, cols))
    pairs = (df.sparkSession.range(0, 1, numPartitions=1).select(F.posexplode(names).alias("a", "col_a"))
             .select("a", "col_a", F.posexplode(names).alias("b", "col_b")))
    # one row per pair of columns, however many rows the table has
    of_pair = (F.least("a", "b") == F.col("i")) & (F.greatest("a", "b") == F.col("j"))
    return pairs.join(F.broadcast(sums), of_pair, "left").select(
        "col_a", "col_b", F.expr("CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END").alias("r"),
        F.coalesce("n", F.lit(0)).alias("n_pairs"))


def _price_stats(df: DataFrame):
    """Least and greatest price, count and sample deviation: one small row on the driver."""
    return df.agg(F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi"), F.count(LABEL).alias("n"),
                  F.stddev_samp(LABEL).alias("s")).first()


def price_histogram(df: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins between the least and greatest price; the top bin includes the maximum.
    Empty bins are kept (the bin list is generated, not taken from the data)."""
    st = _price_stats(df)
    spark = df.sparkSession
    if not st["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(st["lo"]), float(st["hi"])
    w = (hi - lo) / bins
    price = F.col(LABEL)
    b = F.lit(1) if hi == lo else F.least(F.floor((price - F.lit(lo)) / F.lit(w)).cast("int") + 1,
                                          F.lit(bins))
    counts = df.filter(price.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    idx = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return idx.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def price_density(df: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid from min to max price, bandwidth
    s * n^(-1/5) (Scott's rule).

    The grid's endpoints and bandwidth are a first aggregate (four numbers); the density
    is then one aggregate of ``points`` kernel sums in a single pass over the prices, so
    nothing is joined or expanded per row."""
    st = _price_stats(df)
    spark = df.sparkSession
    if st["n"] is None or st["n"] < 2 or not st["s"] or st["s"] <= 0:
        return spark.createDataFrame([], "point_index int, x double, density double")
    lo, hi, n, s = float(st["lo"]), float(st["hi"]), int(st["n"]), float(st["s"])
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    grid = [lo + i * step for i in range(points)]
    x = ident(LABEL)
    sums = [f"sum(exp(-pow(({literal(g)} - {x}) / {literal(h)}, 2) / 2)) AS k{i}"
            for i, g in enumerate(grid)]
    scale = 1.0 / (n * h * math.sqrt(2 * math.pi))
    rows = [[("point_index", str(i)), ("x", literal(g)), ("density", f"k{i} * {literal(scale)}")]
            for i, g in enumerate(grid)]
    return stack_rows(select_sql(df, sums, where=f"{x} IS NOT NULL"), rows)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and fraction per column with at least one missing value, worst first."""
    kinds = ColumnKinds(df)
    cols = list(kinds.types)
    aggs = ["count(1) AS _n"] + [f"count_if({missing_sql(kinds, c)}) AS _m{i}" for i, c in enumerate(cols)]
    rows = [[("column_name", literal(c)), ("missing_count", f"_m{i}"),
             ("missing_fraction", f"try_divide(_m{i}, _n)"), ("data_type", literal(kinds.type_name(c)))]
            for i, c in enumerate(cols)]
    out = stack_rows(select_sql(df, aggs), rows)
    return out.filter(F.col("missing_count") > 0).orderBy(
        F.col("missing_count").desc(), F.col("column_name").asc())


def sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Columns whose missing fraction over training rows is strictly above the threshold."""
    return missing_report(df).filter(
        (F.col("missing_fraction") > threshold) & (F.col("column_name") != LABEL)
    ).select("column_name", "missing_fraction")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, num, text, count) for every present value of every column.

    Numbers keep a numeric key (so ties resolve in numeric order) and their text as Spark
    casts them; text keeps its exact value. Counting happens per (column, value) with a
    map-side combine, so no single task holds a column's values."""
    kinds = ColumnKinds(df)
    rows = []
    for c in cols:
        v = present_sql(kinds, c)
        num = "CAST(NULL AS DOUBLE)" if kinds.is_text(c) else f"CAST({v} AS DOUBLE)"
        rows.append([("column_name", literal(c)), ("num", num), ("text", f"CAST({v} AS STRING)")])
    long = stack_rows(df, rows).filter(F.col("text").isNotNull())
    return long.groupBy("column_name", "num", "text").agg(F.count(F.lit(1)).alias("count"))


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent present value per column (as text), ties to the smallest value."""
    w = Window.partitionBy("column_name").orderBy(
        F.col("count").desc(), F.col("num").asc_nulls_last(), F.col("text").asc())
    return (value_counts(df, cols).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).select("column_name", F.col("text").alias("mode"),
                                             F.col("num").alias("mode_num")))


def _names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")


def top_value_share(df: DataFrame) -> DataFrame:
    """Share of present values taken by the most frequent one; near-constant above 95%."""
    cols = [c for c in df.columns if c != ID]
    counts = value_counts(df, cols).groupBy("column_name").agg(
        F.max("count").alias("_top"), F.sum("count").alias("_all"))
    out = _names(df, cols).join(counts, "column_name", "left").select(
        "column_name", (F.col("_top") / F.col("_all")).alias("top_share"))
    return out.withColumn("near_constant", F.coalesce(F.col("top_share") > NEAR_CONSTANT, F.lit(False)))


def fill_values(df: DataFrame) -> DataFrame:
    """Per column (not id or label): the mode for text, the mean for numbers."""
    kinds = ColumnKinds(df)
    cols = [c for c in kinds.types if c not in (ID, LABEL)]
    text = [c for c in cols if kinds.is_text(c)]
    nums = [c for c in cols if c not in text]
    means = stack_rows(select_sql(df, [f"avg({_dbl(c)}) AS a{i}" for i, c in enumerate(nums)]),
                       [[("column_name", literal(c)), ("fill_number", f"a{i}")]
                        for i, c in enumerate(nums)])
    means = means.select("column_name", F.lit("mean").alias("kind"),
                         F.lit(None).cast("string").alias("fill_text"), "fill_number")
    modes = _names(df, text).join(column_modes(df, text), "column_name", "left").select(
        "column_name", F.lit("mode").alias("kind"), F.col("mode").alias("fill_text"),
        F.lit(None).cast("double").alias("fill_number"))
    return means.unionByName(modes)


def column_centers(df: DataFrame) -> DataFrame:
    """Mean and interpolated median of numbers, and the mode as text, per column but id."""
    kinds = ColumnKinds(df)
    cols = [c for c in kinds.types if c != ID]
    nums = [c for c in cols if not kinds.is_text(c)]
    aggs = [f"avg({_dbl(c)}) AS a{i}" for i, c in enumerate(nums)]
    medians = exact_column_quantiles(df, nums, (0.5,))
    centres = stack_rows(select_sql(df, aggs), [
        [("column_name", literal(c)), ("mean", f"CAST(a{i} AS DOUBLE)"),
         ("median", _constant(medians[c][0]))] for i, c in enumerate(nums)])
    return (_names(df, cols).join(centres, "column_name", "left")
            .join(column_modes(df, cols).select("column_name", "mode"), "column_name", "left")
            .select("column_name", "mean", "median", "mode"))


def skew_outliers(df: DataFrame) -> DataFrame:
    """Population skewness, interpolated quartiles and count outside the 1.5 IQR fences.

    Quartiles, counts and means come first (a few numbers per column), then central moments
    and fence counts with those as constants."""
    cols = numeric_columns(df)
    quartiles = exact_column_quantiles(df, cols, (0.25, 0.75))
    aggs = []
    for i, c in enumerate(cols):
        x = _dbl(c)
        aggs += [f"count({x}) AS n{i}", f"avg({x}) AS m{i}"]
    first = select_sql(df, aggs).first()
    aggs2, rows = [], []
    for i, c in enumerate(cols):
        x = _dbl(c)
        mean, (q1, q3) = first[f"m{i}"], quartiles[c]
        if mean is None or q1 is None:
            aggs2 += [f"CAST(NULL AS DOUBLE) AS m2{i}", f"CAST(NULL AS DOUBLE) AS m3{i}", f"0L AS o{i}"]
        else:
            d = f"({x} - {literal(float(mean))})"
            iqr = q3 - q1
            aggs2 += [f"avg(pow({d}, 2)) AS m2{i}", f"avg(pow({d}, 3)) AS m3{i}",
                      f"count_if({x} < {literal(q1 - 1.5 * iqr)} OR {x} > {literal(q3 + 1.5 * iqr)}) AS o{i}"]
        rows.append([("column_name", literal(c)), ("n", f"CAST({first[f'n{i}']} AS BIGINT)"),
                     ("skewness", f"CASE WHEN m2{i} > 0 THEN m3{i} / pow(m2{i}, 1.5) END"),
                     ("q1", f"CAST({literal(None if q1 is None else float(q1))} AS DOUBLE)"),
                     ("q3", f"CAST({literal(None if q3 is None else float(q3))} AS DOUBLE)"),
                     ("outliers", f"CAST(o{i} AS BIGINT)")])
    return stack_rows(select_sql(df, aggs2), rows)


def approx_quantile_table(df: DataFrame, probs: Sequence[float] = APPROX_PROBS,
                          accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles of every numeric column (all rows) in one pass."""
    cols = numeric_columns(df)
    plist = ", ".join(literal(float(p)) for p in probs)
    aggs = [f"percentile_approx({_dbl(c)}, array({plist}), {accuracy}) AS q{i}" for i, c in enumerate(cols)]
    rows = [[("column_name", literal(c)), ("p", literal(float(p))), ("value", f"q{i}[{j}]")]
            for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return stack_rows(select_sql(df, aggs), rows).filter(F.col("value").isNotNull())


# Cleaning and features ------------------------------------------------------------------

def training_modes(train: DataFrame, cols: Sequence[str] = MODE_FILL_COLUMNS) -> dict[str, object]:
    """Most frequent training value per column, as a small dict (one value per column)."""
    kinds = ColumnKinds(train)
    modes = {r["column_name"]: r for r in column_modes(train, cols).collect()}
    out = {}
    for c in cols:
        r = modes.get(c)
        if r is None:
            out[c] = None
        elif kinds.is_text(c):
            out[c] = r["mode"]
        else:
            out[c] = r["mode_num"]
    return out


def _fill_exprs(kinds: ColumnKinds, modes: dict[str, object]) -> dict[str, str]:
    fills = {c: NO_BASEMENT for c in BASEMENT_COLUMNS}
    fills.update({c: NO_GARAGE for c in GARAGE_COLUMNS})
    fills.update(modes)
    out = {}
    for c, v in fills.items():
        if c in kinds.types:
            value = f"CAST({literal(v)} AS {kinds.type_name(c)})"
            out[c] = f"CASE WHEN {missing_sql(kinds, c)} THEN {value} ELSE {ident(c)} END"
    return out


def apply_fill_values(df: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill missing values with per-column fill values (``fill_values`` of training rows):
    the mode for text, the mean for numbers. Only columns present in both are touched, and
    integer columns are widened to double so that a mean can be stored."""
    kinds = ColumnKinds(df)
    values = {r["column_name"]: r for r in fills.collect()}
    exprs = []
    for c in kinds.types:
        r = values.get(c)
        if r is None:
            exprs.append(ident(c))
        elif kinds.is_text(c):
            exprs.append(f"CASE WHEN {missing_sql(kinds, c)} THEN {literal(r['fill_text'])} "
                         f"ELSE {ident(c)} END AS {ident(c)}")
        else:
            exprs.append(f"coalesce(CAST({ident(c)} AS DOUBLE), CAST({literal(r['fill_number'])} AS DOUBLE)) "
                         f"AS {ident(c)}")
    return select_sql(df, exprs)


def sentinel_mode_fill(df: DataFrame, modes: dict[str, object]) -> DataFrame:
    """Fill missing basement / garage categories with sentinels and the mode columns with
    their training modes; present values are kept."""
    kinds = ColumnKinds(df)
    fills = _fill_exprs(kinds, modes)
    return select_sql(df, [f"{fills.get(c, ident(c))} AS {ident(c)}" for c in kinds.types])


ENGINEERED_SQL = {
    "Total_SF": "bsmt_fin_sf_1 + bsmt_fin_sf_2 + first_flr_sf + second_flr_sf",
    "Total_Bath": "CAST(full_bath + 0.5 * half_bath + bsmt_full_bath + 0.5 * bsmt_half_bath AS DOUBLE)",
    "Total_Porch_SF": "open_porch_sf + three_ssn_porch + enclosed_porch + screen_porch + wood_deck_sf",
    "BuildingAge": "CAST(CASE WHEN yr_sold - year_built < 0 THEN 0 ELSE yr_sold - year_built END AS BIGINT)",
    "RemodelAge": "CAST(CASE WHEN yr_sold - year_remod_add < 0 THEN 0 ELSE yr_sold - year_remod_add END AS BIGINT)",
    "TotalQual": "CAST(overall_qual + overall_cond AS BIGINT)",
    "Exterior": "coalesce(exterior_1st = exterior_2nd, FALSE)",
}


def engineered_features(df: DataFrame) -> DataFrame:
    """The seven engineered features; any NULL input makes a sum or difference NULL and a
    negative age becomes 0."""
    return select_sql(df, ["*"] + [f"{e} AS {ident(n)}" for n, e in ENGINEERED_SQL.items()])


ENGINEERED = list(ENGINEERED_SQL)
# Raw inputs replaced by the engineered features.
REPLACED = ["bsmt_fin_sf_1", "bsmt_fin_sf_2", "first_flr_sf", "second_flr_sf", "full_bath", "half_bath",
            "bsmt_full_bath", "bsmt_half_bath", "open_porch_sf", "three_ssn_porch", "enclosed_porch",
            "screen_porch", "wood_deck_sf", "year_built", "year_remod_add", "overall_qual",
            "overall_cond", "exterior_1st", "exterior_2nd", "yr_sold"]
# Dropped before modelling besides the sparse columns.
ALSO_DROPPED = ["garage_cars", "total_bsmt_sf"]


def fit_cleaning(train: DataFrame) -> dict:
    """What cleaning learns from training rows: the sparse columns and the fill modes."""
    return {"sparse": [r["column_name"] for r in sparse_columns(train).collect()],
            "modes": training_modes(train)}


def apply_cleaning(houses: DataFrame, cleaning: dict) -> DataFrame:
    """Clean any houses with what was learnt from training rows: sparse columns dropped,
    sentinel and mode fills, engineered features replacing their inputs, and missing text
    markers turned into NULL so that later imputation sees them. One projection."""
    kinds = ColumnKinds(houses)
    fills = _fill_exprs(kinds, cleaning["modes"])
    gone = set(cleaning["sparse"]) | set(ALSO_DROPPED) | set(REPLACED)
    exprs = []
    for c in kinds.types:
        if c in gone:
            continue
        e = fills.get(c, ident(c))
        if c not in fills and kinds.is_text(c):
            e = present_sql(kinds, c)
        exprs.append(f"{e} AS {ident(c)}")
    exprs += [f"{e} AS {ident(n)}" for n, e in ENGINEERED_SQL.items()]
    return select_sql(houses, exprs)


def feature_table(houses: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """The cleaned model input for all houses, with cleaning learnt from ``train``
    (by default the priced houses)."""
    train = training_rows(houses) if train is None else train
    return apply_cleaning(houses, fit_cleaning(train))


# Jobs over an extract folder -------------------------------------------------------------

def _houses(spark: SparkSession, path: str) -> DataFrame:
    return Tables(spark, path).house_sale


def house_table_overview_job(spark, path):
    return table_overview(_houses(spark, path))


def house_numeric_describe_job(spark, path):
    return numeric_describe(training_rows(_houses(spark, path)))


def house_correlation_matrix_job(spark, path):
    return correlation_matrix(training_rows(_houses(spark, path)))


def house_price_histogram_job(spark, path):
    return price_histogram(training_rows(_houses(spark, path)))


def house_price_density_job(spark, path):
    return price_density(training_rows(_houses(spark, path)))


def house_missing_report_job(spark, path):
    return missing_report(training_rows(_houses(spark, path)))


def house_sparse_columns_job(spark, path):
    return sparse_columns(training_rows(_houses(spark, path)))


def house_fill_values_job(spark, path):
    return fill_values(training_rows(_houses(spark, path)))


def house_top_value_share_job(spark, path):
    return top_value_share(training_rows(_houses(spark, path)))


def house_skew_outliers_job(spark, path):
    return skew_outliers(training_rows(_houses(spark, path)))


def house_column_centers_job(spark, path):
    return column_centers(training_rows(_houses(spark, path)))


def house_approx_quantiles_job(spark, path):
    return approx_quantile_table(_houses(spark, path))


def house_sentinel_mode_fill_job(spark, path):
    train = training_rows(_houses(spark, path))
    cols = [ID, *BASEMENT_COLUMNS, *GARAGE_COLUMNS, *MODE_FILL_COLUMNS]
    return sentinel_mode_fill(train, training_modes(train)).select(*cols)


def house_engineered_features_job(spark, path):
    return engineered_features(_houses(spark, path)).select(ID, *ENGINEERED)


def house_feature_table_job(spark, path):
    return feature_table(_houses(spark, path))


# Reference SQL (DuckDB) for the queries whose columns do not depend on the table layout --

HOUSE_PRICE_HISTOGRAM_SQL = """
WITH t AS (SELECT sale_price FROM house_sale WHERE sale_price IS NOT NULL),
r AS (SELECT min(sale_price) AS lo, max(sale_price) AS hi, (max(sale_price) - min(sale_price)) / 50 AS w FROM t),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((t.sale_price - r.lo) / r.w) AS INTEGER) + 1, 50) END AS bin
      FROM t, r)
SELECT CAST(i.bin AS INTEGER) AS bin, r.lo + (i.bin - 1) * r.w AS lower, r.lo + i.bin * r.w AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM (SELECT unnest(range(1, 51)) AS bin) i CROSS JOIN r LEFT JOIN b ON b.bin = i.bin
WHERE r.lo IS NOT NULL
GROUP BY i.bin, r.lo, r.w
"""

HOUSE_PRICE_DENSITY_SQL = """
WITH t AS (SELECT sale_price AS x FROM house_sale WHERE sale_price IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) AS sd FROM t),
g AS (SELECT CAST(i AS INTEGER) AS point_index, s.lo + i * (s.hi - s.lo) / 199 AS gx,
             s.sd * pow(s.n, -0.2) AS h, s.n AS n
      FROM s, range(0, 200) r(i) WHERE s.n >= 2 AND s.sd > 0)
SELECT g.point_index, g.gx AS x,
       sum(exp(-pow((g.gx - t.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, t GROUP BY g.point_index, g.gx, g.h, g.n
"""

HOUSE_ENGINEERED_FEATURES_SQL = """
SELECT id,
  bsmt_fin_sf_1 + bsmt_fin_sf_2 + first_flr_sf + second_flr_sf AS Total_SF,
  CAST(full_bath + 0.5 * half_bath + bsmt_full_bath + 0.5 * bsmt_half_bath AS DOUBLE) AS Total_Bath,
  open_porch_sf + three_ssn_porch + enclosed_porch + screen_porch + wood_deck_sf AS Total_Porch_SF,
  CASE WHEN yr_sold - year_built < 0 THEN 0 ELSE yr_sold - year_built END AS BuildingAge,
  CASE WHEN yr_sold - year_remod_add < 0 THEN 0 ELSE yr_sold - year_remod_add END AS RemodelAge,
  overall_qual + overall_cond AS TotalQual,
  coalesce(exterior_1st = exterior_2nd, FALSE) AS Exterior
FROM house_sale
"""
