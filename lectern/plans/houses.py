"""House-sale jobs: profiling, validation, feature preparation and price models.

``house_sales`` has one row per recorded sale; a property that was resold
appears under the same ``id`` more than once, so every hold-out split here
keys on ``id`` and keeps a property's sales on one side.  Statistics are
computed in single scans; models are MLlib estimators fitted on
distributed data, with only model-sized results reaching the Spark driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.numeric import safe_ratio, sqrt_or_nan
from lectern.operators.cleaning import tag_failures
from lectern.operators.features import encoding_stages, hash_split
from lectern.operators.models import (
    coefficient_rows,
    elastic_net_from_moments,
    least_squares,
    regression_scores,
    settled_kmeans,
    standardized_moments,
    tune_linear,
    assemble,
)
from lectern.operators.profiling import correlations, describe_numeric, value_share_profile
from lectern.sources.tables import read_table, write_and_reload, write_table
from lectern.workspace import run_folder

HOUSE_COLUMNS = [
    "id", "sale_date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
    "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
]
# Numeric columns from price on (all but id and sale_date).
NUMERIC_COLUMNS = HOUSE_COLUMNS[2:]
# Numeric columns other than price: the candidate features.
FEATURE_COLUMNS = NUMERIC_COLUMNS[1:]

SPLIT_SEED = 42
TEST_SHARE = 0.2

# Price model: numeric inputs before and after the one-hot blocks.
MODEL_NUMERIC = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors"]
MODEL_CATEGORIES = ["condition", "grade", "zipcode"]
MODEL_NUMERIC_AFTER = ["waterfront"]
MODEL_REG_PARAMS = [0.01, 0.1, 0.5]
MODEL_ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]

SIMPLE_FEATURES = ["bedrooms", "bathrooms", "sqft_living"]
SIX_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "grade"]


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def _names(cols) -> str:
    return ", ".join(cols)


# --- sums, ratios and profiles ------------------------------------------------------


def price_sum(sales: DataFrame) -> DataFrame:
    """Priced rows, exact total price and its square root (NaN when negative).

    Prices are summed as decimals, so the total does not depend on the
    order in which partitions are added.
    """
    total = F.sum(F.col("price").cast("decimal(38,10)")).cast("double")
    return sales.agg(F.count("price").alias("priced_rows"), total.alias("total_price")).withColumn(
        "total_root", sqrt_or_nan(F.col("total_price"))
    )


def sale_price_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_sum(houses(spark, data_dir))


SALE_PRICE_SUM_SQL = """
SELECT count(price) AS priced_rows, sum(price) AS total_price,
       CASE WHEN sum(price) < 0 THEN 'NaN'::DOUBLE ELSE sqrt(sum(price)) END AS total_root
FROM house_sales
"""


def ratio_columns(sales: DataFrame) -> DataFrame:
    """Above-ground share of living area (a fraction) and square root of price."""
    return sales.select(
        "id",
        "sale_date",
        safe_ratio(F.col("sqft_above"), F.col("sqft_living")).alias("sqft_above_percentage"),
        sqrt_or_nan(F.col("price")).alias("price_root"),
    )


def house_ratio_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_columns(houses(spark, data_dir))


HOUSE_RATIO_COLUMNS_SQL = """
SELECT id, sale_date,
       CASE WHEN sqft_living = 0 THEN NULL ELSE CAST(sqft_above AS DOUBLE) / sqft_living END AS sqft_above_percentage,
       CASE WHEN price < 0 THEN 'NaN'::DOUBLE ELSE sqrt(price) END AS price_root
FROM house_sales
"""


def describe_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(houses(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_HOUSE_SALES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{'double' if c in ('price', 'bathrooms', 'floors', 'lat', 'long') else 'int'}' AS data_type,
       count({c}) AS count, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM house_sales"""
    for c in NUMERIC_COLUMNS
)


# --- correlations ---------------------------------------------------------------------


def price_correlation_table(sales: DataFrame) -> DataFrame:
    """r and pair count of every candidate feature with price."""
    return correlations(sales, [(c, "price") for c in FEATURE_COLUMNS]).select(
        F.col("left_column").alias("column_name"), "r", "pairs"
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_correlation_table(houses(spark, data_dir))


def _sql_r(a: str, b: str) -> str:
    d = f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
    return f"CASE WHEN {d} > 0 THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / {d})) END"


PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_sql_r(c, 'price')} AS r, CAST(regr_count(price, {c}) AS BIGINT) AS pairs FROM house_sales"
    for c in FEATURE_COLUMNS
)


def correlation_matrix(sales: DataFrame) -> DataFrame:
    """r for every ordered pair of numeric columns, diagonal included."""
    pairs = [(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS]
    return correlations(sales, pairs).select("left_column", "right_column", "r")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(houses(spark, data_dir))


FEATURE_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS left_column, '{b}' AS right_column, {_sql_r(a, b)} AS r FROM house_sales"
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

MIN_PRICE_CORRELATION = 0.3


def select_by_correlation(sales: DataFrame, minimum: float = MIN_PRICE_CORRELATION) -> DataFrame:
    """Columns whose |r| with price is at least ``minimum``."""
    return price_correlation_table(sales).where(F.abs("r") >= minimum).select("column_name", "r")


def select_features_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_correlation(houses(spark, data_dir))


SELECT_FEATURES_BY_CORRELATION_SQL = f"""
SELECT column_name, r FROM ({PRICE_CORRELATIONS_SQL}) WHERE abs(r) >= {MIN_PRICE_CORRELATION}
"""

MAX_PAIR_CORRELATION = 0.8


def _feature_correlations(sales: DataFrame) -> dict[tuple[str, str], float | None]:
    """r of every ordered pair of numeric columns; a few hundred numbers."""
    return {(row.left_column, row.right_column): row.r for row in correlation_matrix(sales).collect()}


def prune_collinear(sales: DataFrame, maximum: float = MAX_PAIR_CORRELATION) -> DataFrame:
    """Of every strongly correlated feature pair, keep the one closer to price.

    Pairs with |r(a, b)| above ``maximum`` are visited by falling |r|, ties
    by names; when neither is dropped yet, the one with the smaller |r| to
    price goes (the later name on a tie).  One scan computes the whole
    correlation matrix; the greedy pass then walks at most p(p-1)/2 pair
    statistics of the p candidate columns in the Spark driver.
    """
    spark = sales.sparkSession
    r = _feature_correlations(sales)
    with_price = {c: r[c, "price"] for c in FEATURE_COLUMNS}
    candidates = sorted(c for c in FEATURE_COLUMNS if with_price[c] is not None)
    pairs = [(a, b) for i, a in enumerate(candidates) for b in candidates[i + 1 :]]
    strong = [(-abs(r[pair]), *pair) for pair in pairs if r[pair] is not None and abs(r[pair]) > maximum]
    dropped: set[str] = set()
    for _, a, b in sorted(strong):
        if a in dropped or b in dropped:
            continue
        ra, rb = abs(with_price[a]), abs(with_price[b])
        dropped.add(b if ra > rb or (ra == rb and a < b) else a)
    kept = [(c, float(with_price[c])) for c in candidates if c not in dropped]
    return spark.createDataFrame(kept, "column_name string, r double")


def prune_collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune_collinear(houses(spark, data_dir))


MAX_EXPLAINED_SHARE = 0.9


def independent_features(sales: DataFrame, maximum: float = MAX_EXPLAINED_SHARE) -> DataFrame:
    """Keep features that those kept before them don't explain together.

    Features are visited by falling |r| to price, ties by name.  r2 is the
    share of a feature's variance that least squares from the kept ones
    explains, which follows from the correlation matrix alone; above
    ``maximum`` the feature is dropped.  This also finds a feature that is the
    sum of two others, which no pair shows.  Features without a correlation
    to price are never kept and have no r2.
    """
    r = _feature_correlations(sales)
    candidates = sorted(FEATURE_COLUMNS, key=lambda c: (-abs(r[c, "price"] or 0.0), c))
    kept, rows = [], []
    for c in candidates:
        if r[c, "price"] is None:
            rows.append((c, None, None, False))
            continue
        among = np.array([[r[a, b] or 0.0 for b in kept] for a in kept]).reshape(len(kept), len(kept))
        to_kept = np.array([r[c, k] or 0.0 for k in kept])
        r2 = float(np.clip(to_kept @ np.linalg.lstsq(among, to_kept, rcond=None)[0], 0.0, 1.0)) if kept else 0.0
        rows.append((c, r[c, "price"], r2, r2 <= maximum))
        if r2 <= maximum:
            kept.append(c)
    return sales.sparkSession.createDataFrame(rows, "column_name string, r double, r2 double, kept boolean")


def independent_house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return independent_features(houses(spark, data_dir))


NEAR_CONSTANT_SHARE = 0.95
RESTATES_LABEL_R = 0.95


def screen(sales: DataFrame) -> DataFrame:
    """Flag candidate features that are nearly constant or nearly restate price."""
    shares = value_share_profile(sales, FEATURE_COLUMNS)
    corr = price_correlation_table(sales).select("column_name", "r")
    return corr.join(shares, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "top_share",
        "r",
        (F.col("top_share") >= NEAR_CONSTANT_SHARE).alias("near_constant"),
        F.coalesce(F.abs("r") >= RESTATES_LABEL_R, F.lit(False)).alias("restates_label"),
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen(houses(spark, data_dir))


SCREEN_FEATURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT count(DISTINCT {c}) FROM house_sales) AS distinct_values,
       (SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c})) AS top_share,
       (SELECT {_sql_r(c, 'price')} FROM house_sales) AS r,
       (SELECT max(n) / sum(n) >= {NEAR_CONSTANT_SHARE} FROM (SELECT count(*) AS n FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c})) AS near_constant,
       coalesce((SELECT abs({_sql_r(c, 'price')}) >= {RESTATES_LABEL_R} FROM house_sales), false) AS restates_label"""
    for c in FEATURE_COLUMNS
)


# --- validation and splitting ---------------------------------------------------------------

AS_OF_DATE = dt.date(2025, 1, 1)


def validation_rules(as_of: dt.date = AS_OF_DATE):
    """Rules a sale must pass, in order; the first failure names the reason."""
    return [
        ("price_not_positive", F.col("price") > 0),
        ("no_living_area", F.col("sqft_living") > 0),
        ("sale_after_as_of_date", F.col("sale_date") <= F.lit(as_of)),
    ]


def validate_sales(sales: DataFrame, out_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Write valid sales and the quarantine (with the failing rule); return the valid ones."""
    tagged = tag_failures(sales, validation_rules(as_of), "failed_rule")
    write_table(tagged.where(F.col("failed_rule").isNotNull()), f"{out_dir}/quarantine")
    valid = tagged.where(F.col("failed_rule").isNull()).select(*HOUSE_COLUMNS)
    return write_and_reload(valid, f"{out_dir}/valid")


def house_sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_sales(houses(spark, data_dir), run_folder(spark, "house_sales_validation"))


HOUSE_SALES_VALIDATION_SQL = f"""
SELECT {_names(HOUSE_COLUMNS)} FROM house_sales
WHERE price > 0 AND sqft_living > 0 AND sale_date <= DATE '{AS_OF_DATE.isoformat()}'
"""


def split_sales(sales: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Tag each sale 'train' or 'test' by a hash of its property id and the seed."""
    return hash_split(sales, "id", seed, test_share)


def house_sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sales(houses(spark, data_dir)).select("id", "sale_date", "price", "split")


# --- encoding ------------------------------------------------------------------------------


def model_rows(sales: DataFrame) -> DataFrame:
    """Sales usable by the price model, with the above-ground share added."""
    return sales.where(F.col("price").isNotNull() & (F.col("sqft_living") != 0)).withColumn(
        "sqft_above_percentage", safe_ratio(F.col("sqft_above"), F.col("sqft_living"))
    )


def encode_features(sales: DataFrame) -> DataFrame:
    """Each sale with a living area as the price model's numeric feature vector."""
    rows = sales.where(F.col("sqft_living") != 0).withColumn(
        "sqft_above_percentage", safe_ratio(F.col("sqft_above"), F.col("sqft_living"))
    )
    model = Pipeline(stages=encoding_stages(MODEL_NUMERIC, MODEL_CATEGORIES, MODEL_NUMERIC_AFTER)).fit(rows)
    return model.transform(rows).select("id", "sale_date", vector_to_array("features").alias("features"))


def encode_house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_features(houses(spark, data_dir))


def _one_hot_sql(c: str) -> str:
    return (
        f"list_transform(range(ix_{c}.k - 1), "
        f"lambda i: CASE WHEN i = ix_{c}.idx THEN 1.0 ELSE 0.0 END)"
    )


ENCODE_HOUSE_FEATURES_SQL = (
    "WITH kept AS (SELECT * FROM house_sales WHERE sqft_living <> 0),\n"
    + ",\n".join(
        f"ix_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR)) - 1 AS idx, "
        f"count(*) OVER () AS k "
        f"FROM kept GROUP BY {c})"
        for c in MODEL_CATEGORIES
    )
    + "\nSELECT id, sale_date, list_concat([CAST(bedrooms AS DOUBLE), bathrooms, CAST(sqft_living AS DOUBLE), "
    "CAST(sqft_above AS DOUBLE) / sqft_living, floors], "
    + ", ".join(_one_hot_sql(c) for c in MODEL_CATEGORIES)
    + ", [CAST(waterfront AS DOUBLE)]) AS features\nFROM kept "
    + " ".join(f"JOIN ix_{c} ON kept.{c} = ix_{c}.v" for c in MODEL_CATEGORIES)
)


# --- least squares ------------------------------------------------------------------------


def simple_fit(sales: DataFrame, features=SIMPLE_FEATURES):
    priced = sales.where(F.col("price").isNotNull())
    return priced, least_squares(priced, features, "price")


def simple_regression(sales: DataFrame, out_dir: str | None = None) -> DataFrame:
    """OLS coefficients of price on bedrooms, bathrooms and living area.

    Predictions for the fitted rows are written below ``out_dir``.
    """
    priced, model = simple_fit(sales)
    if out_dir is not None:
        preds = model.transform(assemble(priced, SIMPLE_FEATURES)).drop("features")
        write_table(preds, f"{out_dir}/predictions")
    return coefficient_rows(sales.sparkSession, model, SIMPLE_FEATURES)


def simple_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return simple_regression(houses(spark, data_dir), run_folder(spark, "simple_regression"))


def fit_scores(sales: DataFrame) -> DataFrame:
    """rows, R2, RMSE and MAE of the simple fit on the rows it was fitted on."""
    priced, model = simple_fit(sales)
    preds = model.transform(assemble(priced, SIMPLE_FEATURES))
    return regression_scores(preds, "price")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_scores(houses(spark, data_dir))


def holdout_comparison(sales: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Train and hold-out R2 and RMSE of untuned OLS fits on three and six features."""
    tagged = split_sales(sales.where(F.col("price").isNotNull()), seed, test_share).persist(StorageLevel.MEMORY_AND_DISK)
    train = tagged.where(F.col("split") == "train")
    results = None
    for name, features in (("three", SIMPLE_FEATURES), ("six", SIX_FEATURES)):
        model = least_squares(train, features, "price")
        preds = model.transform(assemble(tagged, features))
        scores = preds.groupBy("split").agg(
            F.count(F.lit(1)).alias("rows"),
            (F.lit(1.0) - F.try_divide(F.sum((F.col("price") - F.col("prediction")) ** 2), F.var_pop("price") * F.count(F.lit(1)))).alias("r2"),
            F.sqrt(F.avg((F.col("price") - F.col("prediction")) ** 2)).alias("rmse"),
        )
        wide = scores.agg(
            F.lit(name).alias("feature_set"),
            *[
                F.max(F.when(F.col("split") == side, F.col(m))).alias(f"{side}_{m}")
                for side in ("train", "test")
                for m in ("rows", "r2", "rmse")
            ],
        )
        results = wide if results is None else results.unionByName(wide)
    out = results.select(
        "feature_set",
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        "train_r2", "train_rmse", "test_r2", "test_rmse",
    )
    return out


def holdout_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_comparison(houses(spark, data_dir))


# --- regularised fits ---------------------------------------------------------------------

REGULARIZED_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "grade"]
REGULARIZATION = 0.1
ELASTIC_NET_MIXES = [0.0, 0.5, 1.0]


def regularized_fits(sales: DataFrame, reg: float = REGULARIZATION, mixes=ELASTIC_NET_MIXES) -> DataFrame:
    """Ridge, elastic-net and lasso coefficients of price in millions.

    The data is reduced to its means, deviations and covariances by one
    distributed aggregate; each penalty mix is then solved exactly on the
    4 x 4 standardised Gram matrix.
    """
    priced = sales.where(F.col("price").isNotNull()).withColumn("price_millions", F.col("price") / 1_000_000)
    moments = standardized_moments(priced, REGULARIZED_FEATURES, "price_millions")
    rows = []
    for alpha in mixes:
        intercept, w = elastic_net_from_moments(moments, reg, alpha)
        rows.append((float(alpha), "intercept", float(intercept)))
        rows += [(float(alpha), name, float(x)) for name, x in zip(REGULARIZED_FEATURES, w)]
    return sales.sparkSession.createDataFrame(rows, "alpha double, term string, coefficient double")


def regularized_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return regularized_fits(houses(spark, data_dir))


# --- tuned price model -----------------------------------------------------------------------


def _tune(sales: DataFrame, seed: int = SPLIT_SEED):
    """The split sales, the tuned model and the validation R2 of each candidate."""
    tagged = split_sales(model_rows(sales), seed, TEST_SHARE).persist(StorageLevel.MEMORY_AND_DISK)
    encoders = encoding_stages(MODEL_NUMERIC, MODEL_CATEGORIES, MODEL_NUMERIC_AFTER, handle_invalid="keep")
    train = tagged.where(F.col("split") == "train")
    return tagged, *tune_linear(train, encoders, "price", MODEL_REG_PARAMS, MODEL_ELASTIC_NET_PARAMS, 0.8, seed)


def grid_score_table(sales: DataFrame) -> DataFrame:
    """Validation R2 of every (regParam, elasticNetParam) candidate."""
    tagged, _, rows = _tune(sales)
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    tagged.unpersist()
    return sales.sparkSession.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "reg_param double, elastic_net_param double, validation_r2 double, is_best boolean",
    )


def grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_score_table(houses(spark, data_dir))


def tuned_price_model(sales: DataFrame, out_dir: str) -> DataFrame:
    """Tune, refit on all training rows, save the model and score both parts."""
    tagged, best, _ = _tune(sales)
    best.write().save(f"{out_dir}/model")
    scored = best.transform(tagged)
    preds = scored.drop(*[c for c in scored.columns if c.endswith("__index") or c.endswith("__vector")])
    write_table(preds.where(F.col("split") == "test").drop("features"), f"{out_dir}/holdout_predictions")
    scores = {
        r.split: r
        for r in preds.groupBy("split")
        .agg(
            (F.lit(1.0) - F.sum((F.col("price") - F.col("prediction")) ** 2) / (F.var_pop("price") * F.count(F.lit(1)))).alias("r2"),
            F.sqrt(F.avg((F.col("price") - F.col("prediction")) ** 2)).alias("rmse"),
        )
        .collect()
    }
    lr_model = best.stages[-1]
    tagged.unpersist()
    row = (
        float(lr_model.getOrDefault("regParam")),
        float(lr_model.getOrDefault("elasticNetParam")),
        scores["train"].r2 if "train" in scores else None,
        scores["train"].rmse if "train" in scores else None,
        scores["test"].r2 if "test" in scores else None,
        scores["test"].rmse if "test" in scores else None,
    )
    return sales.sparkSession.createDataFrame(
        [row], "reg_param double, elastic_net_param double, train_r2 double, train_rmse double, test_r2 double, test_rmse double"
    )


def house_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_price_model(houses(spark, data_dir), run_folder(spark, "house_price_model"))


def score_later_sales(sales: DataFrame, out_dir: str, fit_year: int = 2023, score_year: int = 2024) -> DataFrame:
    """Fit encoding and model on one year's sales, save, reload and score the next year's.

    Categories unseen in the fitting year get their own index, so every
    later sale is scored.
    """
    rows = model_rows(sales)
    fit_rows = rows.where(F.year("sale_date") == fit_year)
    lr = LinearRegression(featuresCol="features", labelCol="price", regParam=0.1, elasticNetParam=0.0)
    pipeline = Pipeline(
        stages=[*encoding_stages(MODEL_NUMERIC, MODEL_CATEGORIES, MODEL_NUMERIC_AFTER, handle_invalid="keep"), lr]
    )
    pipeline.fit(fit_rows).write().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    scored = model.transform(rows.where(F.year("sale_date") == score_year))
    return scored.select("id", "sale_date", "price", "prediction")


def score_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_later_sales(houses(spark, data_dir), run_folder(spark, "score_new_sales"))


# --- price tiers ---------------------------------------------------------------------------

TIER_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "floors", "waterfront", "view", "condition", "grade", "yr_built", "zipcode"]
# Rank error of the tercile estimate, as a fraction of the rows.
TERCILE_ACCURACY = 100_000


def price_tiers(sales: DataFrame, out_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Decision tree (depth 5) predicting low, middle and high price tiers.

    Terciles come from a quantile sketch in one pass; a fifth of the
    properties, chosen by a hash of the id, is held out and predicted.
    """
    priced = sales.where(F.col("price") > 0)
    low_cut, high_cut = priced.agg(F.percentile_approx("price", [1 / 3, 2 / 3], TERCILE_ACCURACY)).first()[0]
    tiered = priced.withColumn(
        "tier",
        F.when(F.col("price") < F.lit(low_cut), "low").when(F.col("price") >= F.lit(high_cut), "high").otherwise("middle"),
    )
    tagged = hash_split(tiered, "id", seed, TEST_SHARE).persist(StorageLevel.MEMORY_AND_DISK)
    labels = StringIndexer(inputCol="tier", outputCol="tier_index").fit(tagged.where(F.col("split") == "train"))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="tier_index", maxDepth=5, seed=seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=TIER_FEATURES, outputCol="features"),
            labels,
            tree,
            IndexToString(inputCol="prediction", outputCol="predicted_tier", labels=labels.labels),
        ]
    )
    model = pipeline.fit(tagged.where(F.col("split") == "train"))
    model.write().save(f"{out_dir}/model")
    held = model.transform(tagged.where(F.col("split") == "test"))
    return held.select("id", "sale_date", "tier", "predicted_tier")


def price_tier_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_tiers(houses(spark, data_dir), run_folder(spark, "price_tier_tree"))


# --- segments ------------------------------------------------------------------------------

SEGMENT_FEATURES = ["sqft_living", "bathrooms", "grade", "price"]
SEGMENTS = 5


def segment_sales(sales: DataFrame, out_dir: str, k: int = SEGMENTS, seed: int = SPLIT_SEED) -> DataFrame:
    """k-means segments of sales by size, quality and price, run to a fixed point.

    Features are divided by their population deviation (from one
    aggregate).  Lloyd iterations run until no centre moves, so every row
    ends at its nearest centre and every centre is its rows' mean.
    """
    rows = sales.where((F.col("price") > 0) & (F.col("sqft_living") > 0))
    stds = rows.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in SEGMENT_FEATURES]).first().asDict()
    scaled = rows.withColumns({f"z_{c}": F.col(c).cast("double") / F.lit(stds[c]) for c in SEGMENT_FEATURES})
    data = assemble(scaled, [f"z_{c}" for c in SEGMENT_FEATURES]).persist(StorageLevel.MEMORY_AND_DISK)
    model = settled_kmeans(data, k, seed)
    model.write().save(f"{out_dir}/model")
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    write_table(sales.sparkSession.createDataFrame(centres, "cluster int, centre array<double>"), f"{out_dir}/centres")
    out = model.transform(data).select("id", "sale_date", "price", F.col("cluster").cast("int"))
    return out


def house_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_sales(houses(spark, data_dir), run_folder(spark, "house_segments"))
