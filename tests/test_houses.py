import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.plans import houses as hs
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (hs.sale_price_sum, hs.SALE_PRICE_SUM_SQL),
    (hs.house_ratio_columns, hs.HOUSE_RATIO_COLUMNS_SQL),
    (hs.describe_house_sales, hs.DESCRIBE_HOUSE_SALES_SQL),
    (hs.price_correlations, hs.PRICE_CORRELATIONS_SQL),
    (hs.feature_correlation_matrix, hs.FEATURE_CORRELATION_MATRIX_SQL),
    (hs.select_features_by_correlation, hs.SELECT_FEATURES_BY_CORRELATION_SQL),
    (hs.screen_features, hs.SCREEN_FEATURES_SQL),
    (hs.house_sales_validation, hs.HOUSE_SALES_VALIDATION_SQL),
    (hs.encode_house_features, hs.ENCODE_HOUSE_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_house_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, digits=8)


def _numpy_sales(data_dir, cols, where="price IS NOT NULL"):
    _, rows = duckdb_rows(data_dir, f"SELECT {', '.join(cols)} FROM house_sales WHERE {where}")
    return np.array(rows, dtype=float)


def test_simple_regression_matches_numpy(spark, odd):
    data = _numpy_sales(odd, ["price", *hs.SIMPLE_FEATURES])
    X = np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta = np.linalg.lstsq(X, data[:, 0], rcond=None)[0]
    got = {r.term: r.coefficient for r in hs.simple_regression_job(spark, odd).collect()}
    want = dict(zip(["intercept", *hs.SIMPLE_FEATURES], beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6)
    resid = data[:, 0] - X @ beta
    m = hs.regression_metrics(spark, odd).collect()[0]
    assert m.rows == len(data)
    assert m.r2 == pytest.approx(1 - (resid**2).sum() / ((data[:, 0] - data[:, 0].mean()) ** 2).sum(), rel=1e-6)
    assert m.rmse == pytest.approx(math.sqrt((resid**2).mean()), rel=1e-6)
    assert m.mae == pytest.approx(np.abs(resid).mean(), rel=1e-6)


def _elastic_net_brute(X, y, lam, alpha):
    sx, sy = X.std(0), y.std()
    Z, u = X / sx, y / sy
    Zc, uc = Z - Z.mean(0), u - u.mean()
    n = len(y)
    v = np.zeros(X.shape[1])
    for _ in range(200000):
        old = v.copy()
        for j in range(len(v)):
            r = Zc[:, j] @ (uc - Zc @ v + Zc[:, j] * v[j]) / n
            v[j] = np.sign(r) * max(abs(r) - lam * alpha, 0) / (Zc[:, j] @ Zc[:, j] / n + lam * (1 - alpha))
        if np.abs(v - old).max() < 1e-15:
            break
    w = v * sy / sx
    return y.mean() - w @ X.mean(0), w


def test_regularized_fits_match_direct_solution(spark, sf001):
    data = _numpy_sales(sf001, ["price", *hs.REGULARIZED_FEATURES])
    got = {(r.alpha, r.term): r.coefficient for r in hs.regularized_price_fit(spark, sf001).collect()}
    assert len(got) == 15
    for alpha in (0.0, 0.5, 1.0):
        ic, w = _elastic_net_brute(data[:, 1:], data[:, 0] / 1e6, 0.1, alpha)
        assert got[(alpha, "intercept")] == pytest.approx(ic, rel=1e-6, abs=1e-9)
        for name, x in zip(hs.REGULARIZED_FEATURES, w):
            assert got[(alpha, name)] == pytest.approx(x, rel=1e-6, abs=1e-9)


def test_split_depends_only_on_id(spark, odd):
    sales = spark.read.parquet(odd + "/house_sales.parquet")
    a = hs.split_sales(sales).select("id", "split")
    b = hs.split_sales(sales.repartition(7, "price").sortWithinPartitions("sale_date")).select("id", "split")
    assert sorted(map(tuple, a.distinct().collect())) == sorted(map(tuple, b.distinct().collect()))
    assert a.groupBy("id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    ids = a.distinct()
    n = ids.select("id").distinct().count()
    share = ids.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 0.005 + 1.5 / math.sqrt(n)


def test_holdout_job_laws(spark, data_root):
    out = {r.feature_set: r for r in hs.holdout_regression_job(spark, data_root + "/sf0.1").collect()}
    three, six = out["three"], out["six"]
    n = three.train_rows + three.test_rows
    assert (three.train_rows, three.test_rows) == (six.train_rows, six.test_rows)
    assert abs(three.test_rows / n - 0.2) <= 0.005 + 1.5 / math.sqrt(n)
    assert six.train_r2 >= three.train_r2 - 1e-12
    assert three.test_r2 > 0.6 and six.test_r2 > 0.6


def test_prune_collinear_law(spark, sf001):
    kept = {r.column_name: r.r for r in hs.prune_collinear_features(spark, sf001).collect()}
    sales = spark.read.parquet(sf001 + "/house_sales.parquet")
    names = sorted(kept)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    from lectern.operators.profiling import correlations

    for r in correlations(sales, pairs).collect():
        assert r.r is None or abs(r.r) <= 0.8
    assert 0 < len(kept) < 18


def test_correlation_guards_on_edge_rows(spark):
    from lectern.operators.profiling import correlations

    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.left_column, r.right_column): (r.r, r.pairs) for r in correlations(df, [("a", "b"), ("a", "c"), ("a", "a")]).collect()}
    assert got[("a", "b")] == (None, 3)
    assert got[("a", "c")] == (None, 1)
    assert got[("a", "a")][0] == pytest.approx(1.0)


def test_price_model_meets_quality_bar(spark, data_root):
    row = hs.house_price_model_job(spark, data_root + "/sf0.1").collect()[0]
    assert row.reg_param in hs.MODEL_REG_PARAMS and row.elastic_net_param in hs.MODEL_ELASTIC_NET_PARAMS
    assert row.test_r2 >= 0.7 and abs(row.test_r2 - row.train_r2) <= 0.1


def test_grid_scores_one_best(spark, data_root):
    rows = hs.grid_scores(spark, data_root + "/sf0.1").collect()
    assert len({(r.reg_param, r.elastic_net_param) for r in rows}) == 9
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].validation_r2 == max(r.validation_r2 for r in rows)
    assert all(r.validation_r2 > 0.6 for r in rows)


def test_score_new_sales(spark, data_root):
    d = data_root + "/sf0.1"
    out = hs.score_new_sales(spark, d)
    _, (n2024,) = duckdb_rows(d, "SELECT count(*) FROM house_sales WHERE price IS NOT NULL AND sqft_living <> 0 AND year(sale_date) = 2024")
    assert out.count() == n2024[0]
    assert out.where("prediction IS NULL").count() == 0
    r2 = out.agg((1 - F.sum((F.col("price") - F.col("prediction")) ** 2) / (F.var_pop("price") * F.count("*"))).alias("r2")).first().r2
    if n2024[0] >= 10000:
        assert r2 > 0.6


def test_price_tiers(spark, data_root):
    out = hs.price_tier_tree(spark, data_root + "/sf0.1")
    rows = out.collect()
    assert {r.predicted_tier for r in rows} <= {"low", "middle", "high"}
    acc = sum(r.tier == r.predicted_tier for r in rows) / len(rows)
    assert acc >= 0.55


def test_segments_are_a_fixed_point(spark, data_root):
    d = data_root + "/sf0.01"
    out = hs.house_segments(spark, d)
    sales = spark.read.parquet(d + "/house_sales.parquet").where("price > 0 AND sqft_living > 0")
    assert out.count() == sales.count()
    cols = hs.SEGMENT_FEATURES
    pdf = out.join(sales.dropDuplicates(["id", "sale_date", "price"]), ["id", "sale_date", "price"]).select("cluster", *cols).toPandas()
    X = pdf[cols].to_numpy(float) / sales.select(*[F.stddev_pop(c) for c in cols]).toPandas().to_numpy(float)[0]
    labels = pdf["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centres = np.array([X[labels == k].mean(0) for k in range(5)])
    d2 = ((X[:, None, :] - centres[None]) ** 2).sum(-1)
    nearest = d2.argmin(1)
    assert (d2[np.arange(len(X)), labels] <= d2[np.arange(len(X)), nearest] * (1 + 1e-6) + 1e-12).all()


def _independent(rows):
    return {r.column_name: (r.r2, r.kept) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_independent_features_match_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = hs.independent_house_features(spark, data_dir).collect()
    data = _numpy_sales(data_dir, hs.FEATURE_COLUMNS, "true")
    column = dict(zip(hs.FEATURE_COLUMNS, np.asarray(data, dtype=float).T))
    kept = []
    for row in sorted(rows, key=lambda r: (-abs(r.r), r.column_name)):
        y = column[row.column_name] - column[row.column_name].mean()
        x = np.column_stack([np.ones(len(y))] + [(column[k] - column[k].mean()) / column[k].std() for k in kept])
        left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert row.r2 == pytest.approx(1 - (left @ left) / (y @ y), abs=1e-6)
        assert row.kept == (row.r2 <= hs.MAX_EXPLAINED_SHARE)
        kept += [row.column_name] * row.kept
    found = _independent(rows)
    assert sum(found[c][1] for c in ("sqft_living", "sqft_above", "sqft_basement")) < 3


def test_scaling_and_constants_of_independent_features(spark, tiny):
    sales = hs.houses(spark, tiny)
    plain = _independent(hs.independent_features(sales).collect())
    scaled = _independent(hs.independent_features(sales.withColumn("sqft_lot", F.col("sqft_lot") * 1000.0)).collect())
    assert {c: k for c, (_, k) in plain.items()} == {c: k for c, (_, k) in scaled.items()}
    constant = _independent(hs.independent_features(sales.withColumn("floors", F.lit(0.1))).collect())
    assert constant["floors"] == (None, False)


def test_correlations_of_constants_and_missing_values(spark):
    from lectern.operators.profiling import correlations

    rows = [(0.1, 1e9, 1.0), (0.7, 1e9 + 1, None), (0.7, 1e9 + 2, None), (0.7, 1e9 + 4, float("nan")), (None, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    # Where b is at least 1e9 + 1, a is constant.
    got = {(r.left_column, r.right_column): (r.r, r.pairs) for r in correlations(df.where("b is null or b > 1e9"), [("a", "b"), ("b", "c"), ("b", "b")]).collect()}
    assert got["a", "b"] == (None, 3) and got["b", "c"] == (None, 0)
    assert got["b", "b"][0] == pytest.approx(1.0)
    assert correlations(df, [("a", "c")]).first().pairs == 1
