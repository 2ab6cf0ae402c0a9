import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from lectern.plans import messages as ms
from lectern.plans import subscribers as sb
from tests.oracle import assert_matches_sql

CASES = [
    (sb.subscriber_month_labels, sb.SUBSCRIBER_MONTH_LABELS_SQL),
    (sb.null_profile, sb.NULL_PROFILE_SQL),
    (sb.index_categories, sb.INDEX_CATEGORIES_SQL),
    (ms.confusion_matrix, ms.CONFUSION_MATRIX_SQL),
    (ms.accuracy, ms.ACCURACY_SQL),
    (ms.classification_report_job, ms.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_labels_on_examples(spark):
    import datetime as dt

    df = spark.createDataFrame([(601, dt.date(2019, 2, 28), "Norway"), (12345678901, dt.date(2020, 1, 1), None)],
                               "customer_id bigint, observation_date date, country string")
    rows = sb.month_labels(df).orderBy("customer_id").collect()
    assert rows[0].date_text == "February 28, 2019" and rows[0].padded_id == ".......601"
    assert rows[0].country_field == "Norway" + " " * 14
    assert rows[1].padded_id == "12345678901" and rows[1].country_field is None


def _matrix_rows(spark, matrix, classes):
    rows = []
    for i, a in enumerate(classes):
        for j, p in enumerate(classes):
            rows += [(a, p)] * matrix[i][j]
    return spark.createDataFrame(rows, "actual string, predicted string")


def test_accuracy_on_empty_input(spark):
    df = spark.createDataFrame([], "label string, punct int")
    row = ms.accuracy_summary(df, F.col("label"), ms.rule_prediction()).collect()[0]
    assert (row.messages, row.correct, row.accuracy, row.majority_rate) == (0, 0, None, None)


def test_trained_classifiers(spark, data_root):
    d = data_root + "/sf0.1"
    n = spark.read.parquet(d + "/sms_messages.parquet").count()
    lr = ms.sms_logistic_classifier(spark, d).collect()
    assert abs(len(lr) / n - 0.3) <= 0.005 + 1.5 / math.sqrt(n)
    assert all((r.prediction == "spam") == (r.probability >= 0.5) for r in lr)
    nb = ms.sms_naive_bayes(spark, d).collect()
    assert {r.msg_id for r in nb} == {r.msg_id for r in lr}
    svm = ms.sms_linear_svm(spark, d).collect()
    assert all((r.prediction == "spam") == (r.margin > 0) for r in svm)
    cmp = {r.model: r for r in ms.sms_classifier_comparison_job(spark, d).collect()}
    assert set(cmp) == {"logistic_regression", "naive_bayes", "linear_svm"}
    assert len({(r.test_rows, r.majority_rate) for r in cmp.values()}) == 1
    assert cmp["logistic_regression"].test_rows == len(lr)
    for r in cmp.values():
        assert all(0 <= x <= 1 for x in (r.accuracy, r.majority_rate, r.spam_precision, r.spam_recall))
    assert cmp["logistic_regression"].accuracy >= cmp["logistic_regression"].majority_rate - 0.02


def test_usage_forecast_quality_and_multi_file_read(spark, data_root, scratch):
    d = data_root + "/sf0.1"
    src = spark.read.parquet(d + "/subscriber_months.parquet")
    src.repartition(3).write.parquet(scratch + "/part_a")
    src.limit(0).write.parquet(scratch + "/part_b")
    both = sb.read_snapshot_files(spark, [scratch + "/part_a", scratch + "/part_b"])
    assert both.count() == src.count()
    row = sb.usage_forecast(both, scratch + "/forecast").collect()[0]
    assert row.reg_param in sb.FORECAST_REG_PARAMS and row.elastic_net_param in sb.FORECAST_MIXES
    assert row.test_r2 >= 0.6


def test_kernel_classifier_separates_a_ring(spark, scratch):
    angle, far = F.col("id") * 0.1, F.col("id") % 2 == 1
    radius = F.when(far, 3.0).otherwise(0.5)
    ring = spark.range(600).select(F.col("id").alias("msg_id"), F.when(far, "spam").otherwise("ham").alias("label"), (radius * F.cos(angle)).alias("x"), (radius * F.sin(angle)).alias("y"))
    held = ms.kernel_svm_predictions(ring, scratch, ["x", "y"]).collect()
    assert 100 < len(held) < 260
    assert all(r.prediction == r.label and (r.margin > 0) == (r.prediction == "spam") for r in held)


def test_random_waves_approximate_the_kernel():
    x = pd.DataFrame({"x": [0.0, 1.0, 5.0], "y": [0.0, 1.0, 5.0]})
    waves = np.stack(ms.random_waves(2, waves=20_000)(x.x, x.y))
    assert waves @ waves.T == pytest.approx(np.exp(-((x.to_numpy()[:, None] - x.to_numpy()) ** 2).sum(axis=2) / 2), abs=0.03)


def test_kernel_classifier_beats_the_larger_class(spark, data_root):
    held = ms.sms_kernel_svm(spark, f"{data_root}/sf0.1").toPandas()
    assert (held.label == held.prediction).mean() > held.label.value_counts(normalize=True).max() + 0.01
    assert held.msg_id.is_unique
