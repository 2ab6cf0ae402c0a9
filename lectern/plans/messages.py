"""Text-message classification: a fixed punctuation rule and three trained models.

Messages are labelled 'ham' or 'spam'.  The rule-based predictions give
exactly reproducible reports; the trained classifiers (logistic regression,
multinomial naive Bayes and a linear support-vector machine) use the
recorded length and punctuation count on one shared 70/30 split.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.features import hash_split
from lectern.operators.metrics import accuracy_summary, classification_report, confusion_counts
from lectern.operators.models import assemble
from lectern.operators.python_columns import with_python_column
from lectern.operators.relational import small_side
from lectern.sources.tables import read_table, write_and_reload, write_table
from lectern.workspace import run_folder

CLASSES = ["ham", "spam"]
# The fixed rule: a message with at least this many punctuation marks is spam.
SPAM_PUNCT_THRESHOLD = 7
FEATURES = ["length", "punct"]
SPLIT_SEED = 42
TEST_SHARE = 0.3


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def rule_prediction() -> Column:
    return F.when(F.col("punct") >= SPAM_PUNCT_THRESHOLD, F.lit("spam")).otherwise(F.lit("ham"))


_RULE_SQL = f"CASE WHEN punct >= {SPAM_PUNCT_THRESHOLD} THEN 'spam' ELSE 'ham' END"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(messages(spark, data_dir), F.col("label"), rule_prediction(), CLASSES)


CONFUSION_MATRIX_SQL = f"""
WITH grid AS (SELECT a.c AS actual, p.c AS predicted FROM (VALUES ('ham'), ('spam')) a(c), (VALUES ('ham'), ('spam')) p(c)),
counts AS (SELECT label AS actual, {_RULE_SQL} AS predicted, count(*) AS n FROM sms_messages GROUP BY 1, 2)
SELECT grid.actual, grid.predicted, CAST(coalesce(counts.n, 0) AS BIGINT) AS messages
FROM grid LEFT JOIN counts USING (actual, predicted)
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_summary(messages(spark, data_dir), F.col("label"), rule_prediction())


ACCURACY_SQL = f"""
WITH per_label AS (SELECT label, count(*) AS n, count(*) FILTER (WHERE label = {_RULE_SQL}) AS ok
                   FROM sms_messages GROUP BY label)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS messages, CAST(coalesce(sum(ok), 0) AS BIGINT) AS correct,
       sum(ok) / sum(n) AS accuracy, max(n) / sum(n) AS majority_rate
FROM per_label
"""


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(confusion_matrix(spark, data_dir), CLASSES)


def classification_report_sql(classes, confusion_sql: str, count_name: str) -> str:
    """SQL for the per-class report over a confusion-matrix query."""
    per = []
    for c in classes:
        per.append(
            f"""SELECT '{c}' AS class,
  coalesce(sum({count_name}) FILTER (WHERE actual = '{c}' AND predicted = '{c}') / nullif(sum({count_name}) FILTER (WHERE predicted = '{c}'), 0), 0.0) AS precision,
  coalesce(sum({count_name}) FILTER (WHERE actual = '{c}' AND predicted = '{c}') / nullif(sum({count_name}) FILTER (WHERE actual = '{c}'), 0), 0.0) AS recall,
  CAST(sum({count_name}) FILTER (WHERE actual = '{c}') AS BIGINT) AS support FROM cm"""
        )
    return f"""
WITH cm AS ({confusion_sql}),
per AS ({' UNION ALL '.join(per)}),
per_f AS (SELECT class, precision, recall,
                 coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, support FROM per),
tot AS (SELECT CAST(sum({count_name}) AS BIGINT) AS total,
               coalesce(sum({count_name}) FILTER (WHERE actual = predicted) / nullif(sum({count_name}), 0), 0.0) AS acc FROM cm)
SELECT class, precision, recall, f1, support FROM per_f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM tot) FROM per_f
UNION ALL SELECT 'weighted avg',
  coalesce(sum(precision * support) / nullif((SELECT total FROM tot), 0), 0.0),
  coalesce(sum(recall * support) / nullif((SELECT total FROM tot), 0), 0.0),
  coalesce(sum(f1 * support) / nullif((SELECT total FROM tot), 0), 0.0), (SELECT total FROM tot) FROM per_f
"""


CLASSIFICATION_REPORT_SQL = classification_report_sql(CLASSES, CONFUSION_MATRIX_SQL, "messages")


# --- trained classifiers ------------------------------------------------------------


def prepared(df: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Numeric label (spam = 1), feature vector and a 70/30 split by message id."""
    labelled = df.withColumn("class", F.when(F.col("label") == "spam", 1.0).otherwise(0.0))
    return hash_split(assemble(labelled, FEATURES), "msg_id", seed, test_share)


def _name(prediction: Column) -> Column:
    return F.when(prediction == 1.0, F.lit("spam")).otherwise(F.lit("ham"))


def logistic_predictions(df: DataFrame, out_dir: str) -> DataFrame:
    data = prepared(df)
    model = LogisticRegression(featuresCol="features", labelCol="class", threshold=0.5).fit(data.where("split = 'train'"))
    model.write().save(f"{out_dir}/model")
    held = model.transform(data.where("split = 'test'"))
    p = vector_to_array("probability")[1]
    return held.select("msg_id", "label", F.when(p >= 0.5, "spam").otherwise("ham").alias("prediction"), p.alias("probability"))


def sms_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_predictions(messages(spark, data_dir), run_folder(spark, "sms_logistic"))


def naive_bayes_predictions(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    data = prepared(df)
    model = NaiveBayes(featuresCol="features", labelCol="class", modelType="multinomial", smoothing=1.0).fit(
        data.where("split = 'train'")
    )
    if out_dir is not None:
        model.write().save(f"{out_dir}/model")
    held = model.transform(data.where("split = 'test'"))
    return held.select("msg_id", "label", _name(F.col("prediction")).alias("prediction"))


def sms_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_bayes_predictions(messages(spark, data_dir), run_folder(spark, "sms_naive_bayes"))


def svm_predictions(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    data = prepared(df)
    model = LinearSVC(featuresCol="features", labelCol="class", maxIter=200).fit(data.where("split = 'train'"))
    if out_dir is not None:
        model.write().save(f"{out_dir}/model")
    held = model.transform(data.where("split = 'test'"))
    margin = vector_to_array("rawPrediction")[1]
    return held.select("msg_id", "label", F.when(margin > 0, "spam").otherwise("ham").alias("prediction"), margin.alias("margin"))


def sms_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return svm_predictions(messages(spark, data_dir), run_folder(spark, "sms_linear_svm"))


KERNEL_WAVES = 2048
KERNEL_SEED = 42
KERNEL_PENALTY = 1e-4


def random_waves(inputs: int, width: float = 1.0, waves: int = KERNEL_WAVES, seed: int = KERNEL_SEED) -> Callable[..., pd.Series]:
    """Random cosine features whose products approximate exp(-d^2 / (2 width^2)) of two rows' distance d.

    The result takes ``inputs`` columns and gives an array of ``waves`` numbers
    per row.  The products miss the kernel by about 1 / sqrt(waves).
    """
    random = np.random.default_rng(seed)
    directions = random.normal(scale=1 / width, size=(inputs, waves))
    shifts = random.uniform(0, 2 * np.pi, waves)

    def features(*columns: pd.Series) -> pd.Series:
        angles = sum(c.to_numpy(float)[:, None] * d for c, d in zip(columns, directions)) + shifts
        return pd.Series(list(np.cos(angles) * np.sqrt(2 / waves)))

    return features


def kernel_svm_predictions(df: DataFrame, out_dir: str, inputs: list[str] = FEATURES, width: float = 1.0) -> DataFrame:
    """Predict held-out messages by a support-vector classifier with a Gaussian kernel.

    Messages alike in ``inputs`` and label are one weighted training row, and
    only distinct inputs are scored, so the wide feature vectors grow with
    the number of different inputs, not of messages.  Writes the model to ``out_dir``.
    """
    labelled = df.withColumn("class", F.when(F.col("label") == "spam", 1.0).otherwise(0.0))
    data = hash_split(labelled, "msg_id", SPLIT_SEED, TEST_SHARE)
    waves = random_waves(len(inputs), width)

    def with_features(rows: DataFrame) -> DataFrame:
        return with_python_column(rows, "waves", waves, inputs, "array<double>").withColumn("features", array_to_vector("waves")).drop("waves")

    alike = data.where("split = 'train'").groupBy(*inputs, "class").agg(F.count("*").cast("double").alias("weight"))
    svm = LinearSVC(featuresCol="features", labelCol="class", weightCol="weight", maxIter=100, regParam=KERNEL_PENALTY, standardization=False)
    model = svm.fit(with_features(alike))
    model.write().save(f"{out_dir}/model")
    held = data.where("split = 'test'")
    scored = model.transform(with_features(held.select(*inputs).distinct())).select(*inputs, vector_to_array("rawPrediction")[1].alias("margin"))
    scored = write_and_reload(scored, f"{out_dir}/margins")
    joined = held.join(small_side(scored), inputs)
    return joined.select("msg_id", "label", F.when(F.col("margin") > 0, "spam").otherwise("ham").alias("prediction"), "margin")


def sms_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_svm_predictions(messages(spark, data_dir), run_folder(spark, "sms_kernel_svm"))


def compare_classifiers(df: DataFrame, out_dir: str) -> DataFrame:
    """Fit the three models on one split and compare their test accuracy.

    Writes each model's confusion matrix below ``out_dir``.
    """
    data = prepared(df).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    models = {
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="class"),
        "naive_bayes": NaiveBayes(featuresCol="features", labelCol="class", modelType="multinomial", smoothing=1.0),
        "linear_svm": LinearSVC(featuresCol="features", labelCol="class", maxIter=200),
    }
    results = None
    for name, estimator in models.items():
        held = estimator.fit(train).transform(test).select("label", _name(F.col("prediction")).alias("predicted"))
        cm = confusion_counts(held, F.col("label"), F.col("predicted"), CLASSES)
        write_table(cm, f"{out_dir}/confusion/{name}")
        summary = cm.agg(
            F.lit(name).alias("model"),
            F.sum("messages").cast("bigint").alias("test_rows"),
            F.coalesce(F.try_divide(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("messages")).otherwise(0)).cast("double"), F.sum("messages").cast("double")), F.lit(0.0)).alias("accuracy"),
            F.coalesce(F.try_divide(F.greatest(
                F.sum(F.when(F.col("actual") == "ham", F.col("messages")).otherwise(0)),
                F.sum(F.when(F.col("actual") == "spam", F.col("messages")).otherwise(0)),
            ).cast("double"), F.sum("messages").cast("double")), F.lit(0.0)).alias("majority_rate"),
            F.coalesce(F.try_divide(F.sum(F.when((F.col("actual") == "spam") & (F.col("predicted") == "spam"), F.col("messages")).otherwise(0)).cast("double"),
                                    F.sum(F.when(F.col("predicted") == "spam", F.col("messages")).otherwise(0)).cast("double")), F.lit(0.0)).alias("spam_precision"),
            F.coalesce(F.try_divide(F.sum(F.when((F.col("actual") == "spam") & (F.col("predicted") == "spam"), F.col("messages")).otherwise(0)).cast("double"),
                                    F.sum(F.when(F.col("actual") == "spam", F.col("messages")).otherwise(0)).cast("double")), F.lit(0.0)).alias("spam_recall"),
        )
        results = summary if results is None else results.unionByName(summary)
    return results


def sms_classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_classifiers(messages(spark, data_dir), run_folder(spark, "sms_classifier_comparison"))


# --- recounted features -----------------------------------------------------------------------

PUNCTUATION = r"[!-/:-@\[-`{-~]"


def count_characters(texts: pd.Series) -> pd.Series:
    return texts.str.len()


def count_punctuation(texts: pd.Series) -> pd.Series:
    return texts.str.count(PUNCTUATION)


def check_features(
    df: DataFrame, length: Callable[[pd.Series], pd.Series] = count_characters, punct: Callable[[pd.Series], pd.Series] = count_punctuation
) -> DataFrame:
    """Compare the recorded length and punctuation of each message with counts by the caller's code.

    The code gets a pandas Series of messages and returns one whole number for each.
    """
    counted = with_python_column(df, "counted_length", length, ["message"], "int")
    counted = with_python_column(counted, "counted_punct", punct, ["message"], "int")
    agree = F.col("length").eqNullSafe(F.col("counted_length")) & F.col("punct").eqNullSafe(F.col("counted_punct"))
    return counted.select("msg_id", "length", "punct", "counted_length", "counted_punct", agree.alias("correct"))


def sms_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_features(messages(spark, data_dir))


SMS_FEATURE_CHECK_SQL = r"""
WITH c AS (SELECT *, CAST(length(message) AS INTEGER) AS counted_length,
                  CAST(len(regexp_extract_all(message, '[!-/:-@\[-`{-~]')) AS INTEGER) AS counted_punct FROM sms_messages)
SELECT msg_id, length, punct, counted_length, counted_punct, length = counted_length AND punct = counted_punct AS correct FROM c
"""


# --- spam by words ------------------------------------------------------------------------------

WORD_FEATURES = 1 << 14
WORD_SMOOTHING = 0.25


def word_model_predictions(df: DataFrame, out_dir: str) -> DataFrame:
    """Predict held-out messages from their words by naive Bayes.

    The split hashes the text, so equal messages are on one side.  Words are
    hashed to features, so there is no vocabulary to learn.  Writes the
    model, the confusion matrix and the report per class to ``out_dir``.
    """
    labelled = df.withColumn("class", F.when(F.col("label") == "spam", 1.0).otherwise(0.0))
    data = hash_split(labelled, "message", SPLIT_SEED, TEST_SHARE)
    words = RegexTokenizer(inputCol="message", outputCol="words", pattern=r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]", gaps=False)
    stages = [words, HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES), NaiveBayes(labelCol="class", smoothing=WORD_SMOOTHING)]
    model = Pipeline(stages=stages).fit(data.where("split = 'train'"))
    model.write().save(f"{out_dir}/model")
    held = model.transform(data.where("split = 'test'")).select("msg_id", "label", _name(F.col("prediction")).alias("prediction"))
    held = write_and_reload(held, f"{out_dir}/predictions")
    confusion = write_and_reload(confusion_counts(held, F.col("label"), F.col("prediction"), CLASSES), f"{out_dir}/confusion")
    write_table(classification_report(confusion, CLASSES), f"{out_dir}/report")
    return held


def spam_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_model_predictions(messages(spark, data_dir), run_folder(spark, "spam_text_model"))
