"""Subscriber snapshots: labels, missing-value profile, category indices and usage forecast.

``subscriber_months`` holds monthly snapshots of every subscriber; the
forecast job predicts next month's chapter views of active subscribers
with a tuned linear model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.numeric import english_date, pad_left, pad_right
from lectern.operators.cleaning import fill_zero
from lectern.operators.features import category_index_table, encoding_stages, hash_split
from lectern.operators.models import tune_linear
from lectern.operators.profiling import missing_profile
from lectern.sources.tables import read_table, table_path, write_and_reload
from lectern.workspace import run_folder

CATEGORY_COLUMNS = ["payment_method_type", "country", "rebill_period_in_months"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_months")


def read_snapshot_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several snapshot files (or folders) as one table."""
    return spark.read.parquet(*paths)


# --- labels and profiles ------------------------------------------------------------


def month_labels(df: DataFrame) -> DataFrame:
    """English date text, a dot-padded id field and a space-padded country field."""
    return df.select(
        "customer_id",
        "observation_date",
        english_date(F.col("observation_date")).alias("date_text"),
        pad_left(F.col("customer_id"), 10, ".").alias("padded_id"),
        pad_right(F.col("country"), 20, " ").alias("country_field"),
    )


def subscriber_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_labels(snapshots(spark, data_dir))


SUBSCRIBER_MONTH_LABELS_SQL = """
SELECT customer_id, observation_date, strftime(observation_date, '%B %d, %Y') AS date_text,
       lpad(CAST(customer_id AS VARCHAR), CAST(greatest(10, length(CAST(customer_id AS VARCHAR))) AS INTEGER), '.') AS padded_id,
       rpad(country, CAST(greatest(20, length(country)) AS INTEGER), ' ') AS country_field
FROM subscriber_months
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(snapshots(spark, data_dir))


_SNAPSHOT_COLUMNS = [
    ("customer_id", False), ("observation_date", False), ("is_cancelled", False), ("payment_method_type", False),
    ("rebill_period_in_months", False), ("first_sub", False), ("age", False), ("all_time_views", False),
    ("last_month_views", False), ("next_month_views", False), ("country", False),
]
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing, count({c}) AS present FROM subscriber_months"
    for c, _ in _SNAPSHOT_COLUMNS
)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index_table(snapshots(spark, data_dir), CATEGORY_COLUMNS)


INDEX_CATEGORIES_SQL = f"""
WITH stacked AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM subscriber_months WHERE {c} IS NOT NULL" for c in CATEGORY_COLUMNS)}
), counted AS (SELECT column_name, value, count(*) AS rows FROM stacked GROUP BY 1, 2)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS index
FROM counted
"""


# --- usage forecast -------------------------------------------------------------------

FORECAST_NUMERIC = ["first_sub", "age", "all_time_views", "last_month_views"]
FORECAST_LABEL = "next_month_views"
FORECAST_REG_PARAMS = [0.01, 0.1, 0.3, 0.5, 0.7, 1.0]
FORECAST_MIXES = [0.0, 0.5, 1.0]
FORECAST_SEED = 42
FORECAST_TEST_SHARE = 0.1


def forecast_rows(df: DataFrame) -> DataFrame:
    """Active subscribers with NULL counts read as 0 and known categories."""
    active = df.where(F.col("is_cancelled") == F.lit(False))
    filled = fill_zero(active, ["first_sub", "all_time_views", "last_month_views", FORECAST_LABEL])
    return filled.where(F.col("payment_method_type").isNotNull() & F.col("country").isNotNull()).withColumn(
        "label", F.col(FORECAST_LABEL).cast("double")
    )


def usage_forecast(df: DataFrame, out_dir: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Tune a linear forecast of next month's views and report train and hold-out scores.

    A tenth of the customers (by a hash of the id, so a customer's months
    stay together) is held out from all fitting.  The grid is searched on
    a validation tenth of the training rows; the winner is refitted on all
    training rows and saved.
    """
    tagged = hash_split(forecast_rows(df), "customer_id", seed, FORECAST_TEST_SHARE).persist(StorageLevel.MEMORY_AND_DISK)
    train = tagged.where(F.col("split") == "train")
    encoders = encoding_stages(FORECAST_NUMERIC, CATEGORY_COLUMNS, handle_invalid="keep")
    best, _ = tune_linear(train, encoders, "label", FORECAST_REG_PARAMS, FORECAST_MIXES, 0.9, seed)
    best.write().save(f"{out_dir}/model")
    preds = best.transform(tagged)
    e2 = (F.col("label") - F.col("prediction")) ** 2
    scores = {
        r.split: r
        for r in preds.groupBy("split").agg(
            (F.lit(1.0) - F.try_divide(F.sum(e2), F.var_pop("label") * F.count(F.lit(1)))).alias("r2"),
            F.sqrt(F.avg(e2)).alias("rmse"),
        ).collect()
    }
    tagged.unpersist()
    model = best.stages[-1]

    def score(side: str, name: str):
        return getattr(scores[side], name) if side in scores else None

    row = (float(model.getOrDefault("regParam")), float(model.getOrDefault("elasticNetParam")),
           score("train", "r2"), score("train", "rmse"), score("test", "r2"), score("test", "rmse"))
    return df.sparkSession.createDataFrame(
        [row], "reg_param double, elastic_net_param double, train_r2 double, train_rmse double, test_r2 double, test_rmse double"
    )


def usage_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_snapshot_files(spark, [table_path(data_dir, "subscriber_months")])
    return usage_forecast(df, run_folder(spark, "usage_forecast"))


# --- snapshots from the viewing log --------------------------------------------------------


def usage_snapshots(snapshots: DataFrame, views: DataFrame) -> DataFrame:
    """Views of each (customer_id, observation_date) up to, during and after its month.

    The log is first reduced to one count per user and month.  Views in the
    following month are NULL while nobody has a later view, as that month is
    not logged yet.
    """
    dated = views.where(F.col("date_and_time").isNotNull())
    latest = dated.agg(F.max("date_and_time").cast("date")).first()[0]
    monthly = dated.groupBy(F.col("user_id").alias("customer_id"), F.trunc("date_and_time", "month").alias("month")).agg(F.count("*").alias("views"))
    wanted = snapshots.select("customer_id", "observation_date").distinct().withColumn("this_month", F.trunc("observation_date", "month"))
    joined = wanted.join(monthly, "customer_id", "left")
    next_month = F.add_months("this_month", 1)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("views"))), F.lit(0)).cast("long")

    counted = joined.groupBy("customer_id", "observation_date", "this_month").agg(
        total(F.col("month") <= F.col("this_month")).alias("all_time_views"),
        total(F.col("month") == F.col("this_month")).alias("last_month_views"),
        total(F.col("month") == next_month).alias("following"),
    )
    logged = F.lit(latest).cast("date") >= next_month
    return counted.select("customer_id", "observation_date", "all_time_views", "last_month_views", F.when(logged, F.col("following")).alias("next_month_views"))


def usage_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    found = usage_snapshots(snapshots(spark, data_dir), read_table(spark, data_dir, "chapter_views"))
    return write_and_reload(found, run_folder(spark, "usage_snapshots") + "/snapshots")


USAGE_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT customer_id, observation_date, date_trunc('month', observation_date) AS m FROM subscriber_months),
v AS (SELECT user_id, date_trunc('month', date_and_time) AS vm FROM chapter_views WHERE date_and_time IS NOT NULL)
SELECT s.customer_id, s.observation_date,
       count(*) FILTER (WHERE vm <= m) AS all_time_views,
       count(*) FILTER (WHERE vm = m) AS last_month_views,
       CASE WHEN (SELECT max(vm) FROM v) > m THEN count(*) FILTER (WHERE vm = m + INTERVAL 1 MONTH) END AS next_month_views
FROM s LEFT JOIN v ON v.user_id = s.customer_id GROUP BY s.customer_id, s.observation_date, m
"""
