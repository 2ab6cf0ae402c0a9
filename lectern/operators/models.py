"""Model fitting and scoring on top of MLlib.

Fits run as distributed MLlib jobs (the data is aggregated by tasks and
only model-sized statistics reach the Spark driver).  Scores are computed with a
single aggregate over predictions rather than one job per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Concatenate numeric columns into one vector column (NULL is an error)."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with an intercept, solved from the normal equations.

    MLlib aggregates the Gram matrix of the features in one distributed pass
    and solves the small system in the Spark driver, so the cost is one scan.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0, fitIntercept=True)
    return lr.fit(assemble(df, features))


def coefficient_rows(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    """A fitted linear model as rows (term, coefficient), intercept first."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(features, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_scores(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """rows, r2, rmse and mae of ``prediction`` against ``label`` in one aggregate.

    R2 is 1 - residual sum of squares / sum of squares around the mean
    label of the same rows.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(y) * F.count(F.lit(1)))).alias("r2"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def standardized_moments(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Means, population deviations and covariances of features and label.

    One aggregate over the data with numerically stable co-moment updates;
    the result has (p + 1)^2 numbers for p features.
    """
    cols = [*features, label]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{a}__{b}"))
    row = df.agg(*aggs).collect()[0].asDict()
    p = len(cols)
    cov = np.zeros((p, p))
    for i, a in enumerate(cols):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c_{a}__{cols[j]}"]
    return {
        "n": row["n"],
        "mean": np.array([row[f"m_{c}"] for c in cols]),
        "std": np.array([row[f"s_{c}"] for c in cols]),
        "cov": cov,
    }


def elastic_net_from_moments(moments: dict, reg: float, alpha: float, tol: float = 1e-14, max_sweeps: int = 100_000):
    """Elastic-net coefficients on the original scale, from aggregated moments.

    Solves  min (1/2n) sum (u - c - v.z)^2 + reg (alpha |v|_1 + (1 - alpha)/2 |v|^2)
    with z_j = x_j / s_j and u = y / s_y (population deviations) by cyclic
    coordinate descent on the p x p standardised Gram matrix, which is
    exact for this objective.  Returns (intercept, weights) for y on x.
    """
    mean, std, cov = moments["mean"], moments["std"], moments["cov"]
    p = len(mean) - 1
    sx, sy = std[:p], std[p]
    gram = cov[:p, :p] / np.outer(sx, sx)
    corr_y = cov[:p, p] / (sx * sy)
    v = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            rho = corr_y[j] - gram[j] @ v + gram[j, j] * v[j]
            new = np.sign(rho) * max(abs(rho) - reg * alpha, 0.0) / (gram[j, j] + reg * (1.0 - alpha))
            biggest = max(biggest, abs(new - v[j]))
            v[j] = new
        if biggest < tol:
            break
    w = v * sy / sx
    intercept = mean[p] - float(w @ mean[:p])
    return intercept, w


def tune_linear(
    train: DataFrame, encoders: Sequence, label: str, reg_params: Sequence[float], mixes: Sequence[float], train_ratio: float, seed: int
) -> tuple[PipelineModel, list[tuple[float, float, float]]]:
    """Encode ``train`` once, then tune a linear model on the encoded rows by validation R2.

    Returns the encoders and the winner, refitted on all of ``train``, as one
    model, and (regParam, elasticNetParam, R2) of every candidate.
    """
    encoding = Pipeline(stages=list(encoders)).fit(train)
    encoded = encoding.transform(train).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)
    lr = LinearRegression(featuresCol="features", labelCol=label)
    tuned = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.elasticNetParam, list(mixes)).build(),
        evaluator=RegressionEvaluator(labelCol=label, metricName="r2"),
        trainRatio=train_ratio,
        seed=seed,
        parallelism=3,
    ).fit(encoded)
    encoded.unpersist()
    scores = [(float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(r2)) for p, r2 in zip(tuned.getEstimatorParamMaps(), tuned.validationMetrics)]
    return PipelineModel(stages=[*encoding.stages, tuned.bestModel]), scores


def settled_kmeans(data: DataFrame, k: int, seed: int) -> KMeansModel:
    """k-means over ``features``, run until no centre moves, with ``k`` clusters that have rows.

    There are fewer clusters only where there are fewer distinct rows, or rows
    so close that none of 50 starts tells them apart.
    """
    wanted = data.select("features").distinct().limit(k).count()
    iterations, starts = 1000, 1
    while True:
        model = KMeans(k=k, seed=seed + starts, maxIter=iterations, tol=1e-9, featuresCol="features", predictionCol="cluster").fit(data)
        if model.summary.numIter >= iterations:
            iterations *= 4
        elif starts < 50 and sum(size > 0 for size in model.summary.clusterSizes) < wanted:
            starts += 1
        else:
            return model
