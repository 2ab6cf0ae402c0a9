"""Gym competitors: groups of similar age, size, strength and gender."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lectern.operators.models import settled_kmeans
from lectern.sources.tables import read_table, write_table
from lectern.workspace import run_folder

MEASURES = ["age", "height", "weight", "no_of_reps"]
GROUPS = 4
# Numbers of groups that are compared.
GROUP_COUNTS = range(2, 9)


def competitor_features(results: DataFrame) -> DataFrame:
    """(competitor_id, features) of everyone whose measures and gender are known.

    Measures are divided by their population deviation, a constant one counts
    as 0, and each gender is a 0/1 feature, in alphabetical order.
    """
    complete = F.lit(True)
    for c in ["gender", *MEASURES]:
        complete = complete & F.col(c).isNotNull()
    known = results.where(complete)
    spread = known.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in MEASURES]).first().asDict()
    if spread[MEASURES[0]] is None:  # nobody is complete
        return results.sparkSession.createDataFrame([], StructType([results.schema["competitor_id"], StructField("features", VectorUDT())]))
    scaled = known.select("competitor_id", "gender", *[(F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0)).cast("double").alias(c) for c in MEASURES])
    index = StringIndexer(inputCol="gender", outputCol="gender_index", stringOrderType="alphabetAsc")
    encode = Pipeline(stages=[index, OneHotEncoder(inputCol="gender_index", outputCol="genders", dropLast=False), VectorAssembler(inputCols=[*MEASURES, "genders"], outputCol="features")])
    return encode.fit(scaled).transform(scaled).select("competitor_id", "features")


def competitor_groups(results: DataFrame, out_dir: str, k: int = GROUPS, seed: int = 42) -> DataFrame:
    """(competitor_id, cluster) of every competitor; NULL where a measure or the gender is missing.

    Writes the centres to ``out_dir``.
    """
    data = competitor_features(results).persist(StorageLevel.MEMORY_AND_DISK)
    if data.isEmpty():
        return results.select("competitor_id", F.lit(None).cast("int").alias("cluster"))
    model = settled_kmeans(data, k, seed)
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    write_table(results.sparkSession.createDataFrame(centres, "cluster int, centre array<double>"), f"{out_dir}/centres")
    return results.select("competitor_id").join(model.transform(data).select("competitor_id", F.col("cluster").cast("int")), "competitor_id", "left")


def group_counts(results: DataFrame, counts: range = GROUP_COUNTS, seed: int = 42) -> DataFrame:
    """The clusters for each number of groups, how well they separate, and which number does best.

    ``silhouette`` is the mean over all competitors, from squared distances.  No
    more groups are tried than there are different competitors.
    """
    data = competitor_features(results).persist(StorageLevel.MEMORY_AND_DISK)
    different = data.select("features").distinct().limit(counts.stop).count()
    separation = ClusteringEvaluator(predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean")
    found = []
    for k in counts:
        if k <= different:
            model = settled_kmeans(data, k, seed)
            found.append((k, model.summary.clusterSizes, model.clusterCenters(), separation.evaluate(model.transform(data))))
    data.unpersist()
    best = max(found, key=lambda f: f[3], default=(None,))[0]
    rows = [(k, i, int(size), [float(x) for x in centre], float(score), k == best) for k, sizes, centres, score in found for i, (size, centre) in enumerate(zip(sizes, centres))]
    return results.sparkSession.createDataFrame(rows, "k int, cluster int, members bigint, centre array<double>, silhouette double, chosen boolean")


def gym_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitor_groups(read_table(spark, data_dir, "gym_results"), run_folder(spark, "gym_clustering"))


def gym_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_counts(read_table(spark, data_dir, "gym_results"))
