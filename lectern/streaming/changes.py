"""Tables that a stream keeps up to date by writing only the rows that changed.

Each micro-batch writes its changed rows to ``batch=<id>``; a replayed batch
rewrites its own folder.  A reader merges the versions of each row.  Every
fiftieth batch writes the whole table, so a reader never opens more than fifty
folders.  Folders before the last whole one are of no more use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 50
# Makes the table from the versions of its rows, which have the writing batch's number in ``batch``.
Merge = Callable[[DataFrame], DataFrame]


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches below ``folder`` that were written to the end, ascending."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    batches = [name for name in names if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS"))]
    return sorted(int(name.removeprefix("batch=")) for name in batches)


def newest(keys: list[str]) -> Merge:
    """The version of each key that the last batch wrote."""

    def merge(versions: DataFrame) -> DataFrame:
        columns = [c for c in versions.columns if c != "batch"]
        values = F.struct(*[c for c in columns if c not in keys])
        return versions.groupBy(*keys).agg(F.max_by(values, "batch").alias("v")).select(*[c if c in keys else F.col(f"v.{c}") for c in columns])

    return merge


def _versions(spark: SparkSession, folder: str, schema: str, before: int | None) -> DataFrame:
    batches = [b for b in complete_batches(spark, folder) if before is None or b < before]
    start = max((b for b in batches if (b + 1) % WHOLE_EVERY == 0), default=0)
    paths = [f"{folder}/batch={b}" for b in batches if b >= start]
    whole = f"{schema}, batch long"
    return spark.read.schema(whole).option("basePath", folder).parquet(*paths) if paths else spark.createDataFrame([], whole)


def write_changes(changes: DataFrame, folder: str, batch_id: int, schema: str, merge: Merge) -> None:
    """Write a batch's changed rows; ``merge`` makes the table from all versions of its rows."""
    rows = changes
    if (batch_id + 1) % WHOLE_EVERY == 0:
        earlier = _versions(changes.sparkSession, folder, schema, batch_id)
        rows = merge(earlier.unionByName(changes.withColumn("batch", F.lit(batch_id).cast("long"))))
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_changes(spark: SparkSession, folder: str, schema: str, merge: Merge, before: int | None = None, where: Column | None = None) -> DataFrame:
    """The table as it is after the last complete batch, or the last one ``before`` a batch; ``where`` chooses versions of rows."""
    versions = _versions(spark, folder, schema, before)
    return merge(versions if where is None else versions.where(where))
