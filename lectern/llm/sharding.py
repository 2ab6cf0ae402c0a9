"""Weighted rendezvous sharding of records by a stable key.

Each shard gets a score for each key from a hash of the two, scaled by the
shard's weight; the record goes to the shard with the highest score.  When a
shard is added, only the records that it wins move, and they all move to it.
The assignment is a column expression, so it needs no shuffle and no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lectern.llm.words import free_name
from lectern.sources import read_table
from lectern.workspace import run_folder

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins ``key``.

    Shards receive keys in proportion to their weights; a weight of 0 gets
    none.  All NULL keys count as one key.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must be 0 or more, and one of them above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 bits of the hash as a number strictly between 0 and 1
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(unit)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def write_shards(df: DataFrame, key: str, weights: Sequence[float], folder: str) -> str:
    """Write ``df`` to ``folder`` with one subfolder per shard; returns the shard column's name.

    Rows are rebalanced before the write, so a large shard becomes several
    files of ordinary size written by several tasks.  Repeated rows are all
    kept.  An existing column called ``shard`` stays; the new one then gets
    another name.
    """
    shard = free_name(df, "shard")
    placed = df.withColumn(shard, rendezvous_shard(F.col(key), weights))
    placed.hint("rebalance", F.col(shard)).write.mode("errorifexists").partitionBy(shard).parquet(folder)
    return shard


def read_slots(spark: SparkSession, folder: str, columns: StructType, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """The written rows with their place in their shard, from 0 without gaps.

    ``columns`` are those of the table that was written; an empty table has no
    file that could tell them.

    A row's place is the number of rows in the shard's earlier files plus its
    position in its own file, so no shard is ever sorted or gathered.
    """
    rows = spark.read.schema(StructType([*columns, StructField(shard, IntegerType())])).parquet(folder)
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy(F.col("_metadata.file_path").alias("_file"), F.col(shard).alias("_shard")).count()
    before = Window.partitionBy("_shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, "_file").withColumn(slot, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into eight shards and report where each one lies.

    Per document: its size (UTF-8 bytes plus one), a checksum of its text, its
    shard and slot, and the shard it would be in if a ninth one were added.
    """
    folder = f"{run_folder(spark, 'document_shards')}/shards"
    docs = read_table(spark, data_dir, "documents")
    shard = write_shards(docs, "doc_id", [1.0] * SHARDS, folder)
    text = F.coalesce("text", F.lit(""))
    return read_slots(spark, folder, docs.schema, shard).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col(shard).alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
