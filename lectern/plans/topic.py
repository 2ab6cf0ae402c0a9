"""View-topic jobs over a data folder: ingestion, quarantine, daily report, publishing.

The topic's messages are read as a stream of the Parquet message files in
the data folder.  Each job runs the ingestion to completion in a fresh
run folder and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.sources.tables import read_table, table_path
from lectern.streaming.latest_views import run_latest_views
from lectern.streaming.topic import (
    publish_views,
    read_events,
    read_quarantine,
    read_report,
    run_ingestion,
    topic_stream,
)
from lectern.workspace import run_folder


def _ingest(spark: SparkSession, data_dir: str, job: str, output: str) -> dict[str, str]:
    return run_ingestion(topic_stream(spark, table_path(data_dir, "view_messages")), run_folder(spark, job), (output,))


def view_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, _ingest(spark, data_dir, "view_topic_ingest", "events")["events"])


def view_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quarantine(spark, _ingest(spark, data_dir, "view_topic_quarantine", "quarantine")["quarantine"])


def view_activity_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, _ingest(spark, data_dir, "view_activity_report", "events")["report"])


def publish_views_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    views = read_table(spark, data_dir, "chapter_views")
    return publish_views(views, run_folder(spark, "publish_views") + "/topic")


def viewer_latest_chapter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_latest_views(topic_stream(spark, table_path(data_dir, "view_messages")), run_folder(spark, "viewer_latest_chapter"))


# --- delivery audit ---------------------------------------------------------------------------

# Offsets that one task puts in order.
AUDIT_RANGE = 1_000_000


def delivery_audit(messages: DataFrame, offsets_per_task: int = AUDIT_RANGE) -> DataFrame:
    """Missing offsets, time reversals and keys in several partitions, per topic partition.

    Messages are put in order within ranges of offsets, which are then compared
    at their borders, so no task holds a whole partition.
    """
    place = ["topic", "partition"]
    ranged = messages.select(*place, "offset", "timestamp", "key", F.floor(F.col("offset") / offsets_per_task).alias("range"))
    before = F.lag("timestamp").over(Window.partitionBy(*place, "range").orderBy("offset"))
    ranges = ranged.withColumn("back", F.col("timestamp") < before).groupBy(*place, "range").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if("back").alias("back"),
        F.min_by("timestamp", "offset").alias("first_time"),
        F.max_by("timestamp", "offset").alias("last_time"),
    )
    at_border = F.col("first_time") < F.lag("last_time").over(Window.partitionBy(*place).orderBy("range"))
    totals = ranges.withColumn("border", at_border).groupBy(*place).agg(
        F.sum("messages").alias("messages"),
        F.sum("null_keys").alias("null_keys"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("back") + F.count_if("border")).alias("time_reversals"),
    )
    homes = messages.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.collect_set("partition").alias("partitions"))
    stray = homes.where(F.size("partitions") > 1).select("topic", F.explode("partitions").alias("partition")).groupBy(*place).agg(F.count("*").alias("stray_keys"))
    return totals.join(stray, place, "left").select(
        *place, "messages", "null_keys", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "time_reversals",
        F.coalesce("stray_keys", F.lit(0)).cast("long").alias("stray_keys"),
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_audit(read_table(spark, data_dir, "view_messages"))


TOPIC_DELIVERY_AUDIT_SQL = """
WITH m AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS earlier FROM view_messages),
k AS (SELECT topic, key FROM view_messages WHERE key IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT "partition") > 1)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("offset") AS first_offset, max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE "timestamp" < earlier) AS time_reversals,
       count(DISTINCT key) FILTER (WHERE (topic, key) IN (SELECT (topic, key) FROM k)) AS stray_keys
FROM m GROUP BY 1, 2
"""
