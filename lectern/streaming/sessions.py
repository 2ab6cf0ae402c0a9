"""Sittings of each viewer, kept up to date from the view topic.

A session is a longest run of one viewer's events, each at most half an hour after
the one before.  Redelivered events are dropped by a keyed state of recent event ids,
which lives in the stream's checkpoint, so a restarted stream goes on where it stopped.

Each batch joins its events to the sessions that earlier batches stored, and writes
those that changed.  A late event joins its session and may merge two.  A session
that was merged into an earlier one is written with no views, which takes it out of
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.streaming.changes import newest, read_changes, write_changes
from lectern.streaming.topic import decode, good_events

GAP_MINUTES = 30
GAP = GAP_MINUTES * 60_000
# Stored sessions: times in milliseconds, totals, and the chapters seen.
STORED_SCHEMA = "user_id bigint, start bigint, end bigint, views bigint, seconds bigint, chapters array<bigint>"
LATEST_VERSION = newest(["user_id", "start"])


def new_events(messages: DataFrame) -> DataFrame:
    """Each good event of a stream of topic messages once, as a session of its own; times of arrival drive the watermark."""
    events = good_events(decode(messages)).withColumn("arrived", F.col("timestamp").cast("timestamp")).withWatermark("arrived", "1 day")
    once = events.dropDuplicatesWithinWatermark(["event_id"])
    at = F.unix_millis(F.col("viewed_at").cast("timestamp"))
    seconds, chapters = F.coalesce("seconds", F.lit(0)).cast("bigint"), F.array(F.col("chapter_id").cast("bigint"))
    return once.select("user_id", at.alias("start"), at.alias("end"), F.lit(1).cast("bigint").alias("views"), seconds.alias("seconds"), chapters.alias("chapters"))


def changed_sessions(known: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions that ``events`` make or change, and with no views the known ones that are merged into an earlier one."""
    rows = known.withColumn("stored", F.lit(True)).unionByName(events.withColumn("stored", F.lit(False)))
    by_start = Window.partitionBy("user_id").orderBy("start")
    last_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") - last_end > GAP, F.lit(True)).cast("int")
    numbered = rows.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("views").alias("views"),
        F.sum("seconds").alias("seconds"),
        F.array_distinct(F.flatten(F.collect_list("chapters"))).alias("chapters"),
        F.collect_list(F.when(F.col("stored"), F.struct("start", "end"))).alias("old"),
        F.every("stored").alias("same"),
    )
    none = F.lit(0).cast("bigint")
    gone = F.transform(
        F.filter("old", lambda s: s["start"] != F.col("start")),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), none.alias("views"), none.alias("seconds"), F.array().cast("array<bigint>").alias("chapters")),
    )
    whole = F.array(F.struct("start", "end", "views", "seconds", "chapters"))
    return merged.where(~F.col("same")).select("user_id", F.inline(F.concat(whole, gone)))


def run_sessions(messages: DataFrame, out_dir: str) -> DataFrame:
    """Read all messages that have arrived and return the session table.

    Calling it again with the same ``out_dir`` goes on from the checkpoint.
    """
    folder, spark = f"{out_dir}/sessions", messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        try:
            first = events.agg(F.min("start")).first()[0]
            # A session's last version ends last, so this leaves out no newer version of a row that it keeps.
            near = F.col("end") >= F.lit(first).cast("bigint") - GAP
            earlier = read_changes(batch.sparkSession, folder, STORED_SCHEMA, LATEST_VERSION, before=batch_id, where=near)
            known = earlier.where("views > 0").join(events.select("user_id").distinct(), "user_id", "left_semi")
            write_changes(changed_sessions(known, events), folder, batch_id, STORED_SCHEMA, LATEST_VERSION)
        finally:
            events.unpersist()

    query = new_events(messages).writeStream.outputMode("append").foreachBatch(write)
    query.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    start, end = (F.timestamp_millis(c).cast("timestamp_ntz") for c in ("start", "end"))
    sessions = read_changes(spark, folder, STORED_SCHEMA, LATEST_VERSION).where("views > 0")
    return sessions.select(
        "user_id", start.alias("session_start"), end.alias("session_end"), "views", F.size("chapters").cast("bigint").alias("chapters"), F.col("seconds").alias("watch_seconds")
    )
