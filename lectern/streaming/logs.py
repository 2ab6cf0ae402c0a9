"""View-log text files: typed batch loading and a keyed line stream.

View logs are headerless comma-separated lines ``user_id,chapter_id,
date_and_time``, spread over many files in one folder.  Only files whose
names match a glob are read, all as one table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import path_exists, write_and_reload, write_table
from lectern.streaming.topic import publish_stream

VIEW_LOG_GLOB = "views-*.csv"


def read_lines(spark: SparkSession, folder: str, glob: str = VIEW_LOG_GLOB) -> DataFrame:
    """Every line of the matching files as a ``value`` string column."""
    return spark.read.option("pathGlobFilter", glob).text(folder)


def parse_view_lines(lines: DataFrame) -> DataFrame:
    """Split each line at commas; type the first two fields; flag malformed lines.

    ``reason`` is NULL when both fields are whole numbers that fit their
    types; later fields are ignored.
    """
    fields = F.split(F.col("value"), ",")
    user = F.get(fields, 0)
    chapter = F.get(fields, 1)
    user_id = F.when(user.rlike(r"^-?[0-9]+$"), user.try_cast("bigint"))
    chapter_id = F.when(chapter.rlike(r"^-?[0-9]+$"), chapter.try_cast("int"))
    reason = F.when(user_id.isNull(), "user_id not a whole number").when(chapter_id.isNull(), "chapter_id not a whole number")
    return lines.select("value", user_id.alias("user_id"), chapter_id.alias("chapter_id"), reason.alias("reason"))


def load_view_logs(spark: SparkSession, folder: str, out_dir: str, glob: str = VIEW_LOG_GLOB) -> DataFrame:
    """Typed (user_id, chapter_id) rows of all matching files; malformed lines quarantined.

    Writes ``typed`` and ``quarantine`` below ``out_dir`` and returns the
    typed table as written.
    """
    malformed = F.col("reason").isNotNull()
    line = F.when(malformed, F.col("value")).alias("line")
    # Each line is read and parsed once for both tables.  The fields wait on disk, so memory doesn't grow with the log.
    parsed = parse_view_lines(read_lines(spark, folder, glob)).select("user_id", "chapter_id", line, "reason").persist(StorageLevel.DISK_ONLY)
    try:
        write_table(parsed.where(malformed).select("line", "reason"), f"{out_dir}/quarantine")
        return write_and_reload(parsed.where(~malformed).select("user_id", "chapter_id"), f"{out_dir}/typed")
    finally:
        parsed.unpersist()


def split_first_comma(lines: DataFrame) -> DataFrame:
    """key = text before the first comma (NULL without one), value = the rest."""
    line = F.col("value")
    at = F.instr(line, ",")
    return lines.select(
        F.when(at > 0, F.substring(line, F.lit(1), at - 1)).alias("key"),
        F.when(at > 0, F.expr("substring(value, instr(value, ',') + 1)")).otherwise(line).alias("value"),
    )


def keyed_line_stream(spark: SparkSession, folder: str, out_dir: str, glob: str = VIEW_LOG_GLOB,
                      files_per_batch: int | None = None) -> str:
    """Stream new matching files into (key, value) rows until drained.

    Rows go to ``out_dir/lines`` through the exactly-once file sink; the
    checkpoint in ``out_dir/checkpoint`` makes a later call pick up only
    files that arrived since.  Returns the output folder.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        split_first_comma(reader.text(folder))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/lines")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return f"{out_dir}/lines"


def read_keyed_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The streamed rows; empty while no stream has made the folder."""
    if not path_exists(spark, lines_dir):
        return spark.createDataFrame([], "key string, value string")
    return spark.read.parquet(lines_dir).select("key", "value")


def publish_log_files(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Publish each line of the log files in ``folder`` as one keyed message, exactly once.

    Fields that are empty or can't be read are NULL in the message.  A later
    call with the same folders publishes only files that arrived since.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fields = F.split("value", ",")
    views = reader.text(folder).select(
        F.get(fields, 0).try_cast("bigint").alias("user_id"),
        F.get(fields, 1).try_cast("int").alias("chapter_id"),
        F.get(fields, 2).try_cast("timestamp_ntz").alias("date_and_time"),
    )
    publish_stream(views, f"{out_dir}/topic", f"{out_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/topic").select("key", "value")
