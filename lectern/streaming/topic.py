"""The view topic: decoding, quarantine, de-duplicated ingestion and the daily report.

Messages carry a JSON payload per chapter view, or an XML one where that is allowed.  Ingestion runs as one
Structured Streaming query that reads and decodes each message once and
resumes exactly where it stopped:

* quarantine -- every message whose payload cannot be decoded, copied
  unchanged with a reason.  Each batch has its own folder, which a replayed
  batch rewrites.  Where only the quarantine is wanted, a query of its own
  writes it through the exactly-once file sink;
* events -- decoded payloads.  Each micro-batch drops its own repeats and
  those already stored: a redelivery repeats its payload, so it can only
  be in the same month, and only months that the batch touches are read.
  However late a message comes, it is kept.  Rows go to ``month=/batch=``
  partitions with dynamic partition overwrite, so a replayed batch rewrites
  exactly its own files.  The daily report is then counted again for the days and
  chapters that have new events, and only these rows are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.text import let
from lectern.operators.relational import small_side
from lectern.sources.tables import is_file, path_exists, write_and_reload
from lectern.streaming.changes import newest, read_changes, write_changes

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.IntegerType()),
        T.StructField("viewed_at", T.StringType()),
        T.StructField("seconds", T.IntegerType()),
    ]
)

# ISO-8601 UTC time: date, 'T', time with an optional fraction, then 'Z'
# or a zero offset.
UTC_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]00:?00)\z"

# Most events in one file of a month, and so in one task that writes them.
EVENTS_PER_FILE = 2_000_000

EVENT_COLUMNS = ["event_id", "user_id", "chapter_id", "viewed_at", "seconds"]
QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "key", "value", "reason"]


def _utc_wall_clock(text: Column) -> Column:
    """ISO-8601 UTC text as a timestamp without time zone, to the millisecond.

    The pattern fixes every field's position, so after one match the
    fields are cut out by position; impossible dates give NULL.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    millis = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})", 1), 3, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), millis).cast("decimal(9,3)")
    return F.when(
        text.rlike(UTC_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds),
    )


def _xml_payload(text: Column) -> Column:
    """The payload in one whole <view> element; NULL for other texts, with NULL fields for bad ones."""
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in PAYLOAD_SCHEMA])
    whole = text.rlike(r"^\s*<view>") & text.rlike(r"</view>\s*\z") & (F.size(F.split(text, "</view>")) == 2)

    def typed(read: Column) -> Column:
        fields = [F.trim(read[f.name]) if f.name == "viewed_at" else F.when(read[f.name].rlike(r"^\s*-?\d+\s*$"), F.trim(read[f.name])).try_cast(f.dataType) for f in PAYLOAD_SCHEMA]
        # A number of seconds that isn't one spoils the payload, a missing one doesn't.
        good = read["seconds"].isNull() | fields[4].isNotNull()
        return F.when(good, F.struct(*[value.alias(f.name) for value, f in zip(fields, PAYLOAD_SCHEMA)]))

    return F.when(whole, let(F.from_xml(text, strings.simpleString()), typed))


def decode(messages: DataFrame, xml: bool = False) -> DataFrame:
    """Add the decoded payload fields and ``reason`` (NULL for a good payload).

    With ``xml``, payloads that begin with '<' are read as XML, and ``format``
    says which kind each message has.  Works on batch and streaming DataFrames
    alike: it is a projection.
    """
    text = F.col("value").cast("string")
    # Between brackets and before a last element of our own, the text is one
    # JSON object exactly when the array has two elements.
    framed = F.concat(F.lit("["), text, F.lit(', {"event_id": -1}]'))
    elements = F.from_json(framed, T.ArrayType(PAYLOAD_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    payload = F.when(text.rlike(r"^\s*\{"), let(elements, lambda e: F.when(F.size(e) == 2, F.get(e, 0))))
    is_xml = text.rlike(r"^\s*<")
    if xml:
        payload = F.when(is_xml, _xml_payload(text)).otherwise(payload)

    def checked(p: Column, viewed_at: Column) -> Column:
        reason = (
            F.when(F.col("value").isNull(), "missing value")
            .when(~F.is_valid_utf8(text), "not UTF-8")
            .when(p.isNull(), "not one XML document or JSON object" if xml else "not one JSON object")
            .when(p["event_id"].isNull(), "event_id missing or not an integer")
            .when(p["user_id"].isNull(), "user_id missing or not an integer")
            .when(p["chapter_id"].isNull(), "chapter_id missing or not an integer")
            .when(viewed_at.isNull(), "viewed_at missing or not ISO-8601 UTC time")
            .when(p["seconds"].isNull() & F.get_json_object(text, "$.seconds").isNotNull(), "seconds not an integer")
        )
        return F.struct(p["event_id"].alias("event_id"), p["user_id"].alias("user_id"), p["chapter_id"].alias("chapter_id"), viewed_at.alias("viewed_at"), p["seconds"].alias("seconds"), reason.alias("reason"))

    # Bound by let, the payload is parsed once however many conditions a later filter puts on it.
    event = let(payload, lambda p: let(_utc_wall_clock(p["viewed_at"]), lambda at: checked(p, at)))
    decoded = messages.withColumn("__event", event)
    return decoded.select(
        *messages.columns,
        *[F.col("__event")[name].alias(name) for name in EVENT_COLUMNS],
        *([F.when(is_xml, "xml").otherwise("json").alias("format")] if xml else []),
        F.col("__event")["reason"].alias("reason"),
    )


def good_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def bad_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of viewed_at and chapter: distinct events, viewers and watch seconds."""
    return events.groupBy(F.to_date("viewed_at").alias("day"), "chapter_id").agg(
        F.count_distinct("event_id").alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"),
    )


def topic_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the topic's message table, one file or a folder of files, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only by a pattern; this one matches just the file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def _new_events(batch: DataFrame, batch_id: int, events_dir: str) -> DataFrame:
    """The batch's events once each, without those that earlier batches stored."""
    spark = batch.sparkSession
    columns = [c for c in (*EVENT_COLUMNS, "format") if c in batch.columns]
    rows = batch.select(*columns).dropDuplicates(["event_id"]).withColumn("month", F.date_format("viewed_at", "yyyy-MM"))
    if not path_exists(spark, events_dir):
        return rows
    months = [r.month for r in batch.select(F.date_format("viewed_at", "yyyy-MM").alias("month")).distinct().collect()]
    stored = spark.read.parquet(events_dir).where(F.col("month").isin(months) & (F.col("batch") < batch_id))
    return rows.join(stored.select("event_id"), "event_id", "left_anti")


def _batch_rows(decoded: DataFrame, quarantine: bool) -> DataFrame:
    """What a batch keeps of each message: the event of a good one and, for the ``quarantine``, the whole of a bad one."""
    events = [c for c in (*EVENT_COLUMNS, "format") if c in decoded.columns]
    messages = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in QUARANTINE_COLUMNS if c != "reason"]
    return decoded.select(*events, *(messages if quarantine else []), "reason")


def _write_batch(events_dir: str, report_dir: str, quarantine_dir: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        rows = _new_events(good_events(batch), batch_id, events_dir).withColumn("batch", F.lit(batch_id)).persist()
        try:
            if quarantine_dir:
                bad_messages(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
            # A month goes to as many tasks as its files need, each sorted by
            # time so later reads skip row groups outside the days they need.
            spread = F.pmod(F.xxhash64("event_id"), F.lit(1 + rows.count() // EVENTS_PER_FILE))
            days = [r.day for r in rows.select(F.to_date("viewed_at").alias("day")).distinct().collect()]
            if days:
                (
                    rows.repartition("month", spread)
                    .sortWithinPartitions("viewed_at")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("month", "batch")
                    .parquet(events_dir)
                )
        finally:
            rows.unpersist()
            batch.unpersist()
        # Only the days and chapters of new events are counted again.
        stored = read_events(spark, events_dir, batch_id)
        if days:
            within = (F.col("viewed_at") >= F.lit(min(days)).cast("timestamp_ntz")) & (F.col("viewed_at") < F.date_add(F.lit(max(days)), 1).cast("timestamp_ntz"))
            stored = stored.where(F.col("month").isin(sorted({d.strftime("%Y-%m") for d in days})) & within)
        day = F.to_date("viewed_at").alias("day")
        touched = stored.where(F.col("batch") == batch_id).select(day, "chapter_id").distinct().persist()
        try:
            write_changes(daily_activity(stored.withColumn("day", day).join(small_side(touched), ["day", "chapter_id"], "left_semi")), report_dir, batch_id, REPORT_SCHEMA, REPORT_MERGE)
        finally:
            touched.unpersist()

    return write


def _one_query(spark: SparkSession, out_dir: str, outputs: tuple[str, ...]) -> bool:
    """Whether the events query writes the quarantine too.

    A folder goes on as it was begun, since a quarantine with a query of its
    own has its own position in the topic.
    """
    if path_exists(spark, f"{out_dir}/checkpoints/quarantine"):
        return False
    if path_exists(spark, f"{out_dir}/checkpoints/events"):
        return path_exists(spark, f"{out_dir}/quarantine")
    return {"quarantine", "events"} <= set(outputs)


def run_ingestion(messages: DataFrame, out_dir: str, outputs: tuple[str, ...] = ("quarantine", "events"), xml: bool = False) -> dict[str, str]:
    """Run the ingestion until the source is drained; return the output folders.

    ``outputs`` names the tables to keep; with the events comes the
    report.  ``xml`` lets messages be XML as well as JSON.  Calling it again with the same ``out_dir`` resumes from the
    checkpoints and processes only new messages.
    """
    decoded = decode(messages, xml)
    folders = {name: f"{out_dir}/{name}" for name in ("quarantine", "events", "report")}
    together = _one_query(messages.sparkSession, out_dir, outputs)
    running = []
    if "quarantine" in outputs and not together:
        writer = bad_messages(decoded).writeStream.format("parquet").option("path", folders["quarantine"]).outputMode("append")
        running.append(writer.option("checkpointLocation", f"{out_dir}/checkpoints/quarantine").trigger(availableNow=True).start())
    if "events" in outputs or together:
        # Good and bad messages are told apart in the batch: a filter here would decode each payload once more.
        write = _write_batch(folders["events"], folders["report"], folders["quarantine"] if together else None)
        writer = _batch_rows(decoded, together).writeStream.foreachBatch(write)
        running.append(writer.option("checkpointLocation", f"{out_dir}/checkpoints/events").trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()
    return folders


EVENT_SCHEMA = "event_id bigint, user_id bigint, chapter_id int, viewed_at timestamp_ntz, seconds int"
QUARANTINE_SCHEMA = "partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary, reason string"
REPORT_MERGE = newest(["day", "chapter_id"])
REPORT_SCHEMA = "day date, chapter_id int, views bigint, viewers bigint, watch_seconds bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an output folder; one that no stream has made yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[c.strip().split(" ")[0] for c in schema.split(",")])


def read_mixed_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """The stored events of a topic of JSON and XML messages, with their format."""
    return _read_or_empty(spark, events_dir, f"{EVENT_SCHEMA}, format string")


def read_events(spark: SparkSession, events_dir: str, last_batch: int | None = None) -> DataFrame:
    """The stored events; with ``last_batch``, those up to that batch, with the columns month and batch."""
    if last_batch is None:
        return _read_or_empty(spark, events_dir, EVENT_SCHEMA)
    return _read_or_empty(spark, events_dir, f"{EVENT_SCHEMA}, month string, batch int").where(F.col("batch") <= last_batch)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return _read_or_empty(spark, quarantine_dir, QUARANTINE_SCHEMA)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report as it is after the last complete batch."""
    return read_changes(spark, report_dir, REPORT_SCHEMA, REPORT_MERGE)


# --- publishing ------------------------------------------------------------------------------


def view_messages_from_log(views: DataFrame) -> DataFrame:
    """One keyed message per logged view: key = user id digits, value = JSON object."""
    payload = F.to_json(
        F.struct(
            F.col("user_id"),
            F.col("chapter_id"),
            F.date_format("date_and_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("date_and_time"),
        ),
        {"ignoreNullFields": "false"},
    )
    return views.select(
        F.col("user_id").cast("string").cast("binary").alias("key"), payload.cast("binary").alias("value")
    )


def publish_views(views: DataFrame, topic_dir: str) -> DataFrame:
    """Write the messages to the topic folder and return them as written."""
    return write_and_reload(view_messages_from_log(views), topic_dir)


def publish_stream(views: DataFrame, topic_dir: str, checkpoint: str):
    """Publish a stream of logged views as keyed messages, exactly once.

    The file sink and the checkpoint make a restarted or replayed batch
    leave the topic folder unchanged.  Returns the started query.
    """
    return (
        view_messages_from_log(views)
        .writeStream.format("parquet")
        .option("path", topic_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
