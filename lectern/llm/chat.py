"""Final conversations from an event log, rendered as training text.

The log holds events of several kinds for each message of a conversation:
``message`` and ``edit`` set its text, ``delta`` adds a streamed piece, and
``regenerate`` discards what was there.  Folding them in sequence gives the
final messages; these are rendered with turn markers, and each assistant text
is recorded as a span that the training loss covers.

A conversation becomes one string, so its events meet in one task; everything
there is linear in their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up anything in ``text`` that could be read as a marker, reversibly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """One row per final message: conversation, position, role and text.

    ``events`` has the columns conv_id, seq, message, kind, role and text.  A
    message stands where its first event stands and takes the last role that
    is not NULL.  NULL texts count as empty, unknown kinds as ``delta``, ties
    in ``seq`` are ordered by kind and text, and repeated events are applied
    as often as they occur.  Other columns are ignored.
    """
    resets = F.coalesce(F.col("kind").isin("message", "edit", "regenerate"), F.lit(False))
    event = F.struct(
        F.col("seq"), F.coalesce("kind", F.lit("delta")).alias("kind"), F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"), "role", resets.alias("resets")
    )
    by_message = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(F.min("seq").alias("position"), F.sort_array(F.collect_list(event)).alias("events"))
    )
    numbered = F.transform("events", lambda e, i: F.struct(e["resets"].alias("resets"), i.alias("i")))
    last_reset = F.coalesce(F.array_max(F.transform(F.filter(numbered, lambda e: e["resets"]), lambda e: e["i"])), F.lit(0))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return by_message.withColumn("from", last_reset).select(
        "conv_id",
        "position",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("events", F.col("from") + 1, F.size("events")), lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: the marked-up text and the spans to learn.

    ``loss_spans`` holds start (from 0) and length, in characters of ``text``,
    of each assistant message.  Line breaks in a role become spaces.
    """
    role = escape(F.translate("role", "\n", " "))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.concat(F.col("head"), F.col("body"), F.lit(TURN_END + "\n"))
    earlier = Window.partitionBy("conv_id").orderBy("position", "message").rowsBetween(Window.unboundedPreceding, -1)
    placed = messages.select("conv_id", "position", "message", "role", head.alias("head"), body.alias("body")).withColumn("turn", turn)
    start = F.coalesce(F.sum(F.length("turn").cast("long")).over(earlier), F.lit(0)) + F.length("head")
    rows = placed.withColumn("start", start).withColumn("length", F.length("body").cast("long"))
    turns = F.sort_array(F.collect_list(F.struct("position", "message", "turn")))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", "length"))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("text"),
        F.sort_array(F.collect_list(learned)).alias("loss_spans"),
    )


def parse(text: Column) -> Column:
    """The turns (role, text) that a rendered conversation holds."""
    pieces = F.filter(F.split(text, rf"\Q{TURN_END}\E\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.substring(head, F.lit(len(TURN_START) + 1), F.length(head))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss spans, joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Render an event log and summarise what the rendered text holds.

    Everything is read back from the text and its loss spans: the number of
    turns, a digest of roles and texts, and length and digest of the learned
    text.
    """
    read = render(fold_events(events)).select("conv_id", "text", parse(F.col("text")).alias("turns"), learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
