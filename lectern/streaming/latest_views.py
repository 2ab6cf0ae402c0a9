"""The chapter each viewer watched last, kept up to date from the view topic.

Each batch writes the latest events of its own viewers, and a reader takes the
latest of these.  That gives the same in any order and however often a message
comes, so late messages, redeliveries and replayed batches need no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.streaming.changes import read_changes, write_changes
from lectern.streaming.topic import EVENT_SCHEMA, decode, good_events


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's event with the latest time; of equal times the highest event_id."""
    event = F.struct("viewed_at", "event_id", "chapter_id", "seconds")
    return events.groupBy("user_id").agg(F.max(event).alias("e")).select("user_id", "e.event_id", "e.chapter_id", "e.viewed_at", "e.seconds")


def run_latest_views(messages: DataFrame, out_dir: str) -> DataFrame:
    """Process the stream of messages until it is drained and return the table.

    A later call with the same ``out_dir`` goes on from the checkpoint.
    """
    folder = f"{out_dir}/latest"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(latest_events(batch), folder, batch_id, EVENT_SCHEMA, latest_events)

    writer = good_events(decode(messages)).writeStream.foreachBatch(write)
    writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return read_changes(messages.sparkSession, folder, EVENT_SCHEMA, latest_events).select("user_id", "event_id", "chapter_id", "viewed_at", "seconds")
