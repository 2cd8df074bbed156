"""Start, drain and supervise streaming queries."""

import threading
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boardpulse.session import task_count, temporary_settings
from boardpulse.sources.files import Folder
from boardpulse.sources.topics import Topic

_POLL_SECONDS = 0.05
# A watermark never moves backwards, so a delay longer than the range 1970 to 9999 holds it in place.
_UNBOUNDED_WATERMARK_DELAY = "3000000 days"
# A query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Watermark and trigger settings for a stream.

    Attributes:
        lateness: The watermark delay behind the latest event time. Windows and shifts that end before
            the watermark are closed and their state is evicted. None keeps all late data and all state.
        refresh: The trigger interval. None processes the available messages and then stops.
        max_ahead: How far an event time may exceed the message's arrival time and still be counted. Without
            a limit, one message dated years in the future closes every earlier window and shift.
    """

    lateness: str | None = "5 minutes"
    refresh: str | None = "1 minute"
    max_ahead: str | None = None

    def watermarked(self, reports: DataFrame, topic: Topic) -> DataFrame:
        """Apply the ``max_ahead`` filter and the watermark to a topic's decoded reports.

        The watermark does not advance while a backlog is processed in multiple batches, so the
        result is the same as for a single batch.
        """
        if self.max_ahead:
            max_event_time = F.col("appended_at") + F.expr(f"INTERVAL {self.max_ahead}")
            reports = reports.filter(F.col("event_time") <= max_event_time)
        if not self.lateness:
            return reports
        is_batched_catch_up = topic.batch_size and not self.refresh
        return reports.withWatermark(
            "event_time",
            _UNBOUNDED_WATERMARK_DELAY if is_batched_catch_up else self.lateness,
        )

    def phases(self, topic: Topic) -> list["StreamSettings"]:
        """Return the settings for each phase in order. A rate-limited live stream first catches up on its backlog."""
        return (
            [replace(self, refresh=None), self]
            if topic.batch_size and self.refresh
            else [self]
        )


LIVE = StreamSettings()
CATCH_UP = StreamSettings(refresh=None)
LOSSLESS_CATCH_UP = StreamSettings(lateness=None, refresh=None)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, refresh: str | None
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``."""
    trigger = {"processingTime": refresh} if refresh else {"availableNow": True}
    with _query_start_lock, temporary_settings(
        spark, _query_settings(spark, checkpoint)
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_update_stream(
    updates: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Pass each batch of updated rows to ``batch_handler``. A batch may be reprocessed after a crash."""
    return start_labelled_stream(
        updates, lambda batch, _: batch_handler(batch), checkpoint, settings
    )


def start_labelled_stream(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Pass each batch to ``batch_handler`` with a label that is stable across retries."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch, f"{query_id}-{batch_id}")

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(rows.sparkSession, writer, checkpoint, settings.refresh)


def supervise(
    query_factories: Iterable[Callable[[], StreamingQuery]], settings: StreamSettings
) -> None:
    """Run queries as one job, stopping all of them if any query fails or a live query is stopped.

    Catch-up queries terminate on their own, and the job waits for all of them to finish.
    """
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        while True:
            terminated = [query for query in queries if not query.isActive]
            for query in terminated:
                query.awaitTermination()
            if len(terminated) == len(queries) or (terminated and settings.refresh):
                return
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


def _query_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = {
        # With one stateful operator per query, a watermark takes effect in the next batch, not one batch later.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        # Only new messages produce updates, so state eviction can wait for the next non-empty batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # State partitions are never coalesced, and each writes a file per batch.
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    if Folder(spark, checkpoint).scheme == "file":
        # Hadoop already checksums locally mounted files, and the default manager forks a process per rename.
        settings["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings
