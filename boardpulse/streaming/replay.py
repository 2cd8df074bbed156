"""Replay recorded messages to a streaming job to simulate restarts, crashes and late data."""

from collections.abc import Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.sources.files import Folder
from boardpulse.sources.store import KeyedTable
from boardpulse.sources.topics import MESSAGE_FILE_OPTIONS, MessageFolder, Topic
from boardpulse.streaming.runtime import LOSSLESS_CATCH_UP
from boardpulse.streaming.statistics import start_shift_totals
from boardpulse.workspace import new_workspace


class Replay:
    """Recorded messages, split into deliveries that are published to ``topic`` one at a time.

    ``delivery_id`` assigns each message an integer; deliveries are published in ascending order.
    """

    def __init__(self, messages: DataFrame, delivery_id: Column):
        self._spark = messages.sparkSession
        workspace = new_workspace(self._spark)
        self._waiting = f"{workspace}/waiting"
        writer = messages.withColumn("delivery", delivery_id).write.options(
            **MESSAGE_FILE_OPTIONS
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        self.topic = MessageFolder(self._spark, f"{workspace}/topic").create()

    @classmethod
    def by_date(cls, messages: DataFrame) -> "Replay":
        """Create a replay with one delivery per arrival date."""
        return cls(messages, calendar.day_index("appended_at"))

    @classmethod
    def in_parts(cls, messages: DataFrame, num_parts: int) -> "Replay":
        """Hash-partition messages into deliveries of roughly equal size, each spanning the whole recording."""
        return cls(messages, F.pmod(F.xxhash64("message_id"), num_parts))

    def deliveries(self) -> Iterator[int]:
        """Publish the next delivery on each iteration and yield its zero-based index.

        If there are no messages, yield one empty delivery so that jobs still run and initialize their outputs.
        """
        names = [
            name
            for name in Folder(self._spark, self._waiting).names()
            if name.startswith("delivery=")
        ]
        for index, name in enumerate(
            sorted(names, key=lambda name: int(name.removeprefix("delivery=")))
        ):
            Folder(self._spark, f"{self._waiting}/{name}").move_to(
                f"{self.topic.path}/{index:06d}"
            )
            yield index
        if not names:
            yield 0


def crash_after_write(topic: Topic, table: KeyedTable, checkpoint: str) -> bool:
    """Run the shift totals stream and inject a failure between its next batch write and the checkpoint commit.

    Return whether the failure was triggered, which is False if no messages were pending.
    """
    failing_table = _FailingTable(table)
    try:
        start_shift_totals(
            topic, failing_table, checkpoint, LOSSLESS_CATCH_UP
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_table.written:
            raise
    return failing_table.written


class _FailingTable:
    def __init__(self, table: KeyedTable):
        self._table = table
        self.written = False

    def upsert(self, rows: DataFrame) -> None:
        self._table.upsert(rows)
        self.written = True
        raise RuntimeError("crash drill: failing on purpose after a write")
