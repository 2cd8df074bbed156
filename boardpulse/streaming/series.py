"""Sessionize out-of-order reports into series per machine and failure.

Spark's session windows emit a series only after the watermark closes it, at which point a late report
cannot extend it or merge it with the next. Instead, the table serves as state and stores each series as hourly
segments. Regardless of series length, a batch is merged only with the segments in its own hourly partitions,
and superseded segments are soft-deleted in the same write. Segments are combined into series on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.functions import calendar
from boardpulse.functions.calendar import HOUR
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.sequences import (
    SERIES_GAP,
    SERIES_KEY,
    aggregate_series_buckets,
)
from boardpulse.primitives.timeline import with_session_start
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming.machines import read_machine_reports
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_labelled_stream
from boardpulse.workspace import cached

_SEGMENT_KEY = ("hour", *SERIES_KEY)

# Timestamps are in epoch microseconds.
SERIES = TableLayout(
    "machine_id long, failure_id long, first long, last long, cnt long, retired boolean, hour long",
    keys=(*_SEGMENT_KEY, "last"),
    partition_by=("hour",),
)


def start_series(
    topic: Topic,
    table: StoredTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    gap: int = SERIES_GAP,
) -> StreamingQuery:
    """Maintain a ``SERIES`` table that groups reports at most ``gap`` apart. Read it with ``get_current_series``."""

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(
            aggregate_series_buckets(batch, gap).withColumn(
                "hour", floor_div(F.col("slot") * gap, HOUR)
            )
        ) as buckets:
            stored_segments = table.read_partitions(buckets.select("hour")).filter(
                "NOT retired"
            )
            table.upsert(
                _build_series_upserts(
                    buckets,
                    stored_segments.join(buckets, list(_SEGMENT_KEY), "left_semi"),
                    gap,
                ),
                label,
            )

    reports = read_machine_reports(topic).select(
        *SERIES_KEY, calendar.to_epoch_micros()
    )
    return start_labelled_stream(reports, process_batch, checkpoint, settings)


def get_current_series(
    table: StoredTable, min_cnt: int = 3, gap: int = SERIES_GAP
) -> DataFrame:
    """Return series with at least ``min_cnt`` reports, including open ones. ``gap`` must match the stream's gap."""
    first_at = F.timestamp_micros(F.min("first"))
    last_at = F.timestamp_micros(F.max("last"))
    return (
        with_session_start(table.read().filter("NOT retired"), SERIES_KEY, gap)
        .groupBy(*SERIES_KEY, "session_start")
        .agg(
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            F.sum("cnt").alias("cnt"),
        )
        .filter(F.col("cnt") >= min_cnt)
        .drop("session_start")
    )


def _build_series_upserts(
    buckets: DataFrame, stored_segments: DataFrame, gap: int
) -> DataFrame:
    """Return the segments that new buckets create or extend, plus a tombstone for each superseded stored segment."""
    is_stored = F.col("slot").isNull()
    return (
        with_session_start(
            buckets.unionByName(stored_segments, allowMissingColumns=True),
            _SEGMENT_KEY,
            gap,
        )
        .groupBy(*_SEGMENT_KEY, F.col("session_start").alias("first"))
        .agg(
            F.max("last").alias("end"),
            F.sum("cnt").alias("cnt"),
            F.collect_list(F.when(is_stored, F.col("last"))).alias("stored_ends"),
            F.bool_and(is_stored).alias("unchanged"),
        )
        .filter("NOT unchanged")
        .withColumn("last", F.explode(F.array_union("stored_ends", F.array("end"))))
        .withColumn("retired", F.col("last") != F.col("end"))
    )
