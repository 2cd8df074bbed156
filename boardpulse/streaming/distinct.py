"""Deduplicate the report stream.

Duplicates may arrive arbitrarily far apart, so a state store would have to retain every report indefinitely.
The output table already does, so each batch is deduplicated against it, reading only the batch's hourly partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.functions.calendar import HOUR
from boardpulse.functions.grid import DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.messages import decode
from boardpulse.operators.statistics import filter_countable
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_update_stream
from boardpulse.workspace import cached

DISTINCT_REPORTS = TableLayout(
    "machine_id long, failure_id long, pos_x long, pos_y long, event_time timestamp, hour long",
    partition_by=("hour",),
)


def start_distinct_reports(
    topic: Topic, table: StoredTable, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Append reports that are not already in a ``DISTINCT_REPORTS`` table, using null-safe equality."""

    def append_new_reports(batch: DataFrame) -> None:
        with cached(batch.distinct()) as reports:
            stored_reports = table.read_partitions(reports.select("hour"))
            # Semi-join first to avoid shuffling the stored rows when the batch is small.
            duplicates = _join_on_report_key(stored_reports, reports, "left_semi")
            table.append(_join_on_report_key(reports, duplicates, "left_anti"))

    hour = floor_div(F.unix_micros("event_time"), HOUR).alias("hour")
    reports = filter_countable(decode(topic.stream())).select(
        *DEFECT_LOCATION_COLUMNS, "event_time", hour
    )
    return start_update_stream(reports, append_new_reports, checkpoint, settings)


def _join_on_report_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
        for name in DISTINCT_REPORTS.columns
    ]
    return left.alias("a").join(right.alias("b"), join_conditions, how)
