"""Live machine totals and status. Both are streaming aggregations, so partial aggregation handles skewed machines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.functions import calendar, grid
from boardpulse.operators.catalogs import with_machine_columns
from boardpulse.operators.messages import decode
from boardpulse.primitives.aggregates import all_not_null
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import KeyedTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_update_stream

MACHINE_TOTALS = TableLayout(
    "machine_id long, shift_date date, shift long, machine_name string, cnt long, off_grid_cnt long",
    keys=("shift_date", "shift", "machine_id"),
    partition_by=("shift_date",),
)
MACHINE_STATUS = TableLayout(
    "machine_id long, last_at timestamp, failure_id long, pos_x long, pos_y long, cnt long",
    keys=("machine_id",),
)


def read_machine_reports(topic: Topic) -> DataFrame:
    """Stream the reports that have a non-null event time, machine ID and failure ID."""
    return decode(topic.stream()).filter(
        all_not_null("event_time", "machine_id", "failure_id")
    )


def start_machine_totals(
    topic: Topic,
    machines: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
) -> StreamingQuery:
    """Maintain a ``MACHINE_TOTALS`` table with total and off-grid report counts per machine and shift."""
    reports = settings.watermarked(read_machine_reports(topic), topic)
    totals = (
        with_machine_columns(
            reports, machines, "max_x", "max_y", spread_by="message_id"
        )
        .groupBy(calendar.shift_window(), "machine_id")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(~grid.is_on_grid()).alias("off_grid_cnt"),
        )
        .select(
            "*",
            calendar.shift_date("window.start"),
            calendar.shift_number("window.start"),
        )
    )
    machine_names = machines.select("machine_id", "machine_name")

    def upsert_with_names(updates: DataFrame) -> None:
        table.upsert(updates.join(machine_names, "machine_id", "left"))

    return start_update_stream(totals, upsert_with_names, checkpoint, settings)


def start_machine_status(
    topic: Topic, table: KeyedTable, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Maintain a ``MACHINE_STATUS`` table with each machine's latest defect and report count.

    Defects are ordered by event time, so a late report is counted but never overwrites a newer one, and no watermark
    applies. Reports dated after their arrival time are dropped, as they could otherwise remain the latest for years.
    """
    latest = F.max(
        F.struct(
            F.col("event_time").alias("last_at"),
            "message_id",
            "failure_id",
            *grid.CELL_COLUMNS
        )
    )
    status = (
        read_machine_reports(topic)
        .filter("event_time <= appended_at")
        .groupBy("machine_id")
        .agg(latest.alias("latest"), F.count("*").alias("cnt"))
        .select("machine_id", "latest.*", "cnt")
    )
    return start_update_stream(status, table.upsert, checkpoint, settings)
