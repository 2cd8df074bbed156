"""Join the stream of automated tests with the stream of reports.

Either stream may lag the other by any amount, so a stream-stream join could neither evict its state nor
determine that a finding is unconfirmed. Instead, both sides are stored in tables partitioned by hour, and each
batch recomputes the matches for its own findings and for the stored findings that its reports could confirm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse.functions import calendar
from boardpulse.functions.calendar import HOUR, MINUTE
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.inspections import explode_findings
from boardpulse.primitives.timeline import asof_join_forward, assign_overlapping_blocks
from boardpulse.schemas import TableLayout
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import Topic
from boardpulse.streaming.machines import read_machine_reports
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_labelled_stream
from boardpulse.workspace import cached

CONFIRMATIONS = TableLayout(
    "test_id long, failure_id long, machine_id long, confirmed_at timestamp, at long, hour long",
    keys=("hour", "test_id", "failure_id"),
    partition_by=("hour",),
)

_SEEN_REPORTS_LAYOUT = TableLayout(
    "machine_id long, failure_id long, at long, hour long", partition_by=("hour",)
)
_JOIN_KEYS = ["machine_id", "failure_id"]


def start_confirmations(
    tests: DataFrame,
    topic: Topic,
    table: StoredTable,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    horizon: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain a ``CONFIRMATIONS`` table with the first matching report within ``horizon`` for each test finding."""
    seen_reports_table = StoredTable(
        table.spark, f"{checkpoint}/seen_reports", _SEEN_REPORTS_LAYOUT
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            reports = batch.filter("test_id IS NULL")
            hours = assign_overlapping_blocks(
                batch, HOUR, reach_back=horizon, reach_ahead=horizon
            ).select("block")
            stored_findings = _filter_join_candidates(
                table.read_partitions(hours), reports, horizon
            )
            findings = (
                batch.filter("test_id IS NOT NULL")
                .union(stored_findings.select(*batch.columns))
                .distinct()
            )
            stored_reports = _filter_join_candidates(
                seen_reports_table.read_partitions(hours), findings, horizon
            )
            joined = asof_join_forward(
                findings,
                reports.unionByName(stored_reports, allowMissingColumns=True),
                _JOIN_KEYS,
                horizon,
            )
            table.upsert(
                joined.withColumn("confirmed_at", F.timestamp_micros("next_at")), label
            )
            seen_reports_table.append(reports, label)

    findings = explode_findings(tests.filter("machine_id IS NOT NULL"))
    events = findings.select(
        "test_id", *_JOIN_KEYS, calendar.to_epoch_micros("tested_at")
    ).unionByName(
        read_machine_reports(topic).select(*_JOIN_KEYS, calendar.to_epoch_micros()),
        allowMissingColumns=True,
    )
    return start_labelled_stream(
        events.withColumn("hour", floor_div("at", HOUR)),
        process_batch,
        f"{checkpoint}/progress",
        settings,
    )


def _filter_join_candidates(
    stored_rows: DataFrame, probe_rows: DataFrame, horizon: int
) -> DataFrame:
    """Keep stored rows whose time bucket is within ``horizon`` of a probe row with the same machine and failure."""
    buckets = (
        assign_overlapping_blocks(
            probe_rows, horizon, reach_back=horizon, reach_ahead=horizon
        )
        .select(*_JOIN_KEYS, "block")
        .distinct()
    )
    return (
        assign_overlapping_blocks(stored_rows, horizon)
        .join(buckets, buckets.columns, "left_semi")
        .select(*stored_rows.columns)
    )
