"""Load reports into an installation's report table and keep its shift statistics in sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpulse import schemas
from boardpulse.functions import calendar
from boardpulse.jobs.loading import filter_complete_reports
from boardpulse.jobs.setup import open_table
from boardpulse.operators.statistics import shift_totals
from boardpulse.primitives.numbering import with_dense_index
from boardpulse.sources.constraints import filter_to_column_range
from boardpulse.sources.database import Database
from boardpulse.sources.store import create_empty_df
from boardpulse.sources.topics import Topic
from boardpulse.streaming.runtime import LIVE, StreamSettings, start_update_stream
from boardpulse.workspace import materialize


class ReportLoader:
    """Loads reports into the tables created by ``create_tables``. Only one loader may run at a time, on one topic.

    A load has up to three steps: assign ids to messages in a ledger, insert the reports, and recompute
    totals for the affected shifts. Each step is idempotent, so rerunning a load after a crash at any
    point completes the remaining work, and further reruns are no-ops.
    """

    def __init__(self, spark: SparkSession, location: str | Database):
        self._reports = open_table(spark, location, "fault_parts")
        self._statistics = open_table(spark, location, "shift_statistics")
        self._ledger = open_table(spark, location, "loaded_messages")
        if not self._reports.exists():
            raise ValueError("there is no installation here; create its tables first")
        if not self._ledger.exists():
            self._ledger.replace(create_empty_df(spark, schemas.LOADED_MESSAGES))
        self._last_id: int | None = None

    def load_history(self, fault_parts: DataFrame) -> None:
        """Insert reports keyed by ``report_id``. Nothing is inserted if any differs from the stored row with its id."""
        self._last_id = None
        self._store(fault_parts.withColumnRenamed("report_id", "id"))

    def load_messages(self, messages: DataFrame) -> None:
        """Insert each complete message exactly once, assigning an id greater than all existing ids."""
        reports = materialize(filter_complete_reports(messages))
        new_messages = reports.select("message_id").join(
            self._ids_of(reports), "message_id", "left_anti"
        )
        if new_cnt := (new_messages := materialize(new_messages)).count():
            first_id = self._reserve_ids(new_cnt)
            ledger_entries = with_dense_index(new_messages, "message_id").withColumn(
                "id", F.col("index") + first_id
            )
            self._ledger.insert(ledger_entries)
        self._store(materialize(reports.join(self._ids_of(reports), "message_id")))

    def start(
        self, topic: Topic, checkpoint: str, settings: StreamSettings = LIVE
    ) -> StreamingQuery:
        """Start a streaming query that loads each micro-batch from the topic. Late data is never dropped."""
        return start_update_stream(
            topic.stream(), self.load_messages, checkpoint, settings
        )

    def audited_statistics(self) -> DataFrame:
        """Return each stored total (``cnt``) alongside the distinct id count from the report table (``id_cnt``)."""
        grouped = self._reports.read().groupBy(
            "failure_id", calendar.shift_index("rated_at")
        )
        id_counts = grouped.agg(F.count_distinct("id").alias("id_cnt"))
        id_counts = id_counts.select("failure_id", *calendar.shift_columns(), "id_cnt")
        return self._statistics.read().join(
            id_counts, ["failure_id", "shift_date", "shift"], "full"
        )

    def _ids_of(self, reports: DataFrame) -> DataFrame:
        return filter_to_column_range(self._ledger.read(), reports, "message_id")

    def _reserve_ids(self, count: int) -> int:
        """Reserve ``count`` unused ids and return the first. The max id is cached to avoid table scans per batch."""
        if self._last_id is None:
            used_ids = (
                self._reports.read()
                .select("id")
                .union(self._ledger.read().select("id"))
            )
            self._last_id = used_ids.agg(F.max("id")).first()[0] or 0
        self._last_id += count
        return self._last_id - count + 1

    def _store(self, reports: DataFrame) -> None:
        reports = reports.select(*schemas.REPORT_HISTORY.columns)
        new_reports = reports.join(
            filter_to_column_range(self._reports.read(), reports, "id"),
            reports.columns,
            "left_anti",
        )
        if not new_reports.isEmpty():
            self._reports.insert(new_reports)
        self._recount(reports)

    def _recount(self, reports: DataFrame) -> None:
        """Recompute totals from the report table for the shifts in ``reports`` and upsert those that changed."""
        shifts = materialize(
            reports.select(calendar.shift_index("rated_at")).distinct()
        )
        index = F.col("shift_index")
        bounds = F.array(
            calendar.period_start(index, calendar.SHIFT),
            calendar.period_start(index + 1, calendar.SHIFT),
        )
        stored_reports = filter_to_column_range(
            self._reports.read(),
            shifts.select(F.explode(bounds).alias("rated_at")),
            "rated_at",
        )
        totals = shift_totals(
            stored_reports.withColumnRenamed("rated_at", "event_time")
        )
        affected_totals = totals.join(
            shifts.select(*calendar.shift_columns()),
            ["shift_date", "shift"],
            "left_semi",
        )
        changed_totals = materialize(
            affected_totals.join(self._statistics.read(), totals.columns, "left_anti")
        )
        if not changed_totals.isEmpty():
            self._statistics.upsert(changed_totals)
