"""Streaming count aggregations. Each runs until a dataset's recorded messages are consumed."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse import schemas
from boardpulse.functions.wire import ARCHIVE_FIELDS
from boardpulse.jobs.publishing import publish_submissions
from boardpulse.operators.serving import to_chart_series
from boardpulse.operators.statistics import TOTALS_COLUMNS
from boardpulse.plans import sql
from boardpulse.sources.archive import Archive
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import MessageFolder
from boardpulse.streaming import statistics
from boardpulse.streaming.replay import Replay, crash_after_write
from boardpulse.streaming.runtime import CATCH_UP, LOSSLESS_CATCH_UP, supervise
from boardpulse.workspace import new_workspace


def shift_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: archive the topic, print window counts and upsert shift totals.

    The backlog is processed as a single batch, so no records are late. Returns an updated copy of the statistics table.
    """
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/statistics", schemas.STATISTICS)
    table.replace(data.statistics())
    archive = Archive(spark, f"{workspace}/archive")
    statistics.run_statistics_job(
        data.topic(), archive, table, f"{workspace}/checkpoints", CATCH_UP
    )
    return table.read().select(*TOTALS_COLUMNS)


SHIFT_STATISTICS_JOB_SQL = (
    f"WITH {sql.MESSAGES} {sql.upserted_statistics_sql('decoded')}"
)


def window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sliding-window counts to a table and the console, and return each window's final count."""
    topic = Dataset(spark, data_dir).topic()
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/counts", statistics.WINDOW_COUNTS)
    statistics.start_window_counts(
        topic, table, f"{workspace}/checkpoint", CATCH_UP, console=True
    ).awaitTermination()
    return table.read()


WINDOW_COUNTS_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT window_start, window_end, shift_date, shift, failure_id, count(*) AS cnt
FROM ({sql.sliding_windows_sql("countable")}) GROUP BY ALL
"""


def latest_window_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain only the latest sliding window's count for each failure type and shift."""
    topic = Dataset(spark, data_dir).topic()
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/statistics", statistics.LATEST_WINDOWS)
    statistics.start_latest_windows(
        topic, table, f"{workspace}/checkpoint", LOSSLESS_CATCH_UP
    ).awaitTermination()
    return table.read()


LATEST_WINDOW_STATISTICS_JOB_SQL = f"""
SELECT failure_id, shift_date, shift, window_start, cnt FROM ({WINDOW_COUNTS_STREAM_SQL})
QUALIFY window_start = max(window_start) OVER (PARTITION BY failure_id, shift_date, shift)
"""


def raw_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive half the messages, restart from the checkpoint for the rest, and return the archived reports."""
    replay = Replay.in_parts(Dataset(spark, data_dir).messages(), 2)
    workspace = new_workspace(spark)
    archive = Archive(spark, f"{workspace}/archive")
    for _ in replay.deliveries():
        statistics.start_archive(
            replay.topic, archive, f"{workspace}/checkpoint", CATCH_UP
        ).awaitTermination()
    return archive.reports().toDF(*ARCHIVE_FIELDS)


RAW_ARCHIVE_RESTART_SQL = f"""
WITH {sql.MESSAGES}
SELECT event_time AS parsed_timestamp, machine_id AS machine, failure_id AS failure, pos_x AS posx, pos_y AS posy,
       epoch_s AS "timestamp"
FROM decoded
"""


def statistics_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain shift totals across three batches, simulating a crash right after the second is written."""
    replay = Replay.in_parts(Dataset(spark, data_dir).messages(), 3)
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/statistics", schemas.STATISTICS)
    checkpoint = f"{workspace}/checkpoint"
    for batch_index in replay.deliveries():
        if batch_index == 1:
            crash_after_write(replay.topic, table, checkpoint)
        statistics.start_shift_totals(
            replay.topic, table, checkpoint, LOSSLESS_CATCH_UP
        ).awaitTermination()
    return table.read().select(*TOTALS_COLUMNS)


STATISTICS_CRASH_RECOVERY_SQL = f"WITH {sql.MESSAGES} {sql.shift_totals_sql('decoded')}"


def submission_to_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish submissions, stream totals to a table and return chart series per shift."""
    workspace = new_workspace(spark)
    topic = MessageFolder(spark, f"{workspace}/topic")
    table = StoredTable(spark, f"{workspace}/statistics", schemas.STATISTICS)
    publish_submissions(Dataset(spark, data_dir).submissions(), topic)
    statistics.start_shift_totals(
        topic, table, f"{workspace}/checkpoint", LOSSLESS_CATCH_UP
    ).awaitTermination()
    return to_chart_series(table.read(), "shift_date", "shift")


SUBMISSION_TO_CHART_SQL = f"""
SELECT {sql.SHIFT_COLUMNS}, CAST({sql.leading_integer("id_failure")} AS VARCHAR) AS errortype, count(*) AS cnt
FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS event_time FROM submissions)
WHERE errortype IS NOT NULL GROUP BY ALL
"""


def late_window_counts_stream(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compute sliding-window counts with a 5-minute watermark, replaying messages in daily batches.

    An archive query runs concurrently and retains the late messages that the aggregation drops.
    """
    replay = Replay.by_date(Dataset(spark, data_dir).messages())
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/counts", statistics.WINDOW_COUNTS)
    archive = Archive(spark, archive_dir or f"{workspace}/archive")
    checkpoint_root = f"{workspace}/checkpoints"
    query_factories = [
        lambda: statistics.start_window_counts(
            replay.topic, table, f"{checkpoint_root}/counts", CATCH_UP
        ),
        lambda: statistics.start_archive(
            replay.topic, archive, f"{checkpoint_root}/archive", CATCH_UP
        ),
    ]
    for _ in replay.deliveries():
        supervise(query_factories, CATCH_UP)
    return table.read()


_DELIVERED = """
delivered AS (
    SELECT *, max(event_time) OVER (ORDER BY CAST(appended_at AS DATE)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
              - INTERVAL 5 MINUTE AS watermark
    FROM countable
)"""

LATE_WINDOW_COUNTS_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {_DELIVERED}
SELECT window_start, window_end, shift_date, shift, failure_id, count(*) AS cnt
FROM ({sql.sliding_windows_sql("delivered")}) WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL
"""


def late_shift_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shift totals with a 5-minute watermark, restarting the query for each daily batch."""
    replay = Replay.by_date(Dataset(spark, data_dir).messages())
    workspace = new_workspace(spark)
    table = StoredTable(spark, f"{workspace}/statistics", schemas.STATISTICS)
    for _ in replay.deliveries():
        statistics.start_shift_totals(
            replay.topic, table, f"{workspace}/checkpoint", CATCH_UP
        ).awaitTermination()
    return table.read().select(*TOTALS_COLUMNS)


LATE_SHIFT_TOTALS_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {_DELIVERED},
in_time AS (SELECT * FROM delivered WHERE watermark IS NULL OR shift_date + to_hours(8 * shift) > watermark)
{sql.shift_totals_sql("in_time")}
"""
