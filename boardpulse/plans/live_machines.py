"""Streaming queries for machines and findings. Each runs until a dataset's recorded messages are consumed."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.plans import sql
from boardpulse.schemas import TableLayout
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import StoredTable
from boardpulse.streaming import alerts, confirmations, distinct, machines, series
from boardpulse.streaming.runtime import LOSSLESS_CATCH_UP
from boardpulse.workspace import new_workspace


def machine_shift_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain report totals per machine and shift, including the machine name and off-grid report count."""
    data, (table, checkpoint) = Dataset(spark, data_dir), _create_table_and_checkpoint(
        spark, machines.MACHINE_TOTALS
    )
    query = machines.start_machine_totals(
        data.topic(), data.machines(), table, checkpoint, LOSSLESS_CATCH_UP
    )
    query.awaitTermination()
    return table.read()


MACHINE_SHIFT_TOTALS_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT machine_id, shift_date, shift, machine_name, count(*) AS cnt,
       count(*) FILTER (max_x IS NOT NULL AND pos_x IS NOT NULL AND pos_y IS NOT NULL AND NOT ({sql.ON_GRID}))
           AS off_grid_cnt
FROM countable LEFT JOIN machines USING (machine_id) WHERE machine_id IS NOT NULL GROUP BY ALL
"""


def machine_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each machine's latest defect by event time, so late reports never overwrite newer ones."""
    topic, (table, checkpoint) = Dataset(
        spark, data_dir
    ).topic(), _create_table_and_checkpoint(spark, machines.MACHINE_STATUS)
    machines.start_machine_status(
        topic, table, checkpoint, LOSSLESS_CATCH_UP
    ).awaitTermination()
    return table.read()


MACHINE_STATUS_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT machine_id, event_time AS last_at, failure_id, pos_x, pos_y, count(*) OVER (PARTITION BY machine_id) AS cnt
FROM countable WHERE machine_id IS NOT NULL AND event_time <= appended_at
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, message_id DESC) = 1
"""


def distinct_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports published more than once because of double clicks or resends."""
    topic, (table, checkpoint) = Dataset(
        spark, data_dir
    ).topic(), _create_table_and_checkpoint(spark, distinct.DISTINCT_REPORTS)
    distinct.start_distinct_reports(
        topic, table, checkpoint, LOSSLESS_CATCH_UP
    ).awaitTermination()
    return table.read().drop("hour")


DISTINCT_REPORTS_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT DISTINCT machine_id, failure_id, pos_x, pos_y, event_time FROM countable
"""


def failure_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports into series per machine and failure type, merging series that a late report bridges."""
    topic, (table, checkpoint) = Dataset(
        spark, data_dir
    ).topic(), _create_table_and_checkpoint(spark, series.SERIES)
    series.start_series(topic, table, checkpoint, LOSSLESS_CATCH_UP).awaitTermination()
    return series.get_current_series(table)


FAILURE_SERIES_STREAM_SQL = f"""
WITH {sql.MESSAGES}
SELECT machine_id, failure_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS cnt
FROM ({sql.sessionize_sql("countable", "machine_id, failure_id", "10 MINUTE")})
WHERE machine_id IS NOT NULL GROUP BY machine_id, failure_id, session HAVING cnt >= 3
"""


def machine_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when five reports for a machine arrive within five minutes, with a 30-minute cooldown."""
    topic, (table, checkpoint) = Dataset(
        spark, data_dir
    ).topic(), _create_table_and_checkpoint(spark, alerts.ALERTS)
    alerts.start_alerts(topic, table, checkpoint, LOSSLESS_CATCH_UP).awaitTermination()
    return table.read().drop("day")


MACHINE_ALERTS_STREAM_SQL = f"""
WITH RECURSIVE {sql.MESSAGES},
usable AS (SELECT * FROM decoded WHERE machine_id IS NOT NULL AND failure_id IS NOT NULL),
bursts AS MATERIALIZED (
    SELECT a.message_id, a.machine_id, a.appended_at AS alert_at, count(*) AS recent_cnt
    FROM usable a JOIN usable b ON b.machine_id = a.machine_id
    WHERE b.appended_at > a.appended_at - INTERVAL 5 MINUTE
      AND (b.appended_at, b.message_id) <= (a.appended_at, a.message_id)
    GROUP BY ALL HAVING recent_cnt >= 5
),
raised AS (
    (SELECT DISTINCT ON (machine_id) * FROM bursts ORDER BY alert_at, message_id)
    UNION ALL
    SELECT b.* FROM raised r
    JOIN bursts b ON b.machine_id = r.machine_id AND b.alert_at >= r.alert_at + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY b.machine_id ORDER BY b.alert_at, b.message_id) = 1
)
SELECT * FROM raised
"""


def finding_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the board test and report streams to identify findings that a worker confirms within ten minutes."""
    data, (table, checkpoint) = Dataset(spark, data_dir), _create_table_and_checkpoint(
        spark, confirmations.CONFIRMATIONS
    )
    tests = data.board_test_stream()
    confirmations.start_confirmations(
        tests, data.topic(), table, checkpoint, LOSSLESS_CATCH_UP
    ).awaitTermination()
    return table.read().drop("at", "hour")


FINDING_CONFIRMATION_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {sql.TESTS}
SELECT test_id, e.failure_id, e.machine_id, min(event_time) AS confirmed_at
FROM entries e LEFT JOIN countable r ON r.machine_id = e.machine_id AND r.failure_id = e.failure_id
                                    AND event_time BETWEEN tested_at AND tested_at + INTERVAL 10 MINUTE
WHERE e.machine_id IS NOT NULL AND e.failure_id IS NOT NULL GROUP BY ALL
"""


def _create_table_and_checkpoint(
    spark: SparkSession, layout: TableLayout
) -> tuple[StoredTable, str]:
    workspace = new_workspace(spark)
    return StoredTable(spark, f"{workspace}/table", layout), f"{workspace}/checkpoint"
