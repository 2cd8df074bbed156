"""Report ingestion plans: publishing, decoding, validating and loading messages, and monitoring their latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.grid import DEFECT_LOCATION_COLUMNS
from boardpulse.jobs import loading
from boardpulse.jobs.publishing import publish_submissions
from boardpulse.operators import lateness, messages
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.store import StoredTable
from boardpulse.sources.topics import open_topic
from boardpulse.workspace import new_workspace


def report_intake(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish every form submission as a JSON message, and read the topic back."""
    target_topic = open_topic(spark, topic or f"{new_workspace(spark)}/topic")
    publish_submissions(Dataset(spark, data_dir).submissions(), target_topic)
    return messages.decode_payloads(target_topic.read())


def _json_member_sql(field: str, column: str) -> str:
    value_sql = f"coalesce(CAST({sql.leading_integer(column)} AS VARCHAR), 'null')"
    return f"""CASE WHEN {column} IS NOT NULL THEN '"{field}":' || {value_sql} || ',' END"""


REPORT_INTAKE_SQL = f"""
SELECT concat('{{', {_json_member_sql("machine", "id_machine")}, {_json_member_sql("failure", "id_failure")},
              {_json_member_sql("posx", "pos_x")}, {_json_member_sql("posy", "pos_y")},
              '"timestamp":', CAST(floor(epoch(received_at)) AS BIGINT), '}}') AS message
FROM submissions
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed report, with nulls for unparseable fields."""
    return messages.decode(Dataset(spark, data_dir).messages()).drop(
        "appended_at", "payload"
    )


DECODE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT message_id, machine_id, failure_id, pos_x, pos_y, epoch_s, event_time FROM decoded
"""


def message_validation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Route each message to the accepted or quarantine table and return its validation result."""
    data = Dataset(spark, data_dir)
    location = location or new_workspace(spark)
    accepted = StoredTable(spark, f"{location}/accepted", loading.ACCEPTED_REPORTS)
    rejected = StoredTable(spark, f"{location}/quarantine", loading.REJECTED_MESSAGES)
    loading.validate_messages(
        data.messages(), data.machines(), data.failures(), accepted, rejected
    )
    return (
        rejected.read()
        .select("message_id", "verdict")
        .union(accepted.read().select("message_id", F.lit("ok")))
    )


MESSAGE_VALIDATION_SQL = f"""
WITH {sql.MESSAGES}
SELECT message_id,
       CASE WHEN coalesce(machine_id, failure_id, pos_x, pos_y, epoch_s) IS NULL THEN 'no_fields'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN machine_id IS NULL OR failure_id IS NULL OR pos_x IS NULL OR pos_y IS NULL THEN 'missing_field'
            WHEN max_x IS NULL THEN 'unknown_machine'
            WHEN failure_name IS NULL THEN 'unknown_failure'
            WHEN NOT ({sql.ON_GRID}) THEN 'off_grid'
            ELSE 'ok' END AS verdict
FROM decoded LEFT JOIN machines USING (machine_id) LEFT JOIN failures USING (failure_id)
"""


def fault_parts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's complete reports to a copy of the history table and return the new rows."""
    data = Dataset(spark, data_dir)
    history = StoredTable(spark, new_workspace(spark), loading.HISTORY_WITH_MESSAGE_ID)
    history.replace(
        data.fault_parts().withColumns(
            {"id": F.col("report_id"), "message_id": F.lit(None)}
        )
    )
    loading.load_reports(data.messages(), history)
    new_reports = history.read().filter(F.col("message_id").isNotNull())
    return new_reports.select(
        "message_id",
        F.col("id").alias("report_id"),
        *DEFECT_LOCATION_COLUMNS,
        "rated_at",
    )


def late_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late reports that sliding windows would drop per day under several watermark delays."""
    return lateness.count_dropped_by_watermark(
        messages.decode(Dataset(spark, data_dir).messages())
    )


LATE_LOSS_AUDIT_SQL = f"""
WITH {sql.MESSAGES},
arrived AS (
    SELECT *, max(event_time) OVER (ORDER BY date_trunc('minute', appended_at)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS seen
    FROM countable
),
judged AS (
    SELECT limit_min, message_id, CAST(appended_at AS DATE) AS arrival_date,
           count(*) FILTER (window_end <= seen - to_minutes(limit_min)) AS closed
    FROM ({sql.sliding_windows_sql("arrived")}), unnest(CAST([1, 5, 15, 60, 1440] AS BIGINT[])) t(limit_min)
    GROUP BY ALL
)
SELECT limit_min, arrival_date, count(*) AS cnt, count(*) FILTER (closed = 5) AS lost_cnt,
       count(*) FILTER (closed BETWEEN 1 AND 4) AS partly_lost_cnt
FROM judged GROUP BY ALL
"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the delay between a report's event time and its arrival on the topic."""
    return lateness.compute_delay_quantiles(
        messages.decode(Dataset(spark, data_dir).messages())
    )
