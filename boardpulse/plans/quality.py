"""Data quality audits for the input sources."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import quality
from boardpulse.plans import sql
from boardpulse.plans.sequences import REPEATED_REPORTS_SQL
from boardpulse.sources.dataset import Dataset


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and incomplete records per archive file, with the time range a backfill could undercount."""
    return quality.audit_archive_files(Dataset(spark, data_dir).archive_lines())


ARCHIVE_FILE_AUDIT_SQL = f"""
WITH {sql.ARCHIVE}
SELECT file_name, line_cnt, line_cnt - count(archived.file_name) AS malformed_cnt,
       count(archived.file_name) FILTER (event_time IS NULL OR failure_id IS NULL) AS uncountable_cnt,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM (SELECT file_name, count(*) AS line_cnt FROM archive_lines GROUP BY ALL) LEFT JOIN archived USING (file_name)
GROUP BY file_name, line_cnt
"""


def submission_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each form field is missing, unparseable or silently truncated to its leading integer."""
    return quality.audit_form_fields(Dataset(spark, data_dir).submissions())


SUBMISSION_FIELD_AUDIT_SQL = rf"""
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS shift_date, field,
       CASE WHEN given IS NULL THEN 'unsent' WHEN {sql.leading_integer("given")} IS NULL THEN 'unreadable'
            WHEN regexp_full_match(given, '[ \t-\r]*[+-]?[0-9]+[ \t-\r]*') THEN 'exact' ELSE 'truncated' END AS outcome,
       count(*) AS cnt
FROM submissions UNPIVOT INCLUDE NULLS (given FOR field IN (id_machine, id_failure, pos_x, pos_y))
GROUP BY ALL
"""


def production_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, open, empty or overlapping production runs, which distort per-board rates."""
    return quality.audit_production_runs(Dataset(spark, data_dir).runs())


PRODUCTION_RUN_AUDIT_SQL = """
WITH booked AS (
    SELECT *,
           run_id > min(run_id) OVER (PARTITION BY machine_id, board_type, started_at, ended_at, boards_made) AS twice
    FROM production_runs
),
judged AS (
    SELECT run_id, machine_id,
           CASE WHEN twice THEN 'double_booked' WHEN ended_at IS NULL THEN 'open'
                WHEN ended_at <= started_at THEN 'no_duration' WHEN coalesce(boards_made, 0) <= 0 THEN 'no_boards'
                WHEN EXISTS (FROM booked o WHERE o.machine_id = r.machine_id AND o.run_id <> r.run_id AND NOT o.twice
                                             AND o.started_at >= r.started_at AND o.started_at < r.ended_at)
                THEN 'overlapped' END AS problem
    FROM booked r
)
SELECT * FROM judged WHERE problem IS NOT NULL
"""


def shift_totals_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and deduplicated shift totals to measure overcounting from double clicks."""
    return quality.compute_deduplicated_totals(Dataset(spark, data_dir).reports())


SHIFT_TOTALS_WITHOUT_REPEATS_SQL = f"""
WITH {sql.REPORTS}
SELECT failure_id, shift_date, shift, count(*) AS cnt, count(*) - count(repeat_no) AS single_cnt
FROM reports LEFT JOIN ({REPEATED_REPORTS_SQL}) USING (report_id) GROUP BY ALL
"""
