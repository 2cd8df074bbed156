"""Shift totals and window counts over the report history, and lookups in stored statistics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.operators import serving, statistics
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset


def shift_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with its date and work shift."""
    return statistics.with_shift(Dataset(spark, data_dir).reports()).select(
        "report_id",
        "machine_id",
        "failure_id",
        F.unix_seconds("event_time").alias("epoch_s"),
        "shift_date",
        "shift",
        calendar.format_date().alias("date_key"),
    )


SHIFT_ENRICHMENT_SQL = f"""
WITH {sql.REPORTS}
SELECT report_id, machine_id, failure_id, CAST(epoch(date_trunc('second', event_time)) AS BIGINT) AS epoch_s,
       shift_date, shift, strftime(shift_date, '%Y-%m-%d') AS date_key
FROM reports
"""


def shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per failure and shift over the full history."""
    return statistics.shift_totals(Dataset(spark, data_dir).reports())


SHIFT_TOTALS_SQL = f"WITH {sql.REPORTS} {sql.shift_totals_sql('reports')}"


def shift_chart(
    spark: SparkSession,
    data_dir: str,
    date: dt.date = dt.date(2024, 1, 15),
    shift: int = 2,
) -> DataFrame:
    """Return the report count per failure for one shift's bar chart."""
    return serving.build_chart_from_reports(
        Dataset(spark, data_dir).reports(), date, shift
    )


SHIFT_CHART_SQL = f"""
WITH {sql.REPORTS}
SELECT CAST(failure_id AS VARCHAR) AS errortype, count(*) AS cnt
FROM reports WHERE shift_date = DATE '2024-01-15' AND shift = 2 GROUP BY ALL
"""


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures in 5-minute windows with a 1-minute slide over the full history."""
    return statistics.compute_window_counts(Dataset(spark, data_dir).reports())


SLIDING_WINDOW_COUNTS_SQL = f"""
WITH {sql.REPORTS}
SELECT window_start, window_end, shift_date, shift, failure_id, count(*) AS cnt
FROM ({sql.sliding_windows_sql("reports")}) GROUP BY ALL
"""


def latest_window_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that would be missed by storing only each shift's latest window."""
    return statistics.compute_window_undercount(Dataset(spark, data_dir).reports())


LATEST_WINDOW_UNDERCOUNT_SQL = f"""
SELECT failure_id, shift_date, shift, arg_max(w.cnt, window_start) AS latest_cnt, max(w.cnt) AS peak_cnt,
       any_value(t.cnt) AS total_cnt, total_cnt - latest_cnt AS missed_cnt
FROM ({SLIDING_WINDOW_COUNTS_SQL}) w JOIN ({SHIFT_TOTALS_SQL}) t USING (failure_id, shift_date, shift)
GROUP BY failure_id, shift_date, shift
"""


def statistics_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored statistics for each request's date and shift."""
    dataset = Dataset(spark, data_dir)
    return serving.lookup_statistics(dataset.requests(), dataset.statistics())


_VALID_REQUESTS = r"""
valid AS (
    SELECT request_id, TRY_CAST(trim(shift_text, ' ') AS BIGINT) AS shift,
           TRY_CAST(trim(date_text, ' ') AS DATE) AS shift_date
    FROM statistic_requests
    WHERE trim(shift_text, ' ') IN ('1', '2', '3') AND year(shift_date) > 0
      AND regexp_full_match(trim(date_text, ' '), '\d{4}-\d\d-\d\d')
)"""

STATISTICS_LOOKUP_SQL = f"""
WITH {_VALID_REQUESTS}
SELECT request_id, failure_id AS id_failure, cnt AS count, strftime(shift_date, '%Y-%m-%d') AS date, shift
FROM valid JOIN shift_statistics USING (shift_date, shift)
"""


def statistics_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and, if the request is valid, its JSON response."""
    dataset = Dataset(spark, data_dir)
    return serving.build_responses(dataset.requests(), dataset.statistics())


STATISTICS_RESPONSES_SQL = f"""
WITH {_VALID_REQUESTS},
bodies AS (
    SELECT request_id,
           string_agg(json_object('id_failure', id_failure, 'count', count, 'date', date, 'shift', shift), ','
                      ORDER BY id_failure) AS body
    FROM ({STATISTICS_LOOKUP_SQL}) GROUP BY ALL
)
SELECT request_id, CASE WHEN shift IS NULL THEN 'invalid' WHEN body IS NULL THEN 'no_match' ELSE 'ok' END AS status,
       CASE WHEN shift IS NOT NULL THEN concat('[', body, ']') END AS response
FROM statistic_requests LEFT JOIN valid USING (request_id) LEFT JOIN bodies USING (request_id)
"""
