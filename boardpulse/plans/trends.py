"""Failure trends by shift and calendar period."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import trends
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset


def shift_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily report counts by shift for every catalog failure, filling missing counts with zero."""
    dataset = Dataset(spark, data_dir)
    return trends.shift_sheet(dataset.reports(), dataset.failures())


SHIFT_SHEET_SQL = f"""
WITH {sql.REPORTS}
SELECT shift_date, failure_id, failure_name, count(*) FILTER (shift = 1) AS shift1_cnt,
       count(*) FILTER (shift = 2) AS shift2_cnt, count(*) FILTER (shift = 3) AS shift3_cnt, count(shift) AS day_cnt,
       CAST(CASE WHEN day_cnt = 0 THEN NULL WHEN shift1_cnt >= greatest(shift2_cnt, shift3_cnt) THEN 1
                 WHEN shift2_cnt >= shift3_cnt THEN 2 ELSE 3 END AS BIGINT) AS worst_shift
FROM dates CROSS JOIN failures LEFT JOIN reports USING (shift_date, failure_id)
GROUP BY shift_date, failure_id, failure_name
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and machines by day, week, month and overall, with subtotals across shifts and failures."""
    return trends.period_rollup(Dataset(spark, data_dir).reports())


PERIOD_ROLLUP_SQL = f"""
WITH {sql.REPORTS},
periods AS (
    SELECT *, CAST(CASE grain WHEN 'day' THEN shift_date WHEN 'week' THEN date_trunc('week', shift_date)
                              WHEN 'month' THEN date_trunc('month', shift_date) END AS DATE) AS period_start
    FROM reports, unnest(['day', 'week', 'month', 'all']) t(grain)
)
SELECT grain, period_start, shift, failure_id, count(*) AS cnt, count(DISTINCT machine_id) AS machine_cnt
FROM periods GROUP BY grain, period_start, CUBE (shift, failure_id)
"""


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and week-over-week trend for each failure."""
    return trends.failure_trend(Dataset(spark, data_dir).reports())


FAILURE_TREND_SQL = f"""
WITH {sql.REPORTS},
daily AS (
    SELECT failure_id, shift_date, count(report_id) AS cnt
    FROM dates CROSS JOIN (SELECT DISTINCT failure_id FROM reports) LEFT JOIN reports USING (shift_date, failure_id)
    GROUP BY ALL
),
weekly AS (
    SELECT *, CAST(CASE WHEN count(*) OVER week = 7 THEN sum(cnt) OVER week END AS BIGINT) AS week_cnt
    FROM daily WINDOW week AS (PARTITION BY failure_id ORDER BY shift_date ROWS 6 PRECEDING)
)
SELECT *, week_cnt / nullif(lag(week_cnt, 7) OVER past, 0) AS week_ratio,
       CAST(sum(cnt) OVER past AS BIGINT) AS running_cnt
FROM weekly WINDOW past AS (PARTITION BY failure_id ORDER BY shift_date)
"""


def shift_failure_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between failures and shifts using lift and chi-squared statistics."""
    return trends.compute_shift_association(Dataset(spark, data_dir).reports())


SHIFT_FAILURE_ASSOCIATION_SQL = f"""
WITH {sql.REPORTS},
cells AS (
    SELECT failure_id, shift, count(report_id) AS cnt,
           any_value(failure_cnt * shift_cnt) / (SELECT count(*) FROM reports) AS expected
    FROM (SELECT failure_id, count(*) AS failure_cnt FROM reports GROUP BY ALL)
    CROSS JOIN (SELECT shift, count(*) AS shift_cnt FROM reports GROUP BY ALL)
    LEFT JOIN reports USING (failure_id, shift)
    GROUP BY failure_id, shift
)
SELECT *, cnt / expected AS lift, (cnt - expected) / sqrt(expected) AS residual,
       sum((cnt - expected) ** 2 / expected) OVER (PARTITION BY failure_id) AS failure_chi2
FROM cells
"""
