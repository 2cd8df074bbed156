"""Query plans for defects by site, board type and production run."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import production
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset


def local_shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shift totals for each site in its local time zone."""
    data = Dataset(spark, data_dir)
    return production.compute_local_shift_totals(
        data.reports(), data.machines(), data.sites()
    )


LOCAL_SHIFT_TOTALS_SQL = f"""
WITH zoned AS (SELECT * FROM sites WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'))
SELECT site_id, {sql.SHIFT_COLUMNS}, failure_id, count(*) AS cnt
FROM (SELECT *, timezone(coalesce(time_zone, 'UTC'), rated_at) AS event_time
      FROM fault_parts LEFT JOIN machines USING (machine_id) LEFT JOIN zoned USING (site_id))
GROUP BY ALL
"""


def board_type_site_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure statistics by site and by the board type in production at the time of each report."""
    data = Dataset(spark, data_dir)
    return production.compute_board_type_statistics(
        data.reports(), data.runs(), data.machines()
    )


BOARD_TYPE_SITE_STATISTICS_SQL = f"""
WITH {sql.REPORTS}, {sql.RUNS},
typed AS (
    SELECT r.machine_id, failure_id,
           CASE WHEN run_id IS NULL OR ended_at <= event_time THEN 'UNKNOWN' ELSE board_type END AS board_type
    FROM reports r LEFT JOIN runs ON runs.machine_id = r.machine_id AND started_at <= event_time
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT site_id, board_type, failure_id, count(*) AS cnt, count(DISTINCT machine_id) AS machine_cnt
FROM typed LEFT JOIN machines USING (machine_id) GROUP BY ALL
"""


def shift_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defects per thousand boards produced for each machine and shift."""
    data = Dataset(spark, data_dir)
    return production.compute_defect_rates(data.reports(), data.runs())


SHIFT_DEFECT_RATE_SQL = f"""
WITH {sql.REPORTS}, {sql.RUNS},
shifts AS (
    SELECT *, shift_date + to_hours(8 * (shift - 1)) AS opens, opens + INTERVAL 8 HOUR AS closes
    FROM dates, range(1, 4) t(shift)
),
made AS (
    SELECT machine_id, shift_date, shift,
           sum((epoch_us(least(ended_at, closes)) - epoch_us(greatest(started_at, opens)))
               / (epoch_us(ended_at) - epoch_us(started_at)) * boards_made) AS made
    FROM closed_runs JOIN shifts ON started_at < closes AND ended_at > opens WHERE boards_made > 0 GROUP BY ALL
)
SELECT machine_id, shift_date, shift, coalesce(made, 0) AS boards, coalesce(n, 0) AS cnt,
       1000 * cnt / made AS per_thousand
FROM made FULL JOIN (SELECT machine_id, shift_date, shift, count(*) AS n FROM reports GROUP BY ALL)
USING (machine_id, shift_date, shift)
"""


def changeover_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each board type's hourly defect rate over the first eight hours of a production run."""
    data = Dataset(spark, data_dir)
    return production.compute_changeover_effect(data.reports(), data.runs())


CHANGEOVER_EFFECT_SQL = f"""
WITH {sql.REPORTS}, {sql.RUNS},
slots AS (
    SELECT run_id, machine_id, board_type, run_hour, started_at + to_hours(run_hour) AS opens,
           least(opens + INTERVAL 1 HOUR, ended_at) AS closes
    FROM closed_runs, period, range(8) t(run_hour)
    WHERE started_at >= first_at AND ended_at <= last_at AND opens < closes
),
counted AS (
    SELECT s.*, count(report_id) AS n
    FROM slots s LEFT JOIN reports r ON r.machine_id = s.machine_id AND event_time >= opens AND event_time < closes
    GROUP BY ALL
)
SELECT board_type, run_hour, count(*) AS run_cnt, sum(epoch_us(closes) - epoch_us(opens)) / 3.6e9 AS hours,
       CAST(sum(n) AS BIGINT) AS cnt, cnt / hours AS per_hour
FROM counted GROUP BY board_type, run_hour
"""
