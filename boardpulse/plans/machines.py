"""Query plans that compare machines with each other and with their historical baselines."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import machines
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset

_PAIRS = "pairs AS (SELECT machine_id, failure_id, count(*) AS cnt FROM fault_parts GROUP BY ALL)"


def machine_range_statistics(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2024, 2, 1),
    last: dt.date = dt.date(2024, 2, 29),
    shift: int = 1,
) -> DataFrame:
    """Compute failure statistics per machine for one shift over a date range, such as a month of night shifts."""
    data = Dataset(spark, data_dir)
    return machines.compute_range_statistics(
        data.reports(), data.machines(), data.failures(), first, last, shift
    )


MACHINE_RANGE_STATISTICS_SQL = f"""
WITH {sql.REPORTS}
SELECT machine_id, failure_id, machine_name, failure_name, count(*) AS cnt, count(DISTINCT shift_date) AS shift_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY machine_id) AS share
FROM reports LEFT JOIN machines USING (machine_id) LEFT JOIN failures USING (failure_id)
WHERE shift_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND shift = 1
GROUP BY machine_id, failure_id, machine_name, failure_name
"""


def machine_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each machine's failure types by count and flag the top ones that account for 80% of its reports."""
    return machines.compute_failure_pareto(Dataset(spark, data_dir).reports())


MACHINE_FAILURE_PARETO_SQL = f"""
WITH {_PAIRS}
SELECT *, row_number() OVER ranking AS place, sum(cnt) OVER ranking / sum(cnt) OVER machine AS running_share,
       5 * (sum(cnt) OVER ranking - cnt) < 4 * sum(cnt) OVER machine AS vital
FROM pairs
WINDOW machine AS (PARTITION BY machine_id), ranking AS (PARTITION BY machine_id ORDER BY cnt DESC, failure_id)
"""


def worst_machines_per_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's top five machines by report count and their most frequent failure, for shift handover."""
    data = Dataset(spark, data_dir)
    return machines.rank_machines_per_shift(data.reports(), data.machines())


WORST_MACHINES_PER_SHIFT_SQL = f"""
WITH {sql.REPORTS},
counts AS (
    SELECT shift_date, shift, machine_id, CAST(sum(n) AS BIGINT) AS cnt,
           first(failure_id ORDER BY n DESC, failure_id) AS top_failure_id
    FROM (SELECT shift_date, shift, machine_id, failure_id, count(*) AS n FROM reports GROUP BY ALL) GROUP BY ALL
)
SELECT shift_date, shift, row_number() OVER (PARTITION BY shift_date, shift ORDER BY cnt DESC, machine_id) AS place,
       machine_id, machine_name, cnt, top_failure_id, cnt / sum(cnt) OVER (PARTITION BY shift_date, shift) AS share
FROM counts LEFT JOIN machines USING (machine_id) QUALIFY place <= 5
"""


def machine_failure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure types whose share of a machine's reports is at least twice their share on the other machines."""
    return machines.compute_failure_lift(Dataset(spark, data_dir).reports())


MACHINE_FAILURE_LIFT_SQL = f"""
WITH {_PAIRS},
totals AS (
    SELECT *, sum(cnt) OVER (PARTITION BY machine_id) AS own, sum(cnt) OVER () - own AS rest,
           sum(cnt) OVER (PARTITION BY failure_id) - cnt AS elsewhere
    FROM pairs
)
SELECT machine_id, failure_id, cnt, cnt / own AS own_share, elsewhere / rest AS other_share,
       own_share / nullif(other_share, 0) AS lift
FROM totals WHERE cnt >= 10 AND rest > 0 AND cnt * rest >= 2 * elsewhere * own
"""


def shift_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a control chart of report counts per machine and shift, using a trailing 14-day baseline for each."""
    return machines.build_control_chart(Dataset(spark, data_dir).reports())


SHIFT_CONTROL_CHART_SQL = f"""
WITH {sql.REPORTS},
counts AS (
    SELECT machine_id, shift_date, shift, count(report_id) AS cnt
    FROM dates CROSS JOIN (SELECT DISTINCT machine_id FROM reports) CROSS JOIN range(1, 4) t(shift)
    LEFT JOIN reports USING (machine_id, shift_date, shift) GROUP BY ALL
),
charted AS (
    SELECT *, avg(cnt) OVER (PARTITION BY machine_id, shift ORDER BY shift_date
                             ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline
    FROM counts
)
SELECT *, baseline + 3 * sqrt(baseline) AS upper_limit,
       CASE WHEN cnt > upper_limit THEN 'high' WHEN cnt < baseline - 3 * sqrt(baseline) THEN 'low' ELSE 'normal'
       END AS verdict
FROM charted WHERE shift_date >= (SELECT first_date + 14 FROM period)
"""


def machine_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each machine's daily defect count, e.g. from wear or a repair."""
    return machines.detect_change_points(Dataset(spark, data_dir).reports())


MACHINE_CHANGE_POINTS_SQL = f"""
WITH {sql.REPORTS},
cuts AS (
    SELECT machine_id, d.shift_date AS change_date, d.shift_date - first_date AS k, last_date - first_date + 1 AS n,
           count(*) FILTER (r.shift_date < d.shift_date) AS earlier, count(*) AS total
    FROM reports r, dates d, period WHERE d.shift_date > first_date GROUP BY ALL
)
SELECT machine_id, change_date, abs(n * earlier - k * total) AS score, earlier / k AS mean_before,
       (total - earlier) / (n - k) AS mean_after
FROM cuts QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY score DESC, k) = 1
"""


def unusual_shift_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic of each machine's per-shift failure distribution against its overall one."""
    return machines.score_failure_mix_anomalies(Dataset(spark, data_dir).reports())


UNUSUAL_SHIFT_MIXES_SQL = f"""
WITH {sql.REPORTS}, {_PAIRS},
usual AS (SELECT machine_id, failure_id, cnt AS usual, sum(cnt) OVER (PARTITION BY machine_id) AS total FROM pairs),
busy AS (SELECT machine_id, shift_date, shift, count(*) AS cnt FROM reports GROUP BY ALL HAVING cnt >= 10),
cells AS (
    SELECT machine_id, shift_date, shift, failure_id, cnt, usual, total, count(report_id) AS observed
    FROM busy JOIN usual USING (machine_id) LEFT JOIN reports USING (machine_id, shift_date, shift, failure_id)
    GROUP BY ALL
)
SELECT machine_id, shift_date, shift, cnt,
       sum((observed - cnt * usual / total) ** 2 / (cnt * usual / total)) AS score,
       first(failure_id ORDER BY observed * total - cnt * usual DESC, failure_id) AS excess_failure_id
FROM cells GROUP BY ALL
"""
