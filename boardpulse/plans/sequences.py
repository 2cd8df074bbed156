"""Sequence and co-occurrence queries over failure reports."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import sequences
from boardpulse.operators.combinations import find_frequent_itemsets
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports (double clicks that inflate counts) and link each to its original report."""
    return sequences.find_duplicate_reports(Dataset(spark, data_dir).reports())


REPEATED_REPORTS_SQL = f"""
WITH {sql.REPORTS},
chained AS ({sql.sessionize_sql("reports", "machine_id, failure_id, pos_x, pos_y", "5 SECOND")})
SELECT report_id, first(report_id) OVER chain AS first_report_id, row_number() OVER chain - 1 AS repeat_no
FROM chained
WINDOW chain AS (PARTITION BY machine_id, failure_id, pos_x, pos_y, session ORDER BY event_time, report_id)
QUALIFY repeat_no > 0
"""


def failure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which a machine repeatedly reports the same failure."""
    return sequences.find_failure_series(Dataset(spark, data_dir).reports())


FAILURE_SERIES_SQL = f"""
WITH {sql.REPORTS}
SELECT machine_id, failure_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS cnt,
       count(DISTINCT (pos_x, pos_y)) AS cell_cnt
FROM ({sql.sessionize_sql("reports", "machine_id, failure_id", "10 MINUTE")})
GROUP BY machine_id, failure_id, session HAVING cnt >= 3
"""


def persistent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved defects that recur at the same cell in consecutive shifts."""
    return sequences.find_shift_streaks(Dataset(spark, data_dir).reports())


PERSISTENT_CELLS_SQL = f"""
WITH {sql.REPORTS},
by_shift AS (SELECT * REPLACE (shift_date + to_hours(8 * (shift - 1)) AS event_time) FROM reports)
SELECT machine_id, failure_id, pos_x, pos_y, min(event_time) AS streak_start,
       max(event_time) + INTERVAL 8 HOUR AS streak_end, count(DISTINCT event_time) AS shift_cnt, count(*) AS cnt
FROM ({sql.sessionize_sql("by_shift", "machine_id, failure_id, pos_x, pos_y", "8 HOUR")})
GROUP BY machine_id, failure_id, pos_x, pos_y, session HAVING shift_cnt >= 3
"""


def time_between_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum time between reports for each machine."""
    return sequences.compute_gap_statistics(Dataset(spark, data_dir).reports())


TIME_BETWEEN_REPORTS_SQL = f"""
WITH {sql.REPORTS},
gaps AS (
    SELECT machine_id, lag(tick) OVER (PARTITION BY machine_id ORDER BY tick) AS since,
           CAST(epoch(tick) - epoch(since) AS BIGINT) AS gap
    FROM (SELECT machine_id, date_trunc('second', event_time) AS tick FROM reports)
)
SELECT machine_id, count(*) AS gap_cnt, avg(gap) AS mean_s, list(gap ORDER BY gap)[(gap_cnt + 1) // 2] AS median_s,
       list(gap ORDER BY gap)[(9 * gap_cnt + 9) // 10] AS p90_s, max(gap) AS max_s,
       first(since ORDER BY gap DESC, since) AS max_from
FROM gaps WHERE gap IS NOT NULL GROUP BY machine_id
"""


def failure_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often one failure follows another on the same machine within 15 minutes."""
    return sequences.compute_follow_up_statistics(Dataset(spark, data_dir).reports())


FAILURE_FOLLOW_UPS_SQL = f"""
WITH {sql.REPORTS},
waits AS (
    SELECT a.report_id, a.failure_id, b.failure_id AS next_failure_id,
           min(epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS wait_s
    FROM reports a CROSS JOIN range(2) t(later)
    JOIN reports b ON b.machine_id = a.machine_id AND b.shift_date = a.shift_date + CAST(later AS INTEGER)
    WHERE b.failure_id <> a.failure_id AND b.event_time > a.event_time
      AND b.event_time <= a.event_time + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT failure_id, next_failure_id, count(*) AS followed_cnt, count(*) / any_value(total) AS share,
       avg(wait_s) AS mean_wait_s
FROM waits JOIN (SELECT failure_id, count(*) AS total FROM reports GROUP BY ALL) USING (failure_id) GROUP BY ALL
"""


def failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four failures that co-occur on the same machine in the same shift."""
    return find_frequent_itemsets(Dataset(spark, data_dir).reports())


FAILURE_COMBINATIONS_SQL = f"""
WITH RECURSIVE {sql.REPORTS},
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY machine_id, shift_date, shift) AS basket, failure_id FROM reports
),
items AS (SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY failure_id) / total AS own FROM members),
sets AS (
    SELECT basket, total, [failure_id] AS ids, own AS by_chance FROM items
    UNION ALL
    SELECT basket, s.total, list_append(ids, failure_id), by_chance * own
    FROM sets s JOIN items USING (basket) WHERE failure_id > ids[-1] AND len(ids) < 4
)
SELECT array_to_string(ids, ',') AS failure_ids, len(ids) AS set_size, count(*) AS basket_cnt,
       basket_cnt / total AS support, support / any_value(by_chance) AS lift
FROM sets WHERE len(ids) > 1 GROUP BY ids, total HAVING basket_cnt * 100 >= total
"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports that are close in both time and position into incidents, regardless of failure type."""
    return sequences.cluster_incidents(Dataset(spark, data_dir).reports())


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.REPORTS},
links AS MATERIALIZED (
    SELECT a.report_id AS source, b.report_id AS target
    FROM reports a CROSS JOIN range(-1, 2) t(later) CROSS JOIN range(-1, 2) x(dx)
    JOIN reports b ON b.machine_id = a.machine_id AND b.shift_date = a.shift_date + CAST(later AS INTEGER)
                  AND b.pos_x = CAST(a.pos_x AS HUGEINT) + dx
    WHERE abs(CAST(b.pos_y AS HUGEINT) - a.pos_y) <= 1
      AND abs(epoch_us(b.event_time) - epoch_us(a.event_time)) <= 300000000
),
reached AS (
    SELECT source AS origin, source AS report_id FROM links GROUP BY source HAVING source = min(target)
    UNION
    SELECT origin, target FROM reached JOIN links ON source = report_id WHERE target > origin
)
SELECT incident_id, machine_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS cnt,
       count(DISTINCT (pos_x, pos_y)) AS cell_cnt, count(DISTINCT failure_id) AS failure_cnt
FROM reports JOIN (SELECT report_id, min(origin) AS incident_id FROM reached GROUP BY ALL) USING (report_id)
GROUP BY ALL HAVING cnt >= 3
"""
