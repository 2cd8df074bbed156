"""Query plans for automated board tests."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.functions.wire import encode_message
from boardpulse.operators import inspections, screening
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.topics import open_topic
from boardpulse.workspace import materialize, new_workspace


def shift_scrap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scrap rate of checked boards per site and shift."""
    data = Dataset(spark, data_dir)
    return inspections.compute_scrap_rates(data.board_tests(), data.machines())


SHIFT_SCRAP_SHARE_SQL = f"""
WITH {sql.TESTS}
SELECT site_id, {sql.SHIFT_COLUMNS}, count(*) AS tested_cnt, count(*) FILTER (len(findings) > 0) AS flagged_cnt,
       count(scrapped) AS checked_cnt, count(*) FILTER (scrapped) AS scrapped_cnt,
       avg(CAST(scrapped AS INTEGER)) AS scrap_share
FROM (SELECT *, tested_at AS event_time FROM tests) LEFT JOIN machines USING (machine_id) GROUP BY ALL
"""


def automatic_capture(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish board test findings as standard report messages and return the message for each finding."""
    findings = inspections.extract_distinct_findings(
        Dataset(spark, data_dir).board_tests()
    )
    messages = materialize(findings.select("test_id", "finding_no", encode_message()))
    open_topic(spark, topic or f"{new_workspace(spark)}/topic").publish(messages)
    return messages


AUTOMATIC_CAPTURE_SQL = f"""
WITH {sql.TESTS}
SELECT test_id, min(place) AS finding_no, {sql.MESSAGE} AS message
FROM (SELECT *, CAST(epoch(date_trunc('second', tested_at)) AS BIGINT) AS epoch_s FROM entries)
WHERE failure_id IS NOT NULL GROUP BY ALL
"""


def finding_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between automated findings and worker reports per failure type."""
    data = Dataset(spark, data_dir)
    return inspections.compute_finding_agreement(data.board_tests(), data.reports())


FINDING_AGREEMENT_SQL = f"""
WITH {sql.REPORTS}, {sql.TESTS},
found AS (
    SELECT DISTINCT test_id, machine_id, failure_id, pos_x, pos_y, tested_at FROM entries, period
    WHERE machine_id IS NOT NULL AND failure_id IS NOT NULL AND pos_x IS NOT NULL AND pos_y IS NOT NULL
      AND tested_at <= last_at
),
matched AS (
    SELECT failure_id, count(DISTINCT (test_id, f.pos_x, f.pos_y)) AS confirmed, count(DISTINCT report_id) AS announced
    FROM found f JOIN reports r USING (machine_id, failure_id)
    WHERE abs(CAST(f.pos_x AS HUGEINT) - r.pos_x) <= 1 AND abs(CAST(f.pos_y AS HUGEINT) - r.pos_y) <= 1
      AND event_time BETWEEN tested_at AND tested_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT failure_id, coalesce(f.n, 0) AS finding_cnt, coalesce(confirmed, 0) AS confirmed_cnt,
       coalesce(r.n, 0) AS report_cnt, coalesce(announced, 0) AS announced_cnt
FROM (SELECT failure_id, count(*) AS n FROM found GROUP BY ALL) f
FULL JOIN (SELECT failure_id, count(*) AS n FROM reports GROUP BY ALL) r USING (failure_id)
LEFT JOIN matched USING (failure_id)
"""


def board_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unscrapped boards tested during or just before a machine's failure series, to inspect before shipping."""
    data = Dataset(spark, data_dir)
    return screening.find_boards_to_quarantine(data.reports(), data.board_tests())


BOARD_CONTAINMENT_SQL = f"""
WITH {sql.REPORTS}, {sql.TESTS},
series AS (
    SELECT machine_id, failure_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS cnt
    FROM ({sql.sessionize_sql("reports", "machine_id, failure_id", "10 MINUTE")})
    GROUP BY machine_id, failure_id, session HAVING cnt >= 3
)
SELECT test_id, machine_id, tested_at, array_to_string(list_sort(list(DISTINCT failure_id)), ',') AS failure_ids,
       CAST(sum(cnt) AS BIGINT) AS report_cnt, count(named) > 0 AS flagged, scrapped IS NOT NULL AS checked
FROM tests JOIN series USING (machine_id)
LEFT JOIN (SELECT DISTINCT test_id, failure_id, true AS named FROM entries) USING (test_id, failure_id)
WHERE tested_at BETWEEN first_at - INTERVAL 10 MINUTE AND last_at AND scrapped IS NOT TRUE
GROUP BY ALL
"""


def reading_limit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scrapped boards caught and good boards rejected at each candidate threshold of a test reading."""
    return screening.compute_threshold_curves(Dataset(spark, data_dir).board_tests())


READING_LIMIT_CURVE_SQL = f"""
WITH {sql.TESTS},
tallies AS (
    SELECT reading, value + 0.0 AS limit_value, count(*) FILTER (scrapped) AS bad,
           count(*) FILTER (NOT scrapped) AS good
    FROM (UNPIVOT (SELECT scrapped, unnest(readings) FROM tests) ON * EXCLUDE scrapped INTO NAME reading VALUE value)
    WHERE scrapped IS NOT NULL AND isfinite(value) GROUP BY ALL
),
limits AS (
    SELECT *, row_number() OVER stricter AS limit_no,
           sum(bad) OVER stricter AS caught, sum(bad) OVER (PARTITION BY reading, side) AS all_bad,
           sum(good) OVER stricter AS wasted, sum(good) OVER (PARTITION BY reading, side) AS all_good
    FROM tallies, (VALUES ('lower', 1), ('upper', -1)) sides(side, direction)
    WINDOW stricter AS (PARTITION BY reading, side ORDER BY limit_value * direction)
)
SELECT reading, side, limit_no, limit_value, CAST(caught AS BIGINT) AS caught_cnt, CAST(wasted AS BIGINT) AS wasted_cnt,
       caught / nullif(all_bad, 0) AS caught_share, wasted / nullif(all_good, 0) AS wasted_share,
       all_bad > 0 AND all_good > 0 AND row_number() OVER (
           PARTITION BY reading, side ORDER BY caught * all_good - wasted * all_bad DESC, limit_no) = 1 AS best
FROM limits
"""
