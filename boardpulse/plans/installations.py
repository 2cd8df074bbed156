"""End-to-end installation plans: table setup, report loading and serving."""

from pyspark.sql import DataFrame, SparkSession

from boardpulse.jobs.installation import ReportLoader
from boardpulse.jobs.page_data import write_page_data
from boardpulse.jobs.setup import create_tables
from boardpulse.plans import sql
from boardpulse.sources.database import Database
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.topics import open_topic
from boardpulse.streaming.runtime import LOSSLESS_CATCH_UP
from boardpulse.workspace import new_workspace


def installation_report_job(
    spark: SparkSession,
    data_dir: str,
    location: str | Database | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Load an installation's report table from history and the topic, and return its statistics with a recount."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark)
    location = location or f"{workspace}/tables"
    create_tables(location, data.machines(), data.failures())
    loader = ReportLoader(spark, location)
    loader.load_history(data.fault_parts())
    source_topic = open_topic(spark, topic) if topic else data.topic()
    loader.start(
        source_topic, f"{workspace}/checkpoint", LOSSLESS_CATCH_UP
    ).awaitTermination()
    return loader.audited_statistics()


INSTALLATION_REPORT_JOB_SQL = f"""
WITH {sql.REPORTS}, {sql.MESSAGES}
SELECT failure_id, {sql.SHIFT_COLUMNS}, count(*) AS cnt, count(*) AS id_cnt
FROM (SELECT failure_id, event_time FROM reports
      UNION ALL
      SELECT failure_id, coalesce(event_time, appended_at) FROM decoded
      WHERE COLUMNS('machine_id|failure_id|pos_.') IS NOT NULL)
GROUP BY ALL
"""


def installation_page_data(
    spark: SparkSession,
    data_dir: str,
    location: str | Database | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create an installation's tables and export the reporting page's catalogs and grid cells from them."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark)
    location = location or f"{workspace}/tables"
    create_tables(location, data.machines(), data.failures())
    return write_page_data(spark, location, output or f"{workspace}/page")


INSTALLATION_PAGE_DATA_SQL = """
SELECT 'machines' AS catalog, count(*) AS entry_cnt,
       '[' || coalesce(string_agg(json_object('id', machine_id, 'name', machine_name, 'max_x', max_x, 'max_y', max_y),
                                  ',' ORDER BY machine_id), '') || ']' AS response,
       CAST(coalesce(sum(greatest(max_x, 0) * greatest(max_y, 0)), 0) AS BIGINT) AS cell_cnt
FROM machines WHERE coalesce(length(machine_name), 0) <= 255
UNION ALL
SELECT 'failures', count(*),
       '[' || coalesce(string_agg(json_object('id', failure_id, 'name', failure_name, 'description', description),
                                  ',' ORDER BY failure_id), '') || ']', NULL
FROM failures WHERE length(failure_name) <= 255 AND coalesce(length(description), 0) <= 4095
"""
