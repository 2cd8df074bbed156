"""Queries for the machine and failure catalogs: setup, export, grids, usage and demo data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boardpulse.jobs.publishing import publish_reports
from boardpulse.jobs.setup import create_tables
from boardpulse.operators import catalogs
from boardpulse.operators.synthetic import generate_reports
from boardpulse.plans import sql
from boardpulse.sources.dataset import Dataset
from boardpulse.sources.topics import open_topic
from boardpulse.workspace import materialize, new_workspace


def init_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create an installation's four tables and return the columns and row counts of each."""
    dataset = Dataset(spark, data_dir)
    return create_tables(
        location or new_workspace(spark), dataset.machines(), dataset.failures()
    )


INIT_TABLES_SQL = """
SELECT 'machines' AS table_name, 'id,name,max_x,max_y' AS column_names,
       count(*) FILTER (fits) AS row_cnt, count(*) FILTER (NOT fits) AS rejected_cnt
FROM (SELECT coalesce(length(machine_name), 0) <= 255 AS fits FROM machines)
UNION ALL
SELECT 'failures', 'id,name,description', count(*) FILTER (fits), count(*) FILTER (NOT fits)
FROM (SELECT length(failure_name) <= 255 AND coalesce(length(description), 0) <= 4095 AS fits FROM failures)
UNION ALL SELECT 'fault_parts', 'id,machine_id,failure_id,pos_x,pos_y,rated_at', 0, 0
UNION ALL SELECT 'shift_statistics', 'failure_id,cnt,shift_date,shift', 0, 0
"""


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every machine and failure as a JSON record for the reporting page."""
    dataset = Dataset(spark, data_dir)
    return catalogs.build_catalog_records(dataset.machines(), dataset.failures())


CATALOG_EXPORT_SQL = """
SELECT 'machines' AS catalog, machine_id AS id,
       CAST(json_object('id', machine_id, 'name', machine_name, 'max_x', max_x, 'max_y', max_y) AS VARCHAR) AS record
FROM machines
UNION ALL
SELECT 'failures', failure_id,
       CAST(json_object('id', failure_id, 'name', failure_name, 'description', description) AS VARCHAR)
FROM failures
"""


def board_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled grid cells of every machine's board."""
    return catalogs.build_grid_cells(Dataset(spark, data_dir).machines())


BOARD_GRID_CELLS_SQL = """
SELECT machine_id, machine_name, pos_x, pos_y, format('P({},{})', pos_x, pos_y) AS label
FROM (SELECT *, unnest(range(max_y)) AS pos_y FROM (SELECT *, unnest(range(max_x)) AS pos_x FROM machines))
"""


def catalog_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit catalog usage for unknown ids, unused entries and reports outside their machine's grid."""
    dataset = Dataset(spark, data_dir)
    return catalogs.audit_catalog_usage(
        dataset.reports(), dataset.machines(), dataset.failures()
    )


CATALOG_USAGE_AUDIT_SQL = f"WITH {sql.REPORTS}" + " UNION ALL ".join(f"""
    SELECT '{catalog}' AS catalog, coalesce(c.{key}, r.{key}) AS id,
           CASE WHEN count(c.{key}) = 0 THEN 'unknown' WHEN count(report_id) = 0 THEN 'unused' ELSE 'used'
           END AS status,
           count(report_id) AS cnt, count(*) FILTER (off_grid) AS off_grid_cnt, max(event_time) AS last_rated_at
    FROM (SELECT *, max_x IS NOT NULL AND NOT ({sql.ON_GRID}) AS off_grid
          FROM reports LEFT JOIN machines USING (machine_id)) r
    FULL JOIN {catalog} c ON c.{key} = r.{key}
    GROUP BY id
    """ for catalog, key in (("machines", "machine_id"), ("failures", "failure_id")))


def synthetic_reports(
    spark: SparkSession,
    data_dir: str,
    days: int = 5,
    as_of: dt.datetime = dt.datetime(2024, 4, 28, 13, 41, 7, tzinfo=dt.UTC),
    seed: int = 0,
    topic: str | None = None,
) -> DataFrame:
    """Generate synthetic reports from the catalogs for the last ``days`` dates and publish them."""
    dataset = Dataset(spark, data_dir)
    reports = materialize(
        generate_reports(dataset.machines(), dataset.failures(), days, as_of, seed)
    )
    publish_reports(
        reports, open_topic(spark, topic or f"{new_workspace(spark)}/topic")
    )
    return reports
