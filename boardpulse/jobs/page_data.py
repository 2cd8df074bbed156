"""Export data for the reporting page: both catalogs as JSON, and the grid cells where defects can be reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.jobs.setup import open_table
from boardpulse.operators.catalogs import (
    build_catalog_parts,
    build_catalog_response,
    build_grid_cells,
)
from boardpulse.schemas import TableLayout
from boardpulse.sources.database import Database
from boardpulse.sources.store import StoredTable

RESPONSE_PARTS = TableLayout("catalog string, part int, entry_cnt long, records string")
RESPONSES = TableLayout("catalog string, entry_cnt long, response string")
GRID_CELLS = TableLayout(
    "machine_id long, machine_name string, pos_x long, pos_y long, label string"
)


def write_page_data(
    spark: SparkSession, location: str | Database, output_dir: str
) -> DataFrame:
    """Export an installation's catalogs to the ``responses`` and ``grid_cells`` tables under ``output_dir``.

    Each run overwrites both tables and leaves the installation unchanged. Responses are concatenated from
    one part per id range, staged in ``response_parts``. Return the responses, with the number of cells
    written as ``cell_cnt`` on the machines row.
    """
    tables = {
        name: open_table(spark, location, name) for name in ("machines", "failures")
    }
    if not all(table.exists() for table in tables.values()):
        raise ValueError("there is no installation here; create its tables first")
    machines, failures = (table.read() for table in tables.values())
    parts = StoredTable(spark, f"{output_dir}/response_parts", RESPONSE_PARTS)
    parts.replace(
        build_catalog_parts("machines", machines).union(
            build_catalog_parts("failures", failures)
        )
    )
    responses = StoredTable(spark, f"{output_dir}/responses", RESPONSES)
    responses.replace(
        build_catalog_response("machines", parts.read()).union(
            build_catalog_response("failures", parts.read())
        )
    )
    cells = StoredTable(spark, f"{output_dir}/grid_cells", GRID_CELLS)
    cells.replace(
        build_grid_cells(
            machines.withColumnsRenamed({"id": "machine_id", "name": "machine_name"})
        )
    )
    cell_cnt = F.when(
        F.col("catalog") == "machines", cells.read().agg(F.count("*")).scalar()
    )
    return responses.read().withColumn("cell_cnt", cell_cnt)
