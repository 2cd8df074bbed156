"""Initialize the tables for a new installation."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.operators.catalogs import failure_entries, machine_entries
from boardpulse.sources.database import Database, DatabaseTable
from boardpulse.sources.store import StoredTable, create_empty_df

TABLES = {
    "machines": schemas.MACHINE_CATALOG,
    "failures": schemas.FAILURE_CATALOG,
    "fault_parts": schemas.REPORT_HISTORY,
    "shift_statistics": schemas.STATISTICS,
}

# Seed data for installations that don't provide their own catalogs.
_SEED_MACHINES = [
    (1, "Machine Alpha", 10, 12, None),
    (2, "Machine Beta", 10, 12, None),
    (3, "Machine Gamma", 10, 12, None),
]
_SEED_FAILURES = [
    (1, "Exposed copper", "Conductive copper is uncovered"),
    (2, "Scratch", "Light surface damage"),
    (3, "Crack", "Crack in the board"),
    (4, "Contamination", "Flux residue found"),
    (5, "Broken joint", "Solder joint is torn through"),
]


def create_seed_catalogs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create the default catalogs with three machines and five failure types."""
    return (
        spark.createDataFrame(_SEED_MACHINES, schemas.MACHINES),
        spark.createDataFrame(_SEED_FAILURES, schemas.FAILURES),
    )


def open_table(
    spark: SparkSession, location: str | Database, name: str
) -> StoredTable | DatabaseTable:
    """Open one of an installation's four tables, or its ledger of loaded messages, from a folder or database."""
    layout = (TABLES | {"loaded_messages": schemas.LOADED_MESSAGES})[name]
    if isinstance(location, Database):
        return DatabaseTable(spark, location, name, layout)
    return StoredTable(spark, f"{location}/{name}", layout)


def create_tables(
    location: str | Database, machines: DataFrame, failures: DataFrame
) -> DataFrame:
    """Create the four tables, load the catalogs, and return a summary row for each table.

    Catalog entries that exceed a text length limit are rejected. Rerunning reloads the catalogs and
    leaves reports and statistics unchanged.
    """
    spark = machines.sparkSession
    catalogs = {
        "machines": machine_entries(machines),
        "failures": failure_entries(failures),
    }
    summaries = []
    for name, layout in TABLES.items():
        table = open_table(spark, location, name)
        rejected_cnt = F.lit(0).cast("long")
        if name in catalogs:
            entries = catalogs[name]
            table.replace(entries.filter(~_exceeds_max_length(entries)))
            rejected_cnt = entries.agg(
                F.count_if(_exceeds_max_length(entries))
            ).scalar()
        elif not table.exists():
            table.replace(create_empty_df(spark, layout))
        table_df = table.read()
        summaries.append(
            table_df.agg(F.count("*").alias("row_cnt")).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(table_df.columns)).alias("column_names"),
                "row_cnt",
                rejected_cnt.alias("rejected_cnt"),
            )
        )
    return reduce(DataFrame.union, summaries)


def _exceeds_max_length(entries: DataFrame) -> Column:
    too_long = F.lit(False)
    for column, limit in schemas.TEXT_LIMITS.items():
        if column in entries.columns:
            too_long |= F.zeroifnull(F.length(column)) > limit
    return too_long
