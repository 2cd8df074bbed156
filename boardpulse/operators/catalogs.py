"""Serialization, grid expansion and usage auditing for the machine and failure catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import grid
from boardpulse.primitives.joins import lookup_join
from boardpulse.session import task_count

# Maps each catalog to the foreign key column that references it in reports.
_CATALOG_ID_COLUMNS = {"machines": "machine_id", "failures": "failure_id"}


def machine_entries(machines: DataFrame) -> DataFrame:
    """Project machines to the schema used for storage and serving."""
    return machines.select(
        F.col("machine_id").alias("id"),
        F.col("machine_name").alias("name"),
        "max_x",
        "max_y",
    )


def failure_entries(failures: DataFrame) -> DataFrame:
    """Project failures to the schema used for storage and serving."""
    return failures.select(
        F.col("failure_id").alias("id"),
        F.col("failure_name").alias("name"),
        "description",
    )


def build_catalog_records(machines: DataFrame, failures: DataFrame) -> DataFrame:
    """Serialize each catalog entry as a JSON record for the reporting page, including null fields."""

    def serialize_entries(catalog: str, entries: DataFrame) -> DataFrame:
        return entries.select(
            F.lit(catalog).alias("catalog"),
            "id",
            _to_json_with_nulls(F.struct("*")).alias("record"),
        )

    return serialize_entries("machines", machine_entries(machines)).union(
        serialize_entries("failures", failure_entries(failures))
    )


def build_catalog_parts(catalog: str, entries: DataFrame) -> DataFrame:
    """Range-partition a catalog by id and return each ``part`` as comma-separated JSON ``records`` in id order."""
    partitioned = entries.repartitionByRange(task_count(entries.sparkSession), "id")
    serialized = partitioned.select(
        F.spark_partition_id().alias("part"),
        "id",
        _to_json_with_nulls(F.struct("*")).alias("records"),
    )
    parts = serialized.groupBy("part").agg(
        F.count("*").alias("entry_cnt"), _concat_sorted_records("id").alias("records")
    )
    return parts.select(F.lit(catalog).alias("catalog"), "*")


def build_catalog_response(catalog: str, parts: DataFrame) -> DataFrame:
    """Combine a catalog's serialized parts into one row with a JSON array, since the page loads it all at once."""
    return parts.filter(F.col("catalog") == catalog).agg(
        F.lit(catalog).alias("catalog"),
        F.zeroifnull(F.sum("entry_cnt")).alias("entry_cnt"),
        F.concat(F.lit("["), _concat_sorted_records("part"), F.lit("]")).alias(
            "response"
        ),
    )


def _concat_sorted_records(sort_column: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_column, "records")))["records"], ","
    )


def _to_json_with_nulls(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def build_grid_cells(machines: DataFrame) -> DataFrame:
    """Return one labelled row for each cell on which a defect can be reported."""
    # The catalog is small but explodes to hundreds of times its size, so repartition first to use all cores.
    return (
        machines.filter(grid.has_grid())
        .withColumn("pos_x", F.explode(F.sequence(F.lit(0), F.col("max_x") - 1)))
        .repartition(task_count(machines.sparkSession), "machine_id", "pos_x")
        .withColumn("pos_y", F.explode(F.sequence(F.lit(0), F.col("max_y") - 1)))
        .select("machine_id", "machine_name", *grid.CELL_COLUMNS, grid.cell_label())
    )


def with_machine_columns(
    df: DataFrame, machines: DataFrame, *columns: str, spread_by: str = "report_id"
) -> DataFrame:
    """Add the given machine catalog columns to each row, with nulls for unknown machines."""
    return lookup_join(
        df, machines.select("machine_id", *columns), ["machine_id"], spread_by
    )


def audit_catalog_usage(
    reports: DataFrame, machines: DataFrame, failures: DataFrame
) -> DataFrame:
    """Classify each id in a catalog or report as used, unused or unknown, with total and off-grid report counts."""
    id_structs = [
        F.struct(F.lit(catalog).alias("catalog"), F.col(column).alias("id"))
        for catalog, column in _CATALOG_ID_COLUMNS.items()
    ]
    usage = (
        with_machine_columns(reports, machines, "max_x", "max_y")
        .select(
            F.inline(F.array(*id_structs)),
            grid.is_on_grid().alias("on_grid"),
            "event_time",
        )
        .groupBy("catalog", "id")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(~F.col("on_grid")).alias("off_grid_cnt"),
            F.max("event_time").alias("last_rated_at"),
        )
    )
    catalog_ids = machines.select(F.inline(F.array(id_structs[0]))).union(
        failures.select(F.inline(F.array(id_structs[1])))
    )
    status = (
        F.when(F.col("listed").isNull(), "unknown")
        .when(F.col("cnt").isNull(), "unused")
        .otherwise("used")
    )
    return usage.join(
        catalog_ids.withColumn("listed", F.lit(True)), ["catalog", "id"], "full"
    ).select(
        "catalog",
        "id",
        status.alias("status"),
        F.zeroifnull("cnt").alias("cnt"),
        F.zeroifnull("off_grid_cnt").alias("off_grid_cnt"),
        "last_rated_at",
    )
