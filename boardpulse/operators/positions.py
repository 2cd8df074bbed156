"""Spatial analysis of defect positions on the board.

Reports are pre-aggregated per cell before being joined to machines, so each machine contributes at
most one row per cell and failure type to any join or window.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import grid
from boardpulse.functions.grid import CELL_COLUMNS, DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import most_frequent, sum_if, to_wide_decimal
from boardpulse.operators.catalogs import build_grid_cells, with_machine_columns
from boardpulse.primitives.aggregates import count_by, global_aggregates
from boardpulse.primitives.components import label_grid_components
from boardpulse.session import task_count

_ZONE_COLUMNS = ("zone_x", "zone_y")


def build_heatmap(reports: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the report count, distinct failure count and most frequent failure for every cell of every board."""
    cell_stats = (
        count_by(reports, *DEFECT_LOCATION_COLUMNS)
        .groupBy("machine_id", *CELL_COLUMNS)
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("failure_cnt"),
            most_frequent("failure_id").alias("top_failure_id"),
        )
    )
    grid_cells = build_grid_cells(machines).select("machine_id", *CELL_COLUMNS)
    return grid_cells.join(cell_stats, grid_cells.columns, "left").fillna(
        0, ["cnt", "failure_cnt"]
    )


def find_hotspots(
    reports: DataFrame, machines: DataFrame, min_cnt: int = 10, min_ratio: int = 3
) -> DataFrame:
    """Find cells whose 3x3 block has at least ``min_ratio`` times the reports expected under a uniform distribution."""
    offsets = [
        F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy"))
        for x, y in itertools.product((-1, 0, 1), repeat=2)
    ]
    dx = F.col("dx")
    dy = F.col("dy")
    total = F.col("total_cnt")
    block_cnt = F.col("block_cnt")
    block_cells = _block_side_length("pos_x", "max_x") * _block_side_length(
        "pos_y", "max_y"
    )
    return (
        _filter_on_grid(count_by(reports, *DEFECT_LOCATION_COLUMNS), machines)
        .repartition(task_count(reports.sparkSession), "machine_id", "failure_id")
        .withColumn(
            "total_cnt",
            F.sum("cnt").over(Window.partitionBy("machine_id", "failure_id")),
        )
        .filter(total >= min_cnt)
        .select("*", F.inline(F.array(*offsets)))
        .withColumns({"pos_x": F.col("pos_x") + dx, "pos_y": F.col("pos_y") + dy})
        .filter(grid.is_on_grid())
        .groupBy(*DEFECT_LOCATION_COLUMNS, "max_x", "max_y", "total_cnt")
        .agg(
            sum_if((dx == 0) & (dy == 0)).alias("cnt"), F.sum("cnt").alias("block_cnt")
        )
        .filter(
            (block_cnt >= min_cnt)
            & (_board_cell_count() * block_cnt >= total * block_cells * min_ratio)
        )
        .select(
            *DEFECT_LOCATION_COLUMNS,
            "cnt",
            block_cnt,
            (total * block_cells / _board_cell_count().cast("double")).alias(
                "expected"
            ),
        )
    )


def compute_zone_profile(reports: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute each failure's share of reports per board zone, and its lift over the zone's overall share."""
    counts = count_by(
        with_machine_columns(reports, machines, "max_x", "max_y"),
        "failure_id",
        *grid.zone_columns(),
    )
    return (
        counts.withColumn(
            "share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy("failure_id"))
        )
        .withColumn("zone_cnt", F.sum("cnt").over(Window.partitionBy(*_ZONE_COLUMNS)))
        .withColumn(
            "lift",
            F.col("share") / (F.col("zone_cnt") / global_aggregates(counts)["total"]),
        )
        .drop("zone_cnt")
    )


def find_hotspot_regions(
    reports: DataFrame, machines: DataFrame, min_cnt: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Find hotspot cells and label each with the first cell and size of its connected component."""
    cell_counts = reports.groupBy("machine_id", *CELL_COLUMNS).agg(
        F.count("*").alias("cnt"), F.min("report_id").alias("node")
    )
    cnt = F.col("cnt")
    placeholder_time = F.lit(0).cast("long")
    hotspot_cells = (
        _filter_on_grid(cell_counts, machines)
        .withColumn("total_cnt", F.sum(cnt).over(Window.partitionBy("machine_id")))
        .filter(
            (cnt >= min_cnt)
            & (_board_cell_count() * cnt >= F.col("total_cnt") * min_ratio)
        )
        .select(
            "node",
            "machine_id",
            *CELL_COLUMNS,
            cnt,
            *(placeholder_time.alias(name) for name in ("slot", "first", "last")),
        )
    )
    region_window = Window.partitionBy("component")
    first_cell = F.min(F.struct(*CELL_COLUMNS)).over(region_window)
    return label_grid_components(hotspot_cells, "machine_id").select(
        "machine_id",
        *CELL_COLUMNS,
        cnt,
        first_cell["pos_x"].alias("region_x"),
        first_cell["pos_y"].alias("region_y"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum(cnt).over(region_window).alias("region_cnt"),
    )


def _filter_on_grid(cells: DataFrame, machines: DataFrame) -> DataFrame:
    return cells.join(
        machines.select("machine_id", "max_x", "max_y"), "machine_id"
    ).filter(grid.is_on_grid())


def _board_cell_count() -> Column:
    return to_wide_decimal("max_x") * F.col("max_y")


def _block_side_length(position_column: str, size_column: str) -> Column:
    """Count how many of a position and its two neighbours along one axis are within the grid bounds."""
    return (
        1
        + (F.col(position_column) > 0).cast("long")
        + (F.col(position_column) < F.col(size_column) - 1).cast("long")
    )
