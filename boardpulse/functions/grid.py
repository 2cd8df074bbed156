"""The board grid: ``max_x`` rows by ``max_y`` columns of zero-indexed cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.functions.numbers import floor_div

CELL_COLUMNS = ("pos_x", "pos_y")
DEFECT_LOCATION_COLUMNS = ("machine_id", "failure_id", *CELL_COLUMNS)
ZONES_PER_SIDE = 4


def is_on_grid() -> Column:
    """Check whether the cell is within the machine's grid. Return null if the position or grid size is unknown."""
    x, y = F.col("pos_x"), F.col("pos_y")
    in_bounds = (x >= 0) & (x < F.col("max_x")) & (y >= 0) & (y < F.col("max_y"))
    return F.when(x.isNotNull() & y.isNotNull() & F.col("max_x").isNotNull(), in_bounds)


def has_grid() -> Column:
    """Check whether a machine has a non-empty grid. Retired machines have no cells."""
    return (F.col("max_x") > 0) & (F.col("max_y") > 0)


def cell_label() -> Column:
    """Format the cell label used by the reporting page, such as ``P(3,11)``."""
    x, y = (F.col(name).cast("string") for name in CELL_COLUMNS)
    return F.concat(F.lit("P("), x, F.lit(","), y, F.lit(")")).alias("label")


def zone_columns() -> tuple[Column, Column]:
    """Bucket each coordinate into one of four zones, comparable across grid sizes. Off-grid cells get null."""
    return (
        F.when(is_on_grid(), floor_div(F.col("pos_x") * ZONES_PER_SIDE, "max_x")).alias(
            "zone_x"
        ),
        F.when(is_on_grid(), floor_div(F.col("pos_y") * ZONES_PER_SIDE, "max_y")).alias(
            "zone_y"
        ),
    )
