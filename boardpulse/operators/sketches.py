"""Sketch-based distinct counts and heavy hitters that avoid shuffling one row per defect location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.grid import CELL_COLUMNS, DEFECT_LOCATION_COLUMNS


def estimate_affected_cells(reports: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct machine cells with reports per failure, by day, by week and overall.

    Builds daily HyperLogLog sketches of ``2 ** precision`` registers and merges them for longer periods.
    The standard error is 0.8% by default.
    """
    cell_hash = F.xxhash64("machine_id", *CELL_COLUMNS)
    daily_sketches = reports.groupBy("failure_id", calendar.shift_date()).agg(
        F.count("*").alias("cnt"), F.hll_sketch_agg(cell_hash, precision).alias("cells")
    )
    return (
        daily_sketches.select("*", calendar.explode_periods(["day", "week", "all"]))
        .groupBy("grain", "period_start", "failure_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cell_est"),
        )
        .withColumn("cell_est", F.least("cell_est", "cnt"))
    )


def find_heavy_hitters(reports: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the defect locations (machine, failure and cell) with at least ``1 / inverse_support`` of all reports.

    A Misra-Gries summary yields at most ``inverse_support + 1`` candidates with no false negatives. A
    second scan counts only those candidates, so ``cnt_est`` is exact.
    """
    hashed_reports = reports.withColumn("spot", F.xxhash64(*DEFECT_LOCATION_COLUMNS))
    summary = hashed_reports.freqItems(["spot"], support=1 / (inverse_support + 1))
    candidates = summary.select(F.explode("spot_freqItems").alias("spot"))
    total = reports.agg(F.count("*")).scalar()
    return (
        hashed_reports.join(F.broadcast(candidates), "spot", "left_semi")
        .groupBy(*DEFECT_LOCATION_COLUMNS)
        .agg(F.count("*").alias("cnt_est"))
        .filter(F.col("cnt_est") * inverse_support >= total)
    )
