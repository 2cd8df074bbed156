"""Failure counts over time: pivots, rollups, trends and association with shifts.

Reports are pre-aggregated per day or shift, so the window functions process one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import SHIFTS
from boardpulse.functions.numbers import sum_if
from boardpulse.primitives.aggregates import (
    count_by,
    global_bounds,
    fill_with_zeros,
    global_aggregates,
)
from boardpulse.primitives.timeline import running_frame
from boardpulse.session import task_count

_DAYS_PER_WEEK = 7
_GRAINS = ("day", "week", "month", "all")


def shift_sheet(reports: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per date and catalog failure, with a count column for each of the three shifts."""
    counts = count_by(
        reports, "failure_id", calendar.day_index(), calendar.shift_number()
    )
    shift_aggs = _shift_count_columns()
    daily_counts = counts.groupBy("failure_id", "day").agg(
        *(cnt.alias(name) for name, cnt in shift_aggs.items())
    )
    worst_shift = F.array_position(F.array(*shift_aggs), F.greatest(*shift_aggs))
    return (
        failures.withColumn("period", global_bounds(counts, "day"))
        .withColumn("day", F.explode(F.sequence("period.first", "period.last")))
        .join(daily_counts, ["failure_id", "day"], "left")
        .select(
            calendar.date_of_day().alias("shift_date"),
            "failure_id",
            "failure_name",
            *(F.zeroifnull(name).alias(name) for name in shift_aggs),
        )
        .withColumn("day_cnt", sum(F.col(name) for name in shift_aggs))
        .withColumn("worst_shift", F.when(F.col("day_cnt") > 0, worst_shift))
    )


def period_rollup(reports: DataFrame) -> DataFrame:
    """Count reports and distinct machines per day, week, month and overall, with subtotals by shift and failure.

    Machine ids are encoded as bitmaps of 64-bit words. Bitmaps merge by bitwise OR, so all sixteen grouping
    sets get exact distinct counts from one small table instead of from one row per machine.
    """
    machine_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("machine_id").bitwiseAND(63).cast("int"),
    )
    bitmaps = reports.groupBy(
        calendar.shift_date(),
        calendar.shift_number(),
        "failure_id",
        F.shiftright("machine_id", 6).alias("word"),
    ).agg(F.count("*").alias("cnt"), F.bit_or(machine_bit).alias("machines"))
    group_cols = ["grain", "period_start", "shift", "failure_id"]

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy("word", *group_cols).agg(
            F.sum("cnt").alias("cnt"), F.bit_or("machines").alias("machines")
        )

    bitmaps = bitmaps.repartition(task_count(reports.sparkSession), "word").select(
        "*", calendar.explode_periods(_GRAINS)
    )
    # Aggregate after each explode to limit the row count. Partitioning by word means this needs no shuffle.
    for subtotal_col in ("shift", "failure_id"):
        bitmaps = merge_bitmaps(bitmaps).withColumn(
            subtotal_col, F.explode(F.array(subtotal_col, F.lit(None)))
        )
    return (
        merge_bitmaps(bitmaps)
        .groupBy(*group_cols)
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum(F.bit_count("machines")).alias("machine_cnt"),
        )
    )


def failure_trend(reports: DataFrame) -> DataFrame:
    """Compute the daily count, rolling 7-day count, week-over-week ratio and running total per failure and date."""
    counts = count_by(reports, "failure_id", calendar.day_index())
    failure_window = Window.partitionBy("failure_id").orderBy("day")
    day_bounds = global_bounds(counts, "day")
    week_cnt = F.when(
        F.row_number().over(failure_window) >= _DAYS_PER_WEEK,
        F.sum("cnt").over(failure_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)),
    )
    return (
        fill_with_zeros(
            counts, "failure_id", "day", day_bounds["first"], day_bounds["last"]
        )
        .withColumn("week_cnt", week_cnt)
        .select(
            "failure_id",
            calendar.date_of_day().alias("shift_date"),
            "cnt",
            "week_cnt",
            F.try_divide(
                "week_cnt", F.lag("week_cnt", _DAYS_PER_WEEK).over(failure_window)
            ).alias("week_ratio"),
            F.sum("cnt").over(running_frame(failure_window)).alias("running_cnt"),
        )
    )


def compute_shift_association(reports: DataFrame) -> DataFrame:
    """Build the failure-by-shift contingency table with expected counts, residuals and each failure's chi-square."""
    counts = count_by(reports, "failure_id", calendar.shift_number())
    shift_aggs = _shift_count_columns()
    contingency_cells = [
        F.struct(
            F.lit(shift).cast("long").alias("shift"),
            F.col(name).alias("cnt"),
            (
                F.col("failure_cnt").cast("double")
                * F.col(f"all.{name}")
                / F.col("all.total")
            ).alias("expected"),
        )
        for shift, name in zip(SHIFTS, shift_aggs)
    ]
    cnt = F.col("cnt")
    expected = F.col("expected")
    residual = F.col("residual")
    return (
        counts.groupBy("failure_id")
        .agg(
            F.sum("cnt").alias("failure_cnt"),
            *(total.alias(name) for name, total in shift_aggs.items()),
        )
        .withColumn("all", global_aggregates(counts, **shift_aggs))
        .select("failure_id", F.inline(F.array(*contingency_cells)))
        .filter(expected > 0)
        .withColumns(
            {"lift": cnt / expected, "residual": (cnt - expected) / F.sqrt(expected)}
        )
        .withColumn(
            "failure_chi2",
            F.sum(residual * residual).over(Window.partitionBy("failure_id")),
        )
    )


def _shift_count_columns() -> dict[str, Column]:
    return {f"shift{shift}_cnt": sum_if(F.col("shift") == shift) for shift in SHIFTS}
