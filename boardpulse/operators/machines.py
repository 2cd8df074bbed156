"""Compare machines with each other and with their own history.

Reports are pre-aggregated, so a machine's window partitions hold only one row per failure type and
calendar period, regardless of report volume.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.numbers import floor_div, most_frequent, to_wide_decimal
from boardpulse.primitives.aggregates import (
    count_by,
    global_bounds,
    fill_with_zeros,
    global_aggregates,
)
from boardpulse.primitives.timeline import running_frame


def compute_range_statistics(
    reports: DataFrame,
    machines: DataFrame,
    failures: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    shift: int,
) -> DataFrame:
    """Count reports per machine and failure for one shift number, from ``start_date`` to ``end_date`` inclusive."""
    event_time = F.col("event_time")
    in_range = (event_time >= calendar.utc_timestamp_literal(start_date)) & (
        event_time < calendar.utc_timestamp_literal(end_date, hour=24)
    )
    filtered_reports = reports.filter(in_range & (calendar.shift_number() == shift))
    return (
        count_by(filtered_reports, "machine_id", "failure_id", calendar.day_index())
        .repartition("machine_id")
        .groupBy("machine_id", "failure_id")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("shift_cnt"))
        .withColumn("share", F.col("cnt") / _sum_count_over("machine_id"))
        .join(machines, "machine_id", "left")
        .join(failures, "failure_id", "left")
        .select(
            "machine_id",
            "failure_id",
            "machine_name",
            "failure_name",
            "cnt",
            "shift_cnt",
            "share",
        )
    )


def compute_failure_pareto(reports: DataFrame, vital_percent: int = 80) -> DataFrame:
    """Rank each machine's failures by frequency and flag those needed to reach ``vital_percent`` as ``vital``."""
    rank_window = Window.partitionBy("machine_id").orderBy(F.desc("cnt"), "failure_id")
    cumulative_cnt = F.sum("cnt").over(running_frame(rank_window))
    total = _sum_count_over("machine_id")
    return count_by(reports, "machine_id", "failure_id").withColumns(
        {
            "place": F.row_number().over(rank_window).cast("long"),
            "running_share": cumulative_cnt / total,
            "vital": (cumulative_cnt - F.col("cnt")) * 100 < total * vital_percent,
        }
    )


def rank_machines_per_shift(
    reports: DataFrame, machines: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each shift's ``top_n`` machines by report count, with their most frequent failure and report share."""
    counts = count_by(reports, calendar.shift_index(), "machine_id", "failure_id")
    shift_totals = counts.groupBy("shift_index").agg(F.sum("cnt").alias("shift_cnt"))
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("shift_index").orderBy(F.desc("cnt"), "machine_id")
    return (
        counts.groupBy("shift_index", "machine_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            most_frequent("failure_id").alias("top_failure_id"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(shift_totals, "shift_index")
        .join(machines, "machine_id", "left")
        .select(
            *calendar.shift_columns(),
            F.col("place").cast("long"),
            "machine_id",
            "machine_name",
            "cnt",
            "top_failure_id",
            (F.col("cnt") / F.col("shift_cnt")).alias("share"),
        )
    )


def compute_failure_lift(
    reports: DataFrame, min_cnt: int = 10, min_lift: int = 2
) -> DataFrame:
    """Find failures whose share of a machine's reports is at least ``min_lift`` times that on all other machines."""
    counts = count_by(reports, "machine_id", "failure_id")
    failure_totals = counts.groupBy("failure_id").agg(F.sum("cnt").alias("failure_cnt"))
    cnt = F.col("cnt")
    machine_total = F.col("own_cnt")
    other_total = F.col("others_cnt")
    other_cnt = F.col("failure_cnt") - cnt
    return (
        counts.withColumn("own_cnt", _sum_count_over("machine_id"))
        .filter(cnt >= min_cnt)
        .join(failure_totals, "failure_id")
        .withColumn("others_cnt", global_aggregates(counts)["total"] - machine_total)
        .filter(
            (other_total > 0)
            & (
                to_wide_decimal(cnt) * other_total
                >= to_wide_decimal(other_cnt) * machine_total * min_lift
            )
        )
        .withColumns(
            {"own_share": cnt / machine_total, "other_share": other_cnt / other_total}
        )
        .select("machine_id", "failure_id", "cnt", "own_share", "other_share")
        .withColumn("lift", F.try_divide("own_share", "other_share"))
    )


def build_control_chart(
    reports: DataFrame, baseline_days: int = 14, sigmas: int = 3
) -> DataFrame:
    """Build a Poisson control chart per machine and shift number, with the preceding days' mean as baseline."""
    counts = count_by(reports, "machine_id", calendar.shift_index())
    shifts_per_day = len(calendar.SHIFTS)
    day_bounds = global_bounds(counts, floor_div("shift_index", shifts_per_day))
    first_shift = day_bounds["first"] * shifts_per_day
    last_shift = (day_bounds["last"] + 1) * shifts_per_day - 1
    daily_window = Window.partitionBy("machine_id", "shift").orderBy("shift_date")
    recent_cnt = F.col("recent_cnt")
    baseline = recent_cnt / baseline_days
    # Square both sides to compare in exact integer arithmetic, so a count on a control limit stays normal.
    scaled_deviation = F.col("cnt") * baseline_days - recent_cnt
    within_limits = to_wide_decimal(
        scaled_deviation
    ) * scaled_deviation <= recent_cnt * (sigmas * sigmas * baseline_days)
    return (
        fill_with_zeros(counts, "machine_id", "shift_index", first_shift, last_shift)
        .select("machine_id", *calendar.shift_columns(), "cnt")
        .withColumn(
            "recent_cnt",
            F.sum("cnt").over(daily_window.rowsBetween(-baseline_days, -1)),
        )
        .withColumn("day_no", F.row_number().over(daily_window))
        .filter(F.col("day_no") > baseline_days)
        .select(
            "machine_id",
            "shift_date",
            "shift",
            "cnt",
            baseline.alias("baseline"),
            (baseline + sigmas * F.sqrt(baseline)).alias("upper_limit"),
            F.when(within_limits, "normal")
            .when(scaled_deviation > 0, "high")
            .otherwise("low")
            .alias("verdict"),
        )
    )


def detect_change_points(reports: DataFrame) -> DataFrame:
    """Find the date on which each machine's cumulative count deviates most from a constant rate (CUSUM).

    The deviation changes linearly between days with reports, so only the split points immediately
    before and after those days are evaluated.
    """
    counts = count_by(reports, "machine_id", calendar.day_index())
    day_offset = F.col("day") - F.col("period.first")
    cumulative_cnt = F.col("through_cnt")
    split_points = F.array(
        F.struct(
            day_offset.alias("cut"), (cumulative_cnt - F.col("cnt")).alias("before_cnt")
        ),
        F.struct((day_offset + 1).alias("cut"), cumulative_cnt.alias("before_cnt")),
    )
    split_point = F.col("cut")
    before_cnt = F.col("before_cnt")
    total = F.col("total_cnt")
    num_days = F.col("period.last") - F.col("period.first") + 1
    score = F.abs(num_days * before_cnt - split_point * total)
    candidate = F.struct(
        (-score).alias("rank"),
        calendar.date_of_day(F.col("period.first") + split_point).alias("change_date"),
        score.alias("score"),
        (before_cnt / split_point).alias("mean_before"),
        ((total - before_cnt) / (num_days - split_point)).alias("mean_after"),
    )
    return (
        counts.withColumn(
            "through_cnt",
            F.sum("cnt").over(
                running_frame(Window.partitionBy("machine_id").orderBy("day"))
            ),
        )
        .withColumn("total_cnt", _sum_count_over("machine_id"))
        .withColumn("period", global_bounds(counts, "day"))
        .select("*", F.inline(split_points))
        .filter(split_point.between(1, num_days - 1))
        .groupBy("machine_id")
        .agg(F.min(candidate).alias("best"))
        .select("machine_id", "best.*")
        .drop("rank")
    )


def score_failure_mix_anomalies(reports: DataFrame, min_cnt: int = 10) -> DataFrame:
    """Compute the chi-square statistic of each machine shift against the machine's overall failure distribution.

    Only shifts with at least ``min_cnt`` reports are scored. Failures absent from a shift contribute their
    expected counts, which sum to the shift's count times their baseline share, so they need no rows.
    """
    observed, baseline_cnt, total, shift_cnt = (
        F.col(name) for name in ("cnt", "usual_cnt", "total_cnt", "shift_cnt")
    )
    expected = shift_cnt * (baseline_cnt / total)
    return (
        count_by(reports, "machine_id", calendar.shift_index(), "failure_id")
        .withColumn("total_cnt", _sum_count_over("machine_id"))
        .withColumn("usual_cnt", _sum_count_over("machine_id", "failure_id"))
        .withColumn("shift_cnt", _sum_count_over("machine_id", "shift_index"))
        .filter(shift_cnt >= min_cnt)
        .groupBy("machine_id", "shift_index", "shift_cnt", "total_cnt")
        .agg(
            F.sum((observed - expected) ** 2 / expected).alias("present_score"),
            F.sum(baseline_cnt).alias("present_cnt"),
            most_frequent(
                "failure_id",
                to_wide_decimal(observed) * total
                - to_wide_decimal(shift_cnt) * baseline_cnt,
            ).alias("excess_failure_id"),
        )
        .select(
            "machine_id",
            *calendar.shift_columns(),
            shift_cnt.alias("cnt"),
            (
                F.col("present_score")
                + shift_cnt * ((total - F.col("present_cnt")) / total)
            ).alias("score"),
            "excess_failure_id",
        )
    )


def _sum_count_over(*partition_keys: str) -> Column:
    return F.sum("cnt").over(Window.partitionBy(*partition_keys))
