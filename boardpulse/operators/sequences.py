"""Sequence analysis of reports: duplicates, series, streaks, gaps, follow-ups and incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import MINUTE, SECOND, SHIFT
from boardpulse.functions.grid import CELL_COLUMNS, DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import floor_div
from boardpulse.primitives import timeline
from boardpulse.primitives.aggregates import count_by
from boardpulse.primitives.chains import sessionize_rows
from boardpulse.primitives.components import label_grid_components

REPEAT_GAP = 5 * SECOND
SERIES_KEY = ("machine_id", "failure_id")
SERIES_GAP = 10 * MINUTE


def find_duplicate_reports(reports: DataFrame, gap: int = REPEAT_GAP) -> DataFrame:
    """Return reports that duplicate a previous one within ``gap``, each with the first report id of its session."""
    events = reports.select(
        *DEFECT_LOCATION_COLUMNS,
        calendar.to_epoch_micros(),
        F.col("report_id").alias("id"),
    )
    return sessionize_rows(events, DEFECT_LOCATION_COLUMNS, gap).toDF(
        "report_id", "first_report_id", "repeat_no"
    )


def aggregate_series_buckets(events: DataFrame, gap: int) -> DataFrame:
    """Aggregate by machine, failure and time bucket (``slot``) of length ``gap``. A bucket never spans two series."""
    return events.groupBy(*SERIES_KEY, floor_div("at", gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("cnt")
    )


def find_long_series(events: DataFrame, gap: int, min_cnt: int) -> DataFrame:
    """Return each series of at least ``min_cnt`` reports, bounded by ``session_start`` and ``last``."""
    return (
        timeline.with_session_start(
            aggregate_series_buckets(events, gap), SERIES_KEY, gap
        )
        .groupBy(*SERIES_KEY, "session_start")
        .agg(F.max("last").alias("last"), F.sum("cnt").alias("cnt"))
        .filter(F.col("cnt") >= min_cnt)
    )


def find_failure_series(
    reports: DataFrame, gap: int = SERIES_GAP, min_cnt: int = 3
) -> DataFrame:
    """Find series in which a machine repeatedly reports the same failure, at most ``gap`` apart.

    Sessionization uses only time buckets. Series of at least ``min_cnt`` reports are then joined
    back by bucket to count their distinct cells.
    """
    events = reports.select(*DEFECT_LOCATION_COLUMNS, calendar.to_epoch_micros())
    buckets = F.sequence(floor_div("session_start", gap), floor_div("last", gap))
    series_buckets = find_long_series(events, gap, min_cnt).withColumn(
        "slot", F.explode(buckets)
    )
    time_bounds = (
        F.timestamp_micros("session_start").alias("first_at"),
        F.timestamp_micros("last").alias("last_at"),
    )
    return (
        events.select(*DEFECT_LOCATION_COLUMNS, floor_div("at", gap).alias("slot"))
        .distinct()
        .join(series_buckets, [*SERIES_KEY, "slot"])
        .groupBy(*SERIES_KEY, *time_bounds, "cnt")
        .agg(F.count_distinct(*CELL_COLUMNS).alias("cell_cnt"))
    )


def find_shift_streaks(reports: DataFrame, min_shifts: int = 3) -> DataFrame:
    """Find streaks of consecutive shifts in which the same failure is reported at the same cell of a machine.

    There can be nearly as many streaks as reports, and grouping by streak would hold all of a task's streaks in memory.
    Instead, each is derived from its first and last shift, using windows that buffer one defect location at a time.
    """
    index = F.col("shift_index")
    is_start = F.col("opens")
    is_end = F.col("closes")
    running_cnt = F.col("so_far")
    location_window = Window.partitionBy(*DEFECT_LOCATION_COLUMNS).orderBy(index)
    boundaries = (
        count_by(reports, *DEFECT_LOCATION_COLUMNS, calendar.shift_index())
        .withColumns(
            {
                "opens": ~F.lag(index).over(location_window).eqNullSafe(index - 1),
                "closes": ~F.lead(index).over(location_window).eqNullSafe(index + 1),
                "so_far": F.sum("cnt").over(timeline.running_frame(location_window)),
            }
        )
        .filter(is_start != is_end if min_shifts > 1 else is_start | is_end)
    )
    streak_start = F.when(
        is_start,
        F.struct(
            index.alias("index"), (running_cnt - F.col("cnt")).alias("cnt_before")
        ),
    )
    return (
        boundaries.withColumn(
            "opening",
            F.last(streak_start, True).over(timeline.running_frame(location_window)),
        )
        .filter(is_end)
        .select(
            *DEFECT_LOCATION_COLUMNS,
            calendar.period_start("opening.index", SHIFT).alias("streak_start"),
            calendar.period_start(index + 1, SHIFT).alias("streak_end"),
            (index - F.col("opening.index") + 1).alias("shift_cnt"),
            (running_cnt - F.col("opening.cnt_before")).alias("cnt"),
        )
        .filter(F.col("shift_cnt") >= min_shifts)
    )


def compute_gap_statistics(reports: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum of the seconds between reports per machine.

    Percentiles are computed from a histogram. A machine's gaps sum to at most the length of the history,
    so it has only a few thousand distinct gap lengths per year.
    """
    histogram = (
        _compute_report_gaps(reports)
        .groupBy("machine_id", "gap")
        .agg(F.sum("cnt").alias("cnt"), F.min("since").alias("since"))
    )
    machine_window = Window.partitionBy("machine_id")
    gap = F.col("gap")
    running_cnt = F.col("so_far")
    total = F.col("gap_cnt")
    return (
        histogram.withColumn(
            "so_far",
            F.sum("cnt").over(timeline.running_frame(machine_window.orderBy(gap))),
        )
        .withColumn("gap_cnt", F.sum("cnt").over(machine_window))
        .groupBy("machine_id", "gap_cnt")
        .agg(
            (F.sum(gap * F.col("cnt")) / total).alias("mean_s"),
            F.min(F.when(running_cnt * 2 >= total, gap)).alias("median_s"),
            F.min(F.when(running_cnt * 10 >= total * 9, gap)).alias("p90_s"),
            F.max(gap).alias("max_s"),
            F.timestamp_seconds(F.max_by("since", gap)).alias("max_from"),
        )
    )


def _compute_report_gaps(reports: DataFrame) -> DataFrame:
    """Return each machine's gaps in whole seconds: ``cnt`` gaps of length ``gap`` starting at epoch second ``since``.

    Reports are reduced to distinct seconds per machine and day, so each array has at most 86,400 elements.
    Gaps across days come from a window over one row per day.
    """
    epoch_second = F.unix_seconds("event_time")
    daily_groups = reports.groupBy("machine_id", calendar.day_index())
    # All zero-length gaps of a day are attributed to its first second. Their start time matters only if
    # the machine's longest gap is 0, in which case all its reports share one second.
    is_first = F.col("place") == 0
    intraday_gaps = (
        daily_groups.agg(
            F.sort_array(F.collect_set(epoch_second)).alias("seconds"),
            F.count("*").alias("cnt"),
        )
        .select("*", F.posexplode("seconds").alias("place", "until"))
        .select(
            "machine_id",
            F.coalesce(F.get("seconds", F.col("place") - 1), "until").alias("since"),
            "until",
            F.when(is_first, F.col("cnt") - F.size("seconds"))
            .otherwise(1)
            .alias("cnt"),
        )
    )
    previous_last_second = F.lag("last").over(
        Window.partitionBy("machine_id").orderBy("day")
    )
    cross_day_gaps = daily_groups.agg(
        F.min(epoch_second).alias("until"), F.max(epoch_second).alias("last")
    ).select(
        "machine_id",
        previous_last_second.alias("since"),
        "until",
        F.lit(1).alias("cnt"),
    )
    gaps = intraday_gaps.union(cross_day_gaps).filter("since IS NOT NULL AND cnt > 0")
    return gaps.withColumn("gap", F.col("until") - F.col("since"))


def compute_follow_up_statistics(
    reports: DataFrame, horizon: int = 15 * MINUTE
) -> DataFrame:
    """For each failure pair, compute how often one is followed by the other on the same machine, and the mean wait."""
    event_counts = count_by(
        reports, "machine_id", "failure_id", calendar.to_epoch_micros()
    )
    wait_s = (F.col("next_at") - F.col("at")) / SECOND
    followed_cnt = F.col("followed_cnt")
    return (
        timeline.join_next_event_per_kind(
            event_counts, "machine_id", "failure_id", horizon
        )
        .filter("next_failure_id <> failure_id")
        .groupBy("failure_id", "next_failure_id")
        .agg(
            F.sum("cnt").alias("followed_cnt"),
            F.sum(wait_s * F.col("cnt")).alias("waited_s"),
        )
        .join(count_by(reports, "failure_id"), "failure_id")
        .select(
            "failure_id",
            "next_failure_id",
            followed_cnt,
            (followed_cnt / F.col("cnt")).alias("share"),
            (F.col("waited_s") / followed_cnt).alias("mean_wait_s"),
        )
    )


def cluster_incidents(
    reports: DataFrame, gap: int = 5 * MINUTE, min_cnt: int = 3
) -> DataFrame:
    """Cluster each machine's reports into connected components by cell adjacency and proximity in time.

    Matching reports in a time bucket of length ``gap`` are always connected, so they are collapsed into one node.
    """
    epoch_micros = calendar.to_epoch_micros()
    nodes = reports.groupBy(
        *DEFECT_LOCATION_COLUMNS, floor_div(epoch_micros, gap).alias("slot")
    ).agg(
        F.min("report_id").alias("node"),
        F.min(epoch_micros).alias("first"),
        F.max(epoch_micros).alias("last"),
        F.count("*").alias("cnt"),
    )
    return (
        label_grid_components(nodes, "machine_id", gap, min_cnt)
        .groupBy("component", "machine_id")
        .agg(
            F.min("node").alias("incident_id"),
            F.timestamp_micros(F.min("first")).alias("first_at"),
            F.timestamp_micros(F.max("last")).alias("last_at"),
            F.sum("cnt").alias("cnt"),
            F.count_distinct(*CELL_COLUMNS).alias("cell_cnt"),
            F.count_distinct("failure_id").alias("failure_cnt"),
        )
        .filter(F.col("cnt") >= min_cnt)
        .select(
            "incident_id",
            "machine_id",
            "first_at",
            "last_at",
            "cnt",
            "cell_cnt",
            "failure_cnt",
        )
    )
