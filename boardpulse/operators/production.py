"""Defect statistics by site, board type and production run."""

import functools
import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import DAY, HOUR, SHIFT, SHIFTS
from boardpulse.functions.forms import UNKNOWN_BOARD_TYPE, normalize_board_type
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.catalogs import with_machine_columns
from boardpulse.primitives import timeline
from boardpulse.primitives.aggregates import count_by, global_bounds


def compute_local_shift_totals(
    reports: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute shift totals per site in local time, falling back to UTC for sites without a valid time zone."""
    site_time_zones = sites.filter(_is_valid_time_zone(F.col("time_zone"))).select(
        "site_id", "time_zone"
    )
    reports_with_site = with_machine_columns(
        reports,
        machines.join(site_time_zones, "site_id", "left"),
        "site_id",
        "time_zone",
    )
    local_time = F.coalesce(
        F.from_utc_timestamp("event_time", F.col("time_zone")), "event_time"
    )
    return (
        reports_with_site.withColumn("wall_clock", local_time)
        .groupBy("site_id", calendar.shift_index("wall_clock"), "failure_id")
        .agg(F.count("*").alias("cnt"))
        .select("site_id", *calendar.shift_columns(), "failure_id", "cnt")
    )


def with_board_type(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate duplicate rows into ``cnt`` and add the ``board_type`` running on ``machine_id`` as of ``at``.

    Uses the most recently started run, if still active, so overlapping runs do not double-count rows.
    """
    run = F.struct(
        "run_id", F.unix_micros("ended_at").alias("end"), normalize_board_type()
    )
    run_starts = runs.select(
        "machine_id", calendar.to_epoch_micros("started_at"), run.alias("run")
    )
    is_active = F.col("run.end").isNull() | (F.col("run.end") > F.col("at"))
    matched = timeline.asof_join(df, run_starts, ["machine_id"], "run")
    board_type = F.coalesce(
        F.when(is_active, F.col("run.board_type")), F.lit(UNKNOWN_BOARD_TYPE)
    )
    return matched.select(*df.columns, "cnt", board_type.alias("board_type"))


def compute_board_type_statistics(
    reports: DataFrame, runs: DataFrame, machines: DataFrame
) -> DataFrame:
    """Count reports and distinct machines per site, board type and failure."""
    return (
        with_board_type(
            reports.select("machine_id", "failure_id", calendar.to_epoch_micros()), runs
        )
        .groupBy("machine_id", "board_type", "failure_id")
        .agg(F.sum("cnt").alias("cnt"))
        .join(machines, "machine_id", "left")
        .groupBy("site_id", "board_type", "failure_id")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("machine_cnt"))
    )


def get_completed_runs(runs: DataFrame) -> DataFrame:
    """Return deduplicated runs that ended after they started, with ``start`` and ``end`` in epoch microseconds."""
    run_intervals = runs.select(
        "machine_id",
        "board_type",
        "boards_made",
        F.unix_micros("started_at").alias("start"),
        F.unix_micros("ended_at").alias("end"),
    )
    return (
        run_intervals.filter(F.col("end") > F.col("start"))
        .distinct()
        .withColumn("board_type", normalize_board_type())
    )


def get_fully_observed_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return completed runs entirely within the reports' time range, so that their defect counts are complete."""
    event_micros = calendar.to_epoch_micros()
    min_micros, max_micros = reports.agg(
        F.min(event_micros), F.max(event_micros)
    ).first()
    return get_completed_runs(runs).filter(
        (F.col("start") >= F.lit(min_micros)) & (F.col("end") <= F.lit(max_micros))
    )


def compute_defect_rates(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute reports per thousand boards by machine and shift, prorating each run's boards over its duration."""
    counts = count_by(reports, "machine_id", calendar.shift_index())
    start = F.col("start")
    end = F.col("end")
    shift_start = F.col("shift_index") * SHIFT
    clipped_start = F.greatest(start, F.col("days.first") * DAY)
    clipped_end = F.least(end, (F.col("days.last") + 1) * DAY) - 1
    in_period = F.col("days.first").isNotNull() & (clipped_start <= clipped_end)
    shift_indices = F.when(
        in_period,
        F.sequence(floor_div(clipped_start, SHIFT), floor_div(clipped_end, SHIFT)),
    )
    overlap = F.least(end, shift_start + SHIFT) - F.greatest(start, shift_start)
    prorated_boards = (
        get_completed_runs(runs.filter("boards_made > 0"))
        .withColumn(
            "days", global_bounds(counts, floor_div("shift_index", len(SHIFTS)))
        )
        .withColumn("shift_index", F.explode(shift_indices))
        .select(
            "machine_id",
            "shift_index",
            (overlap / (end - start) * F.col("boards_made")).alias("boards"),
        )
    )
    return (
        prorated_boards.unionByName(counts, allowMissingColumns=True)
        .groupBy("machine_id", "shift_index")
        .agg(
            F.zeroifnull(F.sum("boards")).alias("boards"),
            F.zeroifnull(F.sum("cnt")).alias("cnt"),
        )
        .select("machine_id", *calendar.shift_columns(), "boards", "cnt")
        .withColumn("per_thousand", F.try_divide(F.col("cnt") * 1000, "boards"))
    )


def compute_changeover_effect(
    reports: DataFrame, runs: DataFrame, hours: int = 8
) -> DataFrame:
    """Compute the hourly report rate per board type for each of the first ``hours`` hours of its runs."""
    start, end = F.col("start"), F.col("end")
    last_hour = F.least(floor_div(end - start - 1, HOUR), F.lit(hours - 1))
    interval_start = start + F.col("run_hour") * HOUR
    intervals = (
        get_fully_observed_runs(runs, reports)
        .withColumn("run_hour", F.explode(F.sequence(F.lit(0), last_hour)))
        .withColumns(
            {"start": interval_start, "end": F.least(interval_start + HOUR, end)}
        )
    )
    group_keys = ["board_type", "run_hour"]
    counts = timeline.count_events_in_intervals(
        intervals,
        reports.select("machine_id", calendar.to_epoch_micros()),
        ["machine_id"],
        group_keys,
    )
    return (
        intervals.groupBy(*group_keys)
        .agg(F.count("*").alias("run_cnt"), F.sum((end - start) / HOUR).alias("hours"))
        .join(counts, group_keys)
        .withColumn("per_hour", F.col("cnt") / F.col("hours"))
    )


def _is_valid_time_zone(time_zone: Column) -> Column:
    """Check for an IANA time zone name that Spark supports. Spark alone would also accept 'PST' or '+02:00'."""
    timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_iana_name = F.array_contains(F.split(F.lit(_time_zone_names()), " "), time_zone)
    return F.when(
        is_iana_name, F.try_make_timestamp(*timestamp_parts, time_zone)
    ).isNotNull()


@functools.cache
def _time_zone_names() -> str:
    names = zoneinfo.available_timezones()
    if not names:
        raise RuntimeError(
            "no time zone database was found; install the tzdata package"
        )
    return " ".join(sorted(names))
