"""Failure counts per shift and per sliding window. Duplicates and unknown ids are always included."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.primitives.aggregates import all_not_null, count_by, global_bounds
from boardpulse.schemas import SHIFT_KEY
from boardpulse.session import task_count

TOTALS_COLUMNS = ("failure_id", "shift_date", "shift", "cnt")


@dataclass(frozen=True)
class SlidingWindow:
    """An end-exclusive window of ``size_s`` seconds that slides every ``slide_s`` seconds."""

    size_s: int = 300
    slide_s: int = 60

    def __post_init__(self):
        if not 0 < self.slide_s <= self.size_s or self.size_s % self.slide_s:
            raise ValueError("the window size must be a multiple of its slide")

    @property
    def overlap(self) -> int:
        """The number of windows that each report falls into."""
        return self.size_s // self.slide_s


DEFAULT_WINDOW = SlidingWindow()


def filter_countable(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null event time and failure id, which the statistics require."""
    return reports.filter(all_not_null("event_time", "failure_id"))


def with_shift(reports: DataFrame) -> DataFrame:
    """Add the ``shift_date`` and ``shift`` of the event time."""
    return reports.select("*", calendar.shift_date(), calendar.shift_number())


def shift_totals(reports: DataFrame) -> DataFrame:
    """Count batch or streaming reports per failure, date and shift."""
    if reports.isStreaming:
        groups = filter_countable(reports).groupBy(
            calendar.shift_window(), "failure_id"
        )
        counts = groups.agg(F.count("*").alias("cnt")).select(
            "*", calendar.shift_index("window.start")
        )
    else:
        counts = count_by(reports, "failure_id", calendar.shift_index())
    return counts.select("failure_id", *calendar.shift_columns(), "cnt")


def compute_window_counts(
    reports: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count batch or streaming reports per sliding window, date, shift and failure.

    Date and shift come from the report's event time, so a window spanning a shift boundary has a row per shift.
    """
    if reports.isStreaming:
        windows = F.window(
            "event_time", f"{window.size_s} seconds", f"{window.slide_s} seconds"
        )
        groups = filter_countable(reports).groupBy(
            windows, calendar.shift_index(), "failure_id"
        )
        counts = groups.agg(F.count("*").alias("cnt"))
    else:
        first_pane = F.col("first_pane")
        slide = window.slide_s * calendar.SECOND
        bounds = F.struct(
            calendar.period_start(first_pane, slide).alias("start"),
            calendar.period_start(first_pane + window.overlap, slide).alias("end"),
        )
        counts = (
            _count_by_pane(reports, window)
            .withColumn(
                "first_pane",
                F.explode(F.sequence(F.col("pane") - window.overlap + 1, "pane")),
            )
            .groupBy("failure_id", "shift_index", first_pane)
            .agg(F.sum("cnt").alias("cnt"), bounds.alias("window"))
        )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *calendar.shift_columns(),
        "failure_id",
        "cnt",
    )


def get_latest_windows(window_counts: DataFrame) -> DataFrame:
    """Return the window with the latest start for each failure, date and shift."""
    return window_counts.groupBy("failure_id", "shift_date", "shift").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("cnt", "window_start").alias("cnt"),
    )


def compute_window_undercount(
    reports: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare the latest and peak window counts with the true total for each failure and shift."""
    # The peak count is always reached by a window ending in a non-empty pane, so only those are evaluated.
    trailing_window = (
        Window.partitionBy("failure_id", "shift_index")
        .orderBy("pane")
        .rangeBetween(1 - window.overlap, 0)
    )
    metrics = {
        "latest_cnt": F.max_by("cnt", "pane"),
        "peak_cnt": F.max("window_cnt"),
        "total_cnt": F.sum("cnt"),
    }
    return (
        _count_by_pane(reports, window)
        .withColumn("window_cnt", F.sum("cnt").over(trailing_window))
        .groupBy("failure_id", "shift_index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("failure_id", *calendar.shift_columns(), *metrics)
        .withColumn("missed_cnt", F.col("total_cnt") - F.col("latest_cnt"))
    )


def _count_by_pane(reports: DataFrame, window: SlidingWindow) -> DataFrame:
    """Count reports per pane (one slide interval), repartitioned by failure and shift.

    Overlapping windows can then be built from a few hundred counts at a time without another shuffle,
    whereas ``F.window`` would replicate every report into each of its windows.
    """
    pane = calendar.period_index("event_time", window.slide_s * calendar.SECOND).alias(
        "pane"
    )
    counts = count_by(reports, "failure_id", calendar.shift_index(), pane)
    return counts.repartition(
        task_count(reports.sparkSession), "failure_id", "shift_index"
    )


def compute_totals_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute shift totals across report sources: ``<name>_cnt`` per source and ``cnt`` overall."""
    tagged_reports = (
        filter_countable(reports).select(
            "failure_id", calendar.shift_index(), F.lit(index).alias("source")
        )
        for index, reports in enumerate(sources.values())
    )
    source_counts = {
        f"{name}_cnt": F.count_if(F.col("source") == index)
        for index, name in enumerate(sources)
    }
    return (
        reduce(DataFrame.unionByName, tagged_reports)
        .groupBy("failure_id", "shift_index")
        .agg(
            *(count.alias(name) for name, count in source_counts.items()),
            F.count("*").alias("cnt"),
        )
        .select("failure_id", *calendar.shift_columns(), *source_counts, "cnt")
    )


def reconcile(stored_statistics: DataFrame, archived_reports: DataFrame) -> DataFrame:
    """Compare stored statistics with totals recomputed from archived reports, over the archive's date range."""
    archive_totals = shift_totals(archived_reports)
    date_bounds = global_bounds(archive_totals, "shift_date")
    stored_in_range = stored_statistics.filter(
        F.col("shift_date").between(date_bounds["first"], date_bounds["last"])
    )
    stored_cnt = F.col("stored_cnt")
    archive_cnt = F.col("archive_cnt")
    status = (
        F.when(stored_cnt.isNull(), "not_stored")
        .when(archive_cnt.isNull(), "not_archived")
        .when(stored_cnt == archive_cnt, "equal")
        .otherwise("differs")
    )
    return (
        stored_in_range.withColumnRenamed("cnt", "stored_cnt")
        .join(
            archive_totals.withColumnRenamed("cnt", "archive_cnt"),
            list(SHIFT_KEY),
            "full",
        )
        .select(
            "failure_id",
            "shift_date",
            "shift",
            stored_cnt,
            archive_cnt,
            (F.zeroifnull(archive_cnt) - F.zeroifnull(stored_cnt)).alias("difference"),
            status.alias("status"),
        )
    )
