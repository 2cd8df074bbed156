"""Root cause ranking for failures whose report rate has increased.

Reports are broken down by dimension: machine, board area, shift, board type, site, and abnormal
sensor readings on that machine during that shift. A dimension value is a likely cause if it accounts for a
larger share of the failure's reports in the recent period than in the baseline period.
"""

import datetime as dt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar, grid
from boardpulse.functions.calendar import DAY, SHIFT
from boardpulse.functions.forms import UNKNOWN_BOARD_TYPE
from boardpulse.functions.numbers import floor_div, sum_if
from boardpulse.models.readings import robust_z_scores
from boardpulse.operators.catalogs import with_machine_columns
from boardpulse.operators.production import with_board_type
from boardpulse.primitives.aggregates import count_by
from boardpulse.schemas import READINGS
from boardpulse.workspace import materialize

# A shift's mean reading is an outlier at this many standard errors, and one standard deviation, from the median.
_OUTLIER_THRESHOLD = 2
# A rate increase is significant at this many standard errors.
_SIGNIFICANCE_THRESHOLD = 3
_DAYS_PER_WEEK = 7


class _Periods(NamedTuple):
    """Period bounds in epoch days: the baseline is ``[first, split)`` and the recent period is ``[split, end)``."""

    first: int
    split: int
    end: int

    @property
    def pace(self) -> float:
        """The ratio of recent days to baseline days."""
        return (self.end - self.split) / max(self.split - self.first, 1)


def rank_causes(
    reports: DataFrame,
    machines: DataFrame,
    runs: DataFrame,
    tests: DataFrame,
    recent_days: int = 14,
    as_of: dt.date | None = None,
) -> DataFrame:
    """For each failure whose rate recently increased, rank the dimension values with excess reports as likely causes.

    The recent period ends on ``as_of``, which defaults to the last reporting day, ignoring small groups of
    reports dated weeks away from all others. A history shorter than twice ``recent_days`` is split in
    half.

    ``rise`` is the ratio of the failure's recent daily rate to its baseline rate, and ``rise_score`` is the
    z-score of that increase, adjusted for baseline overdispersion. Causes are only meaningful where the rise is
    ``significant``. ``expected_cnt`` is the recent count predicted by a cause's baseline rate, and
    ``excess_share`` is its share of the total excess in its dimension. ``score`` is the z-score of its increase in
    share; it assumes independent reports, so use it for ranking rather than significance testing.
    """
    daily_counts = materialize(
        count_by(reports, "failure_id", calendar.day_index().alias("day"))
    )
    periods = _split_periods(
        dict(daily_counts.groupBy("day").sum("cnt").collect()), recent_days, as_of
    )
    period_reports = reports.filter(
        calendar.day_index().between(periods.first, periods.end - 1)
    )
    is_recent = F.col("at") >= periods.split * DAY
    counts = (
        _explode_dimensions(period_reports, machines, runs, tests)
        .groupBy("failure_id", "dimension", "cause")
        .agg(
            sum_if(~is_recent).alias("earlier_cnt"),
            sum_if(is_recent).alias("recent_cnt"),
        )
    )
    return _score_and_rank(
        counts, _find_rising_failures(daily_counts, periods), periods.pace
    )


def _split_periods(
    reports_by_day: dict[int, int], recent_days: int, as_of: dt.date | None
) -> _Periods:
    """Split the reporting days into baseline and recent periods.

    Days are segmented at week-long gaps. Leading and trailing segments are dropped as outliers if they have
    fewer reports than an average reporting day of the largest segment.
    """
    days = sorted(
        day
        for day in reports_by_day
        if as_of is None or day <= calendar.to_epoch_day(as_of)
    )
    if not days:
        return _Periods(0, 0, 0)
    segments = np.split(days, np.flatnonzero(np.diff(days) > _DAYS_PER_WEEK) + 1)
    totals = np.array(
        [sum(reports_by_day[day] for day in segment) for segment in segments]
    )
    valid_indices = np.flatnonzero(
        totals >= totals.max() / len(segments[totals.argmax()])
    )
    first = int(segments[valid_indices[0]][0])
    end = (
        calendar.to_epoch_day(as_of) if as_of else int(segments[valid_indices[-1]][-1])
    ) + 1
    return _Periods(first, end - min(recent_days, (end - first) // 2), end)


def _find_rising_failures(daily_counts: DataFrame, periods: _Periods) -> DataFrame:
    """Return the failures whose rate increased, with their totals in both periods and the ``rise_score``.

    Reports come in bursts, so daily counts are overdispersed relative to independent reports. The dispersion
    is estimated from baseline days with the same weekday.
    """
    day = F.col("day")
    cnt = F.col("cnt")
    baseline_days = periods.split - periods.first
    is_baseline = day < periods.split
    by_weekday = (
        daily_counts.filter(day.between(periods.first, periods.end - 1))
        .groupBy(
            "failure_id", ((day - periods.first) % _DAYS_PER_WEEK).alias("weekday")
        )
        .agg(
            sum_if(is_baseline).alias("earlier"),
            sum_if(is_baseline, F.pow(cnt, 2)).alias("squares"),
            sum_if(~is_baseline).alias("recent"),
        )
    )
    weekday_occurrences = F.ceil((baseline_days - F.col("weekday")) / _DAYS_PER_WEEK)
    sum_of_squares = F.sum(
        F.col("squares") - F.try_divide(F.pow("earlier", 2), weekday_occurrences)
    )
    baseline = F.sum("earlier")
    recent = F.sum("recent")
    dispersion = F.greatest(
        F.lit(1.0),
        F.try_divide(
            sum_of_squares * baseline_days,
            baseline * max(baseline_days - _DAYS_PER_WEEK, 0),
        ),
    )
    score = F.try_divide(
        recent - baseline * periods.pace,
        F.sqrt((baseline + recent) * periods.pace * dispersion),
    )
    aggregates = (
        baseline.alias("all_earlier"),
        recent.alias("all_recent"),
        score.alias("rise_score"),
    )
    return by_weekday.groupBy("failure_id").agg(*aggregates).filter("rise_score > 0")


def _score_and_rank(
    counts: DataFrame, rising_failures: DataFrame, period_ratio: float
) -> DataFrame:
    baseline = F.col("earlier_cnt")
    recent = F.col("recent_cnt")
    baseline_total = F.col("all_earlier")
    recent_total = F.col("all_recent")
    pooled_share = (baseline + recent) / (baseline_total + recent_total)
    std_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / baseline_total + 1 / recent_total)
    )
    # A failure with no baseline reports has no share to compare against, so rank its causes by recent count.
    score = F.when(baseline_total == 0, F.sqrt(recent)).otherwise(
        F.zeroifnull(
            F.try_divide(recent / recent_total - baseline / baseline_total, std_error)
        )
    )
    excess = recent - baseline * period_ratio
    rank_window = Window.partitionBy("failure_id").orderBy(
        F.desc("score"), "dimension", "cause"
    )
    return (
        counts.filter(excess > 0)
        .join(rising_failures, "failure_id")
        .withColumn("score", score)
        .select(
            "failure_id",
            F.try_divide(recent_total, baseline_total * period_ratio).alias("rise"),
            "rise_score",
            (F.col("rise_score") >= _SIGNIFICANCE_THRESHOLD).alias("significant"),
            F.row_number().over(rank_window).cast("long").alias("place"),
            "dimension",
            "cause",
            recent,
            (baseline * period_ratio).alias("expected_cnt"),
            (
                excess
                / F.sum(excess).over(Window.partitionBy("failure_id", "dimension"))
            ).alias("excess_share"),
            "score",
        )
    )


def _explode_dimensions(
    reports: DataFrame, machines: DataFrame, runs: DataFrame, tests: DataFrame
) -> DataFrame:
    """Explode each report count into one row per ``dimension`` with a non-null ``cause``."""
    enriched = (
        with_board_type(
            reports.select(*grid.DEFECT_LOCATION_COLUMNS, calendar.to_epoch_micros()),
            runs,
        )
        .withColumn("shift_index", floor_div("at", SHIFT))
        .join(_classify_readings(tests), ["machine_id", "shift_index"], "left")
    )
    enriched = with_machine_columns(
        enriched, machines, "max_x", "max_y", "site_id", spread_by="at"
    )
    zone_x, zone_y = grid.zone_columns()
    causes = {
        "machine": F.col("machine_id"),
        "board_area": F.concat(
            zone_x.cast("string"), F.lit(","), zone_y.cast("string")
        ),
        "shift": calendar.shift_columns()[1],
        "board_type": F.nullif("board_type", F.lit(UNKNOWN_BOARD_TYPE)),
        "site": F.col("site_id"),
        **{name: F.col(name) for name in READINGS},
    }
    pairs = (
        F.struct(F.lit(name).alias("dimension"), cause.cast("string").alias("cause"))
        for name, cause in causes.items()
    )
    return enriched.select("failure_id", "at", "cnt", F.inline(F.array(*pairs))).filter(
        "cause IS NOT NULL"
    )


def _classify_readings(tests: DataFrame) -> DataFrame:
    """Label outlier mean readings as 'high' or 'low' per machine and shift."""

    def classify(score: Column) -> Column:
        mean = F.avg(score)
        threshold = F.greatest(
            F.lit(1), F.try_divide(F.lit(_OUTLIER_THRESHOLD), F.sqrt(F.count(score)))
        )
        return F.when(mean >= threshold, "high").when(mean <= -threshold, "low")

    boards = tests.select(
        "test_id", "machine_id", calendar.shift_index("tested_at"), "readings.*"
    )
    labels = [
        classify(score).alias(name) for name, score in robust_z_scores(boards).items()
    ]
    return (
        boards.distinct()
        .groupBy("machine_id", "shift_index")
        .agg(*labels)
        .filter(F.coalesce(*READINGS).isNotNull())
    )
