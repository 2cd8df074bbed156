"""Synthetic reports sampled from the catalogs to populate a new installation."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar, grid
from boardpulse.functions.numbers import deterministic_randint
from boardpulse.primitives.numbering import with_dense_index


def generate_reports(
    machines: DataFrame,
    failures: DataFrame,
    days: int,
    as_of: dt.datetime,
    seed: int = 0,
    reports_per_day: tuple[int, int] = (50, 79),
) -> DataFrame:
    """Generate reports for the last ``days`` dates, up to and including the date of ``as_of``.

    Each date gets between ``reports_per_day[0]`` and ``reports_per_day[1]`` reports. Machine, failure, cell
    and hour are sampled uniformly; minute and second come from ``as_of``, which is treated as UTC if naive.
    Sampling is hash-based, so the same arguments produce the same rows on any cluster.

    Reports on the last date may be later than ``as_of``. On a live topic they would advance the watermark
    and turn older reports into late data, so count them with a backfill rather than with the stream.
    """
    as_of = as_of.astimezone(dt.UTC) if as_of.tzinfo else as_of
    machine_grids = machines.filter(grid.has_grid()).select(
        "machine_id", "max_x", "max_y"
    )
    machine_cnt = machine_grids.count()
    failure_cnt = failures.count()
    end_day = calendar.to_epoch_day(as_of.date()) + 1
    start_day = end_day - max(days, 0) if machine_cnt and failure_cnt else end_day

    def sample_column(name: str, upper_bound: int | str) -> Column:
        return deterministic_randint(
            upper_bound, F.lit(seed), F.lit(name), F.col("day"), F.col("report_no")
        ).alias(name)

    min_reports, max_reports = reports_per_day
    report_cnt = (
        deterministic_randint(max_reports - min_reports + 1, F.lit(seed), F.col("day"))
        + min_reports
    )
    base_reports = (
        machines.sparkSession.range(start_day, end_day)
        .toDF("day")
        .filter(report_cnt > 0)
        .withColumn("report_no", F.explode(F.sequence(F.lit(1), report_cnt)))
        .select(
            "*",
            sample_column("machine_no", max(machine_cnt, 1)),
            sample_column("failure_no", max(failure_cnt, 1)),
        )
    )
    epoch_hour = F.col("day") * 24 + sample_column("hour", 24)
    return (
        base_reports.join(
            with_dense_index(machine_grids, "machine_id", "machine_no"), "machine_no"
        )
        .join(
            with_dense_index(failures.select("failure_id"), "failure_id", "failure_no"),
            "failure_no",
        )
        .select(
            calendar.date_of_day().alias("shift_date"),
            "report_no",
            "machine_id",
            "failure_id",
            sample_column("pos_x", "max_x"),
            sample_column("pos_y", "max_y"),
            (epoch_hour * 3600 + as_of.minute * 60 + as_of.second).alias("epoch_s"),
        )
    )
