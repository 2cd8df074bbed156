"""Automated board tests: scrap rates, findings, and agreement between findings and worker reports.

A test may be delivered multiple times as duplicate rows, but is always counted once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import MINUTE
from boardpulse.functions.grid import CELL_COLUMNS, DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import floor_div, sum_if
from boardpulse.operators.catalogs import with_machine_columns
from boardpulse.primitives.aggregates import count_by
from boardpulse.workspace import materialize

_SPATIAL_BUCKET_BITS = 4


def compute_scrap_rates(tests: DataFrame, machines: DataFrame) -> DataFrame:
    """Count tested, flagged, manually checked and scrapped boards per site and shift, with the scrap rate."""
    flagged = (F.size("findings") > 0).alias("flagged")
    boards = tests.select(
        "test_id", "machine_id", calendar.shift_index("tested_at"), flagged, "scrapped"
    ).distinct()
    metrics = {
        "tested_cnt": F.count("*"),
        "flagged_cnt": F.count_if("flagged"),
        "checked_cnt": F.count("scrapped"),
        "scrapped_cnt": F.count_if("scrapped"),
    }
    return (
        with_machine_columns(boards, machines, "site_id", spread_by="test_id")
        .groupBy("site_id", "shift_index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("site_id", *calendar.shift_columns(), *metrics)
        .withColumn("scrap_share", F.try_divide("scrapped_cnt", "checked_cnt"))
    )


def explode_findings(tests: DataFrame) -> DataFrame:
    """Explode batch or streaming tests into one row per finding with a failure id; ``finding_no`` is 1-based."""
    exploded = tests.select(
        "test_id",
        "machine_id",
        "tested_at",
        F.posexplode("findings").alias("place", "entry"),
    )
    finding_no = (F.col("place") + 1).cast("long").alias("finding_no")
    return exploded.select(
        "test_id", finding_no, "machine_id", "entry.*", "tested_at"
    ).filter("failure_id IS NOT NULL")


def extract_distinct_findings(tests: DataFrame) -> DataFrame:
    """Return each test's deduplicated findings as reports, numbered by their first position in its list."""
    return (
        explode_findings(tests)
        .groupBy(
            "test_id", *DEFECT_LOCATION_COLUMNS, F.col("tested_at").alias("event_time")
        )
        .agg(F.min("finding_no").alias("finding_no"))
        .withColumn("epoch_s", F.unix_seconds("event_time"))
    )


def compute_finding_agreement(
    tests: DataFrame, reports: DataFrame, horizon: int = 30 * MINUTE
) -> DataFrame:
    """Count, per failure, the findings confirmed by a report and the reports preceded by a finding.

    A match requires the same machine, a distance of at most one cell, and a report up to ``horizon`` later.
    Tests after the last report are excluded because they could not have been confirmed yet.
    """
    report_counts = count_by(
        reports, *DEFECT_LOCATION_COLUMNS, calendar.to_epoch_micros()
    )
    finding_counts = count_by(
        extract_distinct_findings(tests),
        *DEFECT_LOCATION_COLUMNS,
        calendar.to_epoch_micros(),
    )
    finding_counts = materialize(
        finding_counts.filter(
            F.col("at") <= reports.agg(F.max(calendar.to_epoch_micros())).scalar()
        )
    )

    def reverse_time(df: DataFrame) -> DataFrame:
        return df.withColumn("at", -F.col("at"))

    # Only reports preceded by a finding can confirm one, so the full report history is joined just once.
    matched_reports = materialize(
        reverse_time(
            _filter_followed_by_nearby_event(
                reverse_time(report_counts), reverse_time(finding_counts), horizon
            )
        )
    )
    counts_by_metric = {
        "finding_cnt": finding_counts,
        "confirmed_cnt": _filter_followed_by_nearby_event(
            finding_counts, matched_reports, horizon
        ),
        "report_cnt": count_by(reports, "failure_id"),
        "announced_cnt": matched_reports,
    }
    tagged = (
        df.select("failure_id", "cnt", F.lit(name).alias("part"))
        for name, df in counts_by_metric.items()
    )
    totals = (sum_if(F.col("part") == name).alias(name) for name in counts_by_metric)
    return reduce(DataFrame.union, tagged).groupBy("failure_id").agg(*totals)


def _filter_followed_by_nearby_event(
    probes: DataFrame, events: DataFrame, horizon: int
) -> DataFrame:
    """Keep probe rows with an event for the same machine and failure within one cell, 0 to ``horizon`` later.

    Time is bucketed into slots of length ``horizon``. If any event in a cell and slot is in range,
    the first or last one is too, so only those two are kept. This bounds the rows per join key
    (time slot and spatial bucket) regardless of event volume.
    """
    at = F.col("at")
    join_keys = ["machine_id", "failure_id", "slot", "pos_x_patch", "pos_y_patch"]
    probes = probes.withColumn("slot", floor_div(at, horizon))
    candidates = (
        events.groupBy(*DEFECT_LOCATION_COLUMNS, floor_div(at, horizon).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1)))
    )
    for axis in CELL_COLUMNS:
        probes = probes.withColumn(f"{axis}_patch", _patch(axis))
        candidates = candidates.withColumn(
            f"{axis}_patch", F.explode(F.sequence(_patch(axis, -1), _patch(axis, 1)))
        )
    candidates = candidates.toDF(*(f"event_{name}" for name in candidates.columns))
    join_conditions = [
        *(F.col(key) == F.col(f"event_{key}") for key in join_keys),
        *(F.abs(F.col(axis) - F.col(f"event_{axis}")) <= 1 for axis in CELL_COLUMNS),
        F.col("event_first").between(at, at + horizon)
        | F.col("event_last").between(at, at + horizon),
    ]
    return probes.join(candidates, join_conditions, "left_semi")


def _patch(axis: str, offset: int = 0) -> Column:
    return F.shiftright(
        F.coalesce(F.try_add(axis, F.lit(offset)), axis), _SPATIAL_BUCKET_BITS
    )
