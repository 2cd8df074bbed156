"""Screening of tested boards for reinspection, based on failure series and reading thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.numbers import floor_div, to_wide_decimal
from boardpulse.operators.sequences import SERIES_GAP, SERIES_KEY, find_long_series
from boardpulse.primitives.numbering import with_running_totals
from boardpulse.schemas import READINGS
from boardpulse.workspace import materialize

_HISTOGRAM_COLUMNS = ("values", "scrapped", "kept")


def find_boards_to_quarantine(
    reports: DataFrame,
    tests: DataFrame,
    gap: int = SERIES_GAP,
    lookback: int = SERIES_GAP,
    min_cnt: int = 3,
) -> DataFrame:
    """Return unscrapped boards tested during a failure series on their machine, or up to ``lookback`` before it.

    The range join between series and tests is bucketed by time. Each bucket holds only a few series
    per failure, regardless of the machine's report volume.
    """
    start = F.col("session_start") - lookback
    end = F.col("last")
    series_buckets = find_long_series(
        reports.select(*SERIES_KEY, calendar.to_epoch_micros()), gap, min_cnt
    ).withColumn(
        "slot", F.explode(F.sequence(floor_div(start, gap), floor_div(end, gap)))
    )
    boards = tests.filter("machine_id IS NOT NULL AND scrapped IS NOT TRUE").select(
        *("test_id", "machine_id", "tested_at", calendar.to_epoch_micros("tested_at")),
        F.array_distinct("findings.failure_id").alias("suspected"),
        F.col("scrapped").isNotNull().alias("checked"),
    )
    return (
        boards.distinct()
        .withColumn("slot", floor_div("at", gap))
        .join(series_buckets, ["machine_id", "slot"])
        .filter(F.col("at").between(start, end))
        .groupBy("test_id", "machine_id", "tested_at", "checked")
        .agg(
            F.concat_ws(
                ",", F.sort_array(F.collect_set("failure_id")).cast("array<string>")
            ).alias("failure_ids"),
            F.sum("cnt").alias("report_cnt"),
            (F.count_if(F.array_contains("suspected", F.col("failure_id"))) > 0).alias(
                "flagged"
            ),
        )
        .select(
            "test_id",
            "machine_id",
            "tested_at",
            "failure_ids",
            "report_cnt",
            "flagged",
            "checked",
        )
    )


def compute_threshold_curves(tests: DataFrame) -> DataFrame:
    """Count the scrapped and good boards that each reading value would reject as an upper or lower limit.

    ``best`` marks the limit that maximizes true minus false positive rate (Youden's J), the least strict on ties.
    Readings have nearly one distinct value per test, so running totals are range-partitioned to avoid a single task.
    """
    histogram = materialize(_count_outcomes_by_reading(tests))
    cumulative = with_running_totals(
        histogram,
        ["reading", "limit_value"],
        **{f"{n}_to": F.col(n) for n in _HISTOGRAM_COLUMNS},
    )
    cumulative = materialize(cumulative)
    # Running totals do not reset between readings, so compute each reading's starting offset.
    reading_stats = cumulative.groupBy("reading").agg(
        *(
            F.min(F.col(f"{name}_to") - F.col(name)).alias(f"{name}_start")
            for name in _HISTOGRAM_COLUMNS
        ),
        *(F.sum(name).alias(f"{name}_total") for name in _HISTOGRAM_COLUMNS),
    )
    limits = cumulative.join(F.broadcast(reading_stats), "reading").select(
        "*", F.inline(_lower_and_upper_limit_counts())
    )
    true_positives, false_positives, scrapped_total, kept_total = map(
        F.col, ("caught_cnt", "wasted_cnt", "scrapped_total", "kept_total")
    )
    scaled_youden_j = (
        to_wide_decimal(true_positives) * kept_total
        - to_wide_decimal(false_positives) * scrapped_total
    )
    best_limits = limits.groupBy("reading", "side").agg(
        F.max_by("limit_no", F.struct(scaled_youden_j, -F.col("limit_no"))).alias(
            "best_no"
        )
    )
    return limits.join(F.broadcast(best_limits), ["reading", "side"]).select(
        *(
            "reading",
            "side",
            "limit_no",
            "limit_value",
            true_positives,
            false_positives,
        ),
        F.try_divide(true_positives, scrapped_total).alias("caught_share"),
        F.try_divide(false_positives, kept_total).alias("wasted_share"),
        (
            (F.col("limit_no") == F.col("best_no"))
            & (scrapped_total > 0)
            & (kept_total > 0)
        ).alias("best"),
    )


def _count_outcomes_by_reading(tests: DataFrame) -> DataFrame:
    """Count the checked boards that were scrapped and kept for each finite value of each reading."""
    boards = (
        tests.filter("scrapped IS NOT NULL")
        .select("test_id", "scrapped", "readings.*")
        .distinct()
    )
    finite_readings = boards.unpivot(
        "scrapped", list(READINGS), "reading", "value"
    ).filter(F.abs("value") < float("inf"))
    # Adding 0.0 normalizes -0.0 to 0.0.
    return finite_readings.groupBy(
        "reading", (F.col("value") + 0.0).alias("limit_value")
    ).agg(
        F.lit(1).alias("values"),
        F.count_if("scrapped").alias("scrapped"),
        F.count_if(~F.col("scrapped")).alias("kept"),
    )


def _lower_and_upper_limit_counts() -> Column:
    at_or_below = {
        name: F.col(f"{name}_to") - F.col(f"{name}_start")
        for name in _HISTOGRAM_COLUMNS
    }
    at_or_above = {
        name: F.col(f"{name}_total") - at_or_below[name] + F.col(name)
        for name in _HISTOGRAM_COLUMNS
    }

    def build_limit_struct(side: str, rejected_counts: dict[str, Column]) -> Column:
        counts = zip(rejected_counts.values(), ("limit_no", "caught_cnt", "wasted_cnt"))
        return F.struct(
            F.lit(side).alias("side"),
            *(count.alias(column) for count, column in counts),
        )

    return F.array(
        build_limit_struct("lower", at_or_below),
        build_limit_struct("upper", at_or_above),
    )
