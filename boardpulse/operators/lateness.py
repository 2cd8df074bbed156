"""Message arrival delays and the data loss that different watermark delays would cause."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import DAY, HOUR, MINUTE
from boardpulse.functions.numbers import floor_div, sum_if
from boardpulse.operators.statistics import filter_countable
from boardpulse.primitives.aggregates import count_by
from boardpulse.workspace import materialize

_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def compute_delay_quantiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarize the delay from event time to arrival, in seconds, per arrival hour.

    Quantiles are approximated with mergeable sketches and have a rank error of at most ``cnt / accuracy``.
    """
    delay = F.unix_seconds("appended_at") - F.unix_seconds("event_time")
    hour = calendar.period_start(calendar.period_index("appended_at", HOUR), HOUR)
    return (
        reports.filter(F.col("event_time").isNotNull())
        .groupBy(hour.alias("arrival_hour"))
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(delay < 0).alias("ahead_cnt"),
            F.max(delay).alias("max_s"),
            F.percentile_approx(delay, list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def count_dropped_by_watermark(
    reports: DataFrame,
    watermark_delays_min: Sequence[int] = (1, 5, 15, 60, 1440),
    window_min: int = 5,
) -> DataFrame:
    """Count the reports that windows with a one-minute slide would drop, per watermark delay and arrival date.

    A report is lost if the watermark has closed all of its windows, and partly lost if it has closed some.
    Windows end on minute boundaries, so counts per arrival minute and event-time minute are sufficient.
    """
    minute_counts = count_by(
        filter_countable(reports),
        calendar.period_index("appended_at", MINUTE).alias("arrival"),
        calendar.period_index("event_time", MINUTE).alias("minute"),
    )
    minute_counts = materialize(minute_counts)
    # This unpartitioned window processes one row per minute the topic spans, regardless of message volume.
    preceding_window = Window.orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = (
        minute_counts.groupBy("arrival")
        .agg(F.max("minute").alias("latest"))
        .select("arrival", F.max("latest").over(preceding_window).alias("seen"))
    )
    minutes_behind_watermark = F.col("seen") - F.col("limit_min") - F.col("minute")
    return (
        minute_counts.join(max_event_times, "arrival")
        .withColumn(
            "limit_min",
            F.explode(F.lit(list(watermark_delays_min)).cast("array<long>")),
        )
        .groupBy(
            "limit_min",
            calendar.date_of_day(floor_div("arrival", DAY // MINUTE)).alias(
                "arrival_date"
            ),
        )
        .agg(
            F.sum("cnt").alias("cnt"),
            sum_if(minutes_behind_watermark >= window_min).alias("lost_cnt"),
            sum_if(minutes_behind_watermark.between(1, window_min - 1)).alias(
                "partly_lost_cnt"
            ),
        )
    )
