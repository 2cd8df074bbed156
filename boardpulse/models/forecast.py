"""Report count forecasts per machine and shift.

The forecast is the plant's weekly seasonal profile multiplied by each machine's share of the plant's
reports. Both apply exponential decay to older weeks, so the forecast adapts quickly to wear and repairs.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import SHIFTS
from boardpulse.functions.numbers import floor_div
from boardpulse.primitives.aggregates import count_by, global_aggregates

HALF_LIFE_WEEKS = 2

_SHIFTS_PER_WEEK = 7 * len(SHIFTS)


def forecast_week(reports: DataFrame, start: dt.date) -> DataFrame:
    """Forecast the week beginning on ``start`` from earlier reports, alongside actual and previous-week counts."""
    first_shift = calendar.to_epoch_day(start) * len(SHIFTS)
    observed = reports.filter(
        F.col("event_time")
        < calendar.utc_timestamp_literal(start + dt.timedelta(weeks=1))
    )
    counts = count_by(observed, "machine_id", calendar.shift_index())

    # A step is the offset in shifts from the start of the forecast week, so historical steps are negative.
    step = F.col("step")
    decayed_cnt = F.when(
        step < 0, F.col("cnt") * _decay_weight(floor_div(-1 - step, _SHIFTS_PER_WEEK))
    )
    counts = counts.withColumn("step", F.col("shift_index") - first_shift).withColumn(
        "faded", decayed_cnt
    )
    shift_of_week = F.pmod(step, _SHIFTS_PER_WEEK)
    seasonality = F.array(
        *(
            F.sum(F.when(shift_of_week == i, F.col("faded")))
            for i in range(_SHIFTS_PER_WEEK)
        )
    )
    two_week_counts = F.collect_list(
        F.when(step >= -_SHIFTS_PER_WEEK, F.struct(step, "cnt"))
    )
    return (
        counts.groupBy("machine_id")
        .agg(
            F.sum("faded").alias("faded"),
            F.map_from_entries(two_week_counts).alias("by_step"),
        )
        .filter("faded IS NOT NULL")
        .withColumn(
            "plant",
            global_aggregates(
                counts, since=F.min(step), faded=F.sum("faded"), rhythm=seasonality
            ),
        )
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SHIFTS_PER_WEEK - 1))),
        )
        .select(
            "machine_id",
            *calendar.shift_columns(step + first_shift),
            F.zeroifnull(
                F.try_divide("faded", "plant.faded") * _plant_rate(F.col("plant"), step)
            ).alias("forecast"),
            F.zeroifnull(F.try_element_at("by_step", step)).alias("actual_cnt"),
            F.zeroifnull(F.try_element_at("by_step", step - _SHIFTS_PER_WEEK)).alias(
                "last_week_cnt"
            ),
        )
    )


def _plant_rate(plant: Column, step: Column) -> Column:
    """Return the plant's weighted mean count for this shift of the week, or over all shifts if it has no history."""
    history_weeks = floor_div(step - plant["since"], _SHIFTS_PER_WEEK)
    total_weight = (1 - _decay_weight(history_weeks)) / (1 - _decay_weight(F.lit(1)))
    seasonal_mean = F.try_divide(F.zeroifnull(plant["rhythm"][step]), total_weight)
    return F.coalesce(seasonal_mean, plant["faded"] / -plant["since"])


def _decay_weight(age_weeks: Column) -> Column:
    return F.pow(0.5, age_weeks / HALF_LIFE_WEEKS)
