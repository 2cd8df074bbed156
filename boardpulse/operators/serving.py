"""Serving queries over the statistics table: lookups, JSON responses and chart series."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import calendar, forms
from boardpulse.operators.statistics import shift_totals
from boardpulse.primitives.joins import lookup_join

_SHIFT_COLUMNS = ["shift_date", "shift"]


def lookup(statistics: DataFrame, date: dt.date, shift: int) -> DataFrame:
    """Return the stored statistics for one shift. Failures without reports have no row."""
    _validate_date_and_shift(date, shift)
    return statistics.filter((F.col("shift_date") == date) & (F.col("shift") == shift))


def to_response_records(statistics: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the statistics columns mapped to the response schema."""
    return statistics.select(*passthrough_cols, *_record_fields())


def to_chart_series(statistics: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the series for the shift bar chart: the failure id as a string and its count."""
    return statistics.select(
        *passthrough_cols, F.col("failure_id").cast("string").alias("errortype"), "cnt"
    )


def build_chart_from_reports(
    reports: DataFrame, date: dt.date, shift: int
) -> DataFrame:
    """Compute one shift's chart series directly from the reports. The scan skips data outside that shift."""
    _validate_date_and_shift(date, shift)
    return to_chart_series(
        shift_totals(reports.filter(calendar.in_shift("event_time", date, shift)))
    )


def lookup_statistics(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the matching statistics records for each valid request.

    The join keys are skewed because most requests target the same few shifts. Spark broadcasts the
    statistics if their files are small, and otherwise splits the skewed partitions.
    """
    return to_response_records(
        _parse_requests(requests).join(statistics, _SHIFT_COLUMNS), "request_id"
    )


def serialize_shift_records(statistics: DataFrame) -> DataFrame:
    """Serialize each shift's records into one JSON array ``response``, sorted by failure id."""
    response_json = F.to_json(F.sort_array(F.collect_list(F.struct(*_record_fields()))))
    return statistics.groupBy(*_SHIFT_COLUMNS).agg(response_json.alias("response"))


def build_responses(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return a ``status`` and a JSON array ``response`` per request. Each shift is serialized only once."""
    is_valid = F.col("shift_date").isNotNull() & F.col("shift").isNotNull()
    response = F.col("response")
    return lookup_join(
        _parse_requests(requests),
        serialize_shift_records(statistics),
        _SHIFT_COLUMNS,
        spread_by="request_id",
    ).select(
        "request_id",
        F.when(~is_valid, "invalid")
        .when(response.isNull(), "no_match")
        .otherwise("ok")
        .alias("status"),
        F.when(is_valid, F.coalesce(response, F.lit("[]"))).alias("response"),
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        forms.parse_date("date_text").alias("shift_date"),
        forms.parse_shift("shift_text").alias("shift"),
    )


def _record_fields() -> list[Column]:
    return [
        F.col("failure_id").alias("id_failure"),
        F.col("cnt").alias("count"),
        calendar.format_date().alias("date"),
        F.col("shift"),
    ]


def _validate_date_and_shift(date: dt.date, shift: int) -> None:
    if not isinstance(date, dt.date) or shift not in calendar.SHIFTS:
        raise ValueError(
            f"both a date and a shift from 1 to 3 are needed, got {date!r} and {shift!r}"
        )
