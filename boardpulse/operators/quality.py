"""Data quality audits of the inputs, and the impact of duplicates on the statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions import calendar
from boardpulse.functions.calendar import HOUR, SHIFT
from boardpulse.functions.forms import parse_leading_integer
from boardpulse.functions.grid import DEFECT_LOCATION_COLUMNS
from boardpulse.functions.numbers import floor_div
from boardpulse.operators.messages import FORM_FIELDS, parse_archive_lines
from boardpulse.operators.sequences import REPEAT_GAP
from boardpulse.primitives.aggregates import all_not_null, count_by
from boardpulse.primitives.timeline import (
    count_events_in_intervals,
    assign_overlapping_blocks,
)


def audit_archive_files(lines: DataFrame) -> DataFrame:
    """Return the total, malformed and uncountable line counts and the event time range of each archive file."""
    well_formed = F.col("well_formed")
    event_time = F.when(well_formed, F.col("event_time"))
    return (
        parse_archive_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_cnt"),
            F.count_if(~well_formed).alias("malformed_cnt"),
            F.count_if(well_formed & ~all_not_null("event_time", "failure_id")).alias(
                "uncountable_cnt"
            ),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
        )
    )


def audit_form_fields(submissions: DataFrame) -> DataFrame:
    """Count the parse outcomes of submitted values per date and form field.

    The ``outcome`` is 'unsent', 'unreadable', 'exact', or 'truncated' if trailing characters are
    ignored, as in '7.7' or '7e2'. Truncated values silently produce an incorrect number in the message.
    """
    fields = list(FORM_FIELDS.values())
    text = F.col("text")
    outcome = (
        F.when(text.isNull(), "unsent")
        .when(parse_leading_integer(text).isNull(), "unreadable")
        .when(text.rlike(r"^\s*[+-]?[0-9]+\s*\z"), "exact")
        .otherwise("truncated")
    )
    dated_submissions = submissions.select(calendar.shift_date("received_at"), *fields)
    field_values = dated_submissions.unpivot("shift_date", fields, "field", "text")
    return count_by(field_values, "shift_date", "field", outcome.alias("outcome"))


def audit_production_runs(runs: DataFrame) -> DataFrame:
    """Return the production runs that distort per-board rates, each with the first matching ``problem``.

    The checks, in order, are 'double_booked' (duplicates a run with a lower id), 'open' (no end time),
    'no_duration', 'no_boards', and 'overlapped' (another run on the same machine starts during it).
    """
    duplicate_groups = runs.groupBy(
        *(name for name in runs.columns if name != "run_id")
    )
    deduplicated_runs = duplicate_groups.agg(F.min("run_id").alias("run_id")).select(
        "run_id",
        "machine_id",
        F.unix_micros("started_at").alias("start"),
        F.unix_micros("ended_at").alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    start_events = deduplicated_runs.select("machine_id", start.alias("at"))
    start_counts = count_events_in_intervals(
        deduplicated_runs.filter(end > start), start_events, ["machine_id"], ["run_id"]
    )
    problem = (
        F.when(start.isNull(), "double_booked")
        .when(end.isNull(), "open")
        .when(end <= start, "no_duration")
        .when(F.zeroifnull("boards_made") <= 0, "no_boards")
        .when(F.col("cnt") > 1, "overlapped")
    )
    return (
        runs.join(deduplicated_runs.drop("machine_id"), "run_id", "left")
        .join(start_counts, "run_id", "left")
        .select("run_id", "machine_id", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def compute_deduplicated_totals(reports: DataFrame, gap: int = REPEAT_GAP) -> DataFrame:
    """Return raw and deduplicated shift totals. A chain of duplicates counts once, in the shift where it starts."""
    previous_at = F.lag("at").over(
        Window.partitionBy(*DEFECT_LOCATION_COLUMNS, "block").orderBy("at")
    )
    return (
        assign_overlapping_blocks(
            count_by(reports, *DEFECT_LOCATION_COLUMNS, calendar.to_epoch_micros()),
            max(HOUR, gap),
            reach_ahead=gap,
        )
        .withColumn(
            "is_first", previous_at.isNull() | (F.col("at") - previous_at > gap)
        )
        .filter("home")
        .groupBy("failure_id", floor_div("at", SHIFT).alias("shift_index"))
        .agg(F.sum("cnt").alias("cnt"), F.count_if("is_first").alias("single_cnt"))
        .select("failure_id", *calendar.shift_columns(), "cnt", "single_cnt")
    )
