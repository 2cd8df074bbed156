"""Serialize submissions to messages, and parse messages and archive lines into typed reports."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions import wire
from boardpulse.functions.forms import parse_leading_integer
from boardpulse.functions.grid import DEFECT_LOCATION_COLUMNS, is_on_grid
from boardpulse.primitives.aggregates import all_not_null
from boardpulse.primitives.joins import lookup_join

# Maps each message field to its source form field.
FORM_FIELDS = {
    "machine": "id_machine",
    "failure": "id_failure",
    "posx": "pos_x",
    "posy": "pos_y",
}


def with_received_at(
    submissions: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Fill missing ``received_at`` values with ``now``, which defaults to the current timestamp."""
    received_at = F.current_timestamp() if now is None else F.lit(now)
    if "received_at" in submissions.columns:
        received_at = F.coalesce("received_at", received_at)
    return submissions.withColumn("received_at", received_at)


def serialize_submissions(submissions: DataFrame) -> DataFrame:
    """Serialize each timestamped submission as a JSON ``message``.

    Missing fields are omitted, while non-numeric values are written as JSON null.
    ``to_json`` can't do both, so the JSON is built by string concatenation.
    """

    def format_json_field(field: str, value: Column) -> Column:
        return F.concat(
            F.lit(f'"{field}":'), F.coalesce(value.cast("string"), F.lit("null"))
        )

    json_fields = [
        F.when(
            F.col(column).isNotNull(),
            format_json_field(field, parse_leading_integer(column)),
        )
        for field, column in FORM_FIELDS.items()
    ]
    body = F.concat_ws(
        ",", *json_fields, format_json_field("timestamp", F.unix_seconds("received_at"))
    )
    return submissions.select(F.concat(F.lit("{"), body, F.lit("}")).alias("message"))


def encode(reports: DataFrame) -> DataFrame:
    """Encode each report with at least one non-null message field as a JSON ``message``."""
    return reports.filter(_has_any_message_field()).select(wire.encode_message())


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Cast a topic's message payloads to a ``message`` string column."""
    return messages.select(F.col("payload").cast("string").alias("message"))


def decode(messages: DataFrame) -> DataFrame:
    """Add the five report fields and ``event_time`` to a batch or streaming DataFrame of messages.

    Fields that are not 64-bit JSON integers are null. All fields are null for a malformed payload.
    """
    parsed = messages.withColumn("objects", wire.parse_payload_objects("payload"))
    # Filters can't be pushed below a generator, so each payload is parsed exactly once.
    fields = F.inline(
        F.array(wire.extract_single_object(F.col("objects"), "payload"))
    ).alias(*wire.MESSAGE_FIELDS.values())
    return parsed.select(*messages.columns, fields).withColumn(
        "event_time", wire.event_time("epoch_s")
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Add the report columns to archive lines, flagging lines with six fields as ``well_formed``."""
    split_lines = lines.withColumn("fields", F.split("csv_line", ","))
    return split_lines.select(
        *lines.columns, F.inline(F.array(wire.parse_archive_fields(F.col("fields"))))
    )


def parse_archived_reports(lines: DataFrame) -> DataFrame:
    """Parse archive lines into typed reports, dropping malformed lines."""
    return (
        parse_archive_lines(lines)
        .filter("well_formed")
        .select(*wire.ARCHIVE_FIELDS.values())
    )


def with_validation_result(
    reports: DataFrame, machines: DataFrame, failures: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to each decoded message: the first validation rule it fails, or 'ok'."""
    grid_sizes = machines.select("machine_id", "max_x", "max_y")
    known_failures = failures.select("failure_id", F.lit(True).alias("known_failure"))
    enriched = lookup_join(reports, grid_sizes, ["machine_id"], spread_by="message_id")
    enriched = lookup_join(
        enriched, known_failures, ["failure_id"], spread_by="message_id"
    )
    validation_result = (
        F.when(~_has_any_message_field(), "no_fields")
        .when(F.col("event_time").isNull(), "no_time")
        .when(~all_not_null(*DEFECT_LOCATION_COLUMNS), "missing_field")
        .when(F.col("max_x").isNull(), "unknown_machine")
        .when(F.col("known_failure").isNull(), "unknown_failure")
        .when(~is_on_grid(), "off_grid")
        .otherwise("ok")
    )
    return enriched.select(*reports.columns, validation_result.alias("verdict"))


def _has_any_message_field() -> Column:
    return F.coalesce(*wire.MESSAGE_FIELDS.values()).isNotNull()
