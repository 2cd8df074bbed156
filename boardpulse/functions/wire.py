"""Serialization and parsing for the two report formats: JSON messages and CSV archive lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.functions.numbers import ColumnOrName, as_column

# Message and archive fields, in serialization order, mapped to their report columns.
MESSAGE_FIELDS = {
    "machine": "machine_id",
    "failure": "failure_id",
    "posx": "pos_x",
    "posy": "pos_y",
    "timestamp": "epoch_s",
}
ARCHIVE_FIELDS = {"parsed_timestamp": "event_time", **MESSAGE_FIELDS}
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_LAST_SECOND_OF_9999 = 253_402_300_799
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a complete message in the exact published format, with numbers short enough not to overflow.
_CANONICAL_MESSAGE_PATTERN = (
    r"^\{"
    + ",".join(f'"{field}":-?+(?!0[0-9])[0-9]{{1,18}}+' for field in MESSAGE_FIELDS)
    + r"\}\z"
)
_ARCHIVE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)
_ARCHIVE_INTEGER_PATTERN = r"^-?[0-9]+\z"


def event_time(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1970 to 9999."""
    epoch_s = as_column(epoch_s)
    return F.timestamp_seconds(
        F.when(epoch_s.between(0, _LAST_SECOND_OF_9999), epoch_s)
    )


def parse_payload_objects(payload_col: str) -> Column:
    """Parse a payload into an array of JSON objects followed by a sentinel, or null if it is malformed.

    Spark stops parsing after the first JSON value. Wrapping the payload in an array forces it to read
    the whole input, so trailing bytes and concatenated messages aren't accepted as a single report. The
    sentinel contains the payload's hash, so a payload that closes the array early can't spoof it.
    """
    fields_ddl = ", ".join(f"{field}: long" for field in MESSAGE_FIELDS)
    text = F.col(payload_col).cast("string")
    payload_hash = F.xxhash64(payload_col)
    json_array = F.concat(
        F.lit("["),
        F.try_validate_utf8(text),
        F.lit(',{"machine":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON)
    fast_path = F.array(
        _extract_canonical_fields(payload_col),
        F.struct(*(payload_hash.alias(field) for field in MESSAGE_FIELDS)),
    )
    return F.when(text.rlike(_CANONICAL_MESSAGE_PATTERN), fast_path).otherwise(parsed)


def _extract_canonical_fields(payload_col: str) -> Column:
    """Extract fields by substring to avoid JSON parser overhead, since nearly all messages are canonical."""
    members = f"substring_index(string(`{payload_col}`), '}}', 1)"
    field_exprs = (
        f"bigint(substring_index(substring_index({members}, ',', {position}), ':', -1)) AS `{field}`"
        for position, field in enumerate(MESSAGE_FIELDS, 1)
    )
    return F.expr(f"struct({', '.join(field_exprs)})")


def extract_single_object(objects: Column, payload_col: str) -> Column:
    """Return the object from ``parse_payload_objects``, or null unless exactly one precedes a valid sentinel."""
    return F.when(
        (F.size(objects) == 2)
        & (F.get(objects, 1)["machine"] == F.xxhash64(payload_col)),
        F.get(objects, 0),
    )


def encode_message() -> Column:
    """Serialize the report columns as a compact JSON message, omitting null fields."""
    fields = F.struct(
        *(F.col(column).alias(field) for field, column in MESSAGE_FIELDS.items())
    )
    return F.to_json(fields, {"ignoreNullFields": "true"}).alias("message")


def parse_archive_fields(fields: Column) -> Column:
    """Parse archive fields into a struct of ``well_formed`` and the report columns. Malformed values become null."""
    columns = [(F.size(fields) == len(ARCHIVE_FIELDS)).alias("well_formed")]
    for position, name in enumerate(ARCHIVE_FIELDS.values()):
        pattern, data_type = (
            (_ARCHIVE_TIME_PATTERN, "timestamp_ltz")
            if name == "event_time"
            else (_ARCHIVE_INTEGER_PATTERN, "long")
        )
        text = F.get(fields, position)
        columns.append(
            F.when(text.rlike(pattern), text.try_cast(data_type)).alias(name)
        )
    return F.struct(*columns)
