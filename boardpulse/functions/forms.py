"""Parsers for user-entered form values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.functions.calendar import SHIFTS
from boardpulse.functions.numbers import ColumnOrName

UNKNOWN_BOARD_TYPE = "UNKNOWN"


def parse_leading_integer(text: ColumnOrName) -> Column:
    """Parse a string's leading integer: '3px', ' 3.7' and '+03' all return 3. Return null on 64-bit overflow."""
    return F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1).try_cast("long")


def parse_shift(text: ColumnOrName) -> Column:
    """Parse a shift number, returning null unless the trimmed string exactly matches a valid shift."""
    text = F.trim(text)
    return F.when(text.isin([str(shift) for shift in SHIFTS]), text.try_cast("long"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date, returning null unless the trimmed string is a valid ``yyyy-MM-dd`` date."""
    text = F.trim(text)
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def normalize_board_type(text: ColumnOrName = "board_type") -> Column:
    """Trim and uppercase a board type, defaulting to 'UNKNOWN' if it is null or empty."""
    cleaned = F.upper(F.trim(text))
    return (
        F.when(cleaned != "", cleaned).otherwise(UNKNOWN_BOARD_TYPE).alias("board_type")
    )
