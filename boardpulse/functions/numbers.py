"""Integer arithmetic that stays exact at any table size."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single typed literal from a list or dict. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def floor_div(value: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity without floating-point conversion."""
    value = as_column(value)
    divisor = as_column(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast to ``decimal(38,0)``, for products of counts that would overflow 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def deterministic_randint(upper_bound: ColumnOrName | int, *keys: Column) -> Column:
    """Hash ``keys`` to a uniform integer in ``[0, upper_bound)``, so retries produce the same value."""
    return F.pmod(F.xxhash64(*keys), as_column(upper_bound))


def most_frequent(value: ColumnOrName, count: ColumnOrName = "cnt") -> Column:
    """Return the ``value`` with the highest ``count`` in a group, breaking ties by lowest value."""
    return F.min(
        F.struct((-as_column(count)).alias("rank"), as_column(value).alias("value"))
    )["value"]


def sum_if(condition: Column, count: ColumnOrName = "cnt") -> Column:
    """Sum ``count`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(count)).otherwise(0))
