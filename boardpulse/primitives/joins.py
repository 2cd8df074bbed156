"""Lookup joins that handle heavily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_THRESHOLD_BYTES = 32 << 20

_HOT_KEY_FRACTION = 0.001
_HOT_KEY_SALTS = 512
_STREAM_SALTS = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join a batch or streaming ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise the
    join is salted: rows with a hot key are distributed across tasks by hashing the id column
    ``spread_by``, and only the lookup rows for hot keys are replicated for each salt.
    """
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    num_salts = _salts_per_key(df, join_keys)
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Estimate the size of ``df`` once and return a join hint for tables of that size: ``F.broadcast`` or a no-op."""
    return (
        F.broadcast
        if estimate_size_bytes(df) <= broadcast_bytes
        else lambda table: table
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of scalar and struct columns: 8 bytes per value, plus string and binary lengths."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct(*df.columns), df.schema))).first()[
            0
        ]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)) + 8
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError("catalogs with lists or maps can't be measured")
    return F.lit(8)


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    if df.isStreaming:
        # A stream's hot keys can't be known in advance, so use a small salt count for every key.
        return F.lit(_STREAM_SALTS)
    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    return F.when(key_hash.isin(hot_key_hashes), _HOT_KEY_SALTS).otherwise(1)
