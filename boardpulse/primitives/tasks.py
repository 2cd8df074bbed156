"""Helpers for running NumPy code in Spark tasks, vectorized across many small groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

import boardpulse

_CHUNK_ROWS = 100_000

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with this package pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(boardpulse)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a vectorized Arrow UDF, with this package pickled by value as in ``map_batches``."""
    cloudpickle.register_pickle_by_value(boardpulse)
    return F.arrow_udf(func, return_type)


def extend_schema(df: DataFrame, *column_names: str) -> StructType:
    """Return the schema of ``df`` with a long column appended for each name."""
    return StructType(
        [*df.schema.fields, *(StructField(name, LongType()) for name in column_names)]
    )


def map_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func(table, group_ids)`` to sorted chunks of complete groups, with a zero-based group ID per row.

    Unlike ``applyInPandas``, this makes one Python call per chunk rather than per group. Grouping
    columns must be non-null integers, and the caller must keep every group's size bounded.
    """
    sort_keys = [(name, "ascending") for name in (*group_by, *order_by)]

    def process_partition(batches: Batches) -> Batches:
        for chunk in rebatch_by_group(batches, ["group_hash"]):
            table = chunk.drop_columns("group_hash").combine_chunks().sort_by(sort_keys)
            yield from func(
                table, np.cumsum(group_start_mask(table, group_by)) - 1
            ).to_batches()

    # Spark sorts one numeric column about 10x faster than several, so sort by hash here and fully in Arrow.
    partitioned = df.repartition(*group_by).withColumn(
        "group_hash", F.xxhash64(*group_by)
    )
    return map_batches(
        partitioned.sortWithinPartitions("group_hash"), process_partition, schema
    )


def rebatch_by_group(
    batches: Batches, group_by: Sequence[str], chunk_rows: int = _CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables of about ``chunk_rows`` rows without splitting any group."""
    pending = []
    pending_rows = 0
    flush_threshold = chunk_rows
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= flush_threshold:
            table = pa.Table.from_batches(pending)
            last_group_start = np.flatnonzero(group_start_mask(table, group_by))[-1]
            if last_group_start:
                yield table.slice(0, last_group_start)
            pending = table.slice(last_group_start).to_batches()
            pending_rows = pending_rows - last_group_start
            flush_threshold = max(chunk_rows, 2 * pending_rows)
    if pending_rows:
        yield pa.Table.from_batches(pending)


def group_start_mask(
    table: pa.Table | pa.RecordBatch, group_by: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask marking the first row of each group in a sorted table."""
    is_start = np.arange(table.num_rows) == 0
    for name in group_by:
        values = np.asarray(table[name])
        is_start[1:] |= values[1:] != values[:-1]
    return is_start
