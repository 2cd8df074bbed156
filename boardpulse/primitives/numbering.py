"""Running totals and consecutive row numbers without a single-partition sort."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import ColumnOrName, typed_literal
from boardpulse.primitives.aggregates import count_by
from boardpulse.workspace import materialize

_BUCKETS = 16_384
_ROWS_PER_BUCKET = 2000


def with_running_totals(
    rows: DataFrame, order_by: Sequence[ColumnOrName], **values: Column
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named expression in ``values``.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently and offset by the
    total of the preceding partitions. Ties stay in one partition, so ``order_by`` must end in a
    high-cardinality column. Values must not be null.
    """
    # Range boundaries are sampled, so materialize to fix them before anything depends on them.
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    sums = partitioned.groupBy("range_no").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums_by_range = {row["range_no"]: row for row in sums.collect()}
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        totals = (
            sums_by_range[i][name] if i in sums_by_range else 0
            for i in range(max(sums_by_range, default=0))
        )
        offsets = typed_literal(
            list(itertools.accumulate(totals, initial=0)),
            f"array<{dict(sums.dtypes)[name]}>",
        )
        return F.get(offsets, "range_no") + F.sum(values[name]).over(running_window)

    return partitioned.withColumns(
        {name: build_running_total(name) for name in values}
    ).drop("range_no")


def with_dense_index(
    rows: DataFrame, unique_key: str, index_col: str = "index"
) -> DataFrame:
    """Add a consecutive, zero-based row index.

    Rows are ranked within hash buckets and offset by the row count of the preceding buckets. The index
    depends only on the set of keys, not on row order, partitioning or task retries.
    """
    bucket_counts = count_by(
        rows, F.pmod(F.hash(unique_key), _BUCKETS).alias("bucket")
    ).collect()
    num_buckets = min(
        1 << (sum(cnt for _, cnt in bucket_counts) // _ROWS_PER_BUCKET).bit_length(),
        _BUCKETS,
    )
    bucket_sizes = [0] * num_buckets
    for bucket_id, cnt in bucket_counts:
        bucket_sizes[bucket_id % num_buckets] += cnt
    bucket = F.pmod(F.hash(unique_key), num_buckets)
    offsets = list(itertools.accumulate(bucket_sizes, initial=0))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(unique_key))
    return rows.withColumn(
        index_col, F.get(typed_literal(offsets, "array<long>"), bucket) + row_number - 1
    )
