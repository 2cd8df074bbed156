"""Grouped counts and global aggregates over those counts."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import ColumnOrName


def all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows per key combination as ``cnt``, excluding rows with any null key.

    This is the first step of most analyses: partial aggregation runs before the shuffle, so a hot
    key shuffles only one row per task.
    """
    keys_df = df.select(*keys)
    return (
        keys_df.filter(all_not_null(*keys_df.columns))
        .groupBy(*keys_df.columns)
        .agg(F.count("*").alias("cnt"))
    )


def global_aggregates(counts: DataFrame, **agg_exprs: Column) -> Column:
    """Return a struct of aggregates over all of ``counts``, including ``total``, the sum of ``cnt``.

    The result is a scalar subquery that can be used with any DataFrame. Because it also reads ``cnt``,
    Spark reuses the shuffle that ``counts`` already needs instead of rescanning the input.
    """
    fields = [
        expr.alias(name) for name, expr in {"total": F.sum("cnt"), **agg_exprs}.items()
    ]
    return counts.agg(F.struct(*fields)).scalar()


def global_bounds(counts: DataFrame, column: ColumnOrName) -> Column:
    """Return ``global_aggregates`` with the column's minimum as ``first`` and maximum as ``last``."""
    return global_aggregates(counts, first=F.min(column), last=F.max(column))


def fill_with_zeros(
    counts: DataFrame, key: str, index: str, min_index: Column, max_index: Column
) -> DataFrame:
    """Zero-fill counts so each key has a row for every integer ``index`` from ``min_index`` to ``max_index``."""
    window = Window.partitionBy(key).orderBy(index)
    ranges = counts.withColumns(
        {
            "start": F.when(F.lag(index).over(window).isNull(), min_index).otherwise(
                F.col(index)
            ),
            "end": F.coalesce(F.lead(index).over(window) - 1, max_index),
        }
    )
    filled = ranges.withColumn("filled", F.explode(F.sequence("start", "end")))
    cnt = F.when(F.col("filled") == F.col(index), F.col("cnt")).otherwise(0)
    return filled.select(key, F.col("filled").alias(index), cnt.alias("cnt"))
