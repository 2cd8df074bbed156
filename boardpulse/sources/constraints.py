"""Primary key and not-null constraints for file-based tables, where no database enforces them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.primitives.aggregates import all_not_null
from boardpulse.schemas import TableLayout


def enforce_constraints(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return ``df`` sorted by key within partitions. Evaluating it fails on a duplicate key or null required value."""
    row_number = F.row_number().over(
        Window.partitionBy(*layout.keys).orderBy(*layout.keys)
    )
    error = F.when(~all_not_null(*layout.required), "lacks a required value").when(
        F.col("place") > 1, "repeats a key"
    )
    message = F.concat(
        F.lit("refused a row that "),
        error,
        F.lit(": "),
        F.to_json(F.struct(*layout.columns)),
    )
    return (
        df.withColumn("place", row_number)
        .filter(F.assert_true(error.isNull(), message).isNull())
        .drop("place")
    )


def filter_to_column_range(
    existing_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing_df`` to the min/max range of ``column`` in ``incoming_df``, enabling predicate pushdown."""
    # Collect timestamp bounds as epoch microseconds, which unlike strings don't depend on the time zone.
    is_timestamp = dict(incoming_df.dtypes)[column] == "timestamp"
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    bounds = (
        F.lit(bound).cast("long")
        for bound in incoming_df.agg(F.min(value), F.max(value)).first()
    )
    return existing_df.filter(
        F.col(column).between(
            *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
        )
    )


def check_key_conflicts(
    df: DataFrame, existing_df: DataFrame, layout: TableLayout
) -> None:
    """Raise ``ValueError`` if a key in ``df`` is already in ``existing_df``. The key must be one integer column."""
    (key,) = layout.keys
    if (
        conflict := filter_to_column_range(existing_df, df, key)
        .join(df, key, "left_semi")
        .select(key)
        .first()
    ):
        raise ValueError(f"refused a row that repeats a key: {conflict.asDict()}")
