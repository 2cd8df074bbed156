"""Salted joins of group aggregates back to skewed rows, where one key may hold a third of the table.

Each row has a ``salt``. The aggregation also collects each group's distinct salts, and the aggregate
row is replicated once per salt. A hot key is spread over about a thousand tasks, a single-row group
needs only one copy, and nothing is broadcast or collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.workspace import materialize

NUM_SALTS = 1024


def salt_column(*columns: Column | str) -> Column:
    return F.pmod(F.hash(*columns), NUM_SALTS).alias("salt")


def collect_salts() -> Column:
    """Return an aggregate expression that collects a group's distinct salts as ``salts``."""
    return F.collect_set("salt").alias("salts")


def add_row_id_and_salt(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_no`` and derive ``salt`` from it, so even duplicates are distributed."""
    return materialize(
        df.withColumn("row_no", F.monotonically_increasing_id())
    ).withColumn("salt", salt_column("row_no"))


def salted_join(
    salted_df: DataFrame, aggregates_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``salted_df`` to ``aggregates_df``, which has one row per join key with that key's ``salts``."""
    replicated_df = aggregates_df.withColumn("salt", F.explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [join_key, "salt"], how)
