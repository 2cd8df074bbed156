"""Corpus table readers and shared helpers for literal DataFrames, deduplication and sampling."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpulse.functions.numbers import typed_literal


@dataclass(frozen=True)
class Corpus:
    """A directory of tables stored as ``<name>.parquet`` files or subdirectories."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``source`` and any metadata columns."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from a plan literal, since ``createDataFrame`` would run Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Keep one arbitrary row per ``key``, nested in a ``document`` struct to avoid column name collisions."""
    keyed_df = documents.select(key.alias("key"), F.struct("*").alias("document"))
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    return keyed_df.withColumn("first", is_first).filter("first").drop("first")


def bounded_sample(
    df: DataFrame, max_rows: int, *key_cols: Column | str, total: int | None = None
) -> pa.Table:
    """Collect a deterministic sample of up to ``max_rows`` rows for model fitting, using a hash of ``key_cols``.

    The input is scanned twice unless its row count is passed as ``total``.
    """
    total = total or df.count()
    key_hash = F.xxhash64(*key_cols)
    return (
        df.filter(F.pmod(key_hash, max(total, 1)) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
        .toArrow()
    )
