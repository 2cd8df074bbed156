"""Parquet tables with atomic upsert, append and replace operations.

Overwriting plain Parquet is not atomic, so a crash mid-write loses data. Instead, every write goes
to a new ``revision=N`` folder and is committed by adding a manifest, which lists the few revisions
that make up the table at that point. Reads merge them, keeping the latest row per key. Write cost depends
only on the rows written, not on the table's size or age, and stored rows are never modified or deleted.
Each table supports only one writer at a time.
"""

import json
from collections.abc import Iterable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.schemas import TableLayout
from boardpulse.sources.constraints import enforce_constraints, check_key_conflicts
from boardpulse.sources.files import Folder, adaptive_execution, balanced_writer

# Streams write one revision per batch. This many revisions of one level are compacted into one of the next level.
_FOLD_AT = 32
_MANIFEST = "_manifest"
# Stores the number of the most recently started revision, to avoid listing the folders.
_LAST_BEGUN = "_last_begun"


class KeyedTable(Protocol):
    """Interface for a job's target table, either a stored Parquet table or a database table."""

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""

    def insert(self, rows: DataFrame) -> None:
        """Insert ``rows`` atomically. Nothing is written if any key already exists."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace those with existing keys. ``rows`` must have one row per key."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""


def create_empty_df(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in layout.types.items()
    ]
    return spark.range(1).select(*null_columns).limit(0)


class _Revision(NamedTuple):
    """A committed write, with its compaction level and its min and max partition folder names.

    A revision that replaced the whole table has no level and is never compacted automatically.
    """

    number: int
    level: int | None
    label: str
    first_partition: str
    last_partition: str


class StoredTable:
    """A Parquet table stored under ``path``. It reads as empty until the first write.

    A write is skipped if its optional ``label`` matches that of the previous write.
    Streams label writes by batch, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._root = Folder(spark, self.path)

    def exists(self) -> bool:
        return bool(self._live())

    def has_written(self, label: str) -> bool:
        return bool(label) and any(
            label == revision.label for revision in self._live()[-1:]
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key and partition columns are pushed down to the Parquet scan."""
        return self._rows_of(self._live())

    def read_partitions(self, values: DataFrame) -> DataFrame:
        """Return the current rows of the partitions in single-column ``values``. All other partitions are pruned."""
        if not (live_revisions := self._live()):
            return create_empty_df(self.spark, self.layout)
        (partition_column,) = self.layout.partition_by
        partition_names = [
            f"{partition_column}={value}" for (value,) in values.distinct().collect()
        ]
        folders = (
            f"{_revision_folder(revision.number)}/{name}"
            for revision in live_revisions
            for name in partition_names
            if revision.first_partition <= name <= revision.last_partition
        )
        return self._rows_in(
            filter(self._root.has, folders), merge=len(live_revisions) > 1
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        if not self.has_written(label):
            self._write(rows, label, kept=[], level=None)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` atomically."""
        if self.has_written(label):
            return
        if self.layout.insert_only:
            check_key_conflicts(rows, self.read(), self.layout)
        revisions = self._write(rows, label, kept=self._live(), level=0)
        while (
            len(revisions) >= _FOLD_AT
            and revisions[-_FOLD_AT].level == revisions[-1].level
        ):
            revisions = self._write(
                self._rows_of(revisions[-_FOLD_AT:]),
                label,
                revisions[:-_FOLD_AT],
                revisions[-1].level + 1,
            )

    def insert(self, rows: DataFrame) -> None:
        """Insert ``rows`` atomically. Nothing is written if any key already exists."""
        if not self.layout.insert_only:
            raise ValueError(
                "only an insert-only table checks new keys against stored ones"
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows with new keys and replace those with existing keys. ``rows`` must have one row per key."""
        if not self.layout.updatable:
            raise ValueError(
                "the rows of this table can only be added to or replaced as a whole"
            )
        self.append(rows, label)

    def compact(self) -> None:
        """Compact all revisions into one, so that reads list fewer files and need no merge."""
        live_revisions = self._live()
        self._write(
            self._rows_of(live_revisions),
            live_revisions[-1].label if live_revisions else "",
            kept=[],
            level=None,
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned revisions, for a retention policy to delete."""
        live_numbers = {revision.number for revision in self._live()}
        unused = (
            number
            for number in self._listed()
            if number < max(live_numbers, default=0) and number not in live_numbers
        )
        return [f"{self.path}/{_revision_folder(number)}" for number in unused]

    def _rows_of(self, revisions: list[_Revision]) -> DataFrame:
        return self._rows_in(
            (_revision_folder(revision.number) for revision in revisions),
            merge=len(revisions) > 1,
        )

    def _rows_in(self, folders: Iterable[str], merge: bool) -> DataFrame:
        layout = self.layout
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, layout)
        rows = (
            self.spark.read.schema(f"{layout.schema}, revision long")
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if merge and layout.updatable:
            values = F.struct(
                *(name for name in layout.columns if name not in layout.keys)
            )
            latest_values = F.max_by(values, F.struct(*layout.precedence, "revision"))
            rows = (
                rows.groupBy(*layout.keys)
                .agg(latest_values.alias("newest"))
                .select(*layout.keys, "newest.*")
            )
        return rows.select(*layout.columns)

    def _write(
        self, rows: DataFrame, label: str, kept: list[_Revision], level: int | None
    ) -> list[_Revision]:
        """Commit ``rows`` as a new revision on top of the ``kept`` revisions, and return all live revisions."""
        layout = self.layout
        number = self._last_begun() + 1
        self._root.overwrite_text(_LAST_BEGUN, f"{number}\n")
        path = f"{self.path}/{_revision_folder(number)}"
        rows = rows.select(
            *(F.col(name).cast(data_type) for name, data_type in layout.types.items())
        )
        if layout.required:
            with adaptive_execution(rows.sparkSession):
                enforce_constraints(rows, layout).write.partitionBy(
                    *layout.partition_by
                ).parquet(path)
        elif layout.keys or layout.partition_by:
            # Sorting by key lets lookups skip most files using Parquet min/max statistics.
            with balanced_writer(rows, layout.partition_by, layout.keys) as writer:
                writer.parquet(path)
        else:
            rows.write.parquet(path)
        partitions = (
            [name for name in Folder(self.spark, path).names() if "=" in name]
            if layout.partition_by
            else []
        )
        revisions = [
            *kept,
            _Revision(
                number,
                level,
                label,
                min(partitions, default=""),
                max(partitions, default=""),
            ),
        ]
        self._root.publish_text(
            f"{_revision_folder(number)}/{_MANIFEST}", json.dumps(revisions)
        )
        return revisions

    def _live(self) -> list[_Revision]:
        for number in range(self._last_begun(), 0, -1):
            if self._root.has(
                manifest_path := f"{_revision_folder(number)}/{_MANIFEST}"
            ):
                return [
                    _Revision(*entry)
                    for entry in json.loads(self._root.read_text(manifest_path))
                ]
        return []

    def _last_begun(self) -> int:
        marker_text = self._root.try_read_text(_LAST_BEGUN)
        return (
            int(marker_text)
            if marker_text.endswith("\n")
            else max(self._listed(), default=0)
        )

    def _listed(self) -> list[int]:
        """Return the sorted numbers of all revision folders, committed or not."""
        names = self._root.names()
        return sorted(
            int(name.removeprefix("revision="))
            for name in names
            if name.startswith("revision=")
        )


def _revision_folder(number: int) -> str:
    return f"revision={number}"
