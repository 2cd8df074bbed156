"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from boardpulse.session import temporary_settings


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system that Spark resolves the path to."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def contains(self, pattern: str) -> bool:
        """Return whether any entry's name matches a glob pattern."""
        return bool(self._files.globStatus(self._to_path(self._path, pattern)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to make one JVM call instead of several per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def create(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._files.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._to_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def try_read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it is missing or being overwritten."""
        try:
            return self.read_text(name) if self.has(name) else ""
        except Py4JJavaError:
            return ""

    def overwrite_text(self, name: str, text: str) -> None:
        """Write a small file non-atomically. Readers may see partial content during the write or after a crash."""
        with closing(
            self._files.create(self._to_path(self._path, name), True)
        ) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        self.overwrite_text(f"{name}.pending", text)
        if not self._files.rename(
            self._to_path(self._path, f"{name}.pending"),
            self._to_path(self._path, name),
        ):
            raise OSError(f"could not write {name} in {self._path.toString()}")

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._to_path(target)):
            raise OSError(f"could not move {self._path.toString()} to {target}")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first; ``path`` may also be a single file."""
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so convert the file name to a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable AQE to size shuffle partitions by bytes, even in stateful streams, which disable it."""
    return temporary_settings(spark, {"spark.sql.adaptive.enabled": "true"})


@contextmanager
def balanced_writer(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer that rebalances rows to avoid small files and splits skewed partitions across tasks."""
    # Each file has a fixed overhead, so even a small write to many partitions benefits from full parallelism.
    settings = (
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
        if partition_by
        else {}
    )
    with adaptive_execution(rows.sparkSession), temporary_settings(
        rows.sparkSession, settings
    ):
        rebalanced = rows.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
        yield rebalanced.write.partitionBy(*partition_by)
