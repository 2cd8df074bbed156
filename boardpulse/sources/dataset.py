"""Readers for a dataset: a folder containing the plant's tables as ``<name>.parquet`` files or folders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boardpulse import schemas
from boardpulse.sources.files import stream_parquet
from boardpulse.sources.topics import MessageFolder


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its declared schema."""

    spark: SparkSession
    folder: str

    def fault_parts(self) -> DataFrame:
        return self._read("fault_parts", schemas.FAULT_PARTS)

    def reports(self) -> DataFrame:
        """Read the report history, renaming ``rated_at`` to ``event_time`` to match decoded reports."""
        return self.fault_parts().withColumnRenamed("rated_at", "event_time")

    def rechecks(self) -> DataFrame:
        """Read the reports from the second manual check, with the same schema as ``reports``."""
        return self._read("recheck_reports", schemas.FAULT_PARTS).withColumnRenamed(
            "rated_at", "event_time"
        )

    def messages(self) -> DataFrame:
        return self.topic().read()

    def topic(self) -> MessageFolder:
        """Expose the recorded messages as a topic, so streaming queries can read them in place."""
        return MessageFolder(self.spark, self._path("report_messages"))

    def archive_lines(self) -> DataFrame:
        return self._read("archive_lines", schemas.ARCHIVE_LINES)

    def submissions(self) -> DataFrame:
        return self._read("submissions", schemas.SUBMISSIONS)

    def machines(self) -> DataFrame:
        return self._read("machines", schemas.MACHINES)

    def failures(self) -> DataFrame:
        return self._read("failures", schemas.FAILURES)

    def statistics(self) -> DataFrame:
        return self._read("shift_statistics", schemas.SHIFT_STATISTICS)

    def requests(self) -> DataFrame:
        return self._read("statistic_requests", schemas.STATISTIC_REQUESTS)

    def sites(self) -> DataFrame:
        return self._read("sites", schemas.SITES)

    def runs(self) -> DataFrame:
        return self._read("production_runs", schemas.PRODUCTION_RUNS)

    def board_tests(self) -> DataFrame:
        return self._read("board_tests", schemas.BOARD_TESTS)

    def board_test_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self._path("board_tests"), schemas.BOARD_TESTS
        )

    def _path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
