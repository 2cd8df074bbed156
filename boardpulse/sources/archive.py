"""The raw archive: headerless six-column CSV files with one line per decoded message."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardpulse.functions.wire import ARCHIVE_FIELDS, ARCHIVE_TIME_FORMAT
from boardpulse.operators.messages import parse_archived_reports
from boardpulse.sources.files import Folder, balanced_writer

# A malformed line in a table may contain a newline. Restored files escape it so that the line round-trips.
_ESCAPES = {"%": "%25", "\n": "%0A"}


@dataclass(frozen=True)
class Archive:
    """A folder of archive files."""

    spark: SparkSession
    path: str

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        """Return an exactly-once CSV writer for a stream of decoded reports."""
        df = reports.select(
            *(F.col(column).alias(field) for field, column in ARCHIVE_FIELDS.items())
        )
        return df.writeStream.format("csv").options(
            path=self.path,
            header=False,
            timestampFormat=ARCHIVE_TIME_FORMAT,
            timeZone="UTC",
            lineSep="\n",
        )

    def lines(self) -> DataFrame:
        """Read every ``csv_line`` with its ``file_name``.

        Files are read as text and parsed afterwards, because the CSV reader drops empty lines and
        can't distinguish a wrong field count from an invalid field.
        """
        reader = self.spark.read.option("lineSep", "\n")
        if Folder(self.spark, self.path).contains("file_name=*"):
            df = reader.schema("value string, file_name string").text(self.path)
            for character, escape in reversed(_ESCAPES.items()):
                df = df.withColumn(
                    "value", F.replace("value", F.lit(escape), F.lit(character))
                )
        else:
            df = reader.text(self.path).withColumn(
                "file_name", F.col("_metadata.file_name")
            )
        return df.select("file_name", F.col("value").alias("csv_line"))

    def reports(self) -> DataFrame:
        """Parse the well-formed lines into typed reports."""
        return parse_archived_reports(self.lines())

    def restore(self, lines: DataFrame) -> "Archive":
        """Write a table of archive lines to this folder, which must not already exist.

        Each original file becomes a partition directory, so very large files are written and read in parallel.
        """
        for character, escape in _ESCAPES.items():
            lines = lines.withColumn(
                "csv_line", F.replace("csv_line", F.lit(character), F.lit(escape))
            )
        with balanced_writer(
            lines.select("file_name", "csv_line"), ["file_name"]
        ) as writer:
            writer.text(self.path, lineSep="\n")
        return self
