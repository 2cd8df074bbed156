"""Web archives: WARC files with deduplicated payloads, and an index for random access to pages."""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardpulse.functions.numbers import floor_div
from boardpulse.llm.capture_index import CaptureIndex, url_key
from boardpulse.llm.skew import salted_join, salt_column, collect_salts
from boardpulse.llm.storage import GzipMemberReader, GzipMemberWriter
from boardpulse.llm.warc_records import RESPONSE, REVISIT, Capture, Record
from boardpulse.primitives.tasks import Batches, map_batches
from boardpulse.session import task_count
from boardpulse.sources.files import Folder
from boardpulse.workspace import materialize

_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_WRITTEN_RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "shared_digest": pa.string(),
        "record_type": pa.string(),
        "place": _LOCATION_TYPE,
    }
)
_INDEX_ENTRY_SCHEMA = from_arrow_schema(
    pa.schema({"place": _LOCATION_TYPE, "payload_place": _LOCATION_TYPE})
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# Reads are partitioned by byte range within a file, and pages are emitted in batches of a few megabytes.
_RANGE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive in a folder shared by all executors. PyArrow must also support its file system."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The archive must not already exist.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
        a response and the others are revisits of it. Null ids sort last, ties are broken by URL, and duplicates
        of the response's row are also responses. Null html becomes an empty payload. Spaces and control characters
        in URLs are percent-encoded, and null URLs stay null. Payloads are never truncated, other columns are
        ignored regardless of name, and empty input produces an empty archive.

        Only files referenced by the index belong to the archive, so orphan files from failed attempts are harmless.
        """
        if self.index.exists():
            raise FileExistsError(f"{self.folder} holds an archive already")
        folder = self._records
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(batches: Batches) -> Batches:
            slices = (
                batch[start : start + 64]
                for batch in batches
                for start in range(0, len(batch), 64)
            )
            rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
            written = _write_records(rows, folder, date, file_bytes)
            while chunk := list(itertools.islice(written, 4096)):
                yield pa.RecordBatch.from_pylist(chunk, _WRITTEN_RECORD_SCHEMA)

        captures = _with_originals(pages, min_revisit_bytes)
        written = materialize(
            map_batches(
                captures, write_files, from_arrow_schema(_WRITTEN_RECORD_SCHEMA)
            )
        )
        self.index.write(materialize(_build_index_entries(written)), block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return all captures of each ``url``, ignoring scheme and fragment. Repeated URLs are deduplicated.

        Rows contain ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id) and the
        full ``payload``, which for a revisit is read from its response.
        """
        return self._read(
            self.index.lookup(urls.select(url_key(F.col("url")).alias("key")))
        )

    def fetch_sites(self, hosts: DataFrame) -> DataFrame:
        """Like ``fetch``, but for all pages of each ``host`` and its subdomains."""
        host_key = F.substring_index(url_key(F.concat(F.lit("://"), "host")), ")", 1)
        prefixes = F.explode(
            F.array(*(F.concat(host_key, F.lit(delimiter)) for delimiter in "),:"))
        )
        return self._read(
            self.index.lookup(
                hosts.dropna(subset="host").select(prefixes.alias("key")), prefix=True
            )
        )

    @property
    def _records(self) -> str:
        return Folder(self.spark, f"{self.folder}/records").uri

    def _read(self, index_lines: DataFrame) -> DataFrame:
        folder = self._records

        def read_records(batches: Batches) -> Batches:
            pages, buffered_bytes = [], 0
            with GzipMemberReader(folder) as record_reader, GzipMemberReader(
                folder
            ) as response_reader:
                for entry in (
                    entry for batch in batches for entry in batch.to_pylist()
                ):
                    pages.append(_read_page(entry, record_reader, response_reader))
                    buffered_bytes += (
                        len(pages[-1]["payload"]) + entry["place"]["length"]
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                        pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)

        entries = index_lines.select(
            F.inline(F.array(F.from_json("entry", _INDEX_ENTRY_SCHEMA)))
        )
        partitioned = entries.repartition(
            task_count(self.spark),
            "place.file",
            floor_div("place.offset", _RANGE_BYTES),
        )
        return map_batches(
            partitioned.sortWithinPartitions("place"),
            read_records,
            from_arrow_schema(_PAGE_SCHEMA),
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and, for duplicate payloads, the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    rows = rows.select(
        "*", F.sha2("payload", 256).alias("digest"), salt_column("page_id", "url")
    )
    original = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    duplicates = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original.alias("original"), F.count("*").alias("copies"), collect_salts())
        .where("copies > 1")
    )
    return salted_join(rows, duplicates, "digest").select(
        "page_id", "url", "payload", "digest", "original"
    )


def _write_records(
    rows: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_row in rows:
        with GzipMemberWriter(folder, f"{uuid.uuid4().hex}.warc.gz") as writer:
            writer.append(Record.file_info(writer.name, date).to_bytes())
            for row in itertools.chain([first_row], rows):
                capture, canonical = (
                    Capture(row["page_id"], row["url"], row["digest"]),
                    row["original"],
                )
                original = (
                    Capture(canonical["page_id"], canonical["url"], row["digest"])
                    if canonical
                    else capture
                )
                record = Record.of_page(
                    capture,
                    row["payload"],
                    date,
                    None if original == capture else original,
                )
                yield {
                    "url": row["url"],
                    "shared_digest": row["digest"] if canonical else None,
                    "record_type": record.kind,
                    "place": (writer.name, *writer.append(record.to_bytes())),
                }
                if writer.size >= file_bytes:
                    break


def _build_index_entries(written: DataFrame) -> DataFrame:
    """Build the index entries. A revisit's entry includes its response's location to avoid a second lookup."""
    salted = written.withColumn("salt", salt_column("place"))
    response = F.min(F.when(F.col("record_type") == RESPONSE, F.col("place")))
    by_digest = salted.dropna(subset="shared_digest").groupBy("shared_digest")
    resolved = salted_join(
        salted,
        by_digest.agg(response.alias("response"), collect_salts()),
        "shared_digest",
    )
    entry = F.struct(
        "place",
        F.when(F.col("record_type") == REVISIT, F.col("response")).alias(
            "payload_place"
        ),
    )
    return resolved.select(
        url_key(F.col("url")).alias("key"), F.to_json(entry).alias("entry")
    )


def _read_page(
    entry: dict, record_reader: GzipMemberReader, response_reader: GzipMemberReader
) -> dict:
    record = response = Record.parse(record_reader.read(*entry["place"].values()))
    if record.kind == REVISIT:
        response = Record.parse(response_reader.read(*entry["payload_place"].values()))
        if response.fields["WARC-Record-ID"] != record.fields["WARC-Refers-To"]:
            raise ValueError(
                f"the index gives the wrong response for the revisit of {record.url}"
            )
    return {
        "page_id": record.page_id,
        "url": record.url,
        "record_type": record.kind,
        "refers_to": response.page_id if record.kind == REVISIT else None,
        "payload": response.payload,
    }
