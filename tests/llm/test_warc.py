import gzip
import hashlib
from pathlib import Path

import pytest

from boardpulse.llm import queries
from boardpulse.llm.capture_index import Extent, search_shard
from boardpulse.llm.storage import GzipMemberReader
from boardpulse.llm.warc import WebArchive
from boardpulse.llm.warc_records import Capture, Record
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. This payload mimics the end of one WARC record and the start of the next.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
ROWS = [
    *(
        (
            page_id,
            f"https://www.site{page_id % 7}.example/{page_id}",
            f"<p>{page_id}</p>" * 20,
        )
        for page_id in range(100, 300)
    ),
    *((page_id, "https://hot.example/", "\u00e9" * 50) for page_id in range(300, 400)),
    (None, "https://hot.example/unnamed", "\u00e9" * 50),
    (1, "https://site1.example:8080/a", "x" * 99),
    (2, "https://site10.example/b", "x" * 99),
    (3, None, None),
    (4, "", ""),
    (5, "no-scheme", EMBEDDED_WARC_HEADER),
    (6, "https://long.example/" + "p" * 5000, "long page " * 600_000),
    (7, "https://long.example/" + "p" * 5001, "y" * 100),
    (7, "https://long.example/" + "p" * 5001, "y" * 100),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WebArchive:
    archive = WebArchive(spark, tmp_path_factory.mktemp("archive").as_uri())
    pages = table(
        spark, [*ROWS, (8, "http://odd.example/a b\r\nX: y", "z")], PAGE_SCHEMA
    )
    archive.write(pages, file_bytes=5000, block_lines=4)
    return archive


def get_local_folder(archive: WebArchive) -> Path:
    return Path(archive.folder.removeprefix("file://"))


def test_pages_round_trip_and_duplicates_become_revisits_of_lowest_id(spark, archive):
    expected = []
    for page_id, url, html in ROWS:
        is_revisit = html == "\u00e9" * 50 and page_id != 300
        expected.append(
            (
                page_id,
                url,
                *(("revisit", 300) if is_revisit else ("response", None)),
                (html or "").encode(),
            )
        )
    assert collect_sorted_rows(
        archive.fetch(table(spark, ROWS, PAGE_SCHEMA))
    ) == sort_rows(expected)


def test_lookups_return_only_requested_urls_and_hosts(spark, archive):
    urls = [
        "http://WWW.site3.example/101#top",
        "https://absent.example/",
        "http://odd.example/a b\r\nX: y",
    ]
    result = archive.fetch(table(spark, [(url,) for url in urls], "url string")).select(
        "page_id", "url"
    )
    assert collect_sorted_rows(result) == [
        (8, "http://odd.example/a%20b%0D%0AX:%20y"),
        (101, "https://www.site3.example/101"),
    ]
    hosts = table(
        spark, [("site1.example",), ("www.site1.example",), (None,)], "host string"
    )
    assert collect_sorted_rows(archive.fetch_sites(hosts).select("page_id")) == [
        (1,),
        *((page_id,) for page_id in range(106, 300, 7)),
    ]


def test_lookup_reads_only_block_index_and_one_block(spark, archive, monkeypatch):
    shards = sorted(
        Extent(*row)
        for row in spark.read.parquet(
            f"{archive.index.folder}/shards.parquet"
        ).collect()
    )
    key = "example,site3,www)/101"
    read_calls = []
    original_read = GzipMemberReader.read
    monkeypatch.setattr(
        GzipMemberReader,
        "read",
        lambda reader, *args: read_calls.append(args) or original_read(reader, *args),
    )
    (shard,) = (shard for shard in shards if shard.first_key <= key <= shard.last_key)
    assert [
        matched_key
        for matched_key, _ in search_shard(archive.index.folder, shard, [key])
    ] == [key]
    assert [name.partition(".")[2] for name, _, _ in read_calls] == ["idx.gz", "cdx.gz"]


def test_files_are_standard_gzip_with_deduplicated_payloads(archive):
    files = [
        gzip.decompress(path.read_bytes())
        for path in get_local_folder(archive).glob("records/*.warc.gz")
    ]
    assert len(files) > 10 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for data in files
    )
    archive_bytes = b"".join(files)
    shared_payload = ("\u00e9" * 50).encode()
    assert archive_bytes.count(shared_payload) == 1
    assert (
        archive_bytes.count(hashlib.sha256(shared_payload).hexdigest().encode()) == 101
    )
    for path in get_local_folder(archive).glob("index/*.cdx.gz"):
        keys = [
            line.split(b" ")[0]
            for line in gzip.decompress(path.read_bytes()).splitlines()
        ]
        assert keys == sorted(keys)


def test_parse_rejects_truncated_record():
    record_bytes = Record.of_page(
        Capture(1, "http://a/", "0" * 64), b"payload", "2024-01-01T00:00:00Z"
    ).to_bytes()
    assert Record.parse(record_bytes).payload == b"payload"
    with pytest.raises(ValueError, match="not a whole"):
        Record.parse(record_bytes[:-1])


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_archive = WebArchive(spark, str(tmp_path))
    empty_archive.write(table(spark, [], PAGE_SCHEMA))
    assert empty_archive.fetch(table(spark, ROWS[:1], PAGE_SCHEMA)).count() == 0
    with pytest.raises(FileExistsError):
        empty_archive.write(table(spark, ROWS[:1], PAGE_SCHEMA))


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.archive_round_trip(spark, medium_data),
        queries.ARCHIVE_ROUND_TRIP_SQL,
        medium_data,
    )
