"""A two-level index that maps URLs to web archive records.

The first level has one line per capture, stored in compressed blocks and sorted by a key that reverses
the host labels so that a site's pages are adjacent. The second level is a sparse block index with the
first and last key of each block. A lookup binary-searches the block index, reads only the byte ranges
of the matching blocks, and then binary-searches within them.

The index is range-partitioned into shards by key. Each shard has its own block index, so a task holds
only one in memory at a time, and only one metadata row per shard is sent to every task.
"""

import bisect
import itertools
import json
import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.storage import GzipMemberReader, GzipMemberWriter
from boardpulse.llm.text import let
from boardpulse.llm.urls import extract_host
from boardpulse.primitives.tasks import Batches, map_batches
from boardpulse.session import task_count
from boardpulse.sources.files import Folder

MAX_SHARDS = 20_000

# Longer keys are truncated and suffixed with a hash of the full key, keeping them unique and the block index small.
_MAX_KEY_CHARS = 256
_ROWS_PER_BATCH = 4096
_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


class Extent(NamedTuple):
    """The key range and byte range of a data block or of a shard's block index."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """Build a sort key: ``https://WWW.Example.org/a?b#c`` becomes ``org,example,www)/a?b``.

    The host part is empty if the URL has no host.
    """
    url = F.coalesce(F.make_valid_utf8(url), F.lit(""))
    host_port = F.substring_index(extract_host(url), "@", -1)
    host = F.regexp_replace(host_port, r":\d*\z", "")
    port = F.regexp_extract(host_port, r":\d+\z", 0)
    path_and_query = F.regexp_extract(url, r"(?s)(?:.*?://[^/?#]*)?([^#]*)", 1)
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        path_and_query,
    )
    for character in " \n\r":
        key = F.replace(key, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return let(key, _shorten_key)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder shared by all executors."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return Folder(self.spark, self._shard_list).exists()

    def write(self, entries: DataFrame, block_lines: int = 1000) -> None:
        """Build the index from ``key`` and single-line ``entry`` columns. The folder must not contain an index yet.

        Each task attempt writes uniquely named shard files that become visible only once listed in the
        manifest, so executor loss can't leave partial writes in the index.
        """
        folder = Folder(self.spark, self.folder).uri
        num_shards = min(task_count(self.spark), MAX_SHARDS)

        def write_shard(batches: Batches) -> Batches:
            lines = (
                line
                for batch in batches
                for line in zip(batch["key"].to_pylist(), batch["entry"].to_pylist())
            )
            if first_line := next(lines, None):
                shard = _write_shard(
                    folder, itertools.chain([first_line], lines), block_lines
                )
                yield pa.RecordBatch.from_pylist([shard._asdict()])

        partitioned = entries.select("key", "entry").repartitionByRange(
            num_shards, "key", "entry"
        )
        map_batches(
            partitioned.sortWithinPartitions("key", "entry"),
            write_shard,
            _EXTENT_SCHEMA,
        ).write.parquet(self._shard_list)

    def lookup(self, keys: DataFrame, prefix: bool = False) -> DataFrame:
        """Return the ``key`` and ``entry`` of each line matching ``keys`` exactly, or by prefix if ``prefix`` is set."""
        folder = Folder(self.spark, self.folder).uri
        shards = sorted(
            Extent(*row)
            for row in self.spark.read.schema(_EXTENT_SCHEMA)
            .parquet(self._shard_list)
            .collect()
        )

        def route_keys(batches: Batches) -> Batches:
            lookup_keys = (key for batch in batches for key in batch["key"].to_pylist())
            routes = (
                (shard_id, key)
                for key in lookup_keys
                for shard_id in _find_covering_ranges(shards, key, prefix)
            )
            return _to_record_batches(
                routes, pa.schema({"shard": pa.int64(), "key": pa.string()})
            )

        def search_partition(batches: Batches) -> Batches:
            routes = (
                row
                for batch in batches
                for row in zip(batch["shard"].to_pylist(), batch["key"].to_pylist())
            )
            for shard_id, group in itertools.groupby(routes, operator.itemgetter(0)):
                matches = search_shard(
                    folder, shards[shard_id], (key for _, key in group), prefix
                )
                yield from _to_record_batches(
                    matches, pa.schema({"key": pa.string(), "entry": pa.string()})
                )

        routed_keys = map_batches(
            keys.select("key").dropna().distinct(), route_keys, "shard long, key string"
        )
        keys_by_shard = routed_keys.repartition(
            max(len(shards), 1), "shard"
        ).sortWithinPartitions("shard", "key")
        return map_batches(keys_by_shard, search_partition, "key string, entry string")

    @property
    def _shard_list(self) -> str:
        return f"{self.folder}/shards.parquet"


def search_shard(
    folder: str, shard: Extent, keys: Iterable[str], prefix: bool = False
) -> Iterator[tuple[str, str]]:
    """Yield each matching line in a shard once. ``keys`` must be in strictly ascending order."""
    with GzipMemberReader(folder) as reader:
        block_index = [
            Extent(*block)
            for block in json.loads(reader.read(shard.file, shard.offset, shard.length))
        ]
        cached_block_id, lines, previous_key = None, [], None
        for key in keys:
            if prefix and previous_key is not None and key.startswith(previous_key):
                continue
            previous_key = key
            for block_id in _find_covering_ranges(block_index, key, prefix):
                if block_id != cached_block_id:
                    block = block_index[block_id]
                    text = reader.read(block.file, block.offset, block.length).decode()
                    cached_block_id, lines = block_id, [
                        tuple(line.split(" ", 1)) for line in text.split("\n")[:-1]
                    ]
                yield from map(
                    lines.__getitem__, _find_covering_ranges(lines, key, prefix, last=0)
                )


def _find_covering_ranges(
    ranges: Sequence[tuple], key: str, prefix: bool, last: int = 1
) -> range:
    """Return the indices of the sorted ranges that may contain ``key``. Each spans ``row[0]`` to ``row[last]``."""
    prefix_length = len(key) if prefix else None
    start = bisect.bisect_left(ranges, key, key=operator.itemgetter(last))
    return range(
        start,
        bisect.bisect_right(ranges, key, start, key=lambda row: row[0][:prefix_length]),
    )


def _write_shard(
    folder: str, lines: Iterator[tuple[str, str]], block_lines: int
) -> Extent:
    shard_name, block_index = uuid.uuid4().hex, []
    with GzipMemberWriter(folder, f"{shard_name}.cdx.gz") as block_writer:
        while block := list(itertools.islice(lines, block_lines)):
            content = "".join(f"{key} {entry}\n" for key, entry in block).encode()
            block_index.append(
                Extent(
                    block[0][0],
                    block[-1][0],
                    block_writer.name,
                    *block_writer.append(content),
                )
            )
    with GzipMemberWriter(folder, f"{shard_name}.idx.gz") as index_writer:
        byte_range = index_writer.append(json.dumps(block_index).encode())
        return Extent(
            block_index[0].first_key,
            block_index[-1].last_key,
            index_writer.name,
            *byte_range,
        )


def _shorten_key(key: Column) -> Column:
    digest = F.when(F.length(key) > _MAX_KEY_CHARS, F.sha2(key, 256)).otherwise("")
    return F.concat(F.left(key, F.lit(_MAX_KEY_CHARS)), digest)


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
