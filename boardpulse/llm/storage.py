"""Multi-member gzip files that tasks write and read by byte range, on storage shared by all executors."""

import zlib
from typing import Self

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class GzipMemberWriter:
    """Writes independently compressed members that together form a new, standard gzip file."""

    def __init__(self, directory: str, name: str):
        filesystem, path = _resolve_uri(directory)
        filesystem.create_dir(path)
        self._stream = filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )
        self.name, self.size = name, 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its byte offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()


class GzipMemberReader:
    """Reads individual gzip members from a directory's files, caching the most recent file handle and member."""

    def __init__(self, directory: str):
        self._files, self._path = _resolve_uri(directory)
        self._file: pa.NativeFile | None = None
        self._name = None
        self._offset = None
        self._content = b""

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._file, self._name, self._offset = (
                self._files.open_input_file(f"{self._path}/{name}"),
                name,
                None,
            )
        if offset != self._offset:
            self._content, self._offset = (
                zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS),
                offset,
            )
        return self._content

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()
