"""Parse WARC records from a byte range of a file, either uncompressed or gzipped per record.

Ranges are read through Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = zlib.MAX_WBITS | 16
INFLATE_STEP_BYTES = 16 << 10

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_FIELDS = re.compile(rb"(?:(?:[-\w.]++:|[ \t])[^\r\n]*+\r\n)*+")

Reader = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A WARC record's headers, a lazy reader for its content block, and the offset of the next record."""

    headers: dict[str, str]
    block: Callable[[], bytes]
    successor: int


class Split:
    """A file split that buffers bytes ``start`` to ``end`` in memory and reads the rest on demand."""

    def __init__(
        self, file: pa.NativeFile, path: str, length: int, start: int, end: int
    ):
        self._file = file
        self.path = path
        self.length = length
        self.start = start
        self.end = end
        self._data = file.read_at(min(end + _VERSION_BYTES, length) - start, start)
        self._gzipped = path.endswith(".gz")

    def magic_offsets(self) -> list[int]:
        """Return candidate record offsets by scanning the split for magic bytes."""
        matches = (_GZIP_MAGIC if self._gzipped else _VERSION).finditer(self._data)
        return [
            offset
            for match in matches
            if (offset := self.start + match.start()) < self.end
        ]

    def record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``. Return None if its header is malformed or its Content-Length is wrong."""
        if not self._gzipped:
            return _parse_record(self._read, offset)
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        decompressed = bytearray()
        while not decompressor.eof and (
            chunk := self._read(offset, offset + INFLATE_STEP_BYTES)
        ):
            offset += len(chunk)
            try:
                decompressed += decompressor.decompress(chunk)
            except zlib.error:
                return None
            # Gzip data inside a payload can expand to any size, so stop early if the WARC version line is missing.
            if len(decompressed) >= _VERSION_BYTES and not _VERSION.match(decompressed):
                return None
        member = bytes(decompressed)
        record = _parse_record(lambda start, end: member[start:end], 0)
        is_complete = decompressor.eof and record and record.successor == len(member)
        return (
            record._replace(successor=offset - len(decompressor.unused_data))
            if is_complete
            else None
        )

    def _read(self, start: int, end: int) -> bytes:
        if end <= self.start + len(self._data):
            return self._data[start - self.start : end - self.start]
        return (
            self._file.read_at(min(end, self.length) - start, start)
            if start < self.length
            else b""
        )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, including its scheme, to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


@contextmanager
def open_split(path: str, length: int, start: int, end: int) -> Iterator[Split]:
    """Open a byte range of the file at the Spark-style URI ``path``."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        yield Split(file, path, length, start, end)


def _parse_record(read: Reader, offset: int) -> Record | None:
    read_size = 1024
    while True:
        buffer = read(offset, offset + read_size)
        if not _VERSION.match(buffer):
            return None
        end = _FIELDS.match(buffer, _VERSION_BYTES).end()
        if b"\n" in buffer[end:] or len(buffer) < read_size:
            break
        read_size *= 4
    lines = re.sub(
        r"\r\n[ \t]+", " ", buffer[_VERSION_BYTES:end].decode(errors="replace")
    ).split("\r\n")[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if buffer[end : end + 2] != b"\r\n" or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        return None
    block_start = offset + end + 2
    block_end = block_start + int(headers["content-length"])
    record = Record(
        headers, lambda: read(block_start, block_end), block_end + len(BLANK_LINE)
    )
    return record if read(block_end, record.successor) == BLANK_LINE else None
