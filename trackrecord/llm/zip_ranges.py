"""List the members of a ZIP file from its central directory, and stream byte ranges without extracting it."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8

# The signatures and struct formats of the ZIP records. Unused fields are skipped.
_END = b"PK\x05\x06", "<4x2H2xH2LH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END = b"PK\x06\x06", "<16x2L8x3Q"
_CENTRAL_HEADER = b"PK\x01\x02", "<8x2H8x2L3H8xL"
_LOCAL_HEADER = b"PK\x03\x04", "<26x2H"
_ZIP64_EXTRA = 1
_IN_ZIP64 = 0xFFFFFFFF
_ENCRYPTED = 1
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 1024 * 1024


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


class Member(NamedTuple):
    """A ZIP member, with its compression ``method`` and the ``start`` offset and compressed ``size`` of its data."""

    name: str
    method: int
    start: int
    size: int


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Reads only the directory records and local headers."""
    count, size, start = _locate_directory(file)
    directory = stream_range(file, start, size)
    for _ in range(count):
        header = directory.read(struct.calcsize(_CENTRAL_HEADER[1]))
        flags, method, compressed_size, uncompressed_size, *lengths, header_start = (
            _unpack(_CENTRAL_HEADER, header)
        )
        name, extra, _ = map(directory.read, lengths)
        name = name.decode("utf-8" if flags & 0x800 else "cp437")
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_start = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_start], extra
        )
        header = file.read_at(struct.calcsize(_LOCAL_HEADER[1]), header_start)
        yield Member(
            name,
            method,
            header_start + len(header) + sum(_unpack(_LOCAL_HEADER, header)),
            compressed_size,
        )


def stream_range(
    file: pa.NativeFile,
    start: int,
    size: int,
    method: int = STORED,
    gzipped: bool = False,
) -> io.BufferedReader:
    """Return a reader over a byte range of ``file`` that decompresses lazily, one chunk at a time."""
    if method not in (STORED, DEFLATED):
        raise ArchiveError(f"Compression method {method} is not supported")
    end = start + size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, _CHUNK_BYTES)
    )
    if method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    return io.BufferedReader(
        _ChunkReader(_inflate(chunks, 16 + zlib.MAX_WBITS) if gzipped else chunks)
    )


def _unpack(record: tuple[bytes, str], data: bytes) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature) or len(data) < struct.calcsize(layout):
        raise ArchiveError(f"The ZIP record {signature!r} is missing or cut off")
    return struct.unpack_from(layout, data)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and start offset of the central directory."""
    end_size = struct.calcsize(_END[1])
    locator_size = struct.calcsize(_ZIP64_LOCATOR[1])
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also occur in the archive comment. The real record is the one whose comment ends at EOF.
    offset = max(0, tail_size - end_size + len(_END[0]))
    while (offset := tail.rfind(_END[0], 0, offset)) >= 0:
        disk, directory_disk, *directory, comment_size = _unpack(
            _END, tail[offset : offset + end_size]
        )
        if offset + end_size + comment_size == tail_size:
            break
    else:
        raise ArchiveError("There is no end of a ZIP directory")
    locator = tail[max(0, offset - locator_size) : offset]
    if locator.startswith(_ZIP64_LOCATOR[0]):
        record = file.read_at(
            struct.calcsize(_ZIP64_END[1]), *_unpack(_ZIP64_LOCATOR, locator)
        )
        disk, directory_disk, *directory = _unpack(_ZIP64_END, record)
    if disk or directory_disk:
        raise ArchiveError("The ZIP file is split over several disks")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace the values that did not fit in 32 bits with those in the ZIP64 extra field."""
    while _IN_ZIP64 in values:
        if len(extra) < 4:
            raise ArchiveError("A ZIP64 extra field is missing")
        tag, size = struct.unpack_from("<2H", extra)
        if tag == _ZIP64_EXTRA and size >= 8 * values.count(_IN_ZIP64):
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    inflater = None
    # Feed small slices, because zlib copies any input that follows the end of a stream.
    for data in (
        chunk[offset : offset + 16384]
        for chunk in chunks
        for offset in range(0, len(chunk), 16384)
    ):
        while data:
            inflater = inflater or zlib.decompressobj(window_bits)
            try:
                yield inflater.decompress(data)
            except zlib.error as error:
                raise ArchiveError(f"Compressed data is damaged: {error}") from error
            data = inflater.unused_data
            inflater = None if inflater.eof else inflater
    if inflater:
        raise ArchiveError("Compressed data is cut off")


class _ChunkReader(io.RawIOBase):
    """A read-only file-like wrapper around an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
