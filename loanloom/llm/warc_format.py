"""WARC 1.1 record serialisation, and a reader that recovers from corruption in an archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from loanloom.errors import InputError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_STEP_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    """A validated record and the byte range that contains it in the archive."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialise_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record with its length and block digest, gzipped if a level is given."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start``; return its fields by lower-case name and the block offset."""
    version_match = _VERSION_LINE_PATTERN.match(data, start)
    header_end = data.find(_BLANK_LINE, start) if version_match else -1
    if header_end < 0:
        raise _CorruptRecordError("no record header")
    header = data[version_match.end() : header_end].decode(errors="replace")
    lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    parts = [line.partition(":") for line in lines]
    names = [name.lower() for name, colon, _ in parts if colon]
    if len(names) < len(parts) or any(
        names.count(name) != 1 for name in _REQUIRED_FIELDS
    ):
        raise _CorruptRecordError("malformed record header")
    fields = {name: value.strip() for name, (_, _, value) in zip(names, parts)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed record header")
    return fields, header_end + len(_BLANK_LINE)


def _parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Parse the record at ``start``; return its fields, its block and the next record's offset."""
    fields, block_start = _parse_header(data, start)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")
    block = data[block_start:block_end]
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest != digest.hex() and expected_digest.rstrip("=") != _base32(
            digest
        ):
            raise _CorruptRecordError("wrong block digest")
    return fields, block, block_end + len(_BLANK_LINE)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


class SalvageReader:
    """Yields the records and gaps of an archive, which together cover all its bytes.

    Gzip members and uncompressed records may be mixed. After a validation error, the reader
    resynchronises at the next gzip member or version line that passes all checks. It loads one
    member or record at a time, and reports any larger than ``max_record_bytes`` as a gap.
    """

    def __init__(self, file: BinaryIO, size: int, max_record_bytes: int) -> None:
        self._file = file
        self._size = size
        self._limit = max_record_bytes
        self._buffer, self._buffered_at = b"", 0

    def __iter__(self) -> Iterator[Record | Gap]:
        return self._onward_from(0)

    def between(
        self, start: int, stop: int, compressed: bool
    ) -> Iterator[Record | Gap]:
        """Yield records and gaps from the first record in a byte range up to the first after it.

        Adjacent ranges together yield the same items as a full read. A ``compressed`` archive is
        split only at gzip members, since an incompressible record appears verbatim in its member.
        Raises ``InputError`` if a range starting at ``stop`` would find a record inside a payload.
        """
        marker = _GZIP_MAGIC if compressed else b"WARC/"
        end = self._size
        position = self._first_record(start, stop, marker) if start else 0
        if position >= stop:
            return
        for item in self._onward_from(position):
            is_past_range = isinstance(item, Record) and item.offset >= stop
            if is_past_range and self._read(item.offset, len(marker)) == marker:
                end = item.offset
                break
            yield item
        if (nested := self._first_record(stop, end, marker)) < end:
            raise InputError(
                f"a payload holds a record at byte {nested}; read the archive whole"
            )

    def _first_record(self, position: int, stop: int, marker: bytes) -> int:
        """Return the offset of the first valid record starting with ``marker``, else ``stop``."""
        while (position := self._next_start(position, stop)) < stop:
            with suppress(_CorruptRecordError):
                if self._read(position, len(marker)) == marker and self._records_at(
                    position
                ):
                    return position
            position += 1
        return stop

    def _onward_from(self, position: int) -> Iterator[Record | Gap]:
        gap = None
        while position < self._size:
            try:
                records = self._records_at(position)
            except _CorruptRecordError as error:
                gap = gap or Gap(position, 0, str(error))
                position = self._next_start(position + 1, self._size)
                continue
            if gap:
                yield gap._replace(length=position - gap.offset)
            yield from records
            position, gap = position + records[0].length, None
        if gap:
            yield gap._replace(length=self._size - gap.offset)

    def _read(self, position: int, length: int) -> bytes:
        length = min(length, self._size - position)
        start = position - self._buffered_at
        if start < 0 or start + length > len(self._buffer):
            self._file.seek(position)
            self._buffer = self._file.read(max(length, _BUFFER_BYTES))
            self._buffered_at, start = position, 0
        return self._buffer[start : start + length]

    def _next_start(self, position: int, stop: int) -> int:
        while position < stop:
            if match := _RECORD_START_PATTERN.search(
                self._read(position, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return position + match.start()
            position += _STEP_BYTES
        return stop

    def _records_at(self, position: int) -> list[Record]:
        compressed = self._read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        data, length = (
            self._member(position) if compressed else self._plain_record(position)
        )
        records, start = [], 0
        while not records or start < len(data):
            fields, block, start = _parse_record(data, start)
            records.append(Record(position, length, fields, block))
        return records

    def _member(self, position: int) -> tuple[bytes, int]:
        inflater = zlib.decompressobj(_GZIP_WINDOW)
        parts = []
        remaining = self._limit
        length = 0
        while not inflater.eof:
            if not (chunk := self._read(position + length, _STEP_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                parts.append(inflater.decompress(chunk, remaining + 1))
            except zlib.error:
                raise _CorruptRecordError("corrupt gzip member") from None
            length = length + len(chunk)
            remaining = remaining - len(parts[-1])
            if remaining < 0:
                raise _CorruptRecordError("record too large")
        return b"".join(parts), length - len(inflater.unused_data)

    def _plain_record(self, position: int) -> tuple[bytes, int]:
        header = self._read(position, _STEP_BYTES)
        if _VERSION_LINE_PATTERN.match(header) and _BLANK_LINE not in header:
            header = self._read(position, _BUFFER_BYTES)
        fields, block_start = _parse_header(header, 0)
        length = block_start + int(fields["content-length"]) + len(_BLANK_LINE)
        if length > self._limit:
            raise _CorruptRecordError("record too large")
        return self._read(position, length), length
