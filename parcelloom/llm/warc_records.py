"""Encode and parse WARC records (ISO 28500), either uncompressed or gzipped per record."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, `sl`, holding the member's compressed and uncompressed sizes.
# Crawlers write it so that readers can skip a record without decompressing it.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR = struct.Struct("<II")

_PEEK_BYTES = 1024
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24
# Guard against decompression bombs: a few kilobytes from a malicious server can expand to gigabytes.
MAX_INFLATED_BYTES = 1 << 26

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_TRAILERS = re.compile(rb"(?:[\w-]++:[^\n]*+\n)*+\s*+")

# The zlib `wbits` values to try for each Content-Encoding. Many servers send raw deflate streams.
_WRAPPED = zlib.MAX_WBITS | 32
_UNWRAPPED = -zlib.MAX_WBITS
_WBITS_BY_ENCODING = {
    "gzip": (_WRAPPED,),
    "x-gzip": (_WRAPPED,),
    "deflate": (_WRAPPED, _UNWRAPPED),
}

_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(32), 127)}


class WarcError(ValueError):
    """Raised when a WARC file is malformed."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize one record, percent-encoding control characters that would break a header line."""
    lines = [
        f"{name}: {value.translate(_ESCAPED_CONTROLS)}"
        for name, value in headers.items()
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = header_text.encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    sizes = _UINT32_PAIR.pack(
        len(_SIZED_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size, len(record)
    )
    return (
        _SIZED_MEMBER_HEADER
        + sizes
        + compressed
        + _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    )


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining duplicates with commas."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record with parsed headers and a content block that is read lazily from the stream."""

    def __init__(self, stream: BinaryIO, offset: int):
        if not stream.readline(_PEEK_BYTES).startswith(b"WARC/"):
            raise WarcError(f"no record begins at byte {offset}")
        self.offset = offset
        self.headers = read_fields(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcError(f"the record at byte {offset} has no length")
        self._stream, self.unread = stream, int(self.headers["content-length"])

    def _read(self, size: int) -> bytes:
        chunk = self._stream.read(size)
        if len(chunk) < size:
            raise WarcError(f"the record at byte {self.offset} is cut off")
        self.unread -= size
        return chunk

    def block(self) -> bytes:
        """Read the content block. It can be read only once, before advancing to the next record."""
        # Read in chunks so that a corrupt Content-Length cannot cause an oversized allocation.
        chunks = []
        while self.unread:
            chunks.append(self._read(min(self.unread, _CHUNK_BYTES)))
        return b"".join(chunks)

    def skip(self) -> None:
        if self._stream.seekable():
            self._stream.seek(self.unread, io.SEEK_CUR)
            self.unread = 0
        while self.unread:
            self._read(min(self.unread, _CHUNK_BYTES))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member, leaving the file at the member's end once exhausted."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = b""
        while not chunk and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            chunk = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not chunk and not compressed:
                raise WarcError("the last gzip member is cut off")
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _skip_to_next_record(stream: io.BufferedReader) -> bool:
    """Skip the newlines between records and return whether any data remains."""
    while (next_byte := stream.peek(1)[:1]) in (b"\r", b"\n"):
        stream.read(1)
    return bool(next_byte)


def _read_member_records(
    file: io.BufferedReader, prefix: bytes, end: int
) -> Iterator[Record]:
    offset = file.tell()
    member_stream = io.BufferedReader(_GzipMemberReader(file), _PEEK_BYTES)
    has_sizes = (
        len(prefix) == 24
        and prefix[3] & 4
        and prefix[12:16] == _SIZED_MEMBER_HEADER[12:]
    )
    while _skip_to_next_record(member_stream):
        yield (record := Record(member_stream, offset))
        if has_sizes and record.unread:
            next_offset = offset + max(_UINT32_PAIR.unpack(prefix[16:])[0], len(prefix))
            if next_offset > end:
                raise WarcError("the last gzip member is cut off")
            file.seek(next_offset)
            return
        # Reading a member to its end also verifies its checksum.
        record.skip()


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records between byte offsets `start` and `end`. Both must be record boundaries."""
    file.seek(start)
    while (offset := file.tell()) < end:
        prefix = file.read(24)
        newline_bytes = len(prefix) - len(prefix.lstrip(b"\r\n"))
        file.seek(offset + newline_bytes)
        if prefix.startswith(_GZIP_MAGIC):
            yield from _read_member_records(file, prefix, end)
        elif not newline_bytes:
            record = Record(file, offset)
            if file.tell() + record.unread > end:
                raise WarcError(f"the record at byte {offset} is cut off")
            yield record
            record.skip()


def _decode_chunked(body: bytes) -> bytes:
    chunks, pos = [], 0
    while header := _CHUNK_HEADER.match(body, pos):
        if not (size := int(header[1], 16)):
            return b"".join(chunks) if _TRAILERS.fullmatch(body, header.end()) else body
        if not (
            terminator := _CHUNK_END.match(body, min(header.end() + size, len(body)))
        ):
            break
        chunks.append(body[header.end() : terminator.start()])
        pos = terminator.end()
    return body


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    for wbits in _WBITS_BY_ENCODING.get(content_encoding, ()):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
            if decompressor.eof and not decompressor.unused_data.strip():
                return decompressed
    return body


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into headers and body, decoding chunked, gzip and deflate encodings.

    Crawlers often store a decoded body with the original headers, so a body that is not fully valid
    in its declared encoding is returned as is. The same applies to a body that would decompress to
    more than `MAX_INFLATED_BYTES`. Bodies are never truncated.
    """
    stream = io.BytesIO(block)
    stream.readline()
    fields = read_fields(stream)
    header_bytes = block[: stream.tell()].rstrip(b"\r\n")
    body = stream.read()
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    content_encoding = fields.get("content-encoding", "").lower()
    return header_bytes.decode(errors="replace"), _decompress_body(
        body, content_encoding
    )
