"""Parsing and serialization of WARC 1.1 records (ISO 28500), and atomic file writes."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 * 1024 * 1024
_BUFFER_BYTES = 1024 * 1024


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record. ``head`` is the raw header, and ``fields`` maps lowercase field names to values."""

    head: bytes
    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> WarcRecord:
        """Build a record, omitting fields whose value is None."""
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        lines = [
            f"{name}: {value}"
            for name, value in (
                non_null_fields | {"Content-Length": len(block)}
            ).items()
        ]
        header = "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE
        return cls(
            header,
            {name.lower(): str(value) for name, value in non_null_fields.items()},
            block,
        )

    def __bytes__(self) -> bytes:
        return self.head + self.block + _BLANK_LINE

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For a non-HTTP record, the payload is the whole block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return parse_header_fields(header), payload


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on the first malformed record."""
    while first_line := stream.readline(_MAX_LINE_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {first_line[:20]!r}")
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]) or not lines[-1]:
            raise ValueError("the last record is cut short")
        yield WarcRecord(header, fields, block)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the start line, unfolding indented continuation lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r")
    return fields


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so a failed task never publishes a partial file."""
    filesystem, path = _resolve_path(uri)
    directory, name = posixpath.split(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
