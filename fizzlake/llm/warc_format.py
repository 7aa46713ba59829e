"""Read and write WARC 1.1 records (ISO 28500). Each is written as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from fizzlake.llm.files import create_file, open_file

# Constants defined by the WARC specification.
VERSION = b"WARC/1.1"
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension field that links a record to its source row.
PAGE_ID = "Page-ID"
UNKNOWN_URL = "about:blank"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: dict[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return a header field's value using a case-insensitive lookup."""
        if name in self.fields:
            return self.fields[name]
        values = (
            value for key, value in self.fields.items() if key.lower() == name.lower()
        )
        return next(values, None)

    def with_fields(self, updates: dict[str, str | None]) -> "Record":
        """Return a copy with the given fields set. A value of None removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = {
            name: value
            for name, value in self.fields.items()
            if name.lower() not in updated_names
        }
        new_fields = {
            name: value for name, value in updates.items() if value is not None
        }
        return Record(unchanged_fields | new_fields, self.block)

    def http_parts(self) -> tuple[bytes, bytes]:
        """Return the HTTP headers (if any, including the trailing blank line) and the payload."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        headers, blank_line, payload = self.block.partition(_HEADER_TERMINATOR)
        return headers + blank_line, payload


def build_response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> Record:
    """Build a response record for a page, percent-encoding the URL to keep it on one line."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": HTTP_RESPONSE,
    }
    if page_id is not None:
        fields[PAGE_ID] = str(page_id)
    return Record(fields, http_headers.encode() + payload)


def build_revisit_record(
    record: Record, record_id: str, url: str | None, date: str | None
) -> Record:
    """Convert a response or revisit to a revisit of ``record_id`` (HTTP headers, no payload)."""
    http_headers, payload = record.http_parts()
    updates = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
    }
    if record.field("WARC-Type") == "response":
        updates["WARC-Payload-Digest"] = compute_labelled_digest(payload)
    return Record(record.fields, http_headers).with_fields(updates)


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest field to unprefixed lowercase hex, else None."""
    algorithm, _, value = (labelled_digest or "").upper().partition(":")
    decode = {32: base64.b32decode, 40: base64.b16decode}.get(len(value))
    try:
        return decode(value).hex() if decode and algorithm == "SHA1" else None
    except ValueError:
        return None


class ArchiveWriter:
    """Appends records to an archive, setting each one's length, block digest and warcinfo ID."""

    def __init__(self, stream: BinaryIO, path: str, date: str):
        self._stream, self._path = stream, path
        self.records = self.bytes = 0
        self._info_id = self._new_id("warcinfo")
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._info_id,
            "WARC-Date": date,
            "WARC-Filename": path.rpartition("/")[2],
            "Content-Type": "application/warc-fields",
        }
        self._append(
            Record(fields, b"software: fizzlake\r\nformat: WARC File Format 1.1\r\n"),
            {},
        )

    def write(self, record: Record) -> None:
        """Write a record, preserving any existing ID so that revisit references stay valid."""
        record_id = record.field("WARC-Record-ID") or self._new_id(self.records)
        self._append(
            record, {"WARC-Record-ID": record_id, "WARC-Warcinfo-ID": self._info_id}
        )
        self.records += 1

    def _new_id(self, name: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self._path}#{name}').urn}>"

    def _append(self, record: Record, id_fields: dict[str, str]) -> None:
        block = record.block
        integrity_fields = {
            "WARC-Block-Digest": compute_labelled_digest(block),
            "Content-Length": str(len(block)),
        }
        fields = record.with_fields(id_fields | integrity_fields).fields
        header = "".join(
            f"\r\n{name}: {value}" for name, value in fields.items()
        ).encode()
        serialized = b"".join(
            [VERSION, header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
        )
        self.bytes += self._stream.write(
            gzip.compress(serialized, _GZIP_LEVEL, mtime=0)
        )


@contextmanager
def create_archive(path: str, date: str) -> Iterator[ArchiveWriter]:
    with create_file(path) as stream:
        yield ArchiveWriter(stream, path, date)


def read_archive(path: str) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive, skipping warcinfo. Raise on corrupt data."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(
                pa.CompressedInputStream(stream, "gzip"), 1 << 20
            )
        for line in stream:
            if line.strip():
                record = _read_record(line, stream, path)
                if record.field("WARC-Type") != "warcinfo":
                    yield record


def _read_record(first_line: bytes, stream: BinaryIO, path: str) -> Record:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(
            f"{path} holds {first_line[:40]!r} where a record should begin"
        )
    fields: dict[str, str] = {}
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            name, partial_value = fields.popitem()
            value = f"{partial_value} {line.strip()}"
        else:
            name, _, value = line.partition(":")
        fields[name] = value.strip()
    length = Record(fields, b"").field("Content-Length") or ""
    if not length.isdecimal() or len(block := stream.read(int(length))) < int(length):
        raise ValueError(f"{path} holds a record that is cut off or has no length")
    return Record(fields, block)
