"""Serialization and parsing of WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
PLACEHOLDER_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 64 << 10
_SHA1_HEX_DIGITS = 40


class Record(NamedTuple):
    """An archived page. A revisit stores the payload's size and digest but not the payload."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to_record: str | None
    payload: bytes | None


def target_uri(url: str | None) -> str:
    """Make a URL safe for a header by percent-encoding everything except visible ASCII."""
    return quote(url or PLACEHOLDER_URL, safe=_VISIBLE_ASCII)


def serialize_record(record: Record, date: str, compression_level: int) -> bytes:
    """Serialize a record as a single gzip member."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(record.payload_bytes).encode()
        + _BLANK_LINE
        + (record.payload or b"")
    )
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(record.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if record.record_type == REVISIT else None,
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        warc_header + _BLANK_LINE + block + _BLANK_LINE, compression_level, mtime=0
    )


def unpack(member: bytes) -> Record:
    """Decompress and parse the record in a gzip member.

    Raises if it is not a response or revisit, or does not match its declared length and digest.
    """
    if record := _parse_record(gzip.decompress(member)):
        return record
    raise ValueError("the record is neither a response nor a revisit")


def scan(source: BinaryIO) -> Iterator[tuple[Record, int, int]]:
    """Yield each response and revisit with its offset and length, buffering one record at a time."""
    offset, pending = 0, b""
    while pending := pending or source.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        data = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or source.read(_SCAN_BYTES)):
                raise ValueError(f"the file ends inside the record at byte {offset}")
            data += decompressor.decompress(chunk)
            if _exceeds_declared_length(data):
                raise ValueError(
                    f"the gzip member at byte {offset} holds more than one record"
                )
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        if record := _parse_record(bytes(data)):
            yield record, offset, length
        offset += length


def _exceeds_declared_length(data: bytearray) -> bool:
    if (header_end := data.find(_BLANK_LINE)) < 0:
        return False
    content_length = int(_fields(data[:header_end]).get("content-length", 0))
    return len(data) > header_end + content_length + 2 * len(_BLANK_LINE)


def _parse_record(data: bytes) -> Record | None:
    """Parse an uncompressed record, returning None if it is not a response or revisit."""
    warc_header, _, body = data.partition(_BLANK_LINE)
    headers = _fields(warc_header)
    content_length = int(headers.get("content-length", 0))
    if not warc_header.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None
    http_header, payload = b"", body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    declared_digest = digest = _sha1_hex(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == RESPONSE:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} has another digest"
            )
    else:
        declared_size = _fields(http_header).get("content-length", "")
        size = int(declared_size) if declared_size.isdecimal() else None
        payload = None
    return Record(
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=headers["warc-target-uri"],
        record_id=headers["warc-record-id"].strip("<>"),
        record_type=headers["warc-type"],
        payload_bytes=size,
        payload_digest=digest,
        refers_to_record=headers.get("warc-refers-to", "").strip("<>") or None,
        payload=payload,
    )


def _fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _sha1_hex(labelled_digest: str) -> str | None:
    """Normalize a Base32 or hex SHA-1 digest to hex. Return None if it is missing or not SHA-1."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        value
        if len(value) == _SHA1_HEX_DIGITS
        else base64.b32decode(value.upper()).hex()
    )
