"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


def encode_record(
    capture: dict, payload: bytes, original: dict | None, level: int
) -> bytes:
    """Encode a capture (``page_id``, ``date``, ``url``) as a response, or as a revisit of ``original`` if given."""
    digest = _digest(payload)
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records. Corrupt data raises ``ValueError`` or ``zlib.error``."""
    for offset, length, record in _iter_gzip_members(stream):
        fields, body = _split_headers(record)
        size = int(fields.get("content-length", -1))
        if not record.startswith(b"WARC/") or body[size:] != _BLANK_LINE:
            raise ValueError(
                f"the gzip member at byte {offset} is not one whole WARC record"
            )
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_capture(fields, body[:size]) | {
                "offset": offset,
                "length": length,
            }


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest if algorithm == "sha1" else None
    size = _parse_int(http_headers.get("content-length"))
    if fields["warc-type"] == RESPONSE:
        digest, size = _digest(payload), len(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not match its digest"
            )
    url = fields.get("warc-target-uri")
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "captured_at": datetime.fromisoformat(fields.get("warc-date", "")),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if fields["warc-type"] == RESPONSE else None,
    }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        decompressed_chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            chunk = stream.read(_READ_BYTES)
            if not chunk:
                raise ValueError(f"the record at byte {offset} is cut off")
            decompressed_chunks.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        length -= len(buffer)
        yield offset, length, b"".join(decompressed_chunks)
        offset += length


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(capture: dict, digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {capture['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
