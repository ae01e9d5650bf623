"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """A page to archive, with a reference to the original page if its payload is a duplicate."""

    page_id: int
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, even for a revisit."""

    page_id: int
    record_id: str
    record_type: str
    url: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def record_id(page_id: int, url: str | None, date: str) -> str:
    """Return a deterministic record id for a page, stable across write retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {url}').urn}>"


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines[1:]), end + len(_BLANK_LINE)


def format_record(capture: Capture, identifier: str, date: str) -> bytes:
    """Serialize a page as a WARC record. A revisit keeps the HTTP headers but omits the payload."""
    is_revisit = capture.original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture.payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture.page_id, capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{_digest(capture.payload)}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(
                capture.original_id, capture.original_url, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(
                capture.original_id, capture.original_url
            ),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse the records in ``data``. Raises ``ValueError`` on a payload digest mismatch."""
    start = 0
    while start < len(data):
        fields, block_start = _parse_headers(data, start)
        http_headers, payload_start = _parse_headers(data, block_start)
        end = block_start + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[payload_start:end] if fields["WARC-Type"] == "response" else None
        if payload is not None and _digest(payload) != digest:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} is damaged"
            )
        yield Record(
            page_id=int(fields["WARC-Page-ID"]),
            record_id=fields["WARC-Record-ID"],
            record_type=fields["WARC-Type"],
            url=fields["WARC-Target-URI"],
            refers_to_record=fields.get("WARC-Refers-To"),
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=digest,
            payload=payload,
        )
        start = end + len(_BLANK_LINE)
