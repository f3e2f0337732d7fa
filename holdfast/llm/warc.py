"""Serialize and parse individual WARC (ISO 28500) records and CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from datetime import datetime
from urllib.parse import quote

from holdfast.llm.zip_directory import ArchiveError

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)([^#]*)")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict, captured_at: datetime) -> tuple[bytes, dict]:
    """Return a page's record as a gzip member, plus its index entry. A page with `refers_to` becomes a revisit."""
    payload = (page["html"] or "").encode()
    digest = f"sha1:{payload_digest(payload)}"
    url = _escape_url(page["url"])
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _escape_url(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": "200",
        "digest": digest,
    }
    return zlib.compress(record, 1, _GZIP_WBITS), entry


def parse_record(data: bytes) -> dict:
    """Parse the fields and payload of a single uncompressed or gzipped record.

    The payload digest is recomputed and must match the declared SHA-1 digest, if any. Revisit
    records have no payload, so their declared digest and size are returned.
    """
    try:
        header, _, body = (
            zlib.decompress(data, _GZIP_WBITS) if data[:2] == b"\x1f\x8b" else data
        ).partition(b"\r\n\r\n")
    except zlib.error as error:
        raise ArchiveError(f"a record can't be inflated: {error}") from error
    fields = _parse_headers(header)
    length = _parse_int64(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length is None
        or not 0 <= length <= len(body)
    ):
        raise ArchiveError("not a whole WARC record")
    http_header, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = declared_digest
        size = _parse_int64(_parse_headers(http_header).get("content-length"))
    else:
        digest = payload_digest(payload)
        size = len(payload)
        if declared_digest not in (None, digest):
            raise ArchiveError("a payload doesn't match its digest")
    return {
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def format_index_line(entry: dict, captured_at: datetime) -> str:
    """Format a CDXJ line: a SURT-style sort key (host labels reversed), the timestamp and the JSON entry."""
    key = entry["url"].lower()
    if url_match := _URL_PATTERN.match(key):
        key = f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> dict:
    """Parse `url`, `timestamp`, `mime`, `filename`, `offset` and `length` from a CDXJ line."""
    try:
        _, timestamp, body = line.split(b" ", 2)
        entry = json.loads(body)
        string_fields = {
            "filename": _sanitize_string(str(entry["filename"])),
            "url": _sanitize_string(entry.get("url")),
        }
        byte_range = {"offset": int(entry["offset"]), "length": int(entry["length"])}
        return (
            string_fields
            | byte_range
            | {
                "timestamp": timestamp.decode(),
                "mime": _sanitize_string(entry.get("mime")),
            }
        )
    except (ValueError, KeyError, TypeError, OverflowError, RecursionError) as error:
        raise ArchiveError(f"not a CDXJ line: {line[:100]!r}") from error


def _escape_url(url: str | None) -> str:
    """Percent-encode URL characters that aren't allowed in a header or index line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _DEFAULT_URL


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _sanitize_string(value: object) -> str | None:
    """Replace lone surrogates, which JSON allows but UTF-8 doesn't. Return None for non-string values."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
