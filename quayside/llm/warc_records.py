"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Reserved URI characters (RFC 3986), plus "%" so that existing escapes are preserved.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


def record_id(page_id: int) -> str:
    """Return the deterministic WARC record id for a page."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def page_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response, or as a revisit with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(page["refers_to"])
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Return the record at ``offset`` and the next offset. Raise ValueError if it is corrupt."""
    block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    version, *lines = (
        content[offset : block_start - len(_BLANK_LINE)].decode().split("\r\n")
    )
    fields = dict(line.split(": ", 1) for line in lines)
    block_end = block_start + int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or not content.startswith(
        _BLANK_LINE, block_end
    ):
        raise ValueError(f"No whole WARC record starts at offset {offset}")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[
            content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
        ]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
