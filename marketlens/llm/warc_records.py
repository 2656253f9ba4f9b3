"""Serialize, parse and validate individual WARC 1.1 records for web pages."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

# Extension header fields that store ids from the pages table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Header fields required in every record, and the patterns their values must match.
_MANDATORY_FIELD_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = (
    RESPONSE,
    REVISIT,
    "request",
    "resource",
    "conversion",
    "continuation",
)


class InvalidRecordError(ValueError):
    """Raised when a record or its frame is malformed or corrupt."""


def _encode_base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _head(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _quote_target_uri(url: str | None) -> str:
    """Percent-encode the URL for use as a header value, so a line break in it cannot inject another field."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _build_record_id(page: Mapping, digest: str, date: str) -> str:
    name = f"{date} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page (`page_id`, `url`, `payload`) as a response record, or as a revisit if `original` is set."""
    payload = page["payload"]
    original = page["original"]
    digest = _encode_base32(hashlib.sha1(payload).digest())
    block = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _quote_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _quote_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate a record's header fields, lowercasing their names and joining folded lines."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidRecordError("no WARC version line")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not colon or not name or " " in name:
            raise InvalidRecordError("malformed header line")
        if name in fields and name in _MANDATORY_FIELD_PATTERNS:
            raise InvalidRecordError(f"repeated {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in _MANDATORY_FIELD_PATTERNS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise InvalidRecordError(f"missing or malformed {name}")
    if fields["warc-type"] in _TYPES_WITH_TARGET and not fields.get("warc-target-uri"):
        raise InvalidRecordError("missing or malformed warc-target-uri")
    if fields["warc-type"] == REVISIT and not fields.get("warc-profile"):
        raise InvalidRecordError("missing or malformed warc-profile")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected_digest = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            _encode_base32(digest).lower().rstrip("="),
            digest.hex(),
        ):
            raise InvalidRecordError(f"wrong {field_name}")


def parse_record(record: bytes) -> dict:
    """Parse a record into `record_type`, `headers`, `payload`, `payload_bytes` and `payload_digest`.

    A revisit has no payload; its size and digest come from its headers and describe the original payload.
    Raises `InvalidRecordError` if the record fails validation.
    """
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    content_length = int(fields["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise InvalidRecordError("content-length does not match the frame")
    http_header, payload = b"", body[:content_length]
    _check_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    parsed = {"record_type": fields["warc-type"], "headers": fields}
    if fields["warc-type"] == REVISIT:
        size_match = re.search(rb"(?im)^content-length: *(\d{1,18})\s*$", http_header)
        digest = re.fullmatch(
            r"(?i)sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        return parsed | {
            "payload_bytes": size_match and int(size_match[1]),
            "payload_digest": digest and digest[1].upper(),
        }
    _check_digest(fields, "warc-payload-digest", payload)
    digest = _encode_base32(hashlib.sha1(payload).digest())
    return parsed | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
