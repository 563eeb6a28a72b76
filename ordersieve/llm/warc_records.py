"""Serialize, parse and validate individual WARC records (ISO 28500, versions 1.0 and 1.1)."""

import base64
import hashlib
import re
from datetime import UTC, datetime
from urllib.parse import quote

from ordersieve.llm.warc_frames import WarcError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header fields the standard requires for all records and for specific record types.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII | re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_INTEGER_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_STATUS_PATTERN = re.compile(r"HTTP/\S+ ([0-9]{3})")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")


def _labelled_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(
    record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Build a response record, or a revisit record with only HTTP headers if `refers_to` is set."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_header.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), uri
        ),
        "WARC-Payload-Digest": _labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_warc_fields(header: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("record does not start with WARC/1.0 or WARC/1.1")
    fields = {}
    for line in lines:
        if not (field := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:60]!r}")
        name = field[1].lower()
        if name in fields and name in _REQUIRED_FIELDS:
            raise WarcError(f"{name} is given twice")
        fields[name] = field[2].strip()
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise WarcError(f"{name} is missing")
    return fields


def _parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse the status, headers and body leniently, since servers may send malformed HTTP."""
    header_end = _HTTP_HEADER_END_PATTERN.search(block)
    first_line, *lines = block[: header_end.start()].decode("latin-1").split("\n")
    status = _HTTP_STATUS_PATTERN.match(first_line)
    headers = {
        field[1].lower(): field[2].strip()
        for field in map(_FIELD_PATTERN.match, lines)
        if field
    }
    return status and int(status[1]), headers, block[header_end.end() :]


def _parse_integer(text: str | None) -> int | None:
    return int(text) if _INTEGER_PATTERN.fullmatch(text or "") else None


def _parse_date(text: str) -> datetime:
    try:
        date = datetime.fromisoformat(text)
        return date.astimezone(UTC) if date.tzinfo else date.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        raise WarcError("warc-date is no ISO time") from None


def _verify_digest(fields: dict[str, str], name: str, data: bytes | None) -> str | None:
    """Return the declared digest as `algorithm:hex`, verifying it against `data` if provided."""
    algorithm, _, value = (
        fields.get(name, "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data or b"").digest()
    try:
        is_hex = len(value) == 2 * len(actual) and not value.endswith("=")
        padded = value.upper() + "=" * (-len(value) % 8)
        expected = bytes.fromhex(value) if is_hex else base64.b32decode(padded)
    except ValueError:
        raise WarcError(f"{name} is malformed") from None
    if data is not None and expected != actual:
        raise WarcError(f"{name} does not match")
    return f"{algorithm}:{expected.hex()}"


def parse_record(data: bytes) -> dict:
    """Parse exactly one WARC record into column values. Raises `WarcError` if it is invalid."""
    header, _, rest = data.partition(_BLANK_LINE)
    fields = _parse_warc_fields(header)
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest):
        raise WarcError("record does not end with a blank line")
    if _parse_integer(fields["content-length"]) != len(block):
        raise WarcError(
            f"content-length is not the {len(block)} bytes that the frame holds"
        )
    _verify_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    status, http_headers, payload = (
        _parse_http_message(block) if is_http else (None, {}, block)
    )
    payload_bytes = len(payload)
    if fields["warc-type"] == "revisit":
        payload = None
        payload_bytes = _parse_integer(http_headers.get("content-length"))
    # Don't verify transfer-encoded payloads: crawlers disagree on hashing before or after decoding.
    payload_to_verify = None if "transfer-encoding" in http_headers else payload
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "date": _parse_date(fields["warc-date"]),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "http_status": status,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": _verify_digest(
            fields, "warc-payload-digest", payload_to_verify
        ),
    }
