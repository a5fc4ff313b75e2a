"""Build WARC 1.1 response and revisit records, and parse them with digest verification."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
DIGEST_PREFIX = "sha1:"

# Characters allowed in a URI in addition to letters, digits and `_.-~`.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """The fields that identify a page in an archive."""

    page_id: int | None
    url: str | None
    payload_digest: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header, or `about:blank` if it is missing."""
        return quote(self.url or "about:blank", safe=URI_PUNCTUATION)

    def record_id(self, repeat_index: int = 0) -> str:
        """Return a deterministic id. `repeat_index` distinguishes records with the same page id and payload."""
        name = f"{self.uri} {self.page_id} {self.payload_digest} {repeat_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest encoded as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(
    page: Capture,
    payload: bytes,
    date: str,
    repeat_index: int = 0,
    original: Capture | None = None,
) -> bytes:
    """Build a response record or, given an `original` with the same payload, a revisit record that omits it."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(repeat_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": DIGEST_PREFIX + page.payload_digest,
        "WARC-Block-Digest": DIGEST_PREFIX + sha1_base32(block),
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header(VERSION_LINE, fields) + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream. Raises `ValueError` for a corrupt record."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {first_line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or fields[
            "warc-block-digest"
        ] != DIGEST_PREFIX + sha1_base32(block):
            raise ValueError(f"Record {fields['warc-record-id']} is damaged")
        http_header, _, payload = block.partition(BLANK_LINE)
        is_response = fields["warc-type"] == "response"
        digest = fields["warc-payload-digest"]
        if is_response and digest != DIGEST_PREFIX + sha1_base32(payload):
            raise ValueError(
                f"The payload of record {fields['warc-record-id']} doesn't match its digest"
            )
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "payload": payload if is_response else None,
            "payload_bytes": len(payload)
            or int(_parse_fields(http_header.splitlines()[1:])["content-length"]),
            "payload_digest": digest.removeprefix(DIGEST_PREFIX),
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
        }


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
