"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from claimlens.errors import RejectedInputError

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14


def capture_member(capture: Mapping) -> bytes:
    """Serialize a capture as a gzip-compressed WARC record.

    If ``refers_to_id`` is set, the record is a revisit and the payload is omitted.
    """
    is_revisit = capture["refers_to_id"] is not None
    payload = capture["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda m: f"%{ord(m[0]):02X}", capture["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": capture["refers_to_id"],
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_captures(stream: BinaryIO, archive_path: str) -> Iterator[dict]:
    """Yield an archive's response and revisit records, raising if it is truncated or corrupt."""
    for offset, length, record in _iter_gzip_members(stream, archive_path):
        raw_headers, _, body = record.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        block = body.removesuffix(_BLANK_LINE)
        if not raw_headers.startswith(b"WARC/") or headers.get("content-length") != str(
            len(block)
        ):
            raise RejectedInputError(
                f"{archive_path} has no whole, single record at byte {offset}"
            )
        if headers.get("warc-type") not in (RESPONSE, REVISIT):
            continue
        capture = {
            "page_id": int(headers["page-id"]) if "page-id" in headers else None,
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "record_type": headers["warc-type"],
            "record_id": headers.get("warc-record-id"),
            "refers_to_id": headers.get("warc-refers-to"),
            "archive": archive_path,
            "offset": offset,
            "length": length,
        }
        if headers["warc-type"] == RESPONSE:
            payload = block.partition(_BLANK_LINE)[2]
            digest = hashlib.sha256(payload).hexdigest()
            declared_digest = re.fullmatch(
                "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
            )
            if declared_digest and declared_digest[1] != digest:
                raise RejectedInputError(
                    f"{archive_path} has an altered payload at byte {offset}"
                )
            capture |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }
        yield capture


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _iter_gzip_members(
    stream: BinaryIO, archive_path: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, chunk = 0, b""
    while chunk := chunk or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not chunk:
                raise RejectedInputError(
                    f"{archive_path} ends inside the record at byte {offset}"
                )
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise RejectedInputError(
                    f"{archive_path} is damaged from byte {offset}"
                ) from error
            length += len(chunk) - len(decompressor.unused_data)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_READ_BYTES)
            )
        yield offset, length, b"".join(parts)
        offset += length
