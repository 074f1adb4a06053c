"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import zlib
from collections.abc import Mapping
from urllib.parse import quote

PAGE_ID_HEADER = "Page-ID"

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 1
_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, defaulting to ``about:blank`` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, adding its length and block digest and omitting headers set to None."""
    integrity_headers = {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **integrity_headers}.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record into its headers and content block. Raise ``ValueError`` if it is corrupt."""
    try:
        header_bytes, _, remainder = zlib.decompress(member, _GZIP_WBITS).partition(
            _DOUBLE_CRLF
        )
    except zlib.error as error:
        raise ValueError(f"not a gzip member: {error}") from error
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = remainder.removesuffix(_DOUBLE_CRLF)
    if not version.startswith("WARC/") or headers.get("Content-Length") != str(
        len(block)
    ):
        raise ValueError("not one whole WARC record")
    return headers, block


def encode_warcinfo_record(record_id: str, file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, b"software: airledger\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page_record(page: Mapping, date: str) -> bytes:
    """Encode a page as a response containing its ``payload``, or as a revisit of the ``refers_to`` record."""
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["payload_digest"])),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"]
    if page["record_type"] == "response":
        return encode_record(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Refers-To-Target-URI": _format_target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record({**headers, **revisit_headers}, block)


def extract_response_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Extract the response body and verify it against the payload digest."""
    payload = block.partition(_DOUBLE_CRLF)[2]
    if _format_digest(hashlib.sha1(payload).digest()) != headers["WARC-Payload-Digest"]:
        raise ValueError("the payload does not match its digest")
    return payload
