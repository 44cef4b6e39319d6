"""Build and parse WARC 1.1 records, framed according to the IIPC's "Zstandard Compression for WARC Files"."""

from __future__ import annotations

import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_FRAME_HEADER, _HEADER_BYTES = "<II", 8
EMPTY_FRAME = struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGICS[0], 0)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 13
_MIN_SAMPLES = 16


class Page(NamedTuple):
    """The page id and URL that identify a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a WARC header."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference the original without reading it."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {digest}')}>"


def build_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a response record, or a revisit record with no payload if the page duplicates ``original``."""
    digest = hashlib.sha256(payload).hexdigest()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record created by ``build_record``. Raise ValueError on a length or digest mismatch."""
    fields, body = _parse_head(record)
    if len(body) != int(fields["Content-Length"]) + len(_BLANK_LINE):
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    http_fields, payload = _parse_head(body[: -len(_BLANK_LINE)])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def train_dictionary(records: Sequence[bytes], size: int, date: str) -> bytes:
    """Train a Zstandard dictionary, padding with empty records if there are too few samples for the trainer."""
    padding = [
        build_record(Page(n, None), b"", date)
        for n in range(_MIN_SAMPLES - len(records))
    ]
    return zstandard.train_dictionary(
        size, [*records, *padding], k=1024, d=8
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed


def split_archive(archive: bytes | memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed length and content. Raise ValueError if the archive is truncated."""
    archive = memoryview(archive)
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    while (offset := end) + _HEADER_BYTES <= len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic in _SKIPPABLE_MAGICS:
            end = offset + _HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC and end <= len(archive):
                dictionary = bytes(archive[end - size : end])
                dictionary = (
                    zstandard.decompress(dictionary)
                    if dictionary.startswith(zstandard.FRAME_HEADER)
                    else dictionary
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            if end == len(archive):
                raise ValueError(f"the record at byte {offset} is cut short")
            chunks.append(
                frame_decoder.decompress(archive[end : end + _READ_CHUNK_BYTES])
            )
            end = min(end + _READ_CHUNK_BYTES, len(archive)) - len(
                frame_decoder.unused_data
            )
        yield offset, end - offset, b"".join(chunks)
    if end != len(archive):
        raise ValueError("the archive's last frame is cut short")
