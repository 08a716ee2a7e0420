"""Binary format of Zstandard-compressed web archives: WARC 1.1 records (ISO 28500) in frames (RFC 8878).

An archive may start with a skippable frame containing an optionally compressed dictionary. After that, each
data frame contains one record, and any other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime

import zstandard

FRAME_MAGIC = zstandard.FRAME_HEADER
# Skippable frames use one of sixteen magic numbers. The format reserves one of them for the dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z", re.ASCII
)
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")

# Header fields required on every record, and additional fields required by record type.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "request", "resource", "conversion", "continuation"),
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class WarcFormatError(Exception):
    """Raised for a malformed frame or record. The message is the error code."""


def skippable_header(magic: int, n_bytes: int) -> bytes:
    """Build the header of a skippable frame with ``n_bytes`` of content."""
    return struct.pack("<II", magic, n_bytes)


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to ``None`` and adding ``Content-Length``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcFormatError("BAD_VERSION")
    fields = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcFormatError("BAD_HEADER")
        name = match[1].lower()
        value = match[2].strip(" \t")
        if name in fields and name in _REQUIRED_FIELDS:
            raise WarcFormatError("BAD_HEADER")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(
        map(
            fields.get,
            _REQUIRED_FIELDS
            + _REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
        )
    ):
        raise WarcFormatError("MISSING_HEADER")
    return fields


def _parse_timestamp(text: str) -> datetime:
    try:
        return datetime.fromisoformat(
            text if _TIMESTAMP_PATTERN.fullmatch(text) else ""
        )
    except ValueError:
        raise WarcFormatError("BAD_DATE") from None


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    """Verify a base32 or hex digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcFormatError("BAD_DIGEST")


def parse_record(record: bytes) -> dict:
    """Parse exactly one record into ``headers``, ``captured_at``, ``http_head`` and ``payload``."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise WarcFormatError("BAD_LENGTH")
    _check_digest(fields.get("warc-block-digest"), block)
    http_head, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        separator = _HTTP_HEAD_END.search(block)
        http_head = block[: separator.start()].decode("latin-1")
        payload = block[separator.end() :]
    # Skip the payload digest for partial or transfer-encoded records, as it does not describe the stored bytes.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and "\ntransfer-encoding:" not in (http_head or "").lower():
        _check_digest(fields.get("warc-payload-digest"), payload)
    captured_at = _parse_timestamp(fields["warc-date"])
    return {
        "headers": fields,
        "captured_at": captured_at,
        "http_head": http_head,
        "payload": payload,
    }


class _FrameReader:
    """Streaming reader for archive frames. Buffers only the current frame and input chunk."""

    def __init__(self, chunks: Iterable[bytes], max_bytes: int):
        self._pieces = iter(chunks)
        self._ahead = bytearray()
        self._max_bytes = max_bytes
        self._decoder = zstandard.ZstdDecompressor()
        self.offset = 0

    def has(self, n_bytes: int) -> bool:
        while (
            len(self._ahead) < n_bytes
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._ahead += chunk
        return len(self._ahead) >= n_bytes

    def _peek(self, start: int, stop: int) -> bytes:
        if stop > self._max_bytes:
            raise WarcFormatError("TOO_LARGE")
        if not self.has(stop):
            raise WarcFormatError("TRUNCATED")
        return bytes(self._ahead[start:stop])

    def _number(self, start: int, n_bytes: int) -> int:
        return int.from_bytes(self._peek(start, start + n_bytes), "little")

    def _advance(self, n_bytes: int) -> None:
        del self._ahead[:n_bytes]
        self.offset += n_bytes

    def _measure(self) -> tuple[int, int]:
        """Scan the block headers and return the frame's compressed size and maximum decompressed size."""
        self.has(18)
        header = bytes(self._ahead[:18])
        frame_params = zstandard.get_frame_parameters(header)
        frame_size = zstandard.frame_header_size(header)
        size_bound, is_last_block = 0, False
        while not is_last_block:
            block_header = self._number(frame_size, 3)
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            frame_size += 3 + (1 if is_rle_block else block_header >> 3)
            size_bound += zstandard.BLOCKSIZE_MAX
        frame_size += 4 * frame_params.has_checksum
        max_output_size = (
            size_bound
            if frame_params.content_size == zstandard.CONTENTSIZE_UNKNOWN
            else frame_params.content_size
        )
        if max_output_size > self._max_bytes:
            raise WarcFormatError("TOO_LARGE")
        return frame_size, max_output_size

    def _load_dictionary(self, content: bytes) -> None:
        try:
            if content.startswith(FRAME_MAGIC):
                content = _FrameReader([content], self._max_bytes).take()
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_FULLDICT
            )
            self._decoder = zstandard.ZstdDecompressor(dictionary)
        except (WarcFormatError, zstandard.ZstdError):
            raise WarcFormatError("BAD_DICTIONARY") from None

    def take(self, decode: bool = True) -> bytes | None:
        """Return the next frame, decompressed or raw, or ``None`` if skippable. A corrupt frame is not consumed."""
        magic = self._number(0, 4)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            content = self._peek(8, 8 + self._number(4, 4))
            if magic == DICTIONARY_MAGIC and self.offset == 0:
                self._load_dictionary(content)
            self._advance(8 + len(content))
            return None
        try:
            frame_size, max_output_size = self._measure()
            frame = self._peek(0, frame_size)
            content = (
                self._decoder.decompress(frame, max_output_size=max_output_size)
                if decode
                else frame
            )
        except zstandard.ZstdError:
            raise WarcFormatError("BAD_FRAME") from None
        self._advance(frame_size)
        return content

    def skip_damage(self) -> None:
        """Skip corrupt bytes up to the next frame magic number or the end of the stream."""
        self._advance(1)
        while (position := self._ahead.find(FRAME_MAGIC)) < 0:
            self._advance(max(len(self._ahead) - len(FRAME_MAGIC) + 1, 0))
            if not self.has(len(self._ahead) + 1):
                position = len(self._ahead)
                break
        self._advance(position)


def split_archive(
    chunks: Iterable[bytes], split_bytes: int, max_record_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Split an archive at frame boundaries into archives of about ``split_bytes``, without decompressing records.

    Yields ``(base_offset, split)`` pairs. Each split starts with the dictionary, and adding ``base_offset`` maps its
    offsets back to the original archive. All bytes are preserved, including corrupt ones.
    """
    buffer, dictionary_frame, split_start = bytearray(), b"", 0

    def buffer_chunks() -> Iterator[bytes]:
        for chunk in chunks:
            buffer.extend(chunk)
            yield chunk

    def build_split(split_end: int) -> tuple[int, bytes]:
        prefix = dictionary_frame if split_start else b""
        return split_start - len(prefix), prefix + buffer[: split_end - split_start]

    reader = _FrameReader(buffer_chunks(), max_record_bytes)
    while reader.has(1):
        offset = reader.offset
        try:
            is_record = reader.take(decode=False) is not None
        except WarcFormatError:
            reader.skip_damage()
            continue
        if is_record and offset - split_start >= split_bytes:
            yield build_split(offset)
            del buffer[: offset - split_start]
            split_start = offset
        elif not is_record and offset == 0:
            dictionary_frame = bytes(buffer[: reader.offset])
    yield build_split(reader.offset)


def parse_archive(
    chunks: Iterable[bytes], max_record_bytes: int, base_offset: int = 0
) -> Iterator[dict]:
    """Yield each record's :func:`parse_record` result or ``error``, along with its ``offset`` and ``length``."""
    reader = _FrameReader(chunks, max_record_bytes)
    while reader.has(1):
        offset = reader.offset
        try:
            if (content := reader.take()) is None:
                continue
            record = parse_record(content)
        except WarcFormatError as error:
            record = {"error": str(error)}
            if reader.offset == offset:
                reader.skip_damage()
        yield record | {
            "offset": base_offset + offset,
            "length": reader.offset - offset,
        }
