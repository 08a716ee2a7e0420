"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Spark handles opening and committing files, so any storage it supports works and failed tasks leave no partial
output. Reads and writes are streamed, so memory use does not depend on archive size. Each archive is opened by a
single task because its frames depend on the dictionary at the start of the file. For a large archive, that task
only splits it at frame boundaries. The compressed splits, each with a copy of the dictionary, are then decoded in
parallel across the cluster.
"""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.functions.sql import named_columns
from tieout.llm import warc_format
from tieout.llm.batches import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    iter_chunks,
    unique_column_name,
    sanitize_text,
)
from tieout.llm.scratch import materialize
from tieout.llm.warc_format import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    SKIPPABLE_MAGIC,
    skippable_header,
)
from tieout.operators.joins import broadcast_if_small, lookup_join
from tieout.sources.file_bytes import iter_files, read_file_chunks
from tieout.sources.files import SharedPath

_DICTIONARY_BYTES = 32 * 1024
_PART_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F<>]")
# Spark's text writer appends a line feed to every row. This header wraps that byte in a skippable frame.
_LINE_FEED_FRAME_HEADER = skippable_header(SKIPPABLE_MAGIC, 1)

_PARSED_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "captured_at": pa.timestamp("us", "UTC"),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    task_bytes: int = 1 << 28,
) -> DataFrame:
    """Read the ``.zst`` archives at or under ``path``, one row per record. The result is empty if there are none.

    Each row has the source ``archive``, the ``offset`` and ``length`` of its frame, and ``headers`` keyed by
    lowercase name. ``record_type``, ``record_id``, ``target_uri``, ``refers_to_id`` and ``captured_at`` are extracted
    from the headers. The content block is split into ``http_head`` (null unless it is an HTTP message) and
    ``payload``. Transfer and content encodings are not decoded.

    Each record's checksums, required headers, date, length and digests are validated. If ``strict`` is set, an
    invalid record fails the job. Otherwise it produces a row with only its location and an ``error``, and reading
    resumes at the next frame. The error codes are ``BAD_DICTIONARY``, ``BAD_FRAME``, ``TRUNCATED``, ``TOO_LARGE``
    (over ``max_record_bytes``), ``BAD_VERSION``, ``BAD_HEADER``, ``MISSING_HEADER``, ``BAD_DATE``, ``BAD_LENGTH``
    (also used when a frame does not contain exactly one record) and ``BAD_DIGEST``.

    Archives larger than ``task_bytes`` are split and shuffled for parallel decoding. This does not affect the
    records, but a frame whose corrupt length extends past the end of its split is reported as ``TRUNCATED``.
    """
    if task_bytes < 1:
        raise ValueError(f"task_bytes must be positive, got {task_bytes}")

    def parse_archives(
        archives: Iterable[tuple[str, int, Iterable[bytes]]],
    ) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive, base_offset, chunks in archives:
            for record in warc_format.parse_archive(
                chunks, max_record_bytes, base_offset
            ):
                if strict and "error" in record:
                    raise ValueError(
                        f"{record['error']} at byte {record['offset']} of {archive}"
                    )
                rows.append(record | {"archive": archive})
                n_bytes += len(record.get("payload", b""))
                if n_bytes >= CHUNK_BYTES or len(rows) >= CHUNK_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, _, chunks in iter_files(batches, FRAME_MAGIC):
            for base_offset, split in warc_format.split_archive(
                chunks, min(task_bytes, _PART_BYTES), max_record_bytes
            ):
                yield pa.record_batch(
                    {"archive": [archive], "shift": [base_offset], "part": [split]}
                )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse_archives(
            (archive, 0, chunks)
            for archive, _, chunks in iter_files(batches, FRAME_MAGIC)
        )

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse_archives(
            (row["archive"], row["shift"], [row["part"]])
            for batch in batches
            for row in batch.to_pylist()
        )

    # Spark pushes the size filters down to file listing, so each file is opened only once.
    chunks_df = read_file_chunks(spark, path, ".zst", FRAME_MAGIC)
    schema = from_arrow_schema(_PARSED_SCHEMA)
    splits_df = chunks_df.where(f"size > {task_bytes}").mapInArrow(
        split_files, "archive string, shift long, part binary"
    )
    large_file_records = splits_df.hint("rebalance", "archive", "shift").mapInArrow(
        parse_splits, schema
    )
    small_file_records = chunks_df.where(f"size <= {task_bytes}").mapInArrow(
        parse_files, schema
    )
    return small_file_records.union(large_file_records).select(
        "*",
        *named_columns(
            record_type="headers['warc-type']",
            record_id="headers['warc-record-id']",
            target_uri="btrim(headers['warc-target-uri'], '<>')",
            refers_to_id="headers['warc-refers-to']",
        ),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response that each revisit refers to.

    The struct is null for other record types and when the response is missing. Any existing ``original`` column is
    replaced, and all rows are preserved. ``records`` is scanned three times, so materialize it first. The join
    tolerates skew: any number of revisits may refer to the same response.
    """
    records, join_key = records.drop("original"), unique_column_name(
        records, "_response_id"
    )
    is_revisit = "record_type <=> 'revisit'"
    responses = (
        records.where("record_type = 'response'")
        .select(
            F.col("record_id").alias(join_key), F.struct(*columns).alias("original")
        )
        .dropDuplicates([join_key])
    )
    revisits = records.where(is_revisit).select(
        F.struct("*").alias("record"), "refers_to_id"
    )
    resolved = lookup_join(revisits, responses, "refers_to_id", join_key).select(
        "record.*", "original"
    )
    non_revisits = records.where(f"NOT {is_revisit}").withColumn(
        "original", F.lit(None)
    )
    return resolved.union(non_revisits)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads: each duplicate ``page`` gets an empty ``payload`` and references its ``original``."""
    page_columns = named_columns(
        page="struct(BIGINT(page_id) AS page_id, make_valid_utf8(STRING(url)) AS url)"
    )
    payloads = pages.select(
        *page_columns, sanitize_text("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest in the record headers is vulnerable to collision attacks.
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicate_groups = materialize(
        payloads.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*named_columns(holder="max(page)", n="count(*)"))
        .where("n > 1")
    )
    return lookup_join(
        payloads, broadcast_if_small(duplicate_groups), "content"
    ).select(
        "page",
        *named_columns(
            n_bytes="length(payload)",
            sha1="unhex(sha1(payload))",
            original="IF(holder != page, holder, NULL)",
            payload="IF(holder != page, X'', payload)",
        ),
    )


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, sha1: bytes, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {date} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record(
    date: str,
    page: dict,
    n_bytes: int,
    sha1: bytes,
    original: dict | None,
    payload: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    return warc_format.serialize_record(fields, http_head.encode() + payload)


def _build_compressor(
    samples: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame and compressor, omitting the dictionary if there are too few samples."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dictionary = zstandard.ZstdCompressor(
        level, write_checksum=True
    ).compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return (
        skippable_header(DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary,
        compressor,
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_mb: int = 1024,
    level: int = 3,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to archives in a new directory.

    The payload is the full HTML encoded as UTF-8, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID (ties broken by URL, nulls lowest) is written
    as the response and the rest as revisits. All other pages are written as responses. Duplicate rows produce
    duplicate records, extra columns are ignored, and empty input produces no archives. Non-null IDs are written to
    the ``Page-ID`` header. Whitespace, control characters and angle brackets in URLs are percent-encoded, and a null
    or empty URL becomes ``about:blank``.

    Each task writes its own archives, with up to about ``archive_mb`` of payload each, and trains a dictionary on
    the first megabyte of each. The HTML is shuffled only if the duplicate payload lookup is too large to broadcast.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows_per_archive = max((archive_mb << 20) // CHUNK_BYTES, 1)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["payload"])
        )
        for chunk_index, chunk in enumerate(chunks):
            records = [_record(date, **row) for row in chunk.to_pylist()]
            dictionary_frame = b""
            if chunk_index % rows_per_archive == 0:
                dictionary_frame, compressor = _build_compressor(records, level)
            yield pa.record_batch(
                {
                    "frames": [
                        b"".join(
                            (
                                dictionary_frame,
                                *map(compressor.compress, records),
                                _LINE_FEED_FRAME_HEADER,
                            )
                        )
                    ]
                }
            )

    frames = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress_batches, "frames binary"
    )
    writer = frames.selectExpr("CAST(frames AS STRING)").write
    writer.options(
        lineSep="\n", compression="none", maxRecordsPerFile=rows_per_archive
    ).text(str(output_dir))
    output_path = SharedPath(pages.sparkSession, output_dir)
    for name in [
        name for name, size in output_path.files() if size and name.endswith(".txt")
    ]:
        (output_path / name).rename(f"{name.removesuffix('.txt')}.warc.zst")
