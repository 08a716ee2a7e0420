"""Tests for WARC reading and writing. The pages and archives are synthetic, and some are deliberately corrupted."""

import hashlib
import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.support import prose, read_sample_table, with_conflicting_columns
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.warc import read_archives, resolve_revisits, write_archives
from tieout.llm.warc_format import split_archive, parse_archive

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_HEADER = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n"
WARC_HEADER += "WARC-Target-URI: <http://example.org/>\r\n"


def record(block, extra_headers=""):
    return (
        f"{WARC_HEADER}{extra_headers}content-LENGTH:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def compressed(content, dictionary=None, **options):
    return zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, **options
    ).compress(content)


def parse_payloads_or_errors(archive, piece_bytes=7, max_record_bytes=1 << 20):
    chunks = (
        archive[start : start + piece_bytes]
        for start in range(0, len(archive), piece_bytes)
    )
    return [
        row.get("error") or row["payload"]
        for row in parse_archive(chunks, max_record_bytes)
    ]


@pytest.fixture(scope="module")
def dictionary():
    rng = random.Random(0)
    return zstandard.train_dictionary(
        4096, [record(prose(rng, 50).encode()) for _ in range(200)]
    )


def test_reads_third_party_archives_with_embedded_dictionaries(
    spark, tmp_path, dictionary
):
    rng = random.Random(1)
    # Random bytes are stored uncompressed, so the embedded magic number appears in the middle of a frame.
    block_with_magic = (
        rng.randbytes(200_000) + zstandard.FRAME_HEADER + rng.randbytes(300)
    )
    blocks = [
        b"",
        prose(rng, 40).encode(),
        block_with_magic,
        b"\0" * 400_000,
        b"\r\n\r\nWARC/1.0\r\n",
    ]
    variants = {
        "plain": (make_skippable_frame(13, dictionary.as_bytes()), dictionary),
        "packed": (
            make_skippable_frame(13, compressed(dictionary.as_bytes())),
            dictionary,
        ),
        "without": (b"", None),
    }
    for name, (dict_frame, zstd_dict) in variants.items():
        frames = [
            compressed(record(block), zstd_dict, write_content_size=name != "plain")
            for block in blocks
        ]
        (tmp_path / f"{name}.warc.zst").write_bytes(
            dict_frame
            + make_skippable_frame(2, zstandard.FRAME_HEADER).join([*frames, b""])
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = collect_dicts(read_archives(session, tmp_path))
    assert Counter(row["payload"] for row in rows) == dict.fromkeys(blocks, 3)
    for row in rows:
        name = row["archive"].rpartition("/")[2]
        record_frame = (tmp_path / name).read_bytes()[row["offset"] :][: row["length"]]
        decoder = zstandard.ZstdDecompressor(variants[name.partition(".")[0]][1])
        assert decoder.decompress(
            record_frame, 1 << 20, allow_extra_data=False
        ) == record(row["payload"])
        assert (row["record_type"], row["target_uri"]) == (
            "resource",
            "http://example.org/",
        )
        assert row["captured_at"] == datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)


@pytest.mark.parametrize(
    ("broken", "error"),
    [
        (record(b"x").replace(b"WARC/1.0", b"HTTP/1.0"), "BAD_VERSION"),
        (b"", "BAD_VERSION"),
        (record(b"x", "no colon\r\n"), "BAD_HEADER"),
        (record(b"x", "WARC-Type: response\r\n"), "BAD_HEADER"),
        (record(b"x").replace(b"WARC-Record-ID", b"Other"), "MISSING_HEADER"),
        (record(b"x").replace(b"resource", b"revisit"), "MISSING_HEADER"),
        (record(b"x").replace(b"01-02", b"02-30"), "BAD_DATE"),
        (record(b"x").replace(b"05Z", b"05"), "BAD_DATE"),
        (record(b"x").replace(b":  1", b":  2"), "BAD_LENGTH"),
        (record(b"x").replace(b":  1", b": +1"), "BAD_LENGTH"),
        (record(b"x")[:-4], "BAD_LENGTH"),
        (record(b"x") * 2, "BAD_LENGTH"),
        (record(b"x", f"WARC-Block-Digest: sha256:{'0' * 64}\r\n"), "BAD_DIGEST"),
        (record(b"x", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"), "BAD_DIGEST"),
        (record(b"x" * 2_000_000), "TOO_LARGE"),
        (
            record(
                b"x",
                f"Folded: a\r\n b\r\nWARC-Block-Digest: MD5:{hashlib.md5(b'x').hexdigest()}\r\n",
            ),
            b"x",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validates_record_without_affecting_adjacent_records(broken, error):
    archive = b"".join(map(compressed, (record(b"before"), broken, record(b"after"))))
    assert parse_payloads_or_errors(archive) == [b"before", error, b"after"]


def test_corruption_or_truncation_never_yields_wrong_payload_or_drops_other_records(
    dictionary,
):
    dict_frame = make_skippable_frame(13, dictionary.as_bytes())
    blocks = [b"first", prose(random.Random(2), 30).encode(), b"last"]
    first, middle, last = (compressed(record(block), dictionary) for block in blocks)
    for pos in range(len(middle)):
        corrupted = middle[:pos] + bytes([middle[pos] ^ 0xFF]) + middle[pos + 1 :]
        before, result, after = parse_payloads_or_errors(
            dict_frame + first + corrupted + last, piece_bytes=97
        )
        # A corrupted match offset may point to identical text in the dictionary, which is harmless.
        assert (before, after) == (b"first", b"last") and result in (
            "BAD_FRAME",
            "TRUNCATED",
            "TOO_LARGE",
            blocks[1],
        )
        assert parse_payloads_or_errors(
            dict_frame + first + middle[: max(pos, 1)], 97
        ) in ([b"first", "TRUNCATED"], [b"first", "BAD_FRAME"])
    assert parse_payloads_or_errors(first) == ["BAD_FRAME"]
    assert parse_payloads_or_errors(
        make_skippable_frame(13, b"not a dictionary") + first
    ) == ["BAD_DICTIONARY", "BAD_FRAME"]


@pytest.mark.parametrize("part_bytes", [1, 300, 10_000])
def test_split_archive_preserves_records_and_offsets_despite_corruption(
    dictionary, part_bytes
):
    rng = random.Random(4)
    block_with_frame = (
        rng.randbytes(400) + compressed(record(b"inner")) + rng.randbytes(400)
    )
    blocks = [
        prose(rng, 20).encode(),
        b"",
        block_with_frame,
        *(prose(rng, 30).encode() for _ in range(6)),
    ]
    frames = [compressed(record(block), dictionary) for block in blocks]
    valid_archive = make_skippable_frame(
        13, compressed(dictionary.as_bytes())
    ) + make_skippable_frame(0, b"\n").join(frames)

    def parse_parts(parts):
        rows = (
            row
            for base_offset, part in parts
            for row in parse_archive([part], 1 << 20, base_offset)
        )
        return [(row["offset"], row["length"], row.get("payload")) for row in rows]

    assert [
        payload
        for _, _, payload in parse_parts(
            split_archive([valid_archive], part_bytes, 1 << 20)
        )
    ] == blocks
    for pos in range(0, len(valid_archive), 3):
        for archive in (
            valid_archive[:pos]
            + bytes([valid_archive[pos] ^ 0xFF])
            + valid_archive[pos + 1 :],
            valid_archive[:pos],
        ):
            chunks = (
                archive[start : start + 97] for start in range(0, len(archive), 97)
            )
            assert parse_parts(
                split_archive(chunks, part_bytes, 1 << 20)
            ) == parse_parts([(0, archive)])


def test_large_archive_is_split_across_tasks_with_identical_results(
    spark, tmp_path, dictionary
):
    rng = random.Random(5)
    dict_frame = make_skippable_frame(13, dictionary.as_bytes())
    frames = [
        compressed(record(prose(rng, 200).encode()), dictionary) for _ in range(1500)
    ]
    (tmp_path / "large.warc.zst").write_bytes(
        b"".join([dict_frame, *frames[:700], b"junk", *frames[700:]])
    )
    (tmp_path / "small.warc.zst").write_bytes(dict_frame + frames[0])
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsplit_df, split_df = (
        read_archives(session, tmp_path, strict=False, **options).withColumn(
            "headers", F.to_json("headers")
        )
        for options in ({}, {"task_bytes": 8000})
    )
    assert bag(split_df) == bag(unsplit_df) and unsplit_df.count() == 1502
    assert max(bag(split_df.select(F.spark_partition_id())).values()) < 750


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    valid_frame = compressed(record(b"sound"))
    (tmp_path / "a.warc.zst").write_bytes(valid_frame + b"junk" + valid_frame)
    records = read_archives(spark, tmp_path, strict=False)
    assert collect_by_key(records, "offset", "error") == {
        0: None,
        len(valid_frame): "BAD_FRAME",
        len(valid_frame) + 4: None,
    }
    with pytest.raises(
        Exception, match=f"BAD_FRAME at byte {len(valid_frame)} of .*a.warc.zst"
    ):
        read_archives(spark, tmp_path).count()


def test_written_archives_roll_over_and_are_readable_by_standard_decoder(
    spark, tmp_path
):
    rng = random.Random(3)
    pages = [
        (page_id, f"http://example.org/{page_id}", prose(rng, 300, "xb"))
        for page_id in range(900)
    ]
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        tmp_path / "out",
        archive_mb=1,
    )
    archives, decompressed = sorted((tmp_path / "out").glob("*.warc.zst")), b""
    for archive in archives:
        content = archive.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
        )
        decompressed += decoder.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
    assert len(archives) > 2
    assert [
        text.split("\r\n\r\n")[2]
        for text in decompressed.decode().split("WARC/1.1\r\n")[1:]
    ] == [p[2] for p in pages]
    records = read_archives(spark, tmp_path / "out")
    assert bag(
        records.selectExpr(
            "BIGINT(headers['page-id'])", "target_uri", "STRING(payload)"
        )
    ) == Counter(pages)


def test_edge_case_pages_round_trip_and_only_large_duplicates_become_revisits(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\n😀" * 1_000_000
    pages = [
        (1, "a", large),
        (9, "b", large),
        (9, "b", large),
        (None, "c", large),
        (2, "d", small),
        (3, "e", small),
    ]
    pages += [
        (4, None, None),
        (5, "", ""),
        (6, "http://é/a b\r\nWARC-Type: x", huge),
        (7, "f", huge),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "page", "payload", "content", "original"
    )
    write_archives(pages_df.repartition(3), tmp_path / "odd")
    records = with_conflicting_columns(
        read_archives(spark, tmp_path / "odd"), "original", "record", "_key"
    )
    resolved = resolve_revisits(records, "target_uri", "payload").selectExpr(
        "headers['page-id']",
        "target_uri",
        "original.target_uri AS at",
        "STRING(coalesce(original.payload, payload))",
    )
    assert bag(resolved) == Counter(
        [
            ("1", "a", "b", large),
            *[("9", "b", None, large)] * 2,
            (None, "c", "b", large),
        ]
        + [
            ("2", "d", None, small),
            ("3", "e", None, small),
            *[(n, "about:blank", None, "") for n in "45"],
        ]
        + [
            ("6", "http://é/a%20b%0D%0AWARC-Type:%20x", "f", huge),
            ("7", "f", None, huge),
        ]
    )
    assert bag(records.filter("record_type = 'revisit'").select("payload")) == {
        (b"",): 3
    }
    write_archives(pages_df.limit(0), tmp_path / "empty")
    assert read_archives(spark, tmp_path / "empty").count() == 0


def test_sample_pages_with_duplicates_round_trip(spark, sample_dir, tmp_path):
    pages = read_sample_table(sample_dir, "pages")
    pages += [
        page | {"page_id": 1000 - i}
        for i, page in enumerate(pages[:9] + pages[:1] * 40)
    ]
    create_df(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page in pages:
        payload = page["html"].encode()
        original_id = max(p["page_id"] for p in pages if p["html"] == page["html"])
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 1000 and original_id != page["page_id"]
            else ("response", None)
        )
        expected[
            page["page_id"],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        ] += 1
    assert bag(queries.warc_round_trip(spark, tmp_path)) == expected
