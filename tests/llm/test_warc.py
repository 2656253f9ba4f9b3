import io
import random
import struct
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from marketlens.llm import selection, warc
from marketlens.llm.warc import (
    iter_archive_records,
    archive_round_trip,
    read_archives,
    write_archives,
)
from marketlens.session import configured
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    generate_long_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import NO_BROADCAST_CONF, sort_rows, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"

# A valid synthetic record that the tests below intentionally corrupt.
WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"warc-target-uri:\r\n http://example.org/\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def expected_listing(pages: list[dict]) -> list[tuple]:
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return sort_rows(
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if response_id_by_payload[payload] == page_id
            else ("revisit", response_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    )


def read(content: bytes) -> list[dict]:
    return list(iter_archive_records(io.BytesIO(content), len(content)))


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_sample_pages_round_trip(spark, samples):
    source = samples / "sf0.01"
    assert collect_sorted(archive_round_trip(spark, str(source))) == expected_listing(
        read_table_rows(source, "pages")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_cases_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", broadcast_rows)
    payloads = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        "\r\n\r\n",
        WARC_RECORD.decode(),
        "a" * 300_000,
    ] * 2 + ["once"]
    urls = [None, "", "http://example.org/한 글\r\nContent-Length: 1"]
    pages = [
        {"page_id": 9 - n, "url": urls[n % 3], "html": html}
        for n, html in enumerate(payloads)
    ]
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted(
            archive_round_trip(spark, write_corpus(tmp_path, pages=pages))
        ) == expected_listing(pages)


def test_archive_contains_dictionary_followed_by_standard_zstd_frames(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, f"http://example.org/{n}", generate_text(n)) for n in range(300)],
        PAGES_SCHEMA,
    ).coalesce(1)
    archive_dir = write_archives(pages_df, str(tmp_path))
    (content,) = (file.read_bytes() for file in Path(archive_dir).glob("*.warc.zst"))
    magic, dictionary_size = struct.unpack_from("<II", content)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    )
    assert magic == 0x184D2A5D
    assert (
        decompressor.stream_reader(content, read_across_frames=True)
        .read()
        .count(b"WARC/1.1\r\n")
        == 300
    )
    for whole_file_bytes in (0, len(content)):
        records = collect_sorted(
            read_archives(spark, archive_dir, whole_file_bytes), "offset", "payload"
        )
        assert [payload.decode() for _, payload in records] == [
            generate_text(n) for n in range(300)
        ]
    offset, payload = records[123]
    assert decompressor.decompress(content[offset:]).endswith(payload + b"\r\n\r\n")


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (2, None, "ab"),
        (3, None, "abc"),
        (4, None, "abc"),
        (4, None, "abc"),
        (None, None, "abc"),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    archive_dir = write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = read_archives(spark, archive_dir).collect()
    assert sort_rows(
        (record.headers.get("page-id"), record.record_type) for record in records
    ) == [
        (None, "revisit"),
        ("1", "response"),
        ("2", "response"),
        ("3", "revisit"),
        ("4", "response"),
        ("4", "response"),
    ]
    headers_by_page = {
        record.headers.get("page-id"): record.headers for record in records
    }
    assert (
        headers_by_page["3"]["warc-refers-to"]
        == headers_by_page["4"]["warc-record-id"]
        != headers_by_page["3"]["warc-record-id"]
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        archive_round_trip(spark, write_corpus(tmp_path)).isEmpty() and read(b"") == []
    )


def test_supports_compressed_dictionary_and_extension_frames():
    dictionary = zstandard.train_dictionary(
        2048, [WARC_RECORD + generate_text(n, 20).encode() for n in range(200)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(WARC_RECORD)
    dictionary_frame = make_skippable_frame(
        0x184D2A5D, zstandard.compress(dictionary.as_bytes())
    )
    records = read(
        dictionary_frame + frame + make_skippable_frame(0x184D2A51, b"index") + frame
    )
    assert [record["payload"] for record in records] == [b"hello"] * 2
    assert records[0]["headers"]["warc-target-uri"] == "http://example.org/"
    assert "cannot be decoded" in read(frame)[0]["fault"]


@pytest.mark.parametrize(
    "sound, damaged, fault",
    [
        (b"WARC/1.0", b"HTTP/1.0", "no WARC version line"),
        (b"Length: 5", b"Length: 4", "content-length does not match the frame"),
        (b"Length: 5", b"Length: 50", "content-length does not match the frame"),
        (b"Length: 5", b"Length: -5", "missing or malformed content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "repeated content-length"),
        (b"WARC-Date", b"Date", "missing or malformed warc-date"),
        (b"warc-target-uri", b"other", "missing or malformed warc-target-uri"),
        (b"Type: resource", b"Type: revisit", "missing or malformed warc-profile"),
        (b"Type: resource", b"Type resource", "malformed header line"),
        (
            b"Length: 5",
            b"Length: 5\r\nWARC-Block-Digest: sha1:AAAA",
            "wrong warc-block-digest",
        ),
        (
            b"Length: 5",
            b"Length: 5\r\nWARC-Payload-Digest: sha256:00",
            "wrong warc-payload-digest",
        ),
    ],
)
def test_reports_invalid_record_and_continues_reading(sound, damaged, fault):
    first, second = read(
        zstandard.compress(WARC_RECORD.replace(sound, damaged))
        + zstandard.compress(WARC_RECORD)
    )
    assert first == {"offset": 0, "fault": fault} and second["payload"] == b"hello"


def test_reports_frame_exceeding_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr(warc, "MAX_RECORD_BYTES", 1 << 20)
    first, second = read(
        zstandard.compress(bytes(2 << 20)) + zstandard.compress(WARC_RECORD)
    )
    assert first["fault"] == "the frame is too large" and second["payload"] == b"hello"


def test_reports_truncation_and_corruption_without_crashing():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(WARC_RECORD)
    rng = random.Random(2)
    for truncated_length in range(1, len(frame)):
        assert [
            record.get("payload") for record in read(frame + frame[:truncated_length])
        ] == [b"hello", None]
    for offset in range(len(frame)):
        corrupted_frame = bytearray(frame)
        corrupted_frame[offset] ^= rng.randrange(1, 256)
        first = read(bytes(corrupted_frame) + frame)[0]
        assert "fault" in first or first == read(frame)[0]
