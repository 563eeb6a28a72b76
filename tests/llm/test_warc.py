"""Test WARC round trips and parsing of hand-built archives. All corruption is synthetic."""

import hashlib
import io
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from ordersieve.llm.aliases import extract_http_redirects
from ordersieve.llm.warc import extract_page_id, read_archives, write_archives
from ordersieve.llm.warc_frames import DICTIONARY_FRAME_MAGIC, FrameReader, WarcError
from ordersieve.llm.warc_records import build_page_record, parse_record
from tests.llm.corpus import collect_row_counts, generate_words, table

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2025-01-02T03:04:05Z"
RECORDS = [
    build_page_record(
        f"urn:test:{i}", f"http://a.example/{i}", DATE, " ".join(words).encode(), None
    )
    for i, words in enumerate(generate_words(seed, 80) for seed in range(40))
]
DICTIONARY = zstandard.train_dictionary(2048, RECORDS)
COMPRESSOR = zstandard.ZstdCompressor(3, DICTIONARY, write_checksum=True)
FRAMES = list(map(COMPRESSOR.compress, RECORDS[:3]))


def make_skippable_frame(
    content: bytes, magic: bytes = DICTIONARY_FRAME_MAGIC
) -> bytes:
    return magic + struct.pack("<I", len(content)) + content


def read_frame_contents(*parts: bytes, max_bytes: int = 1 << 20) -> list:
    return [
        frame.content for frame in FrameReader(io.BytesIO(b"".join(parts)), max_bytes)
    ]


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_uncompressed_or_compressed_dictionary(pack):
    extension_frame = make_skippable_frame(b"anything", b"\x51\x2a\x4d\x18")
    dict_frame = make_skippable_frame(pack(DICTIONARY.as_bytes()))
    assert (
        read_frame_contents(dict_frame, FRAMES[0], extension_frame, *FRAMES[1:])
        == RECORDS[:3]
    )


def test_corrupt_frames_do_not_affect_other_frames():
    dict_frame, (first, second, third) = (
        make_skippable_frame(DICTIONARY.as_bytes()),
        FRAMES,
    )
    bit_flipped = second[:40] + bytes([second[40] ^ 0xFF]) + second[41:]
    for corrupt in (bit_flipped, second[:30], b"junk"):
        assert read_frame_contents(dict_frame, first, corrupt, third) == [
            RECORDS[0],
            None,
            RECORDS[2],
        ]
    assert read_frame_contents(dict_frame, first, second[:-1]) == [RECORDS[0], None]
    assert read_frame_contents(first, zstandard.compress(RECORDS[1])) == [
        None,
        RECORDS[1],
    ]
    assert read_frame_contents(
        zstandard.compress(bytes(10**7)), zstandard.compress(b"ok")
    ) == [None, b"ok"]


def test_reads_all_block_types_with_and_without_content_size():
    content = random.Random(0).randbytes(300_000) + bytes(400_000) + RECORDS[0]
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(content)
    assert read_frame_contents(unsized_frame, zstandard.compress(content)) == [
        content,
        content,
    ]


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"WARC/2.0", "does not start"),
        (b"WARC-Date", b"X-Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"X-Target", "warc-target-uri is missing"),
        (b"2025-01-02", b"2025-13-02", "no ISO time"),
        (b"WARC-Type: response", b"WARC-Type response", "malformed header"),
        (b"WARC-Type: response", b"WARC-Type: a\r\nwarc-type: b", "given twice"),
        (b"Content-Length: ", b"Content-Length: 1", "content-length is not"),
        (b"Content-Length: ", b"Content-Length: -", "content-length is not"),
        (b"\r\n\r\nw", b"\r\n\r\nW", "warc-payload-digest does not match"),
        (b"sha1:", b"sha1:!", "malformed"),
        (
            b"\r\n",
            b"\r\nWARC-Block-Digest: md5:" + b"0" * 32 + b"\r\n",
            "block-digest does not",
        ),
        (RECORDS[0], RECORDS[0][:-2], "blank line"),
        (RECORDS[0], RECORDS[0] + RECORDS[1], "content-length is not"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_records_raise_descriptive_errors(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORDS[0].replace(old, new, 1))


def test_reads_external_archive_with_redirect_and_invalid_record(spark, tmp_path):
    http_response = b"HTTP/1.0 301 Moved\nLOCATION: ../new\n\n"
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: {DATE}\r\n"
        "WARC-Target-URI: <http://a.example/x/old>\r\nContent-Type:\r\n\tapplication/http\r\n"
        f"Content-Length: {len(http_response)}\r\n\r\n"
    )
    frames = [
        zstandard.compress(r)
        for r in (header.encode() + http_response + b"\r\n\r\n", b"no record")
    ]
    (tmp_path / "crawl 1%.warc.zst").write_bytes(b"".join(frames))
    for threshold in (0, 1 << 20):
        records_df = read_archives(spark, str(tmp_path), stream_above_bytes=threshold)
        actual = [
            (r.offset, r.http_status, r.error is None) for r in records_df.collect()
        ]
        assert actual == [(0, 301, True), (len(frames[0]), None, False)]
    assert extract_http_redirects(records_df).collect() == [
        ("http://a.example/x/old", "http://a.example/new")
    ]


def test_round_trip_with_revisits_and_edge_case_pages(strained_spark, folder):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    rows = [
        (i, f"http://a.example/{i}", " ".join(generate_words(i, 300)))
        for i in range(100, 400)
    ]
    rows += [
        (i, "http://copy.example/", at_threshold) for i in (None, -4, 1, 2, 2, 9, 9)
    ]
    rows += [
        (10, None, below_threshold),
        (11, "", below_threshold),
        (12, "a\r\nWARC-Type: x", None),
        (13, " ", ""),
    ]
    rows += [
        (14, "http://é.example/", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
        (15, "", "long " * 2_000_000),
    ]
    write_archives(
        table(strained_spark, rows, PAGE_SCHEMA),
        f"{folder}/crawl",
        archive_bytes=60_000,
    )

    archives = list(Path(folder).glob("crawl/part-*.warc.zst"))
    assert len(archives) > 4
    assert (
        sum(path.read_bytes().startswith(DICTIONARY_FRAME_MAGIC) for path in archives)
        > 2
    )
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == at_threshold and page_id != 9
        fields = ("revisit", 9, None) if is_revisit else ("response", None, payload)
        expected[
            page_id, *fields, len(payload), f"sha1:{hashlib.sha1(payload).hexdigest()}"
        ] += 1
    records_df = read_archives(strained_spark, f"{folder}/crawl")
    key_columns = (
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
    )
    assert (
        collect_row_counts(
            records_df, *key_columns, "payload", "payload_bytes", "payload_digest"
        )
        == expected
    )
    assert set(collect_row_counts(records_df, "refers_to")) - set(
        collect_row_counts(records_df, "record_id")
    ) == {(None,)}


def test_empty_table(spark, folder):
    write_archives(table(spark, [], PAGE_SCHEMA), f"{folder}/crawl")
    assert read_archives(spark, f"{folder}/crawl").collect() == []
