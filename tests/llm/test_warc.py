"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard

from stakewatch.llm.queries import warc_round_trip
from stakewatch.llm.queries_sql import WARC_ROUND_TRIP
from stakewatch.llm.warc import ArchiveSettings, read_warc, write_warc
from stakewatch.llm.warc_records import Page, build_record, parse_record, split_archive
from tests.llm.corpora import generate_text, table, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def page(n):
    return (
        n,
        f"https://site.example/{n}",
        f"<html><head><title>{n}</title></head><body>{generate_text(n, 60)}</body></html>",
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (7, "http://a.example/", long_html, "revisit", 3),
        (3, "http://b.example/ü b\r\nInjected: 1", long_html, "response", None),
        (3, "http://b.example/ü b\r\nInjected: 1", long_html, "response", None),
        (None, None, long_html, "revisit", 3),
        (4, "", short_html, "response", None),
        (5, "u", short_html, "response", None),
        (6, "u", None, "response", None),
        (8, "u", warc_like_html, "response", None),
        (9, "u", generate_text(0, 600_000), "response", None),
    ]
    pages_df = with_clashing_columns(
        table(spark, [row[:3] for row in rows], PAGE_SCHEMA), "text", "original"
    )
    write_warc(pages_df, f"{tmp_path}/warc")
    records_df = read_warc(spark, f"{tmp_path}/warc")
    payloads = [(row[2] or "").encode() for row in rows]
    assert_same_rows(
        records_df.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ).collect(),
        [
            (
                row[0],
                *row[3:],
                len(data),
                hashlib.sha256(data).hexdigest(),
                data if row[3] == "response" else None,
            )
            for row, data in zip(rows, payloads)
        ],
    )
    assert (
        records_df.filter("page_id = 3").first().url
        == "http://b.example/%C3%BC%20b%0D%0AInjected:%201"
    )


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    random_pages = [
        (1000 + n, "u", random.Random(n).randbytes(700_000).hex()) for n in range(5)
    ]
    pages_df = table(
        spark, [*map(page, range(300)), *random_pages], PAGE_SCHEMA
    ).coalesce(1)
    write_warc(
        pages_df,
        f"{tmp_path}/warc",
        datetime(2024, 5, 6, tzinfo=UTC),
        ArchiveSettings(file_mb=1),
    )
    records = (
        read_warc(spark, f"{tmp_path}/warc")
        .select("archive", "offset", "length", "page_id")
        .collect()
    )
    assert len(records) == 305 and len(list(tmp_path.glob("warc/*.warc.zst"))) == 3

    bytes_with_dict = bytes_without_dict = 0
    for archive, offset, length, page_id in records:
        data = Path(urlparse(archive).path).read_bytes()
        assert data[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.decompress(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        record = decompressor.decompress(data[offset : offset + length])
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        )
        assert parse_record(record)["page_id"] == page_id
        if page_id < 1000:
            bytes_with_dict = bytes_with_dict + length
            bytes_without_dict = bytes_without_dict + len(zstandard.compress(record, 6))
    assert bytes_with_dict < 0.7 * bytes_without_dict


def test_detects_corrupt_and_truncated_records():
    record = build_record(Page(1, "u"), b"intact", "2024-05-06T00:00:00Z")
    # Simulate a corrupt payload and a truncated archive.
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"intact", b"broken"))
    with pytest.raises(ValueError, match="cut short"):
        list(split_archive(zstandard.compress(record)[:-3]))


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").collect() == []


def test_round_trip_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(
        warc_round_trip(spark, f"{data_root}/sf0.01"),
        WARC_ROUND_TRIP,
        f"{data_root}/sf0.01",
    )
