"""Tests for WARC round trips, selective reads and corruption handling. All pages are synthetic."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import warc
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "page_id long, url string, html string"
HUNDRED_BYTES = "é" * 50
PAGES = [
    (7, "http://a.example/7", HUNDRED_BYTES),
    (0, None, HUNDRED_BYTES),
    (-3, "http://a.example/short", "x" * 99),
    (4, "http://a.example/short", "x" * 99),
    (5, "http://a.example/a b\r\nWARC-Type: revisit", None),
    (6, "", ""),
    (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (9, "http://a.example/long", "🙂" * 1_500_000),
    (7, "http://a.example/7", HUNDRED_BYTES),
    (None, "http://a.example/none", HUNDRED_BYTES),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("crawl") / "with space")
    pages = with_clashing_columns(table(spark, PAGES, SCHEMA))
    return output_dir, warc.write_archives(pages, output_dir, file_bytes=900)


def test_payloads_round_trip_and_revisits_refer_to_smallest_id(archive):
    _, index = archive
    records = warc.read_records(
        warc.resolve_revisits(index, index), max_gap=0, max_read=600
    )
    expected = [
        (
            page_id,
            *(("revisit", 0) if page_id == 7 else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    assert_rows_equal(
        collect_rows(records, "page_id", "record_type", "refers_to", "payload"),
        expected,
    )


def test_index_entries_point_to_standalone_gzip_members(archive):
    for entry in archive[1].collect():
        content = Path(entry.file.removeprefix("file:")).read_bytes()
        record = gzip.decompress(content[entry.offset :][: entry.length])
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert header.count(b"\nWARC-Type") == 1
        assert int(re.search(rb"\nContent-Length: (\d+)", header)[1]) == len(body) - 4
        payload = body[:-4].partition(b"\r\n\r\n")[2]
        if entry.record_type == "response":
            assert hashlib.sha256(payload).hexdigest() == entry.digest
        else:
            assert not payload


def test_rebuilt_index_matches_written_index(spark, archive):
    output_dir, index = archive
    assert index.select("file").distinct().count() > 2
    assert_rows_equal(
        collect_rows(warc.index_archives(spark, f"{output_dir}/archives")),
        collect_rows(index),
    )


def test_coalesces_nearby_byte_ranges():
    spans = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 70), (110, 40), (110, 40)]
    entries = [{"offset": offset, "length": length} for offset, length in spans]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_read=100)
    assert [[e["offset"] for e in group] for group in groups] == [
        [0, 10, 25],
        [36, 40],
        [110, 110],
    ]


def test_corrupt_record_only_fails_reads_that_select_it(spark, tmp_path):
    pages = table(
        spark, [(n, None, f"page {n}") for n in range(3)], SCHEMA, partitions=1
    )
    index = warc.write_archives(pages, str(tmp_path))
    (file,) = tmp_path.glob("archives/*")
    with file.open("r+b") as stream:
        stream.seek(index.filter("page_id = 1").first().offset + 40)
        stream.write(b"damaged")

    intact_records = warc.read_records(index.filter("page_id <> 1"))
    assert collect_rows(intact_records, "payload") == [(b"page 0",), (b"page 2",)]
    with pytest.raises(PythonException, match=f"CorruptArchive.*{file.name}"):
        warc.read_records(index).collect()
