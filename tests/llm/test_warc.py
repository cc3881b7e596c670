import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from ledgerflow.llm import queries
from ledgerflow.llm.corpus import read_corpus
from ledgerflow.llm.warc import WarcArchive, coalesce_ranges
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import pages, generate_text

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)
# Synthetic pages; one URL and one payload imitate WARC headers.
PAGES = [
    (4, "https://a.example/", "<p>shared é</p>"),
    (2, "https://b.example/", "<p>shared é</p>"),
    (None, "https://c.example/", "<p>shared é</p>"),
    (5, None, None),
    (6, "", ""),
    (7, "https://d.example/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "https://e.example/", generate_text(1, 200_000)),
    (9, "https://f.example/", "twice"),
    (9, "https://f.example/", "twice"),
    (10, "https://g.example/", "twice"),
]


def payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "crawl one"))
    archive.write(pages(spark, PAGES), CAPTURE_TIME, file_bytes=1000)
    return archive


def test_edge_case_pages_round_trip_exactly(archive, without_broadcasts):
    original_ids = {4: 2, None: 2, 6: 5, 10: 9}
    record_types = dict.fromkeys(original_ids, "revisit")
    expected = [
        (
            page_id,
            record_types.get(page_id, "response"),
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    pages_df = archive.read_pages(archive.index())
    assert_same_rows(
        collect_sorted_rows(pages_df, "page_id", "record_type", "refers_to", "payload"),
        expected,
    )


def test_index_entries_point_to_well_formed_records(archive, tmp_path):
    for entry in archive.index().collect():
        data = (tmp_path / "crawl one" / entry.file).read_bytes()
        record = gzip.decompress(data[entry.offset : entry.offset + entry.length])
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Type"] == entry.record_type
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"


def test_decodes_only_selected_records_and_their_originals(archive, tmp_path):
    corrupt_entry = archive.index().filter("page_id = 8").first()
    with open(tmp_path / "crawl one" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage made up for the test")
    selected_df = archive.read_pages(
        archive.index().filter("url = 'https://a.example/'")
    )
    assert collect_sorted_rows(selected_df, "page_id", "payload") == [
        (4, "<p>shared é</p>".encode())
    ]
    with pytest.raises(PythonException, match="decompressing"):
        archive.read_records(archive.index()).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, PAGES), CAPTURE_TIME, min_revisit_bytes=6)
    assert collect_sorted_rows(
        archive.index().filter("record_type = 'revisit'"), "page_id"
    ) == [(None,), (4,)]
    with pytest.raises(FileExistsError):
        archive.write(pages(spark, PAGES), CAPTURE_TIME)


def test_coalesce_ranges_respects_max_gap_and_max_read():
    locations = [("a", 0), ("a", 10), ("a", 25), ("a", 35), ("a", 51), ("b", 61)]
    ranges = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    groups = coalesce_ranges(ranges, max_gap=5, max_read=40)
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 25], [35], [51], [61]]


def test_query_returns_record_metadata_for_every_sample_page(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in collect_sorted_rows(
        read_corpus(spark, sample_dir, "pages")
    ):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), payload_digest(payload), *record_fields)
        )
    assert collect_sorted_rows(queries.warc_round_trip(spark, sample_dir)) == expected
