"""Round-trip tests for WARC archives, covering full scans and lookups by record ID."""

import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from cardsieve.llm.queries import archived_pages
from cardsieve.llm.warc import (
    ArchiveLayout,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from cardsieve.llm.warc_records import Capture, format_record, parse_records
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, frame, records, to_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_DATE = "2024-01-31T12:00:00Z"

# Synthetic pages, including attempts to inject WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/ä b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00é😀"),
    (4, "http://example.org/long", generate_text(1, 200_000)),
]
ROWS = [
    *EDGE_CASE_PAGES,
    *(
        (n, f"http://example.org/{n}", generate_text(n % 60, 200))
        for n in range(10, 100)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive")
    pages_df = with_clashing_columns(
        frame(spark, [*ROWS, ROWS[-1], (None, "x", "y")], PAGES_SCHEMA)
    )
    write_archive(
        pages_df.coalesce(2),
        archive_dir,
        WARC_DATE,
        layout=ArchiveLayout(4_000, 10_000),
    )
    return archive_dir


def build_expected_records(rows: list[tuple]) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    return expected


def test_all_payloads_round_trip(spark, archive):
    rows = records(read_archive(spark, archive))
    payloads = {row["record_id"]: row["payload"] for row in rows}
    restored = [
        (r["page_id"], payloads[r["refers_to_record"] or r["record_id"]]) for r in rows
    ]
    assert_same_rows(
        restored, [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    )
    urls = {row["page_id"]: row["url"] for row in rows}
    assert urls[1] == "urn:page:1"
    assert urls[3] == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"


def test_bundles_follow_zstd_seekable_format(spark, archive):
    index = records(read_index(spark, archive))
    assert len({row["bundle"] for row in index}) > 3
    assert max(row["frame"] for row in index) > 1
    for row in index:
        data = Path(archive, "bundles", row["bundle"]).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        seek_table_offset = sum(size for size, _ in frame_sizes)
        assert magic == 0x8F92EAB1
        assert struct.unpack_from("<II", data, seek_table_offset) == (
            0x184D2A5E,
            8 * n_frames + 9,
        )
        start = sum(size for size, _ in frame_sizes[: row["frame"]])
        content = zstandard.decompress(
            data[start : start + frame_sizes[row["frame"]][0]]
        )
        assert len(content) == frame_sizes[row["frame"]][1]
        record = content[row["offset"] :][: row["length"]]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {row['record_id']}".encode() in record


def test_fetches_records_by_id(spark, archive):
    expected = sorted(to_tuples(read_archive(spark, archive)))[::7]
    requested_ids = [(row[1],) for row in expected] * 2 + [
        ("<urn:uuid:unknown>",),
        (None,),
    ]
    assert_same_rows(
        fetch_records(frame(spark, requested_ids, "record_id STRING"), archive),
        expected,
    )


def test_ignores_orphaned_files_from_failed_tasks(spark, archive):
    Path(archive, "bundles", "left-behind.warc.zst").write_bytes(b"cut off")
    assert read_archive(spark, archive, with_payloads=False).count() == len(ROWS)


def test_archived_pages_returns_metadata_for_every_page(spark, sample_dir, tmp_path):
    pages = to_tuples(pq.read_table(f"{sample_dir}/pages.parquet"))
    sample_rows = [(page_id + 1_000, url, html) for page_id, url, html in pages]
    columns = dict(zip(("page_id", "url", "html"), zip(*ROWS, *sample_rows)))
    pq.write_table(pa.table(columns), tmp_path / "pages.parquet")
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        build_expected_records([*ROWS, *sample_rows]),
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "xx"), (4, "d", "xx")],
        PAGES_SCHEMA,
    )
    write_archive(pages_df, str(tmp_path / "web"), WARC_DATE, min_revisit_bytes=2)
    record_types = dict(
        to_tuples(read_archive(spark, str(tmp_path / "web")), "page_id", "record_type")
    )
    assert record_types == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_archive(
            frame(spark, [], PAGES_SCHEMA), str(tmp_path / "web"), WARC_DATE
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path / "web")).collect() == []


def test_detects_corrupted_payload():
    record = format_record(Capture(1, None, b"payload", None, None), "<id>", WARC_DATE)
    # Simulate corruption by modifying the payload after serialization.
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(record.replace(b"\npayload", b"\nPAYLOAD")))
