"""Tests for archive round trips and conformance to the WARC and seekable Zstandard formats."""

import io
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from pendopo.llm.seekable import FrameReader
from pendopo.llm.warc import Archive, with_response
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. Two of them mimic the archive's own record framing.
PAGES = [
    *[
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 300)}</p>")
        for n in range(40)
    ],
    *[(n, f"https://example.org/large/{n}", "é" * 500) for n in (50, 52, 51)],
    *[(n, "https://example.org/small", "x" * 999) for n in (53, 54)],
    (52, "https://example.org/large/52", "é" * 500),
    (None, "https://example.org/nameless", "é" * 500),
    (55, None, None),
    (56, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"),
    (57, "https://example.org/long", generate_text(57, 100_000)),
    (58, "https://example.org/ä", "HTTP/1.1 200 OK\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    archive = Archive(spark, str(tmp_path_factory.mktemp("warc") / "a folder"))
    pages = with_clashing_columns(make_df(spark, PAGE_SCHEMA, PAGES)).repartition(2)
    archive.write(pages, frame_bytes=5000, bundle_bytes=8000)
    return archive


def read_bundle_bytes(archive: Archive) -> list[bytes]:
    return [path.read_bytes() for path in Path(archive.folder, "bundles").iterdir()]


def test_pages_round_trip(archive):
    assert_same_rows(archive.pages(), [(n, url, html or "") for n, url, html in PAGES])


def test_only_large_duplicate_payloads_become_revisits_of_max_page_id(archive):
    revisits = with_response(archive.records(), "page_id").filter(
        "record_type = 'revisit'"
    )
    actual = revisits.select("page_id", "response.page_id", "payload")
    assert_same_rows(actual, [(50, 52, b""), (51, 52, b""), (None, 52, b"")])


def test_plain_zstandard_reader_reads_complete_records_sequentially(archive):
    record_count = 0
    for bundle in read_bundle_bytes(archive):
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle, read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(PAGES)


def test_seek_tables_cover_all_bytes_and_frames_contain_multiple_records(archive):
    total_frames = 0
    for bundle in read_bundle_bytes(archive):
        frame_count, _, magic = struct.unpack("<IBI", bundle[-9:])
        table_offset = len(bundle) - 9 - 8 * frame_count
        sizes = [size for size, _ in struct.iter_unpack("<II", bundle[table_offset:-9])]
        assert magic == 0x8F92EAB1 and sum(sizes) == table_offset - 8
        assert struct.unpack_from("<II", bundle, table_offset - 8) == (
            0x184D2A5E,
            8 * frame_count + 9,
        )
        total_frames += frame_count
    assert 2 < len(read_bundle_bytes(archive)) < total_frames < len(PAGES) / 2


def test_record_lookup_skips_other_frames_and_orphaned_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGE_SCHEMA, PAGES[:3]).coalesce(1), frame_bytes=1)
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Corrupt the first frame and simulate a partially written bundle left by a failed task.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    bundle.with_name("torn.warc.zst").write_bytes(b"torn")

    last_frame_entries = archive.index().filter("frame = 2")
    (record,) = archive.records(last_frame_entries).collect()
    assert record.payload.decode() == PAGES[last_frame_entries.first().page_id][2]


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGE_SCHEMA, [(1, "a\r\nPage-ID: 2", "")]))
    assert_same_rows(archive.pages(), [(1, "a%0D%0APage-ID:%202", "")])


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGE_SCHEMA, []))
    with pytest.raises(AnalysisException):
        archive.write(make_df(spark, PAGE_SCHEMA, PAGES))
    assert archive.pages().isEmpty() and not read_bundle_bytes(archive)


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(zstandard.compress(b"an ordinary frame")))
