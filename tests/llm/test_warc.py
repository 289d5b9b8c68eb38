import gzip
import zlib
from pathlib import Path

import pytest

from logsieve.llm import queries, queries_sql
from logsieve.llm.warc import (
    HEADER_BYTES,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpora import (
    SCHEMAS,
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows


def make_warc_record(record_id: int, block: bytes) -> bytes:
    """A record as another crawler might write it, made up for the tests."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return f"{header}content-length:{len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def members(path: str) -> list[bytes]:
    remaining = Path(path.removeprefix("file:")).read_bytes()
    decompressed = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return decompressed


def normalize(spark, tmp_path: Path, content: bytes):
    source = tmp_path / "crawl.warc.gz"
    source.write_bytes(content)
    paths_df = frame(
        spark, {"path": "string"}, [(str(source),), (str(source),), (None,)]
    )
    (report,) = normalize_archives(paths_df, str(tmp_path / "out")).collect()
    return report


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.archived_pages(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, corpus_dir)


def test_normalization_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    pages = [
        (n, f"https://example.org/{n}", generate_text(n % 15, 300)) for n in range(20)
    ]
    pages_df = with_conflicting_columns(frame(spark, SCHEMAS["pages"], pages)).coalesce(
        1
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "whole"), archive_bytes=15_000
    )
    reports = normalize_archives(archives_df, str(tmp_path / "seekable")).collect()
    assert len(reports) > 1
    assert sum(report.records for report in reports) == 20
    for report in reports:
        assert members(report.source) == [b"".join(members(report.path))]
        assert len(members(report.path)) == report.records

    records_df = read_records(read_index(spark, str(tmp_path / "seekable")))
    expected = [(n, url, b"" if n < 5 else html.encode()) for n, url, html in pages]
    assert rows(records_df, "page_id", "url", "payload") == expected


def test_index_supports_random_access_to_third_party_archive_after_rerun(
    spark, tmp_path
):
    blocks = [b"", make_warc_record(9, b"nested"), bytes(range(256)) * 10_000, b"last"]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    stream = b"".join(records)
    for _ in range(2):
        report = normalize(
            spark, tmp_path, gzip.compress(stream[:99]) + gzip.compress(stream[99:])
        )
    assert (members(report.path), report.error) == (records, None)

    index_df = read_index(spark, str(tmp_path / "out"))
    assert index_df.count() == 4
    entry_df = index_df.filter("record_id = '<urn:test:2>'")
    assert rows(read_records(entry_df), "payload") == [(blocks[2],)]


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "ending",
    [
        gzip.compress(make_warc_record(1, b"x" * 100)[:-20]),
        gzip.compress(make_warc_record(1, b"")[:30]),
        gzip.compress(b"not a record\r\n"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"),
        gzip.compress(make_warc_record(1, generate_text(1, 500).encode()))[:-200],
        b"not gzip",
        gzip.compress(
            make_warc_record(1, b"").replace(b"resource", b"x" * HEADER_BYTES)
        ),
    ],
    ids=["block", "header", "version", "length", "stream", "frame", "endless"],
)
def test_corrupt_archive_keeps_complete_records_and_reports_error(
    spark, tmp_path, ending
):
    report = normalize(
        spark, tmp_path, gzip.compress(make_warc_record(0, b"fine")) + ending
    )
    assert members(report.path) == [make_warc_record(0, b"fine")]
    assert report.records == 1 and report.error
