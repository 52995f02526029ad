"""Tests for WARC archives: file format, lossless round trips and corruption detection."""

import struct

import pytest
import zstandard

from filingferry.llm import queries, queries_sql
from filingferry.llm.warc import ArchiveSettings, read_archives, write_archives
from filingferry.llm.warc_format import read_records
from tests.llm import corpus
from tests.support import to_multiset, create_df, write_table

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
REVISITS = [
    (1, "http://a.example/1", LARGE),
    (1, "http://a.example/1", LARGE),
    (None, None, LARGE),
]
RESPONSES = [
    *[(7, "http://a.example/7", LARGE)] * 2,
    (2, "http://a.example/2", SMALL),
    (3, "http://a.example/3", SMALL),
    (4, None, None),
    # Synthetic injection attempt: the URL and payload mimic WARC record headers and delimiters.
    (5, "http://a.example/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, "http://a.example/none", ""),
    (6, "http://a.example/6", corpus.generate_text("long", 300_000)),
    *(
        (n, f"http://b.example/{n}", f"<p>{corpus.generate_text(n, 40)}</p>")
        for n in range(10, 310)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = corpus.create_df_with_conflicting_columns(
        spark, PAGES_SCHEMA, REVISITS + RESPONSES
    ).repartition(2)
    files_df = write_archives(
        pages, archive_dir, ArchiveSettings(file_bytes=20_000, sample_bytes=30_000)
    )
    return (
        archive_dir,
        files_df.collect(),
        read_archives(files_df, archive_dir).collect(),
    )


def test_round_trip_preserves_all_payloads(archive):
    _, files, records = archive
    responses = [record for record in records if record.record_type == "response"]
    expected = [(page_id, (html or "").encode()) for page_id, _, html in RESPONSES]
    assert to_multiset((r.page_id, bytes(r.payload)) for r in responses) == to_multiset(
        expected
    )
    [original_id] = {r.record_id for r in responses if r.page_id == 7}
    revisits = [
        (r.page_id, r.refers_to, r.payload)
        for r in records
        if r.record_type == "revisit"
    ]
    assert to_multiset(revisits) == to_multiset(
        (page[0], original_id, None) for page in REVISITS
    )
    assert len(files) > 2 and sum(file.n_records for file in files) == len(records)


def test_record_decompresses_from_its_frame_and_leading_dictionary(archive):
    archive_dir, _, records = archive
    [record] = [record for record in records if record.page_id == 100]
    content = (archive_dir / record.file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[record.offset : record.offset + record.length]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert decompressed.endswith(b"</p>\r\n\r\n")
    assert len(frame) < 0.7 * len(zstandard.compress(decompressed))


def test_detects_truncated_and_corrupted_files(archive):
    archive_dir, files, _ = archive
    content = (archive_dir / files[0].file).read_bytes()
    # Deliberately corrupted copies of a valid file.
    with pytest.raises(ValueError, match="cut short"):
        list(read_records([content[:-3]]))
    with pytest.raises(zstandard.ZstdError):
        list(read_records([content[:-1] + bytes([content[-1] ^ 1])]))


def test_writes_no_files_for_empty_input_and_one_for_single_page(spark, tmp_path):
    files_df = write_archives(create_df(spark, PAGES_SCHEMA, []), tmp_path)
    assert read_archives(files_df, tmp_path).collect() == []
    assert (
        write_archives(
            create_df(spark, PAGES_SCHEMA, [(None, None, None)]), tmp_path
        ).count()
        == 1
    )


def test_query_matches_sql(spark, lake):
    corpus.assert_matches_sql(
        queries.warc_archive(spark, lake), lake, queries_sql.ARCHIVED_RECORDS_SQL
    )


def test_query_matches_sql_on_edge_cases(spark, tmp_path, as_if_large):
    duplicate_pages = [
        (n, f"http://c.example/{n}", LARGE + "hot") for n in range(1000, 1100)
    ]
    write_table(
        tmp_path / "pages.parquet", PAGES_SCHEMA, REVISITS + RESPONSES + duplicate_pages
    )
    result_df = queries.warc_archive(spark, tmp_path)
    corpus.assert_matches_sql(result_df, tmp_path, queries_sql.ARCHIVED_RECORDS_SQL)
