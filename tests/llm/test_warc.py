"""Tests that WARC archives round-trip and that corruption loses only the affected records."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from loanloom.errors import InputError
from loanloom.llm import warc
from loanloom.llm.queries import archived_pages
from loanloom.llm.tasks import map_batches
from loanloom.llm.warc import (
    quarantined_gaps,
    read_archives,
    restore_pages,
    write_archives,
)
from loanloom.llm.warc_format import Gap, Record, SalvageReader, serialise_record
from tests.comparison import assert_matches_sql_result
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "compression", [3, None], ids=["gzip", "plain"]
)
# The pages and the archive corruption in these tests are synthetic.
SHARED_HTML = "<p>é" + "x" * 95
PAGES = [
    (7, "http://a.test/7", SHARED_HTML),
    (3, "http://a.test/3", SHARED_HTML),
    (3, "http://a.test/3", SHARED_HTML),
    (None, None, SHARED_HTML),
    *((n, "http://a.test/hot", SHARED_HTML) for n in range(100, 130)),
    (10, "http://a.test/small", SHARED_HTML[:-1]),
    (11, "http://a.test/small", SHARED_HTML[:-1]),
    (12, "http://a.test/a b\r\nWARC-Type: revisit", None),
    (13, "", ""),
    (14, "http://a.test/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (15, "http://a.test/" + "long" * 5_000, generate_text(1, 300_000)),
]


def read_blocks_and_gaps(data, max_record_bytes=1 << 20):
    entries = list(SalvageReader(io.BytesIO(data), len(data), max_record_bytes))
    spans = sorted({(entry.offset, entry.length) for entry in entries})
    assert [offset for offset, _ in spans] + [len(data)] == [0, *map(sum, spans)]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@PARAMETRIZE_COMPRESSION
def test_edge_case_pages_round_trip(spark, tmp_path, as_on_a_cluster, compression):
    output_dir = str(tmp_path / "odd name 100%")
    pages_df = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    manifest = write_archives(pages_df, output_dir, compression=compression).collect()
    assert sum(row.n_records for row in manifest) == len(PAGES)
    assert all(
        Path(output_dir, row.archive).stat().st_size == row.n_bytes for row in manifest
    )

    contents_df = read_archives(spark, output_dir)
    assert quarantined_gaps(contents_df).isEmpty()
    restored_df = restore_pages(contents_df).select(
        "page_id", "payload", "record_type", "refers_to"
    )
    assert sort_rows(restored_df) == sort_rows(
        (page_id, (html or "").encode())
        + (
            ("revisit", 3)
            if html == SHARED_HTML and page_id != 3
            else ("response", None)
        )
        for page_id, _, html in PAGES
    )


@PARAMETRIZE_COMPRESSION
@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 4), st.floats(0, 1), st.integers(0, 60), st.binary(max_size=40))
def test_corrupt_record_does_not_affect_other_records(
    compression, corrupt_index, relative_offset, bytes_removed, noise
):
    blocks = [random.Random(n).randbytes(3_000 * n) for n in range(5)]
    records = [serialise_record(WARC_HEADERS, block, compression) for block in blocks]
    offset = int(relative_offset * len(records[corrupt_index]))
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + noise
        + records[corrupt_index][offset + bytes_removed :]
    )
    recovered, gaps = read_blocks_and_gaps(b"".join(records))
    assert recovered in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])
    assert gaps or recovered == blocks


@PARAMETRIZE_COMPRESSION
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.floats(0, 1), max_size=4), st.integers(0, 900), st.integers(7, 4_000)
)
def test_byte_range_reads_match_full_read(
    compression, relative_offsets, bytes_removed, split_bytes
):
    blocks = [random.Random(n).randbytes(200 * n) for n in range(8)]
    data = b"".join(
        serialise_record(WARC_HEADERS, block, compression) for block in blocks
    )
    for offset in (
        int(relative_offset * len(data)) for relative_offset in relative_offsets
    ):
        data = data[:offset] + b"junk" + data[offset + bytes_removed :]
    reader = SalvageReader(io.BytesIO(data), len(data), 1 << 20)
    ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    splits = [reader.between(*span, compressed=bool(compression)) for span in ranges]
    assert [entry for split in splits for entry in split] == list(reader)


def test_rejects_split_through_nested_archive():
    inner_record = serialise_record(WARC_HEADERS, b"inner", None)
    data = serialise_record(WARC_HEADERS, inner_record, None)
    assert read_blocks_and_gaps(data) == ([inner_record], [])
    with pytest.raises(InputError):
        list(
            SalvageReader(io.BytesIO(data), len(data), 1 << 20).between(
                0, 20, compressed=False
            )
        )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    data = b"".join(
        serialise_record(WARC_HEADERS, random.Random(n).randbytes(900), 3)
        for n in range(40)
    )
    (tmp_path / "large.warc.gz").write_bytes(
        data[:9_000] + bytes(2_500) + data[11_000:]
    )
    (tmp_path / "empty.warc").touch()
    split_df = read_archives(spark, str(tmp_path), split_bytes=10_000)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() >= 4
    assert sort_rows(split_df) == sort_rows(read_archives(spark, str(tmp_path)))
    assert quarantined_gaps(split_df).count() == 1


def test_gaps_report_validation_failure_reason():
    valid_record = serialise_record(WARC_HEADERS, b"good", 3)
    plain_record = serialise_record(WARC_HEADERS, b"hello", None)
    for invalid_record, reason in [
        (b"noise \x1f\x8b\x08 WARC/1.0\r\n", "no record header"),
        (valid_record[:-6] + b"\0" * 6, "corrupt gzip member"),
        (plain_record.replace(b"hello", b"jello"), "wrong block digest"),
        (plain_record.replace(b"Length: 5", b"Length: 50"), "wrong content length"),
        (plain_record.replace(b"WARC-Date", b"Date"), "malformed record header"),
        (serialise_record(WARC_HEADERS, bytes(2 << 20), 3), "record too large"),
    ]:
        assert read_blocks_and_gaps(valid_record + invalid_record + valid_record) == (
            [b"good"] * 2,
            [(len(valid_record), len(invalid_record), reason)],
        )
    assert read_blocks_and_gaps(valid_record + valid_record[:30])[1] == [
        (len(valid_record), 30, "truncated gzip member")
    ]
    assert read_blocks_and_gaps(b"") == ([], [])


def test_reads_records_from_third_party_writers():
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: 2024\r\n"
        b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\n"
        b"hello\r\n\r\n"
    )
    assert read_blocks_and_gaps(record + gzip.compress(record * 2)) == (
        [b"hello"] * 3,
        [],
    )


def test_corrupt_archive_reports_gap_and_orphaned_revisits(spark, tmp_path):
    rows = [
        (n, "http://a.test/", html)
        for n, html in enumerate([SHARED_HTML, SHARED_HTML, "b"], 1)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    (manifest_row,) = write_archives(pages_df, str(tmp_path)).collect()
    archive_path = tmp_path / manifest_row.archive
    data = archive_path.read_bytes()
    assert hashlib.sha256(SHARED_HTML.encode()).hexdigest().encode() in gzip.decompress(
        data
    )
    archive_path.write_bytes(data[:50] + b"damage" + data[56:])

    contents_df = read_archives(spark, str(tmp_path))
    (gap,) = quarantined_gaps(contents_df).collect()
    assert (gap.offset, gap.length) == (
        0,
        contents_df.where("page_id = 2").first().offset,
    )
    restored_df = restore_pages(contents_df).select("page_id", "payload", "refers_to")
    assert sort_rows(restored_df) == [(2, None, None), (3, b"b", None)]


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    def flaky_map_batches(df, write_fn, schema):
        return map_batches(
            df, lambda batches: fail_first_attempt(write_fn(batches)), schema
        )

    with monkeypatch.context() as patch:
        patch.setattr(warc, "map_batches", flaky_map_batches)
        write_archives(
            spark.createDataFrame(PAGES[:9], SCHEMA).coalesce(2), str(tmp_path)
        )
    assert read_archives(spark, str(tmp_path)).count() == 9


def test_empty_input_writes_no_records_and_reused_directory_is_rejected(
    spark, tmp_path
):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert write_archives(empty_df, str(tmp_path)).isEmpty()
    assert restore_pages(read_archives(spark, str(tmp_path))).isEmpty()
    with pytest.raises(InputError):
        write_archives(empty_df, str(tmp_path))


def test_sample_pages_match_reference_sql(spark, small_dir):
    assert_matches_sql_result(
        archived_pages(spark, small_dir), small_dir, "archived_pages"
    )
