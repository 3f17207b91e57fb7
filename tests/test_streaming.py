"""Tests for streaming jobs with out-of-order data and crashes between write and commit."""

import os
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.operators.lookups import MASTER
from loanloom.sinks.buckets import BucketedCopy
from loanloom.sinks.control_files import EXCEPTION_COUNT, REPORT_COUNT, SOURCE_COUNT
from loanloom.sources.delimited import read_delivery
from loanloom.streaming.backfill import replay_loads, stream_in_place
from loanloom.streaming.closures import ClosureEvents
from loanloom.streaming.exposure import CustomerExposure
from loanloom.streaming.first_arrivals import DeduplicationStream
from loanloom.streaming.monitors import HourlyArrivals, PublishingSessions
from loanloom.streaming.reporting import ReportingStream
from loanloom.streaming.runner import read_inbox
from tests.rows import (
    FEB,
    JAN,
    MAR,
    FAR_FUTURE_TIMESTAMP,
    create_arrow_table,
    padded,
    record,
    table,
    to_sorted_tuples,
)

NOON = datetime(2024, 6, 1, 12)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes rows to the inbox, runs a job and returns its result.

    With ``crash=True``, the job fails between write and commit and is then restarted.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_process(job, *rows, crash=False):
        file = inbox / f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(create_arrow_table("loan_extract", rows), file)
        original_store = job.store

        def store_and_crash(*args):
            original_store(*args)
            raise ConnectionError

        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(job, "store", store_and_crash)
                job.catch_up(read_inbox(spark, str(inbox)))
        job.catch_up(read_inbox(spark, str(inbox)))
        return job.result()

    return write_and_process


def test_reporting_stream_writes_each_output_exactly_once(spark, tmp_path, deliver):
    job = ReportingStream(spark, str(tmp_path), tables={})
    loan = record("1")
    deliver(job, loan)
    report_df = deliver(
        job, loan, record("2", acstd121=2, efdcd121=FAR_FUTURE_TIMESTAMP), crash=True
    )

    assert to_sorted_tuples(report_df, "ACCOUNT_NUMBER") == [(padded("1"),)] * 2
    assert read_delivery(spark, f"{tmp_path}/staging").count() == 3
    assert read_delivery(spark, f"{tmp_path}/exceptions").count() == 1
    counts_df = job.controls(1).counts(SOURCE_COUNT, EXCEPTION_COUNT, REPORT_COUNT)
    control_counts = dict(to_sorted_tuples(counts_df, "file_name", "row_count"))
    assert control_counts == {SOURCE_COUNT: 2, EXCEPTION_COUNT: 1, REPORT_COUNT: 1}


def test_deduplication_drops_duplicates_and_keeps_unseen_late_records(
    spark, tmp_path, deliver
):
    job = DeduplicationStream(spark, str(tmp_path))
    original = record(record_id=1)
    deliver(job, original, original, record(record_id=2, published_at=NOON))
    result_df = deliver(job, original, record(record_id=3), crash=True)
    assert to_sorted_tuples(result_df, "record_id") == [(1,), (2,), (3,)]


def test_late_record_is_counted_in_its_event_time_window(spark, tmp_path, deliver):
    job = HourlyArrivals(spark, str(tmp_path))
    deliver(job, record(), record(published_at=NOON))
    result_df = deliver(
        job, record(published_at=datetime(2024, 2, 1, 0, 59)), crash=True
    )
    assert to_sorted_tuples(result_df) == [
        (datetime(2024, 2, 1), 2, 0, 0, 1),
        (NOON, 1, 1, 0, 122),
    ]


def test_late_record_merges_two_session_windows(spark, tmp_path, deliver):
    job = PublishingSessions(spark, str(tmp_path))
    midpoint = NOON + timedelta(minutes=30)
    end_time = NOON + timedelta(hours=1)
    assert (
        deliver(job, record(published_at=NOON), record(published_at=end_time)).count()
        == 2
    )
    result_df = deliver(job, record(batch=FEB, published_at=midpoint), crash=True)
    assert to_sorted_tuples(result_df) == [("7", NOON, end_time, 3, JAN, FEB)]


def test_exposure_updates_when_account_closes_or_changes_customer(
    spark, tmp_path, deliver
):
    job = CustomerExposure(spark, str(tmp_path))
    deliver(
        job, record("1", JAN), record("2", FEB), record("3", FEB, clcad121="SELLER")
    )
    result_df = deliver(
        job,
        record("2", MAR, acstd121=99),
        record("3", MAR, clcad121="BUYER"),
        record("1", JAN, clcad121="STALE", published_at=datetime(2024, 1, 1)),
        crash=True,
    )
    assert to_sorted_tuples(result_df) == [
        ("ABCDEFG001", 1, Decimal(100), JAN),
        ("BUYER  001", 1, Decimal(100), MAR),
    ]
    changes = dict(
        to_sorted_tuples(job.customers.changes(1), "CIF_CUSTOMER_KEY", "change")
    )
    assert changes == {
        "ABCDEFG001": "update",
        "BUYER  001": "insert",
        "SELLER 001": "delete",
    }


def test_closure_events_are_inserted_updated_and_deleted(spark, tmp_path, deliver):
    job = ClosureEvents(spark, str(tmp_path))
    closure_records = [record(account, MAR, acstd121=99) for account in "123"]
    deliver(job, record("1", JAN), record("2", JAN), *closure_records)
    result_df = deliver(
        job,
        record("1", MAR, published_at=NOON),
        record("2", FEB),
        record("3", JAN),
        crash=True,
    )
    events = to_sorted_tuples(result_df, "ACCOUNT_NUMBER", "last_live_date")
    assert events == [(padded("2"), FEB), (padded("3"), JAN)]
    changes = to_sorted_tuples(job.notices(1), "ACCOUNT_NUMBER", "change")
    assert [change for _, change in changes] == ["delete", "update", "insert"]


def test_file_with_an_old_modification_time_is_not_skipped(spark, tmp_path, deliver):
    job = DeduplicationStream(spark, str(tmp_path))
    deliver(job, record(record_id=1))
    restored_file = tmp_path / "inbox" / "restored.parquet"
    pq.write_table(
        create_arrow_table("loan_extract", [record(record_id=2)]), restored_file
    )
    os.utime(restored_file, (NOON.timestamp(), NOON.timestamp()))
    assert to_sorted_tuples(deliver(job), "record_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("in_place", "deliveries"), [(True, [2, 2, 1]), (False, [5, 0, 0])]
)
def test_backfill_supports_in_place_and_replay_modes(
    spark, tmp_path, in_place, deliveries
):
    (tmp_path / "extract").mkdir()
    for n in range(5):
        arrow_table = create_arrow_table("loan_extract", [record(record_id=n)])
        pq.write_table(arrow_table, tmp_path / "extract" / f"{n}.parquet")
    job = DeduplicationStream(spark, str(tmp_path / "job"))
    if in_place:
        stream_in_place(job, str(tmp_path / "extract"), files_per_delivery=2)
    else:
        extract_df = spark.read.parquet(str(tmp_path / "extract"))
        replay_loads(
            job, extract_df.withColumn("record_id", extract_df["record_id"].cast("int"))
        )

    assert to_sorted_tuples(job.result(), "record_id") == [(n,) for n in range(5)]
    batch_dirs = sorted((tmp_path / "job" / "records").iterdir())
    assert [
        spark.read.parquet(str(batch_dir)).count() for batch_dir in batch_dirs
    ] == deliveries


@pytest.mark.parametrize(
    "lacking", ["acstd121", "acnod121", "capod121", "siald121", "efdcd121"]
)
def test_missing_required_column_fails_stream_before_writing_output(
    spark, tmp_path, deliver, lacking
):
    arrow_table = create_arrow_table("loan_extract", [record()]).drop_columns([lacking])
    pq.write_table(arrow_table, tmp_path / "inbox" / "short.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"short.parquet lacks .* column {lacking}"
    ):
        deliver(ReportingStream(spark, str(tmp_path), tables={}), record())
    assert {path.name for path in tmp_path.iterdir()} == {"inbox", "checkpoint"}


def test_small_micro_batch_reads_one_bucket_without_shuffling_master(
    spark, tmp_path, deliver, as_on_a_cluster, capsys
):
    master_rows = [(padded(str(n)), str(n)) for n in range(99)]
    master = MASTER.bind(table(spark, "account_master", master_rows))
    report_df = deliver(
        ReportingStream(spark, str(tmp_path), {MASTER: master}), record("7")
    )
    assert to_sorted_tuples(report_df, "dm9_status") == [("7",)]

    bucketed_master = BucketedCopy(master.entries, "ACCOUNT_NUMBER", "master_copy")
    bucketed_master.matching(report_df.select("ACCOUNT_NUMBER")).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert re.search(r"PartitionFilters: \[.*_bucket#\d+ = \d+", plan)
