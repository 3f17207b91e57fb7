"""Tests for compaction, retention and lookup release backfills, using synthetic data."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from loanloom import commands
from loanloom.plans import upkeep
from loanloom.plans.queries import lookup_release_backfill
from loanloom.plans.upkeep import TableMaintenance, accounts_past_retention
from loanloom.runtime import filesystem
from loanloom.sinks.report_table import ReportTable
from tests.rows import (
    FEB,
    JAN,
    MAR,
    padded,
    record,
    records,
    to_sorted_tuples,
    write_tables,
)


def create_stored_tables(spark, table_dir, *rows):
    ReportTable(spark, str(table_dir)).publish_by_day(records(spark, *rows))
    return TableMaintenance(spark, str(table_dir))


def files(table_dir, batch="*"):
    parquet_files = table_dir.glob(f"*={batch}/*.parquet")
    return {file: pq.read_metadata(file).num_rows for file in parquet_files}


@pytest.fixture
def stop_halfway(monkeypatch):
    """Return a helper that crashes a maintenance step after January's old files are deleted."""

    def run_with_crash(table_dir, step):
        def delete_files_and_crash(*_):
            for file in files(table_dir, JAN):
                file.unlink()
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(upkeep, "run_together", delete_files_and_crash)
            step()

    return run_with_crash


def test_compaction_recovers_from_crash_and_skips_compact_partitions(
    spark, tmp_path, stop_halfway
):
    table_dir = tmp_path / "report"
    january_rows = [
        record(None, published_at=datetime(2024, 2, 1 + n % 4)) for n in range(6)
    ]
    table = create_stored_tables(
        spark, table_dir, *january_rows, record("1", FEB), *[record("2", MAR)] * 4
    )
    expected_rows = to_sorted_tuples(table.rows())
    february_files = files(table_dir, FEB)
    assert len(files(table_dir, JAN)) == 4

    stop_halfway(table_dir, lambda: table.compact(rows_per_file=3))
    commands.compact(spark, str(table_dir), rows_per_file=3)
    assert to_sorted_tuples(table.rows()) == expected_rows
    assert [list(files(table_dir, batch).values()) for batch in (JAN, MAR)] == [
        [3, 3],
        [2, 2],
    ]
    assert files(table_dir, FEB) == february_files

    compacted_files = files(table_dir)
    table.compact(rows_per_file=3)
    assert files(table_dir) == compacted_files


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_load_is_split_across_tasks_with_one_publish_date_per_file(
    spark, tmp_path
):
    days = [1] * 12 + [2, 20, 20, 21]
    loans_df = records(
        spark, *(record(str(n), published_at=datetime(2024, 2, n)) for n in days)
    )
    table = ReportTable(spark, str(tmp_path / "report"), "report_by_day")
    table.publish_by_day(loans_df.repartition(3))

    accounts_per_file = (
        pq.read_table(file)["ACCOUNT_NUMBER"] for file in files(tmp_path / "report")
    )
    days_per_file = sorted(
        sorted({*map(int, accounts.to_pylist())}) for accounts in accounts_per_file
    )
    assert days_per_file.count([1]) > 1
    assert [file_days for file_days in days_per_file if file_days != [1]] == [
        [2],
        [20],
        [21],
    ]
    assert to_sorted_tuples(
        spark.table(table.name), "ACCOUNT_NUMBER"
    ) == to_sorted_tuples(loans_df, "ACCOUNT_NUMBER")


def test_crash_while_moving_compacted_files_causes_no_data_loss(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "the report"
    original_move = filesystem.move
    rows = (
        record(str(n), published_at=datetime(2024, 2, 10 + n % 2)) for n in range(11)
    )
    table = create_stored_tables(spark, table_dir, *rows)
    expected_rows = to_sorted_tuples(table.rows())

    def move_and_crash(*args):
        original_move(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "move", move_and_crash)
        table.compact(rows_per_file=4)
    assert to_sorted_tuples(table.rows()) == expected_rows
    assert sorted(files(table_dir).values()) == [3, 4, 4]


def test_only_valid_accounts_that_remain_closed_are_past_retention(spark):
    loans_df = records(
        spark,
        record("1", JAN),
        *(
            record(account, FEB, acstd121=99)
            for account in ("1", "2", "", "99999999999", None)
        ),
        record("2", MAR),
        record("3", MAR, acstd121=99),
        record("4", FEB, acstd121=99, dtscd121=None),
        record("5", FEB, acstd121=99, dtscd121=datetime(1900, 1, 1)),
    )
    assert to_sorted_tuples(accounts_past_retention(loans_df, closed_before=MAR)) == [
        (padded("1"),)
    ]


def test_purge_recovers_from_crash_and_leaves_no_purged_rows_on_disk(
    spark, tmp_path, stop_halfway
):
    table_dir = tmp_path / "report"
    rows = [
        record("1", JAN),
        record("2", JAN),
        record("1", FEB, acstd121=99),
        record("2", MAR),
    ]
    table = create_stored_tables(spark, table_dir, *rows)
    march_files = files(table_dir, MAR)

    stop_halfway(table_dir, lambda: table.purge(records(spark, record("1"))))
    data_dir = write_tables(tmp_path / "data", loan_extract=rows)
    commands.purge(spark, f"{data_dir}/loan_extract.parquet", str(table_dir), MAR)
    remaining_rows = to_sorted_tuples(
        table.rows(), "INFORMATION_DATE", "ACCOUNT_NUMBER"
    )
    assert remaining_rows == [(JAN, padded("2")), (MAR, padded("2"))]
    assert (
        sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))
        == 2
    )
    assert files(table_dir, MAR) == march_files


def test_backfill_uses_lookup_release_as_of_batch_date(spark, tmp_path):
    header = "source_account_status_code,source,account_status_code"
    lookup_name = "account_status_lookup"
    data_dir = write_tables(
        tmp_path,
        loan_extract=[
            record("1", batch, acstd121=n) for batch in (JAN, FEB, MAR) for n in (1, 9)
        ],
        account_status_lookup=[("1", "table"), ("9", "table")],
        lookup_files=[
            (1, lookup_name, FEB, f"{header}\n1,x,beaten\n9,x,beaten"),
            (2, lookup_name, FEB, f'{header}\r\n8,x,"open\n1,x,second\r\n'),
            (3, lookup_name, date(2024, 3, 5), header),
            (4, lookup_name, date(2024, 3, 6), "code,text\n1,unusable"),
            (5, lookup_name, date(2024, 4, 1), f"{header}\n1,x,too late"),
        ],
    )
    report_df = lookup_release_backfill(spark, data_dir)
    assert to_sorted_tuples(
        report_df, "INFORMATION_DATE", "account_status_code", "status_file_id"
    ) == [
        *[(JAN, "table", None)] * 2,
        *(
            (batch, status_code, 2)
            for batch in (FEB, MAR)
            for status_code in (None, "second")
        ),
    ]
