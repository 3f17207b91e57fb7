"""Tests for persisted tables: versioning, batch reloads, load ledgers and upserts."""

from datetime import datetime
from decimal import Decimal

from loanloom.history.current_accounts import CurrentAccounts
from loanloom.history.derived_tables import STATUS_HISTORY, DerivedTable
from loanloom.plans.incremental import IncrementalReport
from loanloom.runtime.session import session_settings
from loanloom.sinks.buckets import BUCKETS_SETTING
from loanloom.sinks.report_table import ReportTable
from loanloom.sinks.versioned_table import VersionedTable
from tests.rows import (
    FEB,
    JAN,
    MAR,
    extract,
    create_df,
    padded,
    record,
    records,
    to_sorted_tuples,
)

LATER_TIMESTAMP = datetime(2024, 6, 1)


def test_read_merges_versions_across_compaction_and_ignores_uncommitted_write(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "k int, v string", ["k"], compact_after=2
    )
    assert to_sorted_tuples(table.read()) == []
    changes = [
        [(1, "a", "insert"), (2, "b", "insert")],
        [(1, None, "delete"), (2, None, "update")],
        [(3, "c", "insert")],
        [(1, "again", "insert")],
        [(9, "unfinished", "insert")],
    ]
    for version, rows in enumerate(changes):
        table.write_changes(
            version, create_df(spark, "k int, v string, change string", rows)
        )
    (tmp_path / "changes-00000004" / "_SUCCESS").unlink()

    assert (tmp_path / "full-00000002").exists()
    assert table.next_version() == 4
    assert to_sorted_tuples(table.read()) == [(1, "again"), (2, None), (3, "c")]
    assert to_sorted_tuples(table.read(before=2)) == [(2, None)]


def test_point_lookup_reads_one_bucket_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "k int, v int", ["k"], bucketed=True)
    for version, num_buckets in enumerate(["8", "5"]):
        with session_settings(spark, {BUCKETS_SETTING: num_buckets}):
            changes_df = create_df(
                spark, "k int, v int", ((key, version) for key in range(100))
            )
            table.write_changes(version, changes_df)
    result_df = table.read(only=create_df(spark, "k int", [(42,)]))
    assert to_sorted_tuples(result_df) == [(42, 1)]
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (2, 13)


def test_replace_batch_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_january_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in tmp_path.glob(f"table/*={JAN}/*")
        }

    table = ReportTable(spark, str(tmp_path / "table"), "published_report")
    table.publish(records(spark, record("1", JAN), record("2", FEB)))
    january_mtimes = get_january_mtimes()
    reloaded_df = records(spark, record("3", JAN), record("4", MAR))

    table.replace_batch(reloaded_df, MAR)
    assert spark.table(table.name).count() == 2
    table.replace_batch(reloaded_df, FEB)
    table.refresh()
    visible_rows = to_sorted_tuples(
        spark.table(table.name), "INFORMATION_DATE", "ACCOUNT_NUMBER"
    )
    assert visible_rows == [(JAN, padded("1")), (MAR, padded("4"))]
    assert january_mtimes and get_january_mtimes() == january_mtimes


def test_uncommitted_load_is_invisible_and_committed_load_is_not_reapplied(
    spark, tmp_path
):
    report = IncrementalReport(spark, str(tmp_path), tables={})
    first_df = extract(spark, record("1"))
    second_df = extract(spark, record("2"), record("3"))
    assert report.append(1, first_df)
    report.write_rows(2, second_df)
    assert report.read().count() == 1
    assert not report.append(1, second_df)
    assert report.append(2, second_df)
    assert to_sorted_tuples(report.ledger()) == [(1, 1, 0, 1, 1), (2, 2, 0, 2, 3)]


def test_late_record_does_not_overwrite_a_newer_batch(spark, tmp_path):
    accounts = CurrentAccounts(spark, str(tmp_path))
    newer_df = records(spark, record("1", FEB, capod121=None))
    late_df = records(
        spark, record("1", JAN, published_at=LATER_TIMESTAMP), record("2"), record(None)
    )
    accounts.merge(1, newer_df)
    pre_merge_df = accounts.read()
    accounts.merge(2, late_df)
    accounts.merge(2, late_df)

    columns = ("INFORMATION_DATE", "ACCOUNT_BALANCE", "first_seen")
    assert to_sorted_tuples(accounts.read(), *columns) == [
        (JAN, Decimal(100), JAN),
        (FEB, None, JAN),
    ]
    assert to_sorted_tuples(pre_merge_df, *columns) == [(FEB, None, FEB)]
    assert spark.read.parquet(accounts.quarantine_path).count() == 1


def test_skewed_account_partition_is_split_before_sort(
    spark, tmp_path, monkeypatch, capsys
):
    original_write_full = VersionedTable.write_full

    def explain_and_write(table, version, df):
        df.collect()
        df.explain()
        original_write_full(table, version, df)

    monkeypatch.setattr(VersionedTable, "write_full", explain_and_write)
    accounts = CurrentAccounts(spark, str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64"}
    ):
        accounts.merge(
            1, records(spark, *(record("1", batch) for batch in [JAN, MAR, FEB] * 20))
        )
    plan = capsys.readouterr().out
    assert "skewed" in plan
    assert "Sort" not in plan[plan.rindex("Exchange") :]
    assert to_sorted_tuples(accounts.read(), "INFORMATION_DATE", "first_seen") == [
        (MAR, JAN)
    ]


def test_late_and_restated_records_split_and_merge_validity_intervals(spark, tmp_path):
    history = DerivedTable(spark, str(tmp_path), STATUS_HISTORY)

    def merge_and_read(*rows):
        history.merge(records(spark, *rows))
        return to_sorted_tuples(
            history.table.read(), "valid_from", "valid_to", "SOURCE_ACCOUNT_STATUS_CODE"
        )

    arrears_record = record("1", FEB, acstd121=9)
    assert merge_and_read(record("1", JAN), record("1", MAR)) == [(JAN, None, "1")]
    assert merge_and_read(arrears_record) == [
        (JAN, FEB, "1"),
        (FEB, MAR, "9"),
        (MAR, None, "1"),
    ]
    assert merge_and_read(record("1", FEB, published_at=LATER_TIMESTAMP)) == [
        (JAN, None, "1")
    ]
    assert merge_and_read(arrears_record) == [(JAN, None, "1")]
    assert history.table.changes(3).isEmpty()
