"""Tests for CLI commands as a scheduler would invoke them: written data, stdout and errors."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loanloom import cli
from loanloom.history.current_accounts import CurrentAccounts
from loanloom.history.derived_tables import STATUS_HISTORY, DerivedTable
from loanloom.plans.data_folder import reporting_paths
from loanloom.plans.reporting import run_reporting_job
from loanloom.sinks.control_files import REPORT_COUNT, ControlFiles
from loanloom.sinks.report_table import ReportTable
from loanloom.streaming.monitors import ControlTotals
from tests.comparison import assert_matches_sql_result
from tests.rows import (
    FEB,
    JAN,
    MAR,
    FAR_FUTURE_TIMESTAMP,
    create_arrow_table,
    to_text_row,
    padded,
    record,
    records,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.fixture
def load(tmp_path):
    def write_extract(name, *rows):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table("loan_extract", rows), tmp_path / name)
        return tmp_path / name

    return write_extract


def test_list_prints_query_descriptions(run):
    assert "route_loans: Where each extract row goes" in run("list")


def test_query_writes_result(spark, run, odd_dir, tmp_path):
    run("query", "route_loans", odd_dir, tmp_path / "routes")
    result_df = spark.read.parquet(str(tmp_path / "routes"))
    assert_matches_sql_result(result_df, odd_dir, "route_loans")
    with pytest.raises(AssertionError, match="rows only in expected"):
        assert_matches_sql_result(result_df.distinct(), odd_dir, "route_loans")
    with pytest.raises(SystemExit, match="no query routes"):
        run("query", "routes", odd_dir, tmp_path / "other")


def test_gate_fails_on_row_count_drop_or_missing_batch(run, load):
    extract_path = load("extract", record("1", JAN), record("2", JAN), record("1", FEB))
    assert run("gate", extract_path, JAN) == f"{JAN} passed 7 checks"
    with pytest.raises(SystemExit, match="row_change 0.5 > 0.1"):
        run("gate", extract_path, FEB)
    with pytest.raises(SystemExit, match="no rows"):
        run("gate", extract_path, MAR)


def test_audit_and_control_totals_reconcile_delivery(spark, run, tmp_path):
    loans = [record("1"), record("2", acstd121=2, efdcd121=FAR_FUTURE_TIMESTAMP)]
    master_rows = [(padded("1"),)] * 2
    data_dir = write_tables(
        tmp_path / "in", loan_extract=loans, account_master=master_rows
    )
    paths = reporting_paths(spark, data_dir, str(tmp_path))
    run_reporting_job(spark, paths)
    control_files = ControlFiles(spark, paths.exceptions)

    run("control-totals", paths.extract, data_dir, paths.exceptions)
    assert to_sorted_tuples(control_files.totals()) == [(2, Decimal(200), "[2,200.00]")]
    assert "report 2 of 2" in run("audit", *paths.outputs)
    control_files.withdraw(REPORT_COUNT)
    with pytest.raises(SystemExit, match="report 2 of None"):
        run("audit", *paths.outputs)
    assert (
        to_sorted_tuples(ControlFiles(spark, paths.staging).counts(REPORT_COUNT)) == []
    )


def test_compare_ignores_row_order_but_not_duplicates(spark, run, load, tmp_path):
    row, null_key_row = record("1"), record(None)
    old_path = load("old", row, null_key_row)
    assert "same rows" in run(
        "compare", old_path, load("reordered", null_key_row, row), tmp_path / "none"
    )
    with pytest.raises(SystemExit, match="1 rows differ"):
        run(
            "compare",
            old_path,
            load("repeated", row, null_key_row, null_key_row),
            tmp_path / "differences",
        )
    diff_df = spark.read.parquet(str(tmp_path / "differences"))
    assert to_sorted_tuples(diff_df, "acnod121", "in_old", "in_new") == [(None, 1, 2)]


def test_load_batch_incrementally_loads_named_table(
    spark, run, load, empty_dir, tmp_path
):
    extract_path = load("extract", record("1", JAN), record("2", FEB), record("3", MAR))
    for batch_date in (JAN, FEB, FEB):
        run(
            "load-batch",
            extract_path,
            empty_dir,
            tmp_path / "table",
            batch_date,
            "--name",
            "by_batch",
        )
    assert to_sorted_tuples(spark.table("by_batch"), "INFORMATION_DATE") == [
        (JAN,),
        (FEB,),
    ]


def test_append_and_merge_commands_update_target_tables(
    spark, run, load, empty_dir, tmp_path
):
    extract_path = load("extract", record("1", JAN), record("1", FEB, acstd121=99))
    append_args = ("append-report", extract_path, empty_dir, tmp_path / "report", 7)
    assert [run(*append_args), run(*append_args)] == [
        "load 7 was added",
        "load 7 was complete already",
    ]

    run("merge-accounts", extract_path, tmp_path / "accounts", 7)
    accounts_df = CurrentAccounts(spark, str(tmp_path / "accounts")).read()
    assert to_sorted_tuples(accounts_df, "INFORMATION_DATE", "first_seen") == [
        (FEB, JAN)
    ]

    run("merge-history", extract_path, tmp_path / "history")
    history_df = DerivedTable(
        spark, str(tmp_path / "history"), STATUS_HISTORY
    ).table.read()
    assert to_sorted_tuples(history_df, "valid_from", "valid_to") == [
        (JAN, FEB),
        (FEB, None),
    ]


def test_streams_resume_from_checkpoint(spark, run, load, empty_dir, tmp_path):
    for name in ("inbox/first", "inbox/second"):
        input_dir = load(name, record()).parent
        run("stream", "control-totals", input_dir, tmp_path / "totals")
    totals_df = ControlTotals(spark, str(tmp_path / "totals")).result()
    assert to_sorted_tuples(totals_df) == [
        (JAN, "accepted", 2, Decimal(200), datetime(2024, 2, 1))
    ]

    run(
        "stream-report",
        input_dir,
        empty_dir,
        tmp_path / "out",
        "--max-files",
        1,
        "--source-code",
        "X",
    )
    report_df = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert to_sorted_tuples(report_df, "delivery", "SOURCE_CODE") == [
        (0, "X"),
        (1, "X"),
    ]


def test_sql_exposes_pipeline_stages_as_views(spark, run, tmp_path):
    loans = [
        record("1"),
        record("1"),
        record("2", acstd121=2, efdcd121=FAR_FUTURE_TIMESTAMP),
        record(acstd121=2),
    ]
    data_dir = write_tables(tmp_path / "in", loan_extract=loans)
    views = ("loan_records", "exception_loans", "loan_report", "account_snapshots")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    run("sql", f"SELECT {count_subqueries}", data_dir, tmp_path / "counts")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        (4, 1, 2, 2)
    ]


def test_query_reads_csv_lookup_table_from_data_directory(spark, run, tmp_path):
    data_dir = write_tables(tmp_path / "in", loan_extract=[record(record_id=1)])
    csv_content = "Source,SOURCE_ACCOUNT_STATUS_CODE,canonical\nx,1,ACT\n"
    (tmp_path / "in" / "account_status_lookup.csv").write_text(csv_content)
    run("query", "lookup_account_status", data_dir, tmp_path / "out")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "1", "ACT")
    ]


def test_quarantine_writes_malformed_record_unchanged_and_deduplicated(run, tmp_path):
    # The decimal comma is synthetic test data.
    valid_row = to_text_row(record("1"))
    malformed_row = to_text_row(record("2", capod121="12,50"))
    pq.write_table(
        create_arrow_table(
            "loan_extract_text", [valid_row, malformed_row, malformed_row]
        ),
        tmp_path / "text",
    )
    assert (
        run("quarantine", tmp_path / "text", tmp_path / "out")
        == "records quarantined: 1"
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [malformed_row]


def test_screen_requires_only_account_master_summary(run, load, tmp_path):
    pq.write_table(
        create_arrow_table("account_master", [(padded("1"),), (None,)]),
        tmp_path / "master",
    )
    run("summarise-master", tmp_path / "master", tmp_path / "summary")
    extract_path = load("extract", record("1"), record("2"), record("2"), record(None))
    run("screen", extract_path, tmp_path / "summary", tmp_path / "unknown")
    unknown_accounts = pq.read_table(tmp_path / "unknown").to_pylist()
    assert unknown_accounts == [{"ACCOUNT_NUMBER": padded("2"), "row_count": 2}]


def test_saved_model_scores_later_batch(spark, run, load, tmp_path):
    closed_account_rows = [record("1", JAN, actpd121=2), record("1", FEB, acstd121=99)]
    history_path = load(
        "history", *closed_account_rows, record("2", JAN), record("2", FEB)
    )
    run("train-risk", "closure", history_path, tmp_path / "model")
    later_batch_path = load("later", record("3", MAR, actpd121=2), record("4", MAR))
    run(
        "score-risk",
        "closure",
        later_batch_path,
        tmp_path / "model",
        tmp_path / "scores",
    )
    scores = dict(to_sorted_tuples(spark.read.parquet(str(tmp_path / "scores"))))
    assert scores[padded("3")] > 0.5 > scores[padded("4")]
    with pytest.raises(SystemExit, match="the events are closure, arrears"):
        run("train-risk", "default", history_path, tmp_path / "other")


def test_query_writes_side_output_to_store_path(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loan_extract_text=[to_text_row(record(capod121="1,5"))]
    )
    run(
        "query",
        "text_cast_failures",
        data_dir,
        tmp_path / "values",
        "--store",
        tmp_path / "kept",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "kept")), "capod121") == [
        ("1,5",)
    ]
    with pytest.raises(SystemExit, match="stores no"):
        run(
            "query",
            "route_loans",
            data_dir,
            tmp_path / "routes",
            "--store",
            tmp_path / "other",
        )


def test_report_table_is_compacted_and_purged(spark, run, load, tmp_path):
    rows = [record("1", acstd121=99), record("2", published_at=datetime(2024, 2, 9))]
    table_path = tmp_path / "report"
    ReportTable(spark, str(table_path)).publish_by_day(records(spark, *rows))
    assert run("compact", table_path, "--rows-per-file", 5) == "2 files became 1"
    assert run("purge", load("extract", *rows), table_path, FEB) == "rows deleted: 1"
