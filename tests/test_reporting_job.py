"""Tests for reporting job input validation, outputs and failure recovery."""

from dataclasses import astuple, replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from loanloom import cli
from loanloom.errors import InputError
from loanloom.plans import reporting
from loanloom.plans.legacy import run_legacy_job
from loanloom.plans.paths import JobOptions, LegacyPaths, ReportingPaths
from loanloom.plans.recovery import audit_delivery, rebuild_report
from loanloom.plans.reporting import DeliveryCounts, export_staging, run_reporting_job
from loanloom.runtime.sizes import estimated_bytes
from loanloom.sinks.control_files import SOURCE_COUNT, ControlFiles
from tests.rows import (
    FAR_FUTURE_TIMESTAMP,
    create_arrow_table,
    padded,
    record,
    to_sorted_tuples,
)

# Synthetic lookup files that mimic hand-edited input.
LOOKUPS = {
    "account_status": "\N{ZERO WIDTH NO-BREAK SPACE}Source,Canonical,SOURCE_ACCOUNT_STATUS_CODE\r\n"
    "x,ACT,1\n\r\nx,CLS,99\r\n",
    "account_type": 'Finance_Type,Source_Account_Type_Code,kind.text\n 01,1,"Car, 14\\" wheels"\n',
    "source_status": "source_account_status_code,status text,\n1,Fine,\n1,Good,\n",
    "product": "source_account_type_code,fintd121,product_code,sub\n1,1,CARD,C\n1,1,LOAN,L\n",
}
LEGACY_LOOKUPS = {
    "account_status": "account_status_code,if_account_status_code\nACT,1\r\nCLS,99\n",
    "account_type": "if_account_type_code_source,kind\r\n1,Car\n",
    "source_status": 'if_account_status_code,meaning\nCLS,"Paid\nACT,Running\n',
    "product": "actpd121,fintd121,flind121,product_code\n1,1,N,OLD\n",
}


def write_extract(path, *rows):
    """Write a Parquet extract without publication metadata, which the reporting job does not need."""
    loans = create_arrow_table("loan_extract", rows).drop_columns(
        ["record_id", "published_at"]
    )
    pq.write_table(loans, path)


@pytest.fixture
def paths(tmp_path):
    rows = [
        record("1"),
        record("2", acstd121=99),
        record("3", acstd121=2, efdcd121=FAR_FUTURE_TIMESTAMP),
    ]
    write_extract(tmp_path / "extract", *rows, record("4", acstd121=2))
    pq.write_table(
        create_arrow_table("account_master", [(padded("1"), "OK")]), tmp_path / "master"
    )
    for name, text in LOOKUPS.items():
        (tmp_path / name).write_bytes(text.encode())
    names = ["extract", *LOOKUPS, "staging", "exceptions", "report", "master"]
    return ReportingPaths(*(str(tmp_path / name) for name in names))


@pytest.fixture
def legacy_paths(paths):
    for name, text in LEGACY_LOOKUPS.items():
        Path(getattr(paths, name)).write_bytes(text.encode())
    return LegacyPaths(paths.extract, *paths.code_tables, paths.staging, paths.report)


def read_exception_counts(paths):
    return {
        part.parent.name: part.read_text()
        for part in Path(paths.exceptions).glob("_*/part-*")
    }


def test_cli_writes_all_six_outputs(spark, paths, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    cli.main(["report", *astuple(paths), "--source-code", "TAG", "--legacy-decimals"])

    report_df = spark.read.parquet(paths.report)
    assert report_df.columns[-5:] == [
        "Canonical",
        "kind.text",
        "status text",
        "sub",
        "SOURCE_CODE",
    ]
    assert [row[-5:] for row in to_sorted_tuples(report_df)] == [
        ("ACT", 'Car, 14" wheels', "Fine", "L", "TAG"),
        ("ACT", 'Car, 14" wheels', "Good", "L", "TAG"),
        ("CLS", 'Car, 14" wheels', None, "L", "TAG"),
    ]
    assert read_exception_counts(paths) == {
        "_sourceCount": "[4]\n",
        "_exceptionFileCount": "[1]\n",
        "_ParquetCount": "[3]\n",
    }
    parquet_schema = pq.ParquetFile(next(Path(paths.report).glob("part-*"))).schema
    assert parquet_schema.column(1).physical_type == "FIXED_LEN_BYTE_ARRAY"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


@pytest.mark.parametrize(("command", "given"), [("report", 8), ("legacy-report", 6)])
def test_cli_rejects_too_few_paths(command, given):
    with pytest.raises(SystemExit):
        cli.main([command, *["somewhere"] * given])


def test_failed_run_leaves_no_report_count_and_rerun_overwrites_outputs(
    spark, paths, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    run_reporting_job(spark, paths)
    write_extract(paths.extract, record("5", acstd121=99))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reporting, "write_parquet", raise_connection_error)
        run_reporting_job(spark, paths)
    assert "_ParquetCount" not in read_exception_counts(paths)

    assert run_reporting_job(spark, paths) == DeliveryCounts(1, 0, 1)
    assert to_sorted_tuples(spark.read.parquet(paths.report), "ACCOUNT_NUMBER") == [
        (padded("5"),)
    ]
    assert read_exception_counts(paths)["_exceptionFileCount"] == "[0]\n"
    (header_only_file,) = Path(paths.exceptions).glob("*.csv")
    assert header_only_file.read_text().startswith("FINANCE_TYPE,ACCOUNT_BALANCE,")


def test_task_retries_do_not_duplicate_rows_or_counts(spark, paths, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "a task failed").touch()
            raise ConnectionError

    extract_df = spark.read.parquet(paths.extract)
    flaky_df = extract_df.mapInArrow(fail_first_attempt, extract_df.schema)
    reporting.ReportingJob(
        flaky_df, reporting.read_report_tables(spark, paths), paths
    ).run()

    assert (tmp_path / "a task failed").exists()
    audit_df = audit_delivery(spark, *paths.outputs).drop("balance_total")
    assert to_sorted_tuples(audit_df) == [
        ("exceptions", 1, 1),
        ("report", 3, 3),
        ("staging", 4, 4),
    ]


@pytest.mark.parametrize(
    ("header", "reason"),
    [
        ("", "no header"),
        ("code,text", "lacks the required columns: source_account_status_code"),
        ("source_account_status_code,text,TEXT", "repeats the columns: text"),
        ("source_account_status_code,Site_Code", "would repeat the columns: site_code"),
        ("source_account_status_code,canonical", "would repeat the columns: canonical"),
        (
            "source_account_status_code,source_code",
            "would repeat the column SOURCE_CODE",
        ),
    ],
)
def test_rejects_invalid_lookup_before_writing_outputs(spark, paths, header, reason):
    Path(paths.source_status).write_text(header)
    with pytest.raises(InputError, match=reason):
        run_reporting_job(spark, paths)
    assert not any(Path(output).exists() for output in paths.outputs)


def test_rejects_output_path_containing_input_path(spark, paths, tmp_path):
    with pytest.raises(InputError, match="holds another path"):
        run_reporting_job(spark, replace(paths, report=f"file:{tmp_path}/"))


def test_rejects_zero_output_files():
    with pytest.raises(InputError, match="at least one file"):
        JobOptions(files=0)


def test_rejects_output_path_inside_input_path(spark, paths):
    with pytest.raises(InputError, match="inside an input"):
        run_reporting_job(spark, replace(paths, report=f"{paths.extract}/report"))


@pytest.mark.parametrize(
    ("options", "expected"),
    [((), 2), ((JobOptions(files=3),), 3), ((JobOptions(files=None, tasks=5),), 5)],
    ids=["default", "chosen", "file per task"],
)
def test_every_staging_file_has_header(spark, odd_dir, tmp_path, options, expected):
    # Spark has no size statistics for these rows, so it treats the extract as arbitrarily large.
    extract_df = spark.read.parquet(f"{odd_dir}/loan_extract.parquet")
    sample_df = spark.createDataFrame(extract_df.take(50), extract_df.schema)
    assert estimated_bytes(sample_df) > 2**40
    export_staging(sample_df, str(tmp_path / "staging"), *options)
    header_prefixes = [
        part.read_text("utf-8")[:13] for part in tmp_path.glob("staging/*.csv")
    ]
    assert header_prefixes == ["FINANCE_TYPE,"] * expected


def test_rebuilds_report_from_two_staging_files_written_in_parallel(
    spark, paths, stage_widths
):
    single_row_df = spark.read.parquet(paths.extract).where("acnod121 = '1'")
    replicated_df = spark.sparkContext.parallelize(
        single_row_df.collect() * 60, 6
    ).toDF(single_row_df.schema)
    staged_count = export_staging(replicated_df, paths.staging)
    assert 6 in stage_widths() and 2 not in stage_widths()
    files = Path(paths.staging).glob("*.csv")
    assert [len(file.read_text().splitlines()) for file in files] == [31, 31]

    ControlFiles(spark, paths.exceptions).write_count(SOURCE_COUNT, staged_count)
    assert rebuild_report(spark, paths) == 120


@pytest.mark.parametrize(
    ("added_file", "error"),
    [
        ("{header}\n{line}\n", InputError),
        ("{header}\n1,2,3\n", Py4JJavaError),
        ("X{header}\n", Py4JJavaError),
    ],
    ids=["surplus row", "malformed line", "other header"],
)
def test_rebuild_rejects_corrupt_staging(spark, paths, added_file, error):
    staged_count = export_staging(spark.read.parquet(paths.extract), paths.staging)
    ControlFiles(spark, paths.exceptions).write_count(SOURCE_COUNT, staged_count)
    header, line, *_ = next(Path(paths.staging).glob("*.csv")).read_text().splitlines()
    Path(paths.staging, "added.csv").write_text(
        added_file.format(header=header, line=line)
    )
    with pytest.raises(error):
        rebuild_report(spark, paths)
    assert not Path(paths.report).exists()


def test_legacy_job_stages_all_rows_and_rerun_overwrites_both_outputs(
    spark, legacy_paths
):
    def read_outputs():
        staging_df = spark.read.csv(legacy_paths.staging, header=True)
        assert len(staging_df.columns) == 15
        report_df = spark.read.parquet(legacy_paths.report)
        return to_sorted_tuples(staging_df, "ACCOUNT_NUMBER"), to_sorted_tuples(
            report_df, "meaning", "kind", "product_code"
        )

    assert run_legacy_job(spark, legacy_paths) == (4, 4)
    assert read_outputs() == (
        [(f"{account:016d}",) for account in (1, 2, 3, 4)],
        [(meaning, "Car", "OLD") for meaning in (None, None, '"Paid', "Running")],
    )
    write_extract(legacy_paths.extract, record("5", flind121="Y"))
    assert run_legacy_job(spark, legacy_paths) == (1, 1)
    assert read_outputs() == ([(f"{5:016d}",)], [("Running", "Car", None)])


@pytest.mark.parametrize(
    ("header", "reason"),
    [
        ("actpd121,fintd121", "lacks .*: flind121"),
        ("actpd121,fintd121,flind121,KIND", "repeat"),
    ],
)
def test_legacy_job_rejects_invalid_lookup(spark, legacy_paths, header, reason):
    Path(legacy_paths.product).write_text(header)
    with pytest.raises(InputError, match=reason):
        run_legacy_job(spark, legacy_paths)
    assert not any(Path(output).exists() for output in legacy_paths.outputs)
