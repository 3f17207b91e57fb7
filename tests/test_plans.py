"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loanloom.catalog import all_queries
from loanloom.columns import BATCH, CONFORMED_COLUMNS
from loanloom.operators import lookups
from loanloom.operators.conform import source_fields
from loanloom.operators.joins import left_join
from loanloom.operators.report import build_batch_report, loan_report
from loanloom.runtime.session import session_settings
from loanloom.sources.tables import read_lookups
from tests.rows import FEB, JAN, extract, record

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def measure_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_report_on_small_tables_avoids_shuffles_and_pushes_down_filters(plan_of):
    plan = plan_of("reporting_flow")
    assert operators(plan, "BroadcastHashJoin") == 5
    assert operators(plan, "Exchange") == 0
    assert re.search(r"PushedFilters: .*Not\(In\(acstd121.*LessThan\(efdcd121", plan)
    assert "flind121" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_master_join_shuffles_above_broadcast_threshold(plan_of):
    plan = plan_of("reporting_flow")
    assert operators(plan, "SortMergeJoin") == 1
    assert operators(plan, "Exchange") == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_account_balance_is_computed_after_master_join(plan_of):
    shuffle_inputs = "".join(
        re.findall(r"\) Exchange\nInput.*", plan_of("reporting_flow"))
    )
    assert "CIF_CUSTOMER_KEY" in shuffle_inputs
    assert "ACCOUNT_BALANCE" not in shuffle_inputs


def test_salted_join_has_low_shuffle_overhead_per_row(spark):
    account = F.lpad(F.col("id").cast("string"), 25, "0").alias("account")
    left_df, right_df = (
        spark.range(start, start + 20_000).select(account) for start in (0, 5_000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            left_df.join(right_df, "account", "left")
        )
        salted_bytes = measure_shuffle_bytes(left_join(left_df, right_df, ["account"]))
    assert 0 < (salted_bytes - baseline_bytes) / 40_000 < 7


def test_master_join_uses_spillable_sort_merge_despite_small_size_estimate(
    spark, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert operators(plan_of("join_account_master"), "SortMergeJoin") == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_date_filter_prunes_partitions_despite_hot_key(
    spark, small_dir, tmp_path, capsys
):
    extract_df = extract(
        spark, *(record("99999999999", batch) for batch in [JAN, FEB] * 20)
    )
    extract_df = extract_df.withColumn(
        "enceladus_info_date", F.to_date("enceladus_info_date")
    )
    extract_df.write.parquet(
        str(tmp_path / "extract"), partitionBy="enceladus_info_date"
    )
    partitioned_df = spark.read.parquet(str(tmp_path / "extract"))
    lookup_tables = read_lookups(spark, small_dir, [lookups.MASTER])

    loan_report(partitioned_df, lookup_tables).where(F.col(BATCH) == FEB).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "hot-keys" in plan
    assert re.search(rf"PartitionFilters: .*{FEB}", plan)

    for file in tmp_path.glob(f"extract/*={JAN}/*.parquet"):
        file.write_text("made unreadable, so that any look at January fails")
    assert build_batch_report(partitioned_df, FEB, lookup_tables).count() >= 20


@pytest.mark.parametrize(
    ("name", "shuffles"), [("customer_exposure", 2), ("portfolio_cube", 8)]
)
def test_shuffle_count_is_within_limit(plan_of, name, shuffles):
    assert operators(plan_of(name), "Exchange") <= shuffles


@pytest.mark.usefixtures("as_on_a_cluster")
def test_oversized_code_table_is_not_broadcast(plan_of, monkeypatch):
    monkeypatch.setattr(lookups, "CODE_TABLE_BROADCAST_BYTES", 1)
    plan = plan_of("lookup_account_status")
    assert operators(plan, "SortMergeJoin") == 1
    assert operators(plan, "BroadcastExchange") == plan.count("/hot-keys-")


def test_snapshots_prune_columns_and_partially_deduplicate_before_shuffle(plan_of):
    plan = plan_of("maturity_ladder")
    assert "clcad121" not in plan
    assert "row_number(), 1, Partial" in plan
    assert operators(plan, "Exchange") == 2


def test_top_customers_applies_partial_limit_before_ranking_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_customers_by_site"))


def test_cube_does_not_shuffle_account_rows_per_grouping_set(plan_of):
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*)", plan_of("portfolio_cube")
    )
    assert not [
        keys
        for keys in shuffle_keys
        if "rolled_up" in keys and "ACCOUNT_NUMBER" in keys
    ]


@pytest.mark.parametrize("column", CONFORMED_COLUMNS)
def test_conformed_column_reads_only_its_source_fields(
    spark, small_dir, capsys, column
):
    QUERIES["conform_loans"](spark, small_dir).select(column).explain("formatted")
    read_schema = re.search(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)[1]
    assert sorted(re.findall(r"(\w+):", read_schema)) == sorted(source_fields([column]))


def test_totals_avoid_loan_shuffle_when_master_has_few_duplicate_keys(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "hashpartitioning(_slot" in plan_of("enrichment_coverage")
        assert "hashpartitioning(_slot" not in plan_of("batch_reconciliation")
