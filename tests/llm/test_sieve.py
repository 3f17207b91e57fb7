"""Tests that the Bloom filter keeps every matching row and lets few false positives reach a shuffle."""

import pytest

from loanloom.llm import scratch
from loanloom.llm.sieve import semi_join_on_hash, apply_bloom_filter

WANTED, ALL = 1_000, 101_000


def create_hashed_keys_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id", "xxhash64(id) AS key"
    )


@pytest.mark.parametrize(
    ("words", "most_others"), [(1_024, 40), (256, 1_000), (1, ALL)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_others
):
    filtered_df = apply_bloom_filter(
        create_hashed_keys_df(spark, ALL),
        create_hashed_keys_df(spark, WANTED),
        "key",
        words,
    )
    true_positives, passed_count = filtered_df.selectExpr(
        f"count_if(id < {WANTED})", "count(*)"
    ).first()
    assert true_positives == WANTED
    assert passed_count - true_positives <= most_others


def test_semi_join_filters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "_BROADCAST_BYTES", 0)
    joined_df = semi_join_on_hash(
        create_hashed_keys_df(spark, ALL), create_hashed_keys_df(spark, WANTED), "key"
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(WANTED))
