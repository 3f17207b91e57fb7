"""Test the skew-resistant operators against brute-force reference implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from loanloom.operators import joins
from loanloom.operators.graphs import connected_components, resolve_roots
from loanloom.operators.joins import asof_join, left_join
from loanloom.operators.ordering import (
    with_previous_row,
    with_row_number,
    with_running_total,
)
from loanloom.operators.skew import SALT_COUNT, HotKeys
from tests.rows import create_df, to_sorted_tuples


def generate_skewed_keys(rng, hot, size):
    other_keys = [*range(30), None]
    return [hot if rng.random() < 0.4 else rng.choice(other_keys) for _ in range(size)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("left_hot", "right_hot"), [(1, 1), (1, 2), (None, None), (77, 88)]
)
def test_left_join_is_exact_whichever_side_is_hot(spark, left_hot, right_hot):
    rng = Random(1)
    left_df = create_df(
        spark, "n int, key int", enumerate(generate_skewed_keys(rng, left_hot, 120))
    )
    right_df = create_df(
        spark,
        "key int, value int",
        ((k, 0) for k in generate_skewed_keys(rng, right_hot, 60)),
    )
    expected_df = left_df.join(right_df, "key", "left").select("n", "key", "value")
    assert to_sorted_tuples(left_join(left_df, right_df, ["key"])) == to_sorted_tuples(
        expected_df
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salting_distributes_duplicate_rows_of_a_hot_key(spark):
    duplicates_df = spark.range(4_000, numPartitions=40).select(
        F.lit("same").alias("key")
    )
    bucket_counts_df = (
        HotKeys.find(duplicates_df, ["key"])
        .scatter(duplicates_df, "piece")
        .groupBy("piece")
        .count()
    )
    assert (
        max(row_count for (row_count,) in to_sorted_tuples(bucket_counts_df, "count"))
        <= 600
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salting_does_not_limit_the_number_of_hot_keys(spark):
    df = spark.range(15_000).select((F.col("id") % 1_500).alias("key"))
    salt_counts_df = HotKeys.find(df, ["key"]).with_pieces(df.distinct())
    assert to_sorted_tuples(salt_counts_df.groupBy(SALT_COUNT).count()) == [(3, 1_500)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_left_join_is_exact_when_hot_keys_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_KEY_LIST_BROADCAST_BYTES", 0)
    test_left_join_is_exact_whichever_side_is_hot(spark, 1, 1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_asof_join_matches_latest_state_on_or_before_row_date(spark):
    rng = Random(2)
    rows = [
        (n, key, rng.randrange(20))
        for n, key in enumerate(generate_skewed_keys(rng, 1, 150))
    ]
    states = {
        (key, rng.choice([*range(25), None]))
        for key in generate_skewed_keys(rng, 1, 80)
    }

    def get_latest_state_date(key, day):
        state_dates = (
            state_date
            for k, state_date in states
            if k == key and None not in (k, state_date)
        )
        return max(
            (state_date for state_date in state_dates if state_date <= day),
            default=None,
        )

    joined_df = asof_join(
        create_df(spark, "n int, key int, day int", rows),
        create_df(spark, "key int, since int", states),
        "key",
        row_date="day",
        state_date="since",
    )
    assert to_sorted_tuples(joined_df) == [
        (n, key, day, get_latest_state_date(key, day)) for n, key, day in rows
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbers_continue_across_partitions(spark):
    rng = Random(6)
    rows = [(n, rng.choice("aaaabc")) for n in rng.sample(range(200), 200)]
    numbered_df = with_row_number(
        create_df(spark, "n int, g string", rows), ["g"], [F.desc("n")]
    )

    def count_from(start, group):
        return sum(n >= start and g == group for n, g in rows)

    assert to_sorted_tuples(numbered_df) == [
        (n, g, count_from(n, g), count_from(0, g)) for n, g in sorted(rows)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_continue_across_partitions(spark):
    rng = Random(3)
    rows = [(n, rng.choice("aaaab"), rng.randrange(-5, 9)) for n in range(200)]
    totals_df = with_running_total(
        create_df(spark, "n int, g string, v int", rows),
        ["g"],
        [F.desc("n")],
        F.col("v"),
    )

    def sum_from(start, group):
        return sum(v for _, g, v in rows[start:] if g == group)

    assert to_sorted_tuples(totals_df) == [
        (n, g, v, sum_from(n, g), sum_from(0, g)) for n, g, v in rows
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_with_previous_row_spans_partitions_and_skips_duplicates(spark):
    rng = Random(4)
    rows = [(key or 0, rng.randrange(60)) for key in generate_skewed_keys(rng, 1, 120)]
    rows += rows[:30]
    lagged_df = with_previous_row(
        create_df(spark, "g int, at int", rows), ["g"], ["at"]
    )
    adjacent_pairs = pairwise(sorted(set(rows)))
    expected = [
        (g, at, prev_at) for (prev_g, prev_at), (g, at) in adjacent_pairs if prev_g == g
    ]
    assert to_sorted_tuples(lagged_df, "g", "at", "previous.at") == expected


def walk_to_root(parents, node):
    for depth in range(len(parents) + 1):
        if node not in parents:
            return node, depth
        node = parents[node]
    return None, None


@pytest.mark.parametrize(("shuffled", "chain_length"), [(False, 700), (True, 5)])
def test_resolve_roots_traverses_chains_and_detects_cycles(
    spark, request, shuffled, chain_length
):
    if shuffled:
        request.getfixturevalue("as_on_a_cluster")
    parents = {node: node - 1 for node in range(1, chain_length + 1)}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -4, -6: -5}
    parents |= dict.fromkeys(range(1_000, 1_030), 3)
    roots_df = resolve_roots(create_df(spark, "node int, parent int", parents.items()))
    assert to_sorted_tuples(roots_df) == [
        (node, *walk_to_root(parents, node)) for node in sorted(parents)
    ]


def test_connected_components_are_labelled_by_minimum_node(spark):
    rng = Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)]
    edges += [*pairwise(rng.sample(range(200, 240), 40)), (9, 9), (3, None)]
    components = defaultdict(set)
    for a, b in edges[:-1]:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(connected_components(create_df(spark, "a int, b int", edges)))
        == expected
    )
