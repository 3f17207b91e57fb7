"""Tests that near-duplicate components match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from loanloom.errors import InputError
from loanloom.llm.components import find_connected_components
from loanloom.llm.minhash import LshConfig, drop_near_duplicates, find_near_duplicates
from loanloom.llm.queries import near_duplicate_components
from loanloom.llm.scratch import Scratch
from tests.comparison import assert_matches_sql_result
from tests.llm.corpus import (
    sort_rows,
    documents,
    lowered_words,
    make_edge_case_rows,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = lowered_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 85 * len(left | right)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    rng = random.Random(5)
    texts = []
    for seed, cluster_size in enumerate([60, 12, 3, 2]):
        for member in range(cluster_size):
            words = generate_words(seed, 140)
            for edit in range(rng.choice([0, 1, 1, 2, 2, 3])):
                words[rng.randrange(140)] = f"edit{member}-{edit}"
            texts.append(" ".join(words))
    chain_words = generate_words("chain", 300)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    # These pairs have Jaccard similarity 17/20 (at the threshold) and 16/19 (just below it).
    texts += [
        generate_text("at", 24),
        generate_text("at", 21),
        generate_text("below", 23),
        generate_text("below", 20),
    ]
    texts += ["Few Words", "few\twords", "words few", "É", "é"]
    texts += ["a " * 9, "A " * 6, "a " * 4, "", ""]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "cell_members", [1_000, 5], ids=["whole groups", "divided groups"]
)
def test_components_match_brute_force(spark, as_on_a_cluster, cell_members):
    result_df = find_near_duplicates(
        documents(spark, make_near_duplicate_texts()),
        LshConfig(cell_members=cell_members),
    )
    assert sort_rows(result_df) == sort_rows(
        brute_force_deduplicate(make_near_duplicate_texts())
    )


def test_handles_edge_case_rows(spark):
    duplicates = [
        (None, generate_text("twice", 30)),
        (9, generate_text("one", 30)),
        (5, generate_text("other", 31)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    result_df = find_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    canonical_rows = [(doc_id, doc_id, True) for doc_id, _ in make_edge_case_rows()]
    assert sort_rows(result_df) == sort_rows(
        [*canonical_rows, (None, 4, False), (9, 5, False), (5, 5, False)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id, _ in set(make_edge_case_rows())
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, medium_dir):
    result_df = near_duplicate_components(spark, medium_dir)
    assert_matches_sql_result(result_df, medium_dir, "near_duplicate_components")


def test_lsh_config_meets_target_false_negative_rate():
    assert LshConfig().half_keys == 14
    assert (1 - (1 - 0.85**4) ** 14) ** 2 > 1 - LshConfig().miss
    with pytest.raises(InputError):
        LshConfig(percent=0)


def test_merges_components_across_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *(rng.sample(nodes[61:], 2) for _ in range(90)),
    ]
    with Scratch(spark, "test") as scratch:
        edges_df = scratch.store(
            spark.createDataFrame(edges, "node bigint, root bigint")
        )
        actual = sort_rows(
            find_connected_components(edges_df, scratch, links_per_task=25)
        )
    roots = reference_connected_components(nodes, edges)
    assert actual == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )
