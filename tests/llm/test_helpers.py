"""Tests for word hashing, vector aggregation, hash prefiltering and scratch tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.arrays import TokenizedWords
from loanloom.llm.scratch import Scratch, keep
from loanloom.llm.vectors import reduce_vectors, prefilter_by_hash
from tests.llm.corpus import lowered_words

TEXT_FRAGMENTS = [*"aAzZ@[éÉ\0 \t\n\v\f\r\x0e\x1c ", "eightltr", "x" * 47]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_hashes_match_iff_words_match(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]
    hashes = TokenizedWords(column).hashes()
    word_lists = list(map(lowered_words, texts))
    assert hashes.sizes.tolist() == list(map(len, word_lists))
    all_words = [word for words in word_lists for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_sums_vectors_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 50_000, None, 50_000)
            for batch in batches
        )

    total = reduce_vectors(
        spark.range(150_001, numPartitions=4), compute_histogram, 50_000, np.int64
    )
    assert total.tolist() == [4] + [3] * 49_999


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000, numPartitions=2).selectExpr("id", "xxhash64(id) AS key")
    candidate_ids = {
        row.id for row in prefilter_by_hash(df, df.where("id < 100"), "key").collect()
    }
    assert candidate_ids >= set(range(100)) and len(candidate_ids) < 500


def test_scratch_cleanup_preserves_only_retained_tables(spark):
    with Scratch(spark, "test") as scratch:
        scratch_df = scratch.store(spark.range(3))
        scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        retained_df = keep(scratch_df, "test")
        assert scratch_file.exists()
    assert not scratch_file.exists() and retained_df.count() == 3
