"""Tests for GRU gradients and scores, exact token counts and language model training."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import gru
from loanloom.llm.arrays import Ragged, sizes_to_offsets
from loanloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from loanloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    lowered_words,
    make_edge_case_rows,
    generate_words,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

TINY_MODEL_SHAPE = gru.NetworkShape(hidden=3, classes=2, class_size=3)


def random_weights():
    return np.random.default_rng(1).normal(0, 0.7, TINY_MODEL_SHAPE.size)


def reference_log_likelihood(layers, units):
    """Compute the log-likelihood of one sequence using the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(TINY_MODEL_SHAPE.hidden)
    prev_unit = TINY_MODEL_SHAPE.units
    total = 0.0
    for unit in units:
        input_proj = np.split(
            layers["from_input"] @ np.append(layers["embedding"][prev_unit], 1), 3
        )
        hidden_proj = np.split(layers["from_state"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        (class_id, member_id), features = divmod(
            unit, TINY_MODEL_SHAPE.class_size
        ), np.append(state, 1)
        total += log_softmax(layers["to_class"] @ features)[class_id]
        total += log_softmax(layers["to_member"][class_id] @ features)[member_id]
        prev_unit = unit
    return total


def assert_valid_counts_and_scores(scored_rows, training_texts, input_rows):
    counts = Counter(
        token for text in training_texts for token in [*lowered_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in input_rows:
        token_counts = [counts[token] for token in [*lowered_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (str(doc_id), len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    actual = sorted(
        (str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in scored_rows
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], abs=1e-6)) for row in sorted(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_gradients_match_finite_differences():
    weights = random_weights()
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, TINY_MODEL_SHAPE.units + 1, (6, 4))
    targets = rng.integers(0, TINY_MODEL_SHAPE.units, (6, 4))
    state = rng.normal(0, 0.5, (TINY_MODEL_SHAPE.hidden, 4))

    def run_forward_pass(params):
        return gru.ForwardPass(TINY_MODEL_SHAPE.split(params), state, inputs, targets)

    def compute_loss(params):
        return -run_forward_pass(params).log_likelihoods().sum()

    gradient = np.zeros(TINY_MODEL_SHAPE.size)
    run_forward_pass(weights).backpropagate(TINY_MODEL_SHAPE.split(gradient))
    steps = 1e-6 * np.eye(TINY_MODEL_SHAPE.size)
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_sequences():
    weights = random_weights()
    rng = np.random.default_rng(3)
    sizes = [1, 2_500, 7, 900, 1, 1_700, 300, 1_200]
    sequences = [rng.integers(0, TINY_MODEL_SHAPE.units, size) for size in sizes]
    actual = gru.log_likelihoods(
        TINY_MODEL_SHAPE,
        weights,
        Ragged(sizes_to_offsets(sizes), np.concatenate(sequences)),
    )
    assert actual == pytest.approx(
        [
            reference_log_likelihood(TINY_MODEL_SHAPE.split(weights), seq)
            for seq in sequences
        ]
    )


def test_edge_case_counts_are_exact_with_small_in_memory_vocabulary(
    spark, as_on_a_cluster
):
    eval_rows = [
        *make_edge_case_rows(),
        (50, f"{generate_text('one', 12).upper()} unheard of"),
    ]
    train_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = train_language_model(
        train_df, TrainingConfig(shape=TINY_MODEL_SHAPE, held_words=10)
    )
    scored_rows = score_documents(
        with_conflicting_columns(documents(spark, eval_rows)), model
    ).collect()
    assert_valid_counts_and_scores(
        scored_rows, [text for _, text in make_edge_case_rows()], eval_rows
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert_valid_counts_and_scores(
        score_documents(documents(spark, ["a b"]), model).collect(), [], [(0, "a b")]
    )
    assert score_documents(documents(spark, []), model).count() == 0


def test_learns_word_order(spark):
    rng = random.Random(4)
    cycle = generate_words(1, 30)
    sequences = (
        (cycle * 9)[rng.randrange(30) :][: rng.randint(50, 200)] for _ in range(600)
    )
    texts = [" ".join(seq) for seq in sequences]
    model = train_language_model(documents(spark, texts), TrainingConfig(streams=16))
    eval_df = documents(spark, [" ".join(cycle), " ".join(rng.sample(cycle, 30))])
    ordered, shuffled = score_documents(eval_df, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(medium_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    scored_rows = language_model_scores(spark, medium_dir).collect()
    assert_valid_counts_and_scores(
        scored_rows, [text for doc_id, text in rows if doc_id not in held_out_ids], rows
    )
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {r.train_tokens for r in scored_rows} == {
        sum(r.n_tokens for r in scored_rows if not r.held_out)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(r.score - r.base_score for r in held_out_rows) > 0.2 * sum(
        r.n_tokens for r in held_out_rows
    )
