"""Tests for per-document quality metrics and per-host boilerplate removal."""

import random
from collections import Counter

from loanloom.llm.quality import QualityRules, apply_quality_rules, evaluate_quality
from loanloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
SCHEMA = "doc_id bigint, text string, source string"


def reference_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(
    spark, any_ansi_mode
):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "b\n", "b\n", "\n", "#é\t", "\r\n"]
    synthetic_rows = [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    rows = [*make_edge_case_rows(), *synthetic_rows, (7, "a " * 20_000)]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "string(NULL) AS source"
    )
    assert sort_rows(evaluate_quality(docs_df).select(BASE_COLUMNS)) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )


def test_sample_metrics_match_reference_and_most_documents_pass(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    rows = table_rows(medium_dir, "documents")
    assert sort_rows(result_df.select(BASE_COLUMNS)) == sort_rows(
        reference_quality_metrics(row["doc_id"], row["text"]) for row in rows
    )
    assert result_df.where("kept AND base_failed").isEmpty()
    assert (
        result_df.where("kept").count()
        >= 0.97 * result_df.where("NOT base_failed").count()
    )


def test_removes_boilerplate_and_rejects_documents_left_too_short(
    spark, as_on_a_cluster
):
    def make_footer(n):
        return f"Page {n} of this site,{' ' * (n + 1)}all rights are reserved by its owners"

    rows = [
        (n, f"{generate_text(n, 20)}\n{make_footer(n)}\n", "busy") for n in range(3)
    ]
    rows += [(3, f"{make_footer(3).upper()}\nhello", "busy")]
    rows += [(n, generate_text(n, 20), "busy") for n in range(4, 10)]
    rows += [(10, f"{make_footer(0)}\nhello", "other")] * 5
    rows += [(11, "too short", "other")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    rules = QualityRules(max_line_documents=3)

    results = evaluate_quality(docs_df, rules=rules).collect()
    assert {row.doc_id: (row.kept, row.removed_lines) for row in results} == {
        **dict.fromkeys(range(3), (True, [1])),
        3: (False, [0]),
        **dict.fromkeys(range(4, 11), (True, [])),
        11: (False, []),
    }
    clean_df = apply_quality_rules(docs_df, rules=rules)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        [
            *((n, f"{generate_text(n, 20)}\n") for n in range(3)),
            *(row[:2] for row in rows[4:-1]),
        ]
    )


def test_removes_line_shared_by_most_pages_of_small_host(spark):
    rows = [(n, f"Home | About\n{generate_text(n, 20)}", None) for n in range(3)]
    result_df = evaluate_quality(spark.createDataFrame(rows, SCHEMA))
    assert sort_rows(result_df.select("kept", "removed_lines")) == [(True, [0])] * 3


def test_empty_table(spark):
    assert evaluate_quality(spark.createDataFrame([], SCHEMA)).count() == 0
