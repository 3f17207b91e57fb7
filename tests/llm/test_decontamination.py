"""Tests for detecting verbatim and value-substituted benchmark items without false positives."""

from loanloom.llm import decontamination, scratch
from loanloom.llm.decontamination import drop_contaminated, find_leaks
from loanloom.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and buys {y} ripe melons. Then {b} walks {x} {unit} "
    "to meet {again} at the bridge. How far did they walk in all?"
)
TEMPLATE_VALUES = {
    "a": "Tom",
    "b": "Sara",
    "again": "Tom",
    "x": "5",
    "y": "12",
    "unit": "miles",
}
ALTERNATE_VALUES = {
    "a": "Émile",
    "b": "Bo",
    "again": "Émile",
    "x": "1,250.5",
    "y": "three",
    "unit": "km",
}
QUESTION = QUESTION_TEMPLATE.format(**TEMPLATE_VALUES)
SHORT_QUESTION = "Which river runs through Paris today?"


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def embedded(text):
    return f"{generate_text(1, 50)} {text}\n{generate_text(2, 50)}"


def test_distinguishes_leaks_from_clean_text(spark, any_ansi_mode):
    leaks = [
        QUESTION,
        QUESTION.upper(),
        QUESTION.lower().replace(" ", " \n "),
        QUESTION.title().replace(".", ""),
        QUESTION.replace("ripe melons", "very ripe lemons"),
        " ".join(QUESTION.split()[:15]),
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES),
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES | {"again": "Zoe"}),
        QUESTION_TEMPLATE.format(**ALTERNATE_VALUES | {"b": "Émile"}),
        " ".join(QUESTION.split()[:10]),
        " ".join(reversed(QUESTION.split())),
    ]
    result_df = find_leaks(
        documents(spark, map(embedded, leaks + clean_texts)), benchmark(spark, QUESTION)
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.contaminated for row in rows] == [True] * len(leaks) + [False] * len(
        clean_texts
    )
    assert tuple(rows[0]) == (0, True, [0], len(QUESTION.split()), 0)
    assert tuple(rows[6]) == (6, True, [0], len(QUESTION.split()), 5)


def test_verbatim_passage_matches_regardless_of_adjacent_slot_values(spark):
    passage = QUESTION[: QUESTION.rindex("Tom")]
    texts = [
        f"{passage}\nAnother sentence begins.",
        QUESTION_TEMPLATE.format(**TEMPLATE_VALUES | {"again": "Zoe"}),
    ]
    result_df = find_leaks(
        documents(spark, map(embedded, texts)), benchmark(spark, QUESTION)
    )
    assert sort_rows(result_df) == [
        (0, True, [0], len(passage.split()), 0),
        (1, True, [0], len(QUESTION.split()) - 1, 0),
    ]


def test_short_items_require_full_match_and_numeric_items_require_exact_match(spark):
    numbers = " ".join(map(str, range(20)))
    benchmark_df = benchmark(spark, SHORT_QUESTION, "of the", numbers, None, "")
    texts = [
        SHORT_QUESTION.replace("Paris", "Rome"),
        "Which river runs",
        "of the",
        numbers,
    ]
    docs_df = documents(spark, map(embedded, [*texts, numbers.replace("1", "7")]))
    rows = find_leaks(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [row.item_ids for row in rows] == [[0], [], [], [2], []]


def test_shared_passage_does_not_cause_join_explosion(spark, monkeypatch):
    instruction = generate_text("instruction", 9)
    hit_counts = []
    questions = [f"{instruction} {generate_text(f'item{n}', 15)}" for n in range(50)]
    texts_with_instruction = [
        f"{generate_text(f'before{n}', n % 7)} {instruction}" for n in range(200)
    ]
    original_consistent_passages = decontamination._consistent_passages

    def record_hit_count(hits_df):
        hit_counts.append(hits_df.count())
        return original_consistent_passages(hits_df)

    monkeypatch.setattr(decontamination, "_consistent_passages", record_hit_count)
    docs_df = documents(
        spark, [questions[7], embedded(questions[7]), *texts_with_instruction]
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, *questions)).where("contaminated")
    assert sort_rows(leaks_df) == [(0, True, [7], 24, 0), (1, True, [7], 24, 0)]
    assert hit_counts[0] < 10 * len(questions)


def test_handles_edge_case_rows_without_broadcast(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(scratch, "_BROADCAST_BYTES", 0)
    contaminated_rows = [
        (5, QUESTION),
        (None, QUESTION),
        *[(8, generate_text(3, 30_000) + " " + QUESTION)] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, QUESTION).union(benchmark(spark, QUESTION))
    )
    assert sort_rows(
        find_leaks(docs_df, benchmark_df).select("doc_id", "item_ids")
    ) == sort_rows(
        [
            *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
            *((doc_id, [0]) for doc_id, _ in contaminated_rows),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        make_edge_case_rows()
    )


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, QUESTION)).count() == 0
    assert (
        drop_contaminated(documents(spark, [QUESTION]), benchmark(spark)).count() == 1
    )


def test_finds_verbatim_leaks_in_sample_with_few_extra_matches(spark, medium_dir):
    items = [
        " ".join(row["text"].lower().split())
        for row in table_rows(medium_dir, "benchmark")
    ]
    verbatim_ids = set()
    for row in table_rows(medium_dir, "documents"):
        text = " ".join(row["text"].lower().split())
        if any(item in text for item in items):
            verbatim_ids.add(row["doc_id"])
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(verbatim_ids)
