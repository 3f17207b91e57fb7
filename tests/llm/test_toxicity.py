"""Tests for text normalisation, lexicon matching and learning a lexicon from labelled examples."""

import pytest

from loanloom.llm.queries import toxicity_scores
from loanloom.llm.toxicity import (
    TextNormaliser,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    sample_labelled_examples,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    table_rows,
    create_raw_text_df,
    with_conflicting_columns,
)

# The insults and their obfuscated spellings are synthetic test data.
LEXICON = Lexicon(
    {"dolt": 1.0, "nitwit*": 0.8, "rat": 0.5, "go away": 0.3, "go": 0.1},
    exceptions=["lab rat", "rat race"],
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You, DOLT!", " you dolt "),
        ("d\u043elt ｄｏｌｔ do\u200blt d\u0336olt", " dolt dolt dolt dolt "),
        ("n1tw17 r@t $cam", " nitwit rat scam "),
        ("1337 costs $5, dolt$$$", " 1337 costs 5 dolt "),
        ("cafe\u0301 CAFÉ", " café café "),
        (" \n ", " "),
        (None, " "),
    ],
)
def test_normalises_text(text, folded):
    assert TextNormaliser().fold(["7", text, "a"]) == [" 7 ", folded, " a "]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("a d01t and two NITWITS", [1.0, 0.8]),
        ("dolt dolt", [1.0, 1.0]),
        ("pirate rates doltish", []),
        ("a lab rat in the rat race", []),
        ("a lab rat is no rat", [0.5]),
        ("go   away, go", [0.3, 0.1]),
    ],
)
def test_matches_lexicon_terms(text, weights):
    matcher = LexiconMatcher(LEXICON)
    assert [
        match.weight for match in matcher.matches(*matcher.folder.fold([text]))
    ] == weights


def test_scores_decrease_with_length_and_edge_case_rows_score_zero(spark):
    insult_rows = [
        (20, "dolt, nitwit"),
        (21, f"{generate_text(1, 3_000)} dolt, nitwit"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + insult_rows)
    )
    scores = score_toxicity(docs_df, LEXICON).collect()
    short_doc, long_doc = sorted(row for row in scores if row.score)
    assert len(scores) == len(make_edge_case_rows()) + 2
    assert short_doc.score == pytest.approx(1 - 0.3 ** (180 / 402 / 0.3))
    assert (long_doc.score < 0.2, long_doc.n_matches, long_doc.terms) == (
        True,
        2,
        ["dolt", "nitwit"],
    )

    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        [*make_edge_case_rows(), insult_rows[1]]
    )
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0


def test_matches_terms_despite_invalid_utf8(spark):
    # The texts are intentionally corrupted.
    scores_df = score_toxicity(
        create_raw_text_df(spark, b"\xffdolt\xc3", b"caf\xe9"), LEXICON
    )
    assert sort_rows(scores_df.select("doc_id", "terms")) == [(0, ["dolt"]), (1, [])]


def test_learns_words_stems_and_exceptions_despite_duplicates(spark):
    def make_text(n, phrase):
        return f"{generate_text(f'a{n}', 8)} {phrase} {generate_text(f'b{n}', 8)}"

    toxic_texts = [
        make_text(n, f"rat {generate_text(n, 1)} zyx{generate_text(-n, 1)}")
        for n in range(40)
    ]
    toxic_texts += [f"rat {generate_text('copied', 20)}"] * 100
    clean_texts = [make_text(n, "lab rat" if n < 104 else "") for n in range(100, 500)]
    rows = [
        *((text, 1) for text in toxic_texts),
        *((text, 0) for text in clean_texts),
        (None, 1),
        ("rat", None),
    ]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {term[:3] for term in lexicon.weights} == {"rat", "zyx"}
    assert min(lexicon.weights["rat"], lexicon.weights["zyx*"]) > 0.8
    assert lexicon.exceptions == ["lab rat"]


def test_sample_size_is_capped_and_single_class_yields_empty_lexicon(spark):
    labels = [(0, 0), (0, 1), (1, 1), (2, None), (None, 0), (3, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs_df = documents(spark, ["a b", "a c", "a d", "a e"])
    examples_df = sample_labelled_examples(docs_df, labels)
    assert sort_rows(examples_df) == [("a b", True), ("a c", True), ("a e", True)]
    assert sample_labelled_examples(docs_df, labels, max_examples=2).count() == 2
    lexicon = learn_lexicon(examples_df)
    assert lexicon == learn_lexicon(examples_df.limit(0)) == Lexicon({})
    assert drop_toxic(docs_df, lexicon).count() == 4


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(large_dir, "labels")}
    held_out_rows = [
        r for r in toxicity_scores(spark, large_dir).collect() if r.held_out
    ]
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in held_out_rows
        if row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_positives) >= 0.95
    # Recall is limited because 5% of the sample's toxic labels are on junk text with no insults.
    assert true_positives / (true_positives + false_negatives) >= 0.92
