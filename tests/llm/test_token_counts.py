"""Tests that the token ledger tracks inserts, deletes and updates with idempotent commits."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from loanloom.errors import CheckError, InputError
from loanloom.llm import token_counts
from loanloom.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from loanloom.llm.token_counts import (
    TokenLedger,
    make_bpe_counter,
    count_tokens,
    count_words,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)

SCHEMA = "source string, lang string, text string"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def counted(spark):
    return lambda *rows: count_tokens(
        spark.createDataFrame(rows, SCHEMA), {"v1": count_words}
    )


def test_totals_reflect_inserts_updates_and_deletes(ledger, counted):
    original = ("web", None, "a b")
    updated = ("web", "en", "a b c")
    book = ("books", "de", "x")
    page = ("web", "en", "y z")
    assert ledger.totals().isEmpty()
    assert ledger.commit(
        "load", build_insert_deltas(counted(original, book, page, page))
    )
    assert ledger.commit(
        "fix", build_update_deltas(counted(original), counted(updated))
    )
    assert ledger.commit("purge", build_delete_deltas(counted(book, page)))
    assert ledger.commit("nothing", build_insert_deltas(counted()))
    assert not ledger.commit("purge", build_delete_deltas(counted(book, page)))

    assert sort_rows(ledger.totals()) == [("web", "en", "v1", 2, 8, 5)]
    assert sort_rows(ledger.changes("fix")) == [
        ("web", "en", "v1", 1, 5, 3),
        ("web", None, "v1", -1, -3, -2),
    ]
    assert ledger.totals(as_of="load").count() == 3
    assert [commit.batch_id for commit in ledger.commits()] == [
        "load",
        "fix",
        "purge",
        "nothing",
    ]


def test_commit_interrupted_before_log_write_counts_once_on_retry(
    ledger, counted, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    deltas_df = build_insert_deltas(counted(("web", "en", "a b")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(token_counts.filesystem, "write_text", raise_interrupt)
        ledger.commit("load", deltas_df)
    assert ledger.totals().isEmpty()
    assert ledger.commit("load", deltas_df)
    assert sort_rows(ledger.totals()) == [("web", "en", "v1", 1, 3, 2)]


def test_rejects_invalid_batches(ledger, counted):
    with pytest.raises(CheckError):
        ledger.commit("purge", build_delete_deltas(counted(("web", "en", "a"))))
    with pytest.raises(InputError):
        ledger.commit("../load", build_insert_deltas(counted()))
    with pytest.raises(InputError):
        ledger.totals(as_of="purge")
    assert ledger.commits() == []


def test_counts_edge_case_rows_with_two_tokenizer_versions(spark, ledger):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [
        (None if doc_id is None else "web", None, text)
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    counters = {
        "words": count_words,
        "bpe": make_bpe_counter(BpeTokenizer(tokenizer_path)),
    }
    ledger.commit("load", build_insert_deltas(count_tokens(docs_df, counters)))

    expected_counts = Counter()
    for source, _, text in rows:
        expected_counts[source, "words"] += len(words(text))
        expected_counts[source, "bpe"] += len(
            reference_tokenizer.encode(text or "").ids
        )
    totals = ledger.totals().collect()
    assert {
        (row.source, row.tokenizer_version): row.n_tokens for row in totals
    } == expected_counts
    assert sum(row.n_documents for row in totals) == 2 * len(rows)
