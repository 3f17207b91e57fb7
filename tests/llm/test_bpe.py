"""Tests that BPE token ids and decoded text match the ``tokenizers`` library."""

import hashlib
import json
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom.errors import InputError
from loanloom.llm.bpe import (
    BpeTokenizer,
    decode_token_ids,
    encode_and_decode,
    token_ids,
    resolve_tokenizer_path,
)
from loanloom.llm.queries import token_digests
from tests.llm.corpus import (
    sort_rows,
    documents,
    make_edge_case_rows,
    table_rows,
    create_raw_text_df,
    with_conflicting_columns,
)

WORD_FILE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\u0085\x1c'!<|>1½aAsSéİΣς😀中",
    *[
        "  ",
        "'s",
        "'LL",
        "e\u0301",
        "\u0301",
        "aaa",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@pytest.fixture(
    scope="module", params=[WORD_FILE, BYTE_FILE], ids=["word ends", "spaces"]
)
def pair(request):
    return BpeTokenizer(request.param), Tokenizer.from_file(request.param)


def expected(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    actual = [
        row
        for ids in tokenizer.encode(pa.array(texts, pa.string()))
        for row in zip(ids.to_arrow().to_pylist(), tokenizer.decode(ids).to_pylist())
    ]
    assert actual == [expected(reference, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_texts_match_reference(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_common_characters_match_reference(pair):
    assert_tokenizers_match(
        pair,
        [f"a{chr(codepoint)}\u0323b  {chr(codepoint)}!" for codepoint in range(0x3100)],
    )


def test_repeated_symbols_merge_left_to_right(pair):
    assert_tokenizers_match(
        pair,
        [symbol * length for symbol in ("a", "!", "ha", " ") for length in range(40)],
    )


def test_trailing_punctuation_matches_reference(pair):
    suffixes = [
        punct + next_char
        for punct in string.punctuation
        for next_char in ["", *"s\n.'"]
    ]
    assert_tokenizers_match(pair, [f"Жük{suffix} it{suffix}" for suffix in suffixes])


def test_recognizes_word_like_special_tokens(tmp_path):
    reference = Tokenizer.from_file(WORD_FILE)
    path = str(tmp_path / "more.json")
    reference.add_special_tokens(["STOP", "!?"])
    reference.save(path)
    assert_tokenizers_match(
        (BpeTokenizer(path), reference), ["now STOP. nonSTOP Stop what!? what!"]
    )


def test_replaces_invalid_utf8_bytes(spark, pair):
    tokenizer, reference = pair
    # Synthetic text, intentionally corrupted for this test.
    content = b"caf\xe9 au lait \xff\xfe cut\xc3"
    result_df = encode_and_decode(create_raw_text_df(spark, content), tokenizer)
    assert sort_rows(result_df) == [
        (0, *expected(reference, content.decode(errors="replace")))
    ]


def test_handles_edge_case_rows(spark, pair):
    tokenizer, reference = pair
    result_df = encode_and_decode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), tokenizer
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, *expected(reference, text)) for doc_id, text in make_edge_case_rows()
    )
    assert encode_and_decode(documents(spark, []), tokenizer).count() == 0


def test_whitespace_preserving_tokenizer_round_trips(spark):
    tokenizer = BpeTokenizer(BYTE_FILE)
    decoded_col = decode_token_ids(token_ids(F.col("text"), tokenizer), tokenizer)
    rows = documents(spark, make_edge_case_rows()).select("text", decoded_col).collect()
    assert all((text or "") == decoded for text, decoded in rows)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([64, None, -3, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert sort_rows(
        ids_df.select(decode_token_ids(F.col("ids"), BpeTokenizer(BYTE_FILE)))
    ) == [("",), ("ab",)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(WORD_FILE).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(InputError):
        BpeTokenizer(str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference(spark, small_dir):
    def compute_digests(ids, decoded):
        texts = (" ".join(map(str, ids)), decoded)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    reference = Tokenizer.from_file(WORD_FILE)
    assert sort_rows(token_digests(spark, small_dir)) == sort_rows(
        (row["doc_id"], *compute_digests(*expected(reference, row["text"])))
        for row in table_rows(small_dir, "documents")
    )
