"""Vectorised byte-pair encoding (BPE) and decoding of whole texts.

Each task deduplicates the words in a few megabytes of text and stores their symbols in one flat
array. Each iteration ranks newly adjacent pairs by binary search over the sorted pair keys and
merges the lowest-ranked pair in every word. No shuffle is required.
"""

import json
import os
import string
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom.errors import InputError
from loanloom.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    map_text_slices,
    slices,
    decode_strings,
    iter_text_slices,
)
from loanloom.llm.tasks import map_values

_SLICE_BYTES = 1 << 21
_MERGED_BYTES = 1 << 17
_SLICE_TOKENS = 1 << 20
_NO_MERGE = np.iinfo(np.int32).max
_UNRANKED = -1
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
# Characters below this code point (Latin, Greek, Cyrillic) are stable across Unicode versions in use.
_FIRST_UNSTABLE_CHAR = chr(0x530)
# Western European and Cyrillic letters that are already normalised and lowercase one-to-one.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)

# Normalisation and pre-tokenization settings for the two supported tokenizer families.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
_END_OF_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _BARE_WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in vocabulary files."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _build_char_class(characters: str, exclude: set[str]) -> str:
    """Build an Arrow regex character class from ``characters``, omitting those in ``exclude``."""
    return (
        "["
        + "".join(rf"\x{{{ord(c):x}}}" for c in characters if c not in exclude)
        + "]"
    )


class MergeTable:
    """A vocabulary's BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        left, right, self._merged = merges.reshape(-1, 3).T.copy()
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(token_ranks, self._merged, np.arange(len(pairs)))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(pairs))
        ).any():
            raise InputError(
                "the tokenizer ranks a merge before one that makes its parts"
            )
        keys = self._key(left, right)
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._inner = np.array([vocab[char] for char in _bytes_to_unicode()], np.int32)
        self._last = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()], np.int32
        )

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._key(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]

    def merge(self, words: pa.Array) -> Ragged:
        """Apply the merge rules and return each word's token ids. Empty words yield no tokens."""
        word_bytes = to_ragged_bytes(words)
        sizes = word_bytes.sizes[word_bytes.sizes > 0]
        ends = sizes.cumsum() - 1
        symbols = self._inner[word_bytes.values]
        symbols[ends] = self._last[word_bytes.values[ends]]
        byte_positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _UNRANKED, np.int32)
        tokens = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            unranked = np.flatnonzero(ranks == _UNRANKED)
            ranks[unranked] = self._rank(symbols[unranked], symbols[unranked + 1])
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), sizes)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[byte_positions[finished]] = symbols[finished]

            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap within a run of identical symbols, so merge only every other pair.
            run_lengths = np.diff(run_offsets(to_merge - np.arange(len(to_merge))))
            to_merge = to_merge[concat_ranges(0, run_lengths) % 2 == 0]
            symbols[to_merge] = self._merged[ranks[to_merge]]
            ranks[to_merge] = ranks[to_merge - 1] = _UNRANKED
            is_active[to_merge + 1] = False

            active = np.flatnonzero(is_active)
            sizes = np.diff(np.searchsorted(active, offsets))
            sizes = sizes[sizes > 0]
            symbols = symbols[active]
            byte_positions = byte_positions[active]
            ranks = ranks[active]
        return Ragged(word_bytes.offsets, tokens).where(tokens >= 0)


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` JSON file.

    Two families are supported: those that preserve spaces and decode losslessly, and those that
    lowercase, drop whitespace and add end-of-word markers. Any other raises ``InputError``.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._refuse_unsupported(spec, path)
        self._merges = MergeTable(spec["model"])
        self._lowers = spec["normalizer"] is not None
        self._word = regex.compile(
            _BARE_WORD_PATTERN if self._lowers else _SPACE_PREFIXED_WORD_PATTERN
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        special_prefixes = {token[0] for token in special_tokens}
        letter_class = _build_char_class(_PLAIN_LETTERS, special_prefixes)
        punct_class = _build_char_class(string.punctuation, special_prefixes)
        word_pattern = (
            f" ?(?P<word>{letter_class}+)"
            if self._lowers
            else f"(?P<word> ?{letter_class}+)"
        )
        self._plain_chunk = f"^{word_pattern}(?P<signs>{punct_class}*)$"
        self._opens_chunk = np.arange(256) > 32
        self._opens_chunk[
            [*_WIDE_SPACE_LEADS, *(s.encode()[0] for s in special_tokens)]
        ] = False
        self._byte_of_letter = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(spec | empty_model))

        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = self._bytes if self._decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @staticmethod
    def _refuse_unsupported(spec: dict, path: str) -> None:
        model = spec["model"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            {step: spec[step] for step in _SPACE_PRESERVING_CONFIG}
            not in (_SPACE_PRESERVING_CONFIG, _END_OF_WORD_CONFIG)
            or (spec["decoder"] or _BYTE_LEVEL)["type"] != "ByteLevel"
            or model["type"] != "BPE"
            or any(map(model.get, options))
            or any(
                " " in s["content"] or any(map(s.get, flags))
                for s in spec["added_tokens"]
            )
        ):
            raise InputError(
                f"{path} is not one of the supported kinds of BPE tokenizer"
            )

    def _bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of_letter).encode("latin-1")

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at spaces that no word spans, returning the chunks and per-text offsets."""
        text_offsets, data = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        is_boundary[spaces] = self._opens_chunk[data[spaces + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Ragged(chunk_offsets, data).to_binary().dictionary_encode()
        return chunks, np.searchsorted(chunk_offsets, text_offsets)

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._word.findall(text.lower() if self._lowers else text)
        if max(text) < _FIRST_UNSTABLE_CHAR:
            if self._lowers:
                # The tokenizer lowercases per character, so the final-sigma rule does not apply.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return self._word.findall(text)
        tokenizer = self._unicode_rules
        text = tokenizer.normalizer.normalize_str(text) if self._lowers else text
        return [
            self._bytes(w).decode()
            for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _cut(self, chunks: pa.Array) -> tuple[pa.ListArray, list[int]]:
        """Return each chunk's words, with nulls in place of special tokens, and those tokens' ids.

        Most chunks are a plain word with optional trailing punctuation. These take a vectorised
        fast path in Arrow, and only the rest are pre-tokenized individually.
        """
        word, punct = pc.extract_regex(
            chunks.view(pa.string()), self._plain_chunk
        ).flatten()
        word = pc.utf8_lower(word) if self._lowers else word
        plain_words = pc.split_pattern(
            pc.binary_join_element_wise(word, punct, "\n"), "\n"
        )
        fallback_indices = np.flatnonzero(
            plain_words.is_null().to_numpy(zero_copy_only=False)
        )
        fallback_words, special_ids = [], []
        for chunk in decode_strings(chunks.take(fallback_indices)):
            first, *rest = self._special.split(chunk)
            words: list[str | None] = [*self._words(first)]
            for special_token, trailing_text in zip(rest[::2], rest[1::2]):
                special_ids.append(self._special_ids[special_token])
                words += [None, *self._words(trailing_text)]
            fallback_words.append(words)
        indices = np.arange(len(chunks))
        indices[fallback_indices] = len(chunks) + np.arange(len(fallback_indices))
        return (
            pa.concat_arrays(
                [plain_words, pa.array(fallback_words, plain_words.type)]
            ).take(indices),
            special_ids,
        )

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        words, special_ids = self._cut(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        word_tokens = map_text_slices(
            self._merges.merge, dict_encoded.dictionary, _MERGED_BYTES
        )
        # Append one row per special token after the rows for the distinct words.
        token_lookup = Ragged(
            sizes_to_offsets(
                np.append(word_tokens.sizes, np.ones(len(special_ids), np.int64))
            ),
            np.append(word_tokens.values, np.array(special_ids, np.int32)),
        )
        indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(dict_encoded.dictionary) + np.arange(
            len(special_ids)
        )
        tokens = token_lookup.take(indices)
        return Ragged(tokens.offsets[words.offsets.to_numpy()], tokens.values)

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the token ids of each text, one slice of texts at a time."""
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            yield from self._encode_together(texts[text_slice])

    def _encode_together(self, texts: pa.Array) -> Iterator[Ragged]:
        """Encode the distinct words of all ``texts`` at once, then yield ids in smaller slices."""
        chunks, offsets = self._chunks(texts)
        chunk_tokens = self._encode_chunks(chunks.dictionary)
        indices = chunks.indices.to_numpy()
        for text_slice in iter_text_slices(texts):
            slice_offsets = offsets[text_slice.start : text_slice.stop + 1]
            tokens = chunk_tokens.take(indices[slice_offsets[0] : slice_offsets[-1]])
            yield Ragged(
                tokens.offsets[slice_offsets - slice_offsets[0]], tokens.values
            )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text, skipping out-of-vocabulary ids."""
        in_vocab = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        if not (is_valid := in_vocab[ids.values.clip(-1, len(self._spellings))]).all():
            ids = ids.where(is_valid)
        tokens = Ragged(ids.offsets, self._spellings.take(ids.values)).to_arrow()
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def token_ids(text: Column, tokenizer: BpeTokenizer) -> Column:
    """Encode text as token ids without adding special tokens, truncating or padding.

    Null text yields an empty array. Special token strings in the text are encoded as those tokens.
    """

    def bpe_encode(texts: pa.Array) -> Iterator[pa.Array]:
        return (ids.to_arrow() for ids in tokenizer.encode(texts))

    return map_values(text, bpe_encode, "array<int>")


def decode_token_ids(ids: Column, tokenizer: BpeTokenizer) -> Column:
    """Decode an array of token ids, keeping special tokens and skipping null or unknown ids.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces.
    """

    def bpe_decode(rows: pa.Array) -> Iterator[pa.Array]:
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        for row_slice in slices(sizes, _SLICE_TOKENS):
            values = rows[row_slice].flatten().fill_null(-1).to_numpy()
            yield tokenizer.decode(Ragged(sizes_to_offsets(sizes[row_slice]), values))

    return map_values(ids, bpe_decode, "string")


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text using a single Python UDF pass.

    Each input row produces one output row, regardless of its id or text length. Null or empty
    text yields no token ids and decodes to an empty string. Invalid UTF-8 bytes are encoded as
    replacement characters. Other columns are ignored.
    """

    def bpe_round_trip(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in tokenizer.encode(texts):
            arrays = [ids.to_arrow(), tokenizer.decode(ids)]
            yield pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

    round_trip = map_values(
        F.col("text"), bpe_round_trip, "token_ids array<int>, decoded string"
    )
    return docs.select("doc_id", round_trip.alias("trip")).select("doc_id", "trip.*")
