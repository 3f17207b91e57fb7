"""Toxicity scoring with a weighted lexicon matched by an Aho-Corasick automaton.

Texts are normalised first so that homoglyphs and leetspeak cannot hide a term. The weights of
matches outside exception phrases are summed and divided by the text length. Scoring takes a
single pass with no shuffle. The lexicon can be handwritten or learned from labelled examples.
"""

import json
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.llm.arrays import (
    Ragged,
    TokenizedWords,
    sizes_to_offsets,
    mix64,
    decode_strings,
    iter_text_slices,
)
from loanloom.llm.scratch import Scratch, broadcast_if_small
from loanloom.llm.tasks import Batches, map_batches, map_values

# Minimum score at which a text is classified as toxic.
THRESHOLD = 0.7
# Smoothing term added to the word count so that a single word cannot flag a short text.
LENGTH_PADDING = 400

# Cyrillic and Greek homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak characters and the letters they represent, paired by position.
_STAND_INS, _STOOD_FOR = "0134578@$", "oieastbas"
_LEET_SYMBOLS = [ord("@"), ord("$")]
_CHAR_TABLE_SIZE = 0x20000
_SPACE, _INVISIBLE = 32, 0

# Training reweights the classes to nine clean examples per toxic example.
_CLEAN_TO_TOXIC_RATIO = 9
# An occurrence in a text of this many words has half the weight of one in a very short text.
_HALF_WEIGHT_WORD_COUNT = 100
_MIN_TOXIC_CONTEXTS = 5
_STEM_LENGTHS = range(3, 9)
_WILDCARD_TERM = "*"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases used to score toxicity.

    Attributes:
        weights: Weight of each word or phrase. A trailing ``*`` matches any suffix.
        exceptions: Benign phrases within which term matches are ignored.
        tolerated: Total weight per hundred words at which the score reaches ``THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    tolerated: float = 0.3

    def to_json(self) -> str:
        """Serialise to JSON with one entry per line, for easy review and manual editing."""
        return json.dumps(vars(self), ensure_ascii=False, indent=2, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Lexicon":
        """Deserialise a lexicon written by ``to_json``."""
        return cls(**json.loads(text))


class Match(NamedTuple):
    """A term match in normalised text: the offsets of its enclosing spaces, and its weight."""

    start: int
    stop: int
    weight: float


@cache
def _build_normalisation_table() -> np.ndarray:
    """Map each code point to its normalised lowercase form, a space, or a deletion marker."""
    table = np.full(_CHAR_TABLE_SIZE, _SPACE, np.uint32)
    for code_point in range(_CHAR_TABLE_SIZE):
        char = unicodedata.normalize("NFKC", chr(code_point)).lower()[0]
        category = unicodedata.category(char)
        if category == "Cf" or 0x300 <= code_point < 0x370:
            table[code_point] = _INVISIBLE
        elif category[0] in "LMN" or char in _STAND_INS:
            table[code_point] = ord(char)
    for letter, homoglyphs in _HOMOGLYPHS.items():
        table[[ord(homoglyph) for homoglyph in homoglyphs]] = ord(letter)
    return table


class TextNormaliser:
    """Normalises texts to lowercase words, each with a single space before and after it."""

    def __init__(self) -> None:
        self._plain = _build_normalisation_table()
        self._meant = np.arange(128, dtype=np.uint32)
        self._meant[list(_STAND_INS.encode())] = list(_STOOD_FOR.encode())

    def fold(self, texts: Sequence[str | None]) -> list[str]:
        """Normalise each text. Numbers that are not adjacent to a letter are preserved."""
        padded = [f" {text or ''} " for text in texts]
        padded = [t if t.isascii() else unicodedata.normalize("NFC", t) for t in padded]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        mapped = np.where(
            code_points < _CHAR_TABLE_SIZE,
            self._plain.take(code_points, mode="clip"),
            code_points,
        )
        normalised = Ragged(sizes_to_offsets([len(text) for text in padded]), mapped)
        if not mapped.all():
            normalised = normalised.where(mapped != _INVISIBLE)
        self._replace_stand_ins(normalised.values)
        keep_mask = normalised.values != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[normalised.offsets[:-1]] = True
        offsets, code_points = normalised.where(keep_mask)
        joined = code_points.tobytes().decode("utf-32-le")
        return [joined[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])]

    def _replace_stand_ins(self, code_points: np.ndarray) -> None:
        """Decode leetspeak in place, for each run of digits and symbols adjacent to a letter."""
        indices = np.flatnonzero((code_points > _SPACE) & (code_points < ord("A")))
        is_run_start = np.diff(indices, prepend=-1) > 1
        run_ids = np.cumsum(is_run_start) - 1
        after_letter = (code_points[indices[is_run_start] - 1] != _SPACE)[run_ids]
        before_letter = (code_points[indices[np.roll(is_run_start, -1)] + 1] != _SPACE)[
            run_ids
        ]
        chars = code_points[indices]
        is_symbol = np.isin(chars, _LEET_SYMBOLS)
        # Treat symbols at the end of a word as punctuation.
        is_letter = before_letter | after_letter & ~is_symbol
        code_points[indices] = np.where(
            is_letter, self._meant[chars], np.where(is_symbol, _SPACE, chars)
        )


class LexiconMatcher:
    """Finds the terms and exception phrases of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.folder = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        entries = [*terms_by_weight, *((phrase, None) for phrase in lexicon.exceptions)]
        for (term, weight), normalised in zip(
            entries, self.folder.fold([t for t, _ in entries])
        ):
            pattern = self._blurred(
                normalised.rstrip() if term.endswith("*") else normalised
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    @staticmethod
    def _blurred(normalised: str) -> str:
        """Replace ``l`` with ``i`` for matching, since the digit 1 can represent either."""
        return normalised.replace("l", "i")

    def matches(self, normalised: str) -> list[Match]:
        """Return the highest-weight match starting at each word, outside exception phrases."""
        best_by_start: dict[int, Match] = {}
        exception_ends: dict[int, int] = {}
        hits = (
            self._automaton.iter(self._blurred(normalised))
            if len(self._automaton)
            else ()
        )
        candidates = []
        for end_index, (length, weight) in hits:
            start = end_index - length + 1
            stop = normalised.index(" ", end_index)
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, stop), stop))
            else:
                candidates.append(Match(start, stop, weight))
        for match in sorted(candidates, key=lambda match: match.weight):
            if exception_ends.get(match.start, 0) < match.stop:
                best_by_start[match.start] = match
        return sorted(best_by_start.values())


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of the whole text's ``score`` (0 to 1), ``n_matches`` and distinct ``terms``.

    Null or empty text scores 0. Invalid UTF-8 bytes act as word separators, like punctuation.
    """
    matcher = LexiconMatcher(lexicon)
    threshold_density = lexicon.tolerated
    fields = {
        "score": pa.float64(),
        "n_matches": pa.int64(),
        "terms": pa.list_(pa.string()),
    }

    def score_text(normalised: str) -> tuple[float, int, list[str]]:
        matches = matcher.matches(normalised)
        word_count = normalised.count(" ") - 1
        density = (
            100 * sum(match.weight for match in matches) / (word_count + LENGTH_PADDING)
        )
        terms = {normalised[match.start + 1 : match.stop] for match in matches}
        return (
            1 - (1 - THRESHOLD) ** (max(density, 0) / threshold_density),
            len(matches),
            sorted(terms),
        )

    def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for text_slice in iter_text_slices(texts):
            normalised_texts = matcher.folder.fold(decode_strings(texts[text_slice]))
            yield pa.array([score_text(t) for t in normalised_texts], pa.struct(fields))

    return map_values(
        text, score_batch, "score double, n_matches bigint, terms array<string>"
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_matches`` and ``terms`` per row, including duplicates.

    The score depends only on ``text``; other columns are ignored. Null or empty text scores 0.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), lexicon).alias("judged"))
    return scored.select("doc_id", "judged.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < threshold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Return ``text`` and boolean ``toxic`` for up to ``max_examples`` ids, sampled by hash.

    Null labels and null ids are ignored. An id with conflicting labels is treated as toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def learn_lexicon(
    examples: DataFrame,
    max_terms: int = 20_000,
    min_weight: float = 0.6,
    min_clean_texts: int = 3,
) -> Lexicon:
    """Learn terms, weights and exception phrases from rows of ``text`` and ``toxic``.

    A term is a word or a stem. Its weight is the fraction of its occurrences that are in toxic
    texts, shrunk towards zero for rare terms. An exception is a term plus an adjacent word that
    occurs in at least ``min_clean_texts`` distinct clean texts and in no toxic text. Each list is
    capped at ``max_terms`` entries. If either class has no examples, the lexicon is empty and
    every text scores 0.
    """
    examples = examples.select("text", F.col("toxic").cast("boolean")).dropna(
        subset=["toxic"]
    )
    weights = _learn_weights(examples, max_terms, min_weight)
    if not weights:
        return Lexicon(weights)
    exception_phrases = (
        _extract_context_phrases(examples, LexiconMatcher(Lexicon(weights)))
        .groupBy("phrase")
        .agg(
            F.max("toxic").alias("toxic"), F.count_distinct("text_hash").alias("texts")
        )
        .where(~F.col("toxic") & (F.col("texts") >= min_clean_texts))
        .orderBy(F.desc("texts"), "phrase")
    )
    return Lexicon(weights, [row.phrase for row in exception_phrases.take(max_terms)])


def _learn_weights(
    examples: DataFrame, max_terms: int, min_weight: float
) -> dict[str, float]:
    """Weight candidate terms from toxic examples, counting only those in the larger clean set."""
    toxic = F.col("toxic")
    clean = F.coalesce("clean", F.lit(0.0))
    # Deduplicate toxic occurrences by context (previous and next word), so that many copies of
    # one toxic text do not inflate the weights of all its words.
    toxic_counts = _compute_weighted_word_counts(examples.where(toxic), in_context=True)
    candidates = (
        _explode_terms(
            toxic_counts.groupBy("word", "context").agg(F.max("use").alias("use"))
        )
        .groupBy("term")
        .agg(F.sum("use").alias("toxic"), F.count("*").alias("contexts"))
        .where(
            (F.col("contexts") >= _MIN_TOXIC_CONTEXTS)
            & (toxic / (toxic + 1) >= min_weight)
        )
    )
    with Scratch(examples.sparkSession, "lexicon") as scratch:
        candidates = scratch.store(candidates)
        clean_counts = (
            _explode_terms(
                _compute_weighted_word_counts(examples.where(~toxic), in_context=False)
            )
            .join(broadcast_if_small(candidates), "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("use").alias("clean"))
        )
        term_counts = scratch.store(candidates.join(clean_counts, "term", "left"))
        totals = term_counts.where(F.col("term") == _WILDCARD_TERM).first()
        if not totals or not totals.clean:
            return {}
        clean_weight = _CLEAN_TO_TOXIC_RATIO * totals.toxic / totals.clean
        weighted = term_counts.withColumn(
            "weight", toxic / (toxic + clean_weight * clean + 1)
        )
        toxic_terms = weighted.where(F.col("weight") >= min_weight)
        return _prune_redundant_stems(
            toxic_terms.orderBy(toxic.desc(), "term").take(max_terms)
        )


def _compute_weighted_word_counts(examples: DataFrame, in_context: bool) -> DataFrame:
    """Compute a weighted count (``use``) per ``word``, giving short texts more weight.

    With ``in_context``, take the maximum per ``context`` (previous and next word). Otherwise, sum
    across all contexts.
    """
    normaliser = TextNormaliser()

    def extract_occurrences(texts: pa.Array) -> pa.Table:
        normalised_texts = pa.array(normaliser.fold(decode_strings(texts)))
        words = pc.ascii_split_whitespace(normalised_texts).flatten()
        offsets, hashes = TokenizedWords(normalised_texts).hashes()
        lengths = np.diff(offsets)
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        prev_hashes[offsets[:-1][lengths > 0]] = next_hashes[
            offsets[1:][lengths > 0] - 1
        ] = 0
        return pa.table(
            {
                "word": words.filter(pc.not_equal(words, "")),
                "context": (mix64(prev_hashes) + next_hashes).view(np.int64)
                * in_context,
                "use": np.repeat(
                    _HALF_WEIGHT_WORD_COUNT / (lengths + _HALF_WEIGHT_WORD_COUNT),
                    lengths,
                ),
            }
        )

    def pre_aggregate(table: pa.Table) -> pa.Table:
        grouped = table.group_by(["word", "context"], use_threads=False)
        totals = grouped.aggregate([("use", "max" if in_context else "sum")])
        return totals.rename_columns(table.column_names)

    def count_words(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            tables = (
                pre_aggregate(extract_occurrences(batch["text"][s]))
                for s in iter_text_slices(batch["text"])
            )
            # Words repeat across slices but contexts rarely do, so only merge context-free counts.
            for table in (
                tables if in_context else [pre_aggregate(pa.concat_tables(tables))]
            ):
                yield from table.to_batches()

    return map_batches(
        examples.select("text"), count_words, "word string, context bigint, use double"
    )


def _explode_terms(word_counts: DataFrame) -> DataFrame:
    """Explode each count into rows for the word, each of its stems, and ``_WILDCARD_TERM``."""
    word = F.col("word")
    stems = (
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in _STEM_LENGTHS
    )
    term = F.explode(F.array(word, *stems, F.lit(_WILDCARD_TERM))).alias("term")
    return word_counts.select(term, "use").dropna(subset=["term"])


def _prune_redundant_stems(ranked_terms: Sequence[Row]) -> dict[str, float]:
    """Drop each stem unless its toxic count clearly exceeds that of every longer term it covers.

    ``ranked_terms`` must be sorted by toxic count in descending order.
    """
    max_covered_count: dict[str, float] = {}
    for row in ranked_terms:
        n_prefixes = len(row.term) - 1 if row.term.endswith("*") else len(row.term) + 1
        for length in range(n_prefixes):
            max_covered_count.setdefault(f"{row.term[:length]}*", row.toxic)
    retained = (
        row
        for row in ranked_terms
        if row.toxic > 1.25 * max_covered_count.get(row.term, 0)
    )
    return {row.term: row.weight for row in retained}


def _extract_context_phrases(examples: DataFrame, matcher: LexiconMatcher) -> DataFrame:
    """Extract up to two phrases per match: one with the previous word and one with the next."""

    def extract_phrases(normalised: str) -> list[str]:
        phrases = set()
        for start, stop, _ in matcher.matches(normalised):
            if start:
                phrases.add(normalised[normalised.rindex(" ", 0, start) + 1 : stop])
            if stop < len(normalised) - 1:
                phrases.add(normalised[start + 1 : normalised.index(" ", stop + 1)])
        return sorted(phrases)

    def extract_batch_phrases(texts: pa.Array) -> Iterator[pa.Array]:
        for text_slice in iter_text_slices(texts):
            normalised_texts = matcher.folder.fold(decode_strings(texts[text_slice]))
            yield pa.array(
                [extract_phrases(t) for t in normalised_texts], pa.list_(pa.string())
            )

    phrases_col = map_values(
        F.col("text"), extract_batch_phrases, "array<string>"
    ).alias("phrases")
    with_phrases = examples.select(
        "toxic", F.xxhash64("text").alias("text_hash"), phrases_col
    )
    # A plain explode would add a filter on the array, causing the Python UDF to run twice.
    return with_phrases.withColumn("phrase", F.explode_outer("phrases")).dropna(
        subset=["phrase"]
    )
