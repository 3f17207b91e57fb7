"""Train a GRU language model on a corpus with Spark and use it to score whole documents.

Each text is tokenized into ASCII-lowercased words followed by one end token. The network predicts
*units*: the end token and the most frequent words each get their own, and all other words are
bucketed into shared units by suffix. A shared unit's probability is split among its words by their
smoothed corpus counts, so every word has a probability, including out-of-vocabulary words.

Token counts are exact and stored in a table. The most frequent words are broadcast to the tasks,
and the rest are looked up with a join. Training runs for one epoch, split into rounds: in each
round, every task trains a copy of the network on its partition, and the weights are averaged.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import gru
from loanloom.llm.arrays import (
    Ragged,
    TokenizedWords,
    map_text_slices,
    iter_text_slices,
)
from loanloom.llm.scratch import Scratch, keep, write_table
from loanloom.llm.tasks import Batches, map_batches
from loanloom.llm.vectors import reduce_vectors
from loanloom.runtime import filesystem

# Additive smoothing: added to every count so that unknown words have a nonzero probability.
SMOOTHING = 0.5

# Words are identified by their 64-bit hashes; this id represents the end token.
_END_TOKEN = 0
_SUFFIX_BYTES = 3
_CHUNK_BYTES = 12 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Language model training settings.

    Attributes:
        shape: Network dimensions. Half of the units are words, and half are suffix buckets.
        window: Number of steps after which backpropagation is truncated.
        streams: Number of parallel streams per update (the batch size).
        rates: Learning rate for each round. A round uses three times as many texts as all earlier
            rounds combined, so the replicas sync often early on, before the longer rounds let
            them diverge.
        held_words: Number of most frequent words to broadcast. It only shifts work between
            in-memory lookups and the join, and does not affect results.
    """

    shape: gru.NetworkShape = gru.NetworkShape()
    window: int = 16
    streams: int = 256
    rates: tuple[float, ...] = (0.03, 0.02, 0.015, 0.008)
    held_words: int = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The token counts and unit mapping that each task holds in memory.

    Attributes:
        tokens: The end token, then the most frequent words in descending order of frequency.
        counts: The count of each token in the training texts.
        units: The unit id of each slot. The first half of the slots are for the first ``tokens``,
            and the second half for suffix buckets. Unit ids are ordered by frequency.
        masses: The smoothed count of each unit.
    """

    tokens: pd.Index
    counts: np.ndarray
    units: np.ndarray
    masses: np.ndarray

    def read(self, texts: pa.Array) -> Ragged:
        """Encode each text as records of ``token``, ``rank`` (-1 if not in ``tokens``) and ``unit``."""
        n_word_units = len(self.units) // 2
        tokens, suffix_ids = _tokenize(texts, len(self.units) - n_word_units)
        ranks = self.tokens.get_indexer(tokens.values)
        encoded = np.empty(
            len(ranks), [("token", np.int64), ("rank", np.int32), ("unit", np.int32)]
        )
        encoded["token"], encoded["rank"] = tokens.values, ranks
        encoded["unit"] = self.units[
            np.where(
                (ranks >= 0) & (ranks < n_word_units), ranks, n_word_units + suffix_ids
            )
        ]
        return Ragged(tokens.offsets, encoded)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the table of ``token`` and ``count``, its totals, and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    shape: gru.NetworkShape
    weights: np.ndarray

    def save(self, path: str) -> None:
        """Save the model to a new directory. ``model.npz`` is written last to mark completion."""
        write_table(self.counts, f"{path}/counts")
        buffer = io.BytesIO()
        np.savez(
            buffer,
            totals=[self.n_tokens, self.n_distinct],
            shape=astuple(self.shape),
            weights=self.weights,
            **vars(self.vocabulary),
        )
        filesystem.write_bytes(
            self.counts.sparkSession, f"{path}/model.npz", buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``, so later crawls can be scored on the same scale."""
        content = (
            spark.read.format("binaryFile").load(f"{path}/model.npz").first().content
        )
        arrays = np.load(io.BytesIO(content))
        vocabulary = Vocabulary(
            pd.Index(arrays["tokens"]),
            arrays["counts"],
            arrays["units"],
            arrays["masses"],
        )
        counts = spark.read.parquet(f"{path}/counts")
        shape = gru.NetworkShape(*arrays["shape"].tolist())
        return cls(
            counts, *arrays["totals"].tolist(), vocabulary, shape, arrays["weights"]
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train the network on the ``text`` column.

    A null text is treated as empty and yields one end token. Duplicate rows each count. With no
    input rows, all units are equally likely. The counts do not depend on the partitioning, but
    the weights do.
    """
    shape, texts = config.shape, docs.select("text")
    counts = keep(_count_tokens(texts, shape.units - shape.units // 2), "token-counts")
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    vocabulary = _build_vocabulary(counts, suffix_stats, config)
    weights = shape.initial_weights(vocabulary.masses)
    bucket_bounds = [0, *(4**i for i in range(len(config.rates)))]
    bucket = F.pmod(F.xxhash64("text"), F.lit(bucket_bounds[-1]))
    for learning_rate, (start, stop) in zip(config.rates, pairwise(bucket_bounds)):
        round_texts = texts.where(bucket.between(start, stop - 1))
        weights = _train_round(round_texts, vocabulary, weights, learning_rate, config)
    n_tokens, n_distinct = (
        sum(row[column] for row in suffix_stats) for column in (1, 2)
    )
    return LanguageModel(
        counts.drop("ending"), n_tokens, n_distinct, vocabulary, shape, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, with the hidden state carried
    across all of its tokens. ``base_score`` is the log10 probability under the smoothed unigram
    counts alone, and ``n_known`` is the number of tokens that occur in the training texts.

    A null text is treated as empty and yields one end token. Null and duplicate ids are
    preserved, and other columns are ignored.
    """
    with Scratch(docs.sparkSession, "document-scores") as scratch:
        partial_scores = _compute_partial_scores(
            docs.select(F.col("doc_id").cast("bigint"), "text"), model
        )
        partial_scores = scratch.store(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        # Correct for words outside the broadcast vocabulary, which were scored as unknown.
        corrections = (
            partial_scores.select("row", F.explode("others").alias("token"))
            .join(model.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
            )
        )
        correction = F.coalesce("gain", F.lit(0.0))
        total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(total_mass)
        scores = partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            (base_score + correction).alias("base_score"),
            (F.col("score") + correction).alias("score"),
        )
        return keep(scores, "document-scores")


def _tokenize(texts: pa.Array, n_suffix_buckets: int) -> tuple[Ragged, np.ndarray]:
    """Return the tokens of each text and the suffix bucket of each token."""
    words = TokenizedWords(texts)
    end_offsets = words.offsets[1:]
    tokens = np.insert(words.hashes().values.view(np.int64), end_offsets, _END_TOKEN)
    suffix_ids = np.insert(
        (words.endings(_SUFFIX_BYTES) % n_suffix_buckets).astype(np.int32),
        end_offsets,
        0,
    )
    return Ragged(words.offsets + np.arange(len(end_offsets) + 1), tokens), suffix_ids


def _count_tokens(texts: DataFrame, n_suffix_buckets: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _chunks(batch, 2 * _CHUNK_BYTES):
                tokenized = [
                    _tokenize(chunk["text"][part], n_suffix_buckets)
                    for part in iter_text_slices(chunk["text"])
                ]
                token_indices, tokens = pd.factorize(
                    np.concatenate([hashes.values for hashes, _ in tokenized])
                )
                suffix_ids = np.empty(len(tokens), np.int32)
                suffix_ids[token_indices] = np.concatenate(
                    [suffixes for _, suffixes in tokenized]
                )
                counts = np.bincount(token_indices)
                yield pa.record_batch(
                    {"token": tokens, "ending": suffix_ids, "count": counts}
                )

    partial_counts = map_batches(
        texts, count_partition, "token bigint, ending int, count bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _chunks(
    batch: pa.RecordBatch, max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (batch[part] for part in iter_text_slices(batch["text"], max_bytes))


def _build_vocabulary(
    counts: DataFrame, suffix_stats: list, config: TrainingConfig
) -> Vocabulary:
    n_units = config.shape.units
    n_word_units = n_units // 2
    limit = max(n_units // 2, config.held_words)
    top_tokens = _get_top_tokens(counts, limit)
    tokens, suffix_ids, frequencies = (
        top_tokens[name].to_numpy() for name in ("token", "ending", "count")
    )
    masses = np.full(n_units, SMOOTHING)
    for suffix_id, n_tokens, n_distinct in suffix_stats:
        masses[n_word_units + suffix_id] += n_tokens + SMOOTHING * n_distinct
    word_unit_counts = frequencies[:n_word_units]
    masses[: len(word_unit_counts)] += word_unit_counts
    np.subtract.at(
        masses, n_word_units + suffix_ids[:n_word_units], word_unit_counts + SMOOTHING
    )
    sorted_slots = np.argsort(-masses, kind="stable")
    return Vocabulary(
        pd.Index(tokens), frequencies, sorted_slots.argsort(), masses[sorted_slots]
    )


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token and the most frequent words, up to ``limit`` rows in total.

    There are fewer than ``sqrt(2 * n_tokens)`` distinct counts, so their histogram is cheap to
    collect. It gives a minimum count to filter on, which keeps each task from contributing
    ``limit`` rare words to the top-k sort.
    """
    histogram = counts.groupBy("count").agg(F.count("*")).collect()
    min_count, n_selected = 0, 0
    for min_count, n_words in sorted(histogram, reverse=True):
        if (n_selected := n_selected + n_words) >= limit:
            break
    is_end = F.col("token") == _END_TOKEN
    frequent_tokens = counts.where(is_end | (F.col("count") >= min_count))
    return (
        frequent_tokens.orderBy(is_end.desc(), F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    learning_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train a replica in each task and return the average weights, weighted by token count."""
    n_word_units = len(vocabulary.units) // 2
    trimmed_vocabulary = Vocabulary(
        vocabulary.tokens[:n_word_units],
        vocabulary.counts[:n_word_units],
        vocabulary.units,
        vocabulary.masses,
    )

    def encode_units(text_slice: pa.Array) -> Ragged:
        offsets, encoded = trimmed_vocabulary.read(text_slice)
        return Ragged(offsets, encoded["unit"].copy())

    def train_partition(batches: Batches) -> np.ndarray:
        trainer = gru.Trainer(
            config.shape, weights, learning_rate, config.window, config.streams
        )
        n_tokens = 0
        for batch in batches:
            for chunk in _chunks(batch):
                sequences = map_text_slices(encode_units, chunk["text"])
                trainer.learn(sequences)
                n_tokens += len(sequences.values)
        return np.append(trainer.weights.astype(np.float64), 1) * n_tokens

    weighted_sum = reduce_vectors(texts, train_partition, len(weights) + 1, np.float64)
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else weights
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts using only the broadcast vocabulary, listing tokens outside it in ``others``."""
    shape, weights = model.shape, model.weights
    model_vocabulary = model.vocabulary
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(model_vocabulary)
    )

    def score_partition(batches: Batches) -> Batches:
        vocabulary = Vocabulary(**vocabulary_broadcast.value)
        # Append a zero count for out-of-vocabulary tokens, whose rank of -1 indexes the last entry.
        log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
        log_masses = np.log10(vocabulary.masses)
        for batch in batches:
            for chunk in _chunks(batch):
                offsets, encoded = map_text_slices(vocabulary.read, chunk["text"])
                units = Ragged(offsets, encoded["unit"].copy())
                oov_tokens = Ragged(offsets, encoded["token"]).where(
                    encoded["rank"] < 0
                )
                log_count_sums = units.reduce(np.add, log_counts[encoded["rank"]])
                within_unit_log_probs = log_count_sums - units.reduce(
                    np.add, log_masses[units.values]
                )
                unit_log_probs = gru.log_likelihoods(shape, weights, units) / math.log(
                    10
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": units.sizes,
                        "n_known": units.sizes - oov_tokens.sizes,
                        "log_counts": log_count_sums,
                        "score": unit_log_probs + within_unit_log_probs,
                        "others": oov_tokens.to_arrow(),
                    }
                )

    return map_batches(
        docs,
        score_partition,
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
        "others array<bigint>",
    )
