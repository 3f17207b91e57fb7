"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets two small arrays of half keys, each key combining a few minhashes. Every pair of
a left and a right half key is the bucket key of one hash table, so ``m * m`` tables need only
``2 * m`` half keys: at 85% similarity, 112 minhashes replace 1,568. Documents that share a bucket
are verified on their full shingle sets, and the verified edges form connected components.

Documents with identical shingle sets are first collapsed into one equivalence *class*. Only the
texts of candidate classes are shuffled, and large groups are compared in cells of bounded size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import InputError
from loanloom.llm.arrays import Ragged, mix64, shingle_sets, iter_text_slices
from loanloom.llm.columns import DOC_KEY_COLUMNS, with_doc_key, join_result_column
from loanloom.llm.components import find_connected_components
from loanloom.llm.neighbourhoods import MAX_CELL_MEMBERS, SimilarityVerifier
from loanloom.llm.scratch import Scratch, keep
from loanloom.llm.tasks import Batches, map_batches
from loanloom.llm.vectors import prefilter_by_hash

_DIGEST_COLUMNS = ["digest", "second_digest"]


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two documents' shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        minhashes_per_half: Minhashes per half key. Higher values give fewer false positives but
            need more hash tables.
        miss: False negative probability for a pair whose similarity is exactly ``percent``.
        cell_members: Number of candidates that one task compares at a time.
    """

    percent: int = 85
    shingle_words: int = 5
    minhashes_per_half: int = 4
    miss: float = 1e-4
    cell_members: int = MAX_CELL_MEMBERS

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss < 1:
            raise InputError("percent must be from 1 to 100, and miss between 0 and 1")

    @property
    def half_keys(self) -> int:
        """Number of half keys per side. A pair is missed if either side has no matching key."""
        mismatch_prob = 1 - (self.percent / 100) ** self.minhashes_per_half
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1


def find_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest id in the connected component, and that
    document is kept.

    A null or blank text has no shingles and matches nothing. Duplicate rows get the same result.
    If different texts share the smallest id, their hash breaks the tie. Null ids sort last. Other
    columns are ignored.
    """
    return _find_duplicate_components(docs, config).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per component, preserving all columns."""
    verdicts = (
        _find_duplicate_components(docs, config)
        .groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
    )
    duplicates = verdicts.where(~F.col("kept") | (F.col("count") > 1))
    joined, kept_col = join_result_column(
        docs, keep(duplicates, "near-duplicates"), "kept"
    )
    deduplicated = joined.where(F.col(kept_col)).dropDuplicates(["doc_id", "text"])
    return joined.where(F.col(kept_col).isNull()).union(deduplicated).drop(kept_col)


def _find_duplicate_components(docs: DataFrame, config: LshConfig) -> DataFrame:
    docs = with_doc_key(docs)
    with Scratch(docs.sparkSession, "minhash") as scratch:
        sketches = scratch.store(_compute_sketches(docs, config))
        first_doc = F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        non_empty = sketches.where(F.col("size") > 0)
        classes = non_empty.groupBy(*_DIGEST_COLUMNS, "size", "left", "right").agg(
            first_doc
        )
        # Key each class by the hash of its first document, which needs no tokenization.
        classes = scratch.store(classes.withColumn("key", F.col("first.variant")))
        roots = _find_class_roots(docs, classes, config, scratch).withColumnRenamed(
            "node", "key"
        )

        class_roots = classes.select(*_DIGEST_COLUMNS, "key", "first").join(
            roots, "key", "left"
        )
        class_roots = scratch.store(
            class_roots.withColumn("root", F.coalesce("root", "key"))
        )
        canonical = scratch.store(
            class_roots.groupBy("root").agg(F.min("first").alias("head"))
        )
        canonical_by_digest = class_roots.join(canonical, "root").select(
            *_DIGEST_COLUMNS, "head"
        )
        canonical_doc = F.coalesce("head", F.struct(*DOC_KEY_COLUMNS, "doc_id"))
        result = sketches.join(canonical_by_digest, _DIGEST_COLUMNS, "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            canonical_doc["doc_id"].alias("component_id"),
            (canonical_doc["variant"] == F.col("variant")).alias("kept"),
            *DOC_KEY_COLUMNS,
        )
        return keep(result, "components")


def _compute_sketches(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each shingle set's ``size``, two digests, and ``left`` and ``right`` half keys."""
    n_keys = config.half_keys
    hashes_per_key = config.minhashes_per_half
    width = config.shingle_words
    factors = mix64(
        np.arange(1, 2 * n_keys * hashes_per_key + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def compute_half_keys(sets: Ragged, side_factors: np.ndarray) -> pa.Array:
        keys = np.zeros((len(sets.sizes), n_keys), np.uint64)
        for i, factor in enumerate(side_factors):
            # Shingle hashes are already random, so an odd multiplier acts as a new permutation.
            minhash = sets.reduce(np.minimum, sets.values * factor)
            keys[:, i % n_keys] = mix64(keys[:, i % n_keys] + minhash)
        return Ragged(
            n_keys * np.arange(len(keys) + 1), keys.ravel().view(np.int64)
        ).to_arrow()

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][row_slice], width)
                columns = {
                    name: batch[name][row_slice]
                    for name in ("doc_id", *DOC_KEY_COLUMNS)
                }
                yield pa.record_batch(
                    columns
                    | {
                        "size": sets.sizes,
                        "digest": sets.reduce(np.add).view(np.int64),
                        "second_digest": sets.reduce(np.add, mix64(sets.values)).view(
                            np.int64
                        ),
                        "left": compute_half_keys(sets, factors[0::2]),
                        "right": compute_half_keys(sets, factors[1::2]),
                    }
                )

    return map_batches(
        docs.withColumn("doc_id", F.col("doc_id").cast("bigint")),
        sketch_batches,
        "doc_id bigint, owner bigint, variant bigint, size bigint, digest bigint, "
        "second_digest bigint, left array<bigint>, right array<bigint>",
    )


def _build_lsh_buckets(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each class's LSH buckets, skipping those whose left half key is unique to it."""
    left_keys = classes.select("key", F.explode("left").alias("half"))
    shared_keys = (
        left_keys.groupBy("half").count().where(F.col("count") > 1).select("half")
    )
    return (
        left_keys.join(scratch.store(shared_keys), "half", "left_semi")
        .join(classes.select("key", "size", "right"), "key")
        .select("key", "size", "half", F.explode("right").alias("other_half"))
        .select(F.xxhash64("half", "other_half").alias("bucket"), "key", "size")
    )


def _find_class_roots(
    docs: DataFrame, classes: DataFrame, config: LshConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``root`` of each class key (``node``) with a verified path to a smaller key."""
    shingle_fn = partial(shingle_sets, width=config.shingle_words)
    verifier = SimilarityVerifier(
        shingle_fn, config.percent, _label_components, ["key"], config.cell_members
    )
    members = verifier.neighbourhoods(
        scratch.store(_build_lsh_buckets(classes, scratch)), scratch
    )
    texts = prefilter_by_hash(
        docs.select(F.col("variant").alias("key"), "text"), members, "key"
    )
    texts = scratch.store(texts.dropDuplicates(["key"]))

    edges = verifier.links_within_cells(members, texts).toDF("node", "root")
    roots = find_connected_components(scratch.store(edges), scratch)
    multi_cell_members = members.where(F.col("cells") > 1)
    if multi_cell_members.isEmpty():
        return roots
    flagged_members = _flag_outside_largest_component(
        multi_cell_members, roots, scratch
    )
    edges = verifier.links_across_cells(flagged_members, texts, scratch)
    return find_connected_components(scratch.store(roots.union(edges)), scratch)


def _flag_outside_largest_component(
    members: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Flag members outside their neighbourhood's largest component as ``open``."""
    members = members.join(roots.withColumnRenamed("node", "key"), "key", "left")
    members = members.withColumn("root", F.coalesce("root", "key"))
    sizes = members.groupBy("leader", "root").count()
    largest = sizes.groupBy("leader").agg(
        F.max_by("root", F.struct("count", "root")).alias("main")
    )
    joined = members.join(scratch.store(largest), "leader")
    return joined.withColumn("open", F.col("root") != F.col("main"))


def _label_components(similar: np.ndarray) -> np.ndarray:
    """Label each member of a cell with the lowest index in its connected component."""
    labels = similar.argmax(axis=1).astype(np.int32)
    while labels.any():
        min_labels = np.where(similar, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            break
        labels = min_labels[min_labels]
    return labels
