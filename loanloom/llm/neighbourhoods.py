"""Exact Jaccard verification of candidates, without materialising candidate pairs.

Candidate generation assigns texts to buckets. Buckets with the same minimum key are merged into a
*neighbourhood*, so each text is shuffled a few times rather than once per bucket or pair. A task
computes all intersection sizes within a *cell* of a neighbourhood with one matrix product, and
emits at most one edge per member.

Large neighbourhoods are split into cells of bounded size. For near duplicates, comparing within
cells resolves almost every member. The caller flags unresolved members as *open*, and only those
are compared against all other cells.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import Ragged, run_offsets, map_text_slices
from loanloom.llm.scratch import Scratch
from loanloom.llm.tasks import Batches, map_batches

MAX_CELL_MEMBERS = 1_000
# A member with a larger set is weighted as several members, which bounds memory per cell.
_ITEMS_PER_MEMBER = 500
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class SimilarityVerifier:
    """Compares the members of each neighbourhood by Jaccard similarity.

    Attributes:
        sets_of: Converts each text to a set of distinct hashes.
        percent: Minimum Jaccard similarity for two sets to match, as a percentage.
        partners_of: Maps a cell's boolean similarity matrix to the index of each member's match,
            or to its own index if it has none.
        order: Columns that identify a member, also used as the sort key within a cell.
        cell_members: Target number of members per cell.
    """

    sets_of: Callable[[pa.Array], Ragged]
    percent: int
    partners_of: Callable[[np.ndarray], np.ndarray]
    order: Sequence[str]
    cell_members: int = MAX_CELL_MEMBERS

    def neighbourhoods(self, buckets: DataFrame, scratch: Scratch) -> DataFrame:
        """Merge buckets into neighbourhoods and return their materialised members.

        ``buckets`` must be materialised, with ``bucket``, member ``key`` and set ``size`` columns.
        Each result row has a ``leader``, a ``key``, the member's weight (``room``) and the number
        of ``cells`` in its neighbourhood.
        """
        leaders = (
            buckets.groupBy("bucket")
            .agg(F.min("key").alias("leader"), F.max("key").alias("last"))
            .where(F.col("leader") != F.col("last"))
            .drop("last")
        )
        weight = F.greatest(F.col("size") / _ITEMS_PER_MEMBER, F.lit(1.0))
        # Both sides of these joins are materialised, so Spark can split skewed buckets over tasks.
        members = buckets.join(scratch.store(leaders), "bucket")
        members = scratch.store(
            members.select("leader", "key", weight.alias("room")).distinct()
        )
        oversized = (
            members.groupBy("leader")
            .agg(self._cells("cells"))
            .where(F.col("cells") > 1)
        )
        with_cell_counts = members.join(scratch.store(oversized), "leader", "left")
        return scratch.store(with_cell_counts.fillna(1, "cells"))

    def links_within_cells(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each member with the other members of its cell.

        ``texts`` must have one row per member, with its ``key``, ``order`` columns and ``text``.
        The result has each matched member's ``key`` and ``order`` columns, and its ``partner`` key.
        """
        cell = F.xxhash64("leader", _share("cells")).alias("cell")
        return self._links(members.select(cell, "key"), texts)

    def links_across_cells(
        self, members: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Compare each member flagged ``open`` with its entire neighbourhood.

        The cells form a grid: all members are hash-partitioned into rows, and the open members are
        also hash-partitioned into columns.
        """
        members = scratch.store(members)
        column_counts = (
            members.where("open").groupBy("leader").agg(self._cells("columns"))
        )
        members = members.join(scratch.store(column_counts), "leader")

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))

        by_row = members.select(
            "leader", "key", _share("cells"), explode_range("columns")
        )
        unresolved = members.where("open")
        by_column = unresolved.select(
            "leader", "key", explode_range("cells"), _share("columns")
        )
        grid = by_row.union(by_column).toDF("leader", "key", "row", "column")
        assignments = grid.select(
            F.xxhash64("leader", "row", "column").alias("cell"), "key"
        )
        return self._links(assignments.distinct(), texts)

    def _cells(self, name: str) -> Column:
        return F.least(F.ceil(F.sum("room") / self.cell_members), F.count("*")).alias(
            name
        )

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        key_cols = list(dict.fromkeys(["key", *self.order]))
        candidates = assignments.join(texts, "key").select("cell", *key_cols, "text")

        def find_edges(batches: Batches) -> Batches:
            for batch in _rebatch_by_cell(batches):
                partners = self._partners(batch)
                edges = batch.select(key_cols).append_column(
                    "partner", batch["key"].take(partners)
                )
                yield edges.filter(partners != np.arange(len(batch)))

        schema = candidates.select(*key_cols, F.col("key").alias("partner")).schema
        partitioned = candidates.repartition("cell").sortWithinPartitions(
            "cell", *self.order
        )
        return map_batches(partitioned, find_edges, schema)

    def _partners(self, batch: pa.RecordBatch) -> np.ndarray:
        sets = map_text_slices(self.sets_of, batch["text"])
        all_sizes = sets.sizes
        partners = np.arange(len(batch))
        for start, stop in pairwise(run_offsets(batch["cell"].to_numpy()).tolist()):
            sizes = all_sizes[start:stop]
            overlap = _pairwise_intersection_sizes(
                sets.values[sets.offsets[start] : sets.offsets[stop]], sizes
            )
            # Jaccard test: 100 * overlap >= percent * union, where union = |A| + |B| - overlap.
            is_similar = (100 + self.percent) * overlap >= self.percent * (
                sizes[:, None] + sizes
            )
            is_similar.flat[:: len(sizes) + 1] = True
            partners[start:stop] = start + self.partners_of(is_similar)
        return partners


def _share(count_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "key"), F.col(count_col))


def _rebatch_by_cell(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by cell so that no cell spans two batches."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_cell_start := int(run_offsets(pending["cell"].to_numpy())[-2]):
            yield pending[:last_cell_start]
            pending = pending[last_cell_start:]
    if pending is not None:
        yield pending


def _pairwise_intersection_sizes(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets concatenated in ``items``."""
    order = items.argsort()
    items = items[order]
    set_ids = np.arange(len(sizes)).repeat(sizes)[order]
    is_repeat = np.zeros(len(items) + 1, bool)
    is_repeat[1:-1] = items[1:] == items[:-1]
    # An item found in only one set is in no intersection, so it needs no matrix column.
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = (~is_repeat[:-1][is_shared]).cumsum() - 1
    overlap = np.zeros((len(sizes), len(sizes)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    step = _MATRIX_ENTRIES // len(sizes)
    for start in range(0, n_columns, step):
        chunk = slice(*columns.searchsorted([start, start + step]))
        incidence = np.zeros((len(sizes), min(step, n_columns - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap
