"""Distributed reduction of fixed-length per-task vectors, and a bitmap row filter built on it."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.tasks import Batches, map_batches
from loanloom.runtime.sizes import shuffle_partitions

_TASKS_PER_CORE = 8
_SECTION_BYTES = 1 << 17
_BITS_PER_KEY = 32
_MAX_FILTER_BITS = 1 << 30


def reduce_vectors(
    df: DataFrame,
    build_vector: Callable[[Batches], np.ndarray],
    length: int,
    dtype: type,
    reduce_op: np.ufunc = np.add,
) -> np.ndarray:
    """Build one vector per partition of ``df`` with ``build_vector`` and reduce them element-wise.

    The number of vectors scales with the cluster size, not the data size. They are split into
    chunks that separate tasks reduce, so only one vector is collected to the driver. Zero must be
    the identity element of ``reduce_op``.
    """
    spark = df.sparkSession
    n_tasks = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark),
    )
    chunk_size = _SECTION_BYTES // np.dtype(dtype).itemsize
    schema = "start bigint, section binary"

    def emit_chunks(batches: Batches) -> Batches:
        vector = build_vector(batches).astype(dtype, copy=False)
        for start in range(0, length, chunk_size):
            if (chunk := vector[start : start + chunk_size]).any():
                yield pa.record_batch({"start": [start], "section": [chunk.tobytes()]})

    def reduce_chunks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["section"]):
                values = np.frombuffer(chunk.as_buffer(), dtype)
                totals[start] = reduce_op(totals.get(start, dtype(0)), values)
        for start, total in totals.items():
            yield pa.record_batch({"start": [start], "section": [total.tobytes()]})

    result = np.zeros(length, dtype)
    chunks = map_batches(df.coalesce(n_tasks), emit_chunks, schema).repartition("start")
    for start, chunk in map_batches(chunks, reduce_chunks, schema).collect():
        result[start : start + chunk_size] = np.frombuffer(chunk, dtype)
    return result


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``hash_col`` is in ``keys_df``, plus a few false positives.

    This drops most non-matching rows ahead of a join, without shuffling ``df``. The filter is a
    bitmap capped at 128 MB; beyond roughly a hundred million keys its false positive rate rises.
    """
    n_bits = min(
        _MAX_FILTER_BITS, 8 << (keys_df.count() * _BITS_PER_KEY // 8).bit_length()
    )

    def locate_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = batch[hash_col].to_numpy() & (n_bits - 1)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def build_bitmap(batches: Batches) -> np.ndarray:
        bitmap = np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            np.bitwise_or.at(bitmap, *locate_bits(batch))
        return bitmap

    bitmap = reduce_vectors(
        keys_df.select(hash_col), build_bitmap, n_bits // 8, np.uint8, np.bitwise_or
    )
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            byte_indices, bit_masks = locate_bits(batch)
            yield batch.filter(broadcast_bitmap.value[byte_indices] & bit_masks > 0)

    return map_batches(df, filter_batches, df.schema)
