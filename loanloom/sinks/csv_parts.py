"""Merge the CSV part files written by many tasks into a fixed number of files.

On a shared mount, the part sizes determine each part's target offset, so tasks copy them in
parallel, one bounded chunk each. HDFS concatenates them natively by relinking their blocks. The
driver handles only names, sizes and one line per file.
"""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import CheckError
from loanloom.runtime import filesystem

_BLOCK_BYTES = 4 * 1024 * 1024
_PIECE_BYTES = 64 * 1024 * 1024

# A byte range to copy: (source part, source offset, length, target file, target offset).
_Chunk = tuple[str, int, int, str, int]


def can_merge_parts(spark: SparkSession, path: str) -> bool:
    """Return whether part files from multiple tasks can be merged in the folder ``path``."""
    folder = filesystem.resolve_folder(spark, path)
    return bool(filesystem.mounted(spark, folder)) or filesystem.can_concatenate(
        spark, folder
    )


def write_merged_csv(
    lines: DataFrame, path: str, files: int, options: Mapping[str, str]
) -> None:
    """Overwrite ``path`` with ``files`` CSV files (one if there are no rows), each with a header.

    Each row must serialize to a single line under ``options``. ``_SUCCESS`` is written last.
    """
    spark = lines.sparkSession
    folder = filesystem.resolve_folder(spark, path)
    mount = filesystem.mounted(spark, folder)
    writer = lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).csv(
        path, mode="overwrite", compression="none", header=bool(mount)
    )
    if mount:
        _merge_on_mount(spark, mount, files)
    else:
        header_expr = F.to_csv(F.struct(*map(F.lit, lines.columns)), options)
        (header,) = spark.range(1, numPartitions=1).select(header_expr).first()
        _merge_by_concat(spark, folder, files, f"{header}\n")
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")


def _file_names(files: int) -> list[str]:
    run_id = uuid.uuid4()
    return [f"part-{index:05d}-{run_id}.csv" for index in range(files)]


def _delete_parts(spark: SparkSession, folder: str, parts: Iterable[str]) -> None:
    """Delete the newly written parts from ``folder`` after merging, if they still exist."""
    fs, _ = filesystem.get_filesystem_and_path(spark, folder)
    for part in parts:
        fs.delete(filesystem.hadoop_path(spark, part), False)


def _merge_by_concat(spark: SparkSession, folder: str, files: int, header: str) -> None:
    """Assign whole headerless parts to output files round-robin and merge with native concat."""
    sizes = filesystem.file_sizes(spark, folder, "part-")
    non_empty_parts = sorted(filter(sizes.get, sizes), key=sizes.get)
    names = _file_names(files if non_empty_parts else 1)
    header_paths = [f"{folder}/_header-{name}" for name in names]
    for index, name in enumerate(names):
        filesystem.write_text(spark, header_paths[index], header)
        sources = [header_paths[index], *non_empty_parts[index::files]]
        filesystem.concatenate(spark, sources, f"{folder}/_{name}")
    _delete_parts(spark, folder, [*header_paths, *sizes])
    for name in names:
        filesystem.move(spark, f"{folder}/_{name}", f"{folder}/{name}")


def _merge_on_mount(spark: SparkSession, folder: Path, files: int) -> None:
    """Copy the parts, which each have a header, into files of roughly equal size in parallel."""
    parts = sorted(folder.glob("part-*"))
    header = _read_line_at(parts[0], 0)
    if any(part.stat().st_size > len(header) for part in parts):
        staging_files = [folder / f"_{name}" for name in _file_names(files)]
        for file in staging_files:
            file.write_bytes(header)
        _copy_chunks(
            spark, [*_split_chunks(_pieces(parts, staging_files, len(header)))]
        )
        _delete_parts(spark, f"file:{folder}", (f"file:{part}" for part in parts))
        for file in staging_files:
            file.rename(folder / file.name.removeprefix("_"))


def _read_line_at(part: Path, start: int) -> bytes:
    with part.open("rb") as stream:
        stream.seek(start)
        return stream.readline()


def _pieces(
    parts: Sequence[Path], files: Sequence[Path], header_bytes: int
) -> Iterator[_Chunk]:
    """Yield chunks that fill each file in turn to its target size, rounded up to a whole line."""
    sizes = {part: part.stat().st_size for part in parts}
    target_size = math.ceil(
        sum(size - header_bytes for size in sizes.values()) / len(files)
    )
    file_index, assigned_bytes = 0, 0
    for part, size in sizes.items():
        start = header_bytes
        while start < size:
            last_byte = start + target_size - assigned_bytes - 1
            end = (
                last_byte + len(_read_line_at(part, last_byte))
                if last_byte < size
                else size
            )
            yield str(part), start, end - start, str(
                files[file_index]
            ), header_bytes + assigned_bytes
            assigned_bytes = assigned_bytes + end - start
            start = end
            if assigned_bytes >= target_size:
                file_index, assigned_bytes = file_index + 1, 0


def _split_chunks(pieces: Iterable[_Chunk]) -> Iterator[_Chunk]:
    """Split oversized chunks, since a highly compressed input split can produce a huge part."""
    for part, start, length, file, offset in pieces:
        for pos in range(0, length, _PIECE_BYTES):
            yield part, start + pos, min(_PIECE_BYTES, length - pos), file, offset + pos


def _copy_chunks(spark: SparkSession, pieces: Sequence[_Chunk]) -> None:
    """Copy each chunk in its own task, then verify that no task overwrote another's output."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_blocks(path: str, start: int, length: int) -> Iterator[bytes]:
        with open(path, "rb") as stream:
            stream.seek(start)
            for pos in range(0, length, _BLOCK_BYTES):
                yield stream.read(min(_BLOCK_BYTES, length - pos))

    def copy_chunk(chunk: _Chunk) -> None:
        part, start, length, file, offset = chunk
        with open(os.open(file, os.O_WRONLY), "wb") as stream:
            stream.seek(offset)
            stream.writelines(read_blocks(part, start, length))

    def verify_chunk(chunk: _Chunk) -> bool:
        part, start, length, file, offset = chunk
        pairs = zip(read_blocks(part, start, length), read_blocks(file, offset, length))
        return all(expected == actual for expected, actual in pairs)

    chunks_rdd = spark.sparkContext.parallelize(pieces, len(pieces))
    chunks_rdd.foreach(copy_chunk)
    if not all(chunks_rdd.map(verify_chunk).collect()):
        raise CheckError(
            "this mount does not let tasks share a file: write a file per task"
        )
