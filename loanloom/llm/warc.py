"""Write pages to WARC archives and read them back, recovering records from corrupt files.

Tasks stream files through PyArrow, so any file system it supports works (a shared mount, HDFS,
S3, GCS) and no archive is ever fully loaded into memory.
"""

import logging
import re
import uuid
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.errors import InputError
from loanloom.llm.arrays import iter_text_slices
from loanloom.llm.scratch import Scratch, write_table
from loanloom.llm.tasks import Batches, map_batches
from loanloom.llm.warc_format import Gap, Record, SalvageReader, serialise_record
from loanloom.operators.joins import left_join
from loanloom.runtime import filesystem

_log = logging.getLogger(__name__)

RESPONSE, REVISIT = "response", "revisit"

_PAGE_ID_FIELD = "Page-ID"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 1 << 22
_CONTENTS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression: int | None = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into an empty ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. ``compression``
    is a gzip level, or None. Returns a manifest of each ``archive`` with its ``n_records`` and
    ``n_bytes``, which is also saved under ``_manifest``.

    Null html is written as an empty payload, and a null URL as ``about:blank``. Rows that tie for
    the smallest id all become responses, and null ids sort last. Other columns are ignored.
    Each task commits its single archive with a rename, so retries do not duplicate records.
    """
    spark = pages.sparkSession
    if filesystem.child_names(spark, folder):
        raise InputError(f"{folder} is not empty")
    output_dir = filesystem.qualify_path(spark, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    extension = "warc" if compression is None else "warc.gz"

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_file_system(output_dir)
        fs.create_dir(path)
        file_name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for row_slice in iter_text_slices(batch["payload"]):
                    rows = batch[row_slice].to_pylist()
                    file.write(
                        b"".join(
                            _serialise_page(row, date, compression) for row in rows
                        )
                    )
            n_bytes = file.tell()
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"archive": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    with Scratch(spark, "archive-originals") as scratch:
        records = _plan_records(pages, min_revisit_bytes, scratch)
        manifest = map_batches(
            records, write_partition, "archive string, n_records bigint, n_bytes bigint"
        )
        return write_table(manifest, f"{folder}/_manifest/archives")


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each page with either its ``payload`` or the id of the ``original`` it duplicates."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    return left_join(
        records, scratch.store(originals), ["digest"], unique=True
    ).withColumns(
        {
            "original": F.when(is_revisit, original_id),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _serialise_page(page: dict, date: str, compression: int | None) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": RESPONSE if page["original"] is None else REVISIT,
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[_PAGE_ID_FIELD] = str(page["page_id"])
    if page["original"] is not None:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = build_record_id(page["original"])
    return serialise_record(
        fields,
        _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b""),
        compression,
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified, unescaped Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 28,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read all records and gaps from the ``*.warc`` and ``*.warc.gz`` files in ``folder``.

    Every row has ``archive``, ``offset`` and ``length``. Records have a null ``damage``, plus
    ``record_type``, ``record_id``, ``refers_to_record``, ``page_id``, ``url`` and ``payload``.
    Gaps (unreadable byte ranges) add only ``damage`` and are also logged. A record whose
    uncompressed size exceeds ``max_record_bytes`` is reported as a gap. Empty folders and files
    produce no rows.

    Each task reads whole archives, or byte ranges of ``split_bytes`` if set. The output is the
    same, but the read fails if a split boundary falls in a payload that contains valid records.
    """

    def read_splits(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            archive = split["archive"]
            fs, path = _resolve_file_system(unquote(archive))
            with fs.open_input_file(path) as file:
                reader = SalvageReader(file, file.size(), max_record_bytes)
                for entry in reader.between(
                    split["start"], split["stop"], path.endswith(".gz")
                ):
                    rows.append(_row(archive, entry))
                    buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CONTENTS_SCHEMA)

    return map_batches(
        _plan_input_splits(spark, folder, split_bytes),
        read_splits,
        from_arrow_schema(_CONTENTS_SCHEMA),
    )


def _plan_input_splits(
    spark: SparkSession, folder: str, split_bytes: int | None
) -> DataFrame:
    """Return the ``archive``, ``start`` and ``stop`` of each input split."""
    # Spark lists the files and partitions them by size without reading their content.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(folder)
    )
    files = files.select("_metadata.file_path", "length").toDF("archive", "stop")
    if split_bytes is None:
        return files.withColumn("start", F.lit(0))
    if split_bytes < 1:
        raise InputError("split_bytes must be positive")
    starts = F.sequence(F.lit(0), F.col("stop") - 1, F.lit(split_bytes))
    splits = files.where(F.col("stop") > 0).withColumn("start", F.explode(starts))
    splits = splits.withColumn("stop", F.least("stop", F.col("start") + split_bytes))
    return splits.repartition(max(1, splits.count()))


def _row(archive: str, entry: Record | Gap) -> dict:
    location = {"archive": archive, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        _log.warning(
            "%s: %d bytes at %d: %s", archive, entry.length, entry.offset, entry.damage
        )
        return location | {"damage": entry.damage}
    page_id = entry.fields.get(_PAGE_ID_FIELD.lower(), "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return location | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to_record": entry.fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": entry.fields.get("warc-target-uri"),
        "payload": entry.payload,
    }


def quarantined_gaps(contents: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` could not recover, with their ``damage``."""
    return contents.dropna(subset=["damage"]).select(
        "archive", "offset", "length", "damage"
    )


def restore_pages(
    contents: DataFrame, payload_cols: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Return the responses and revisits from ``read_archives``, with revisit payloads resolved.

    ``payload_cols`` names the payload column or columns derived from it, and ``refers_to`` is the
    page id of a revisit's original response. All of these are null if that response is missing.
    ``contents`` is scanned three times, so materialise it first.
    """
    metadata_cols = ["page_id", "url", "record_type"]
    responses = contents.where(F.col("record_type") == RESPONSE)
    revisits = contents.where(F.col("record_type") == REVISIT).select(
        *metadata_cols, "refers_to_record"
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["refers_to_record"])
    restored = left_join(revisits, originals, ["refers_to_record"], unique=True)
    return responses.select(*metadata_cols, *payload_cols).unionByName(
        restored.drop("refers_to_record"), allowMissingColumns=True
    )
