"""Point-in-time reporting that joins each batch to the lookups effective on its batch date.

A *release* is a received lookup file that is valid and has at least one data row. It is effective
from its received date until the next release; before the first, the base lookup table applies.
The release is used as an additional join key, so all batches are enriched in a single pass.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.columns import BATCH, SOURCE_CODE
from loanloom.operators.lookups import MASTER, SHORT_NAMES, Lookup, LookupTable, Tables
from loanloom.operators.report import DEFAULT_SOURCE_CODE
from loanloom.runtime.workspace import materialize
from loanloom.sources.lookup_files import KEY_COLUMNS, load_entries

_RELEASE = "_release"


def report_by_release(
    accepted_df: DataFrame,
    tables: Tables,
    files_df: DataFrame,
    source_code: str = DEFAULT_SOURCE_CODE,
) -> DataFrame:
    """Build the report and append each lookup's effective file ID, or null if there is none."""
    entries = materialize(load_entries(files_df), "releases")
    # Safe to collect: at most one row per lookup and day.
    releases = (
        files_df.join(entries, "file_id", "left_semi")
        .groupBy("lookup_name", "received_on")
        .agg(F.max("file_id").alias("file_id"))
        .collect()
    )
    loans = tables[MASTER].attach(accepted_df)
    file_ids = {}
    for lookup in (lookup for lookup in tables if lookup != MASTER):
        file_ids[f"{SHORT_NAMES[lookup]}_file_id"] = file_id = _in_force(
            lookup, releases
        )
        keyed_df = loans.withColumn(_RELEASE, _release(file_id))
        loans = _with_releases(tables[lookup], entries).attach(keyed_df).drop(_RELEASE)
    return loans.withColumns({SOURCE_CODE: F.lit(source_code), **file_ids})


def _in_force(lookup: Lookup, releases: Sequence[Row]) -> Column:
    releases_desc = sorted(
        (row for row in releases if row.lookup_name == lookup.name), reverse=True
    )
    candidates = (
        F.when(F.col(BATCH) >= row.received_on, row.file_id) for row in releases_desc
    )
    return F.coalesce(*candidates, F.lit(None)).cast("bigint")


def _release(file_id: Column) -> Column:
    """Build a null-safe join key from a file ID, where null denotes the base lookup table."""
    return F.coalesce(file_id.cast("string"), F.lit("table"))


def _with_releases(table: LookupTable, entries: DataFrame) -> LookupTable:
    """Union a base lookup table with all of its releases, adding the release as a join key."""
    lookup = replace(table.lookup, also_required=())
    payload = table.lookup.payload[0]
    releases_df = entries.where(F.col("lookup_name") == lookup.name).select(
        *(
            F.col(KEY_COLUMNS[loan_key]).alias(name)
            for name, loan_key in lookup.keys.items()
        ),
        F.col("payload").alias(payload),
        _release(F.col("file_id")).alias(_RELEASE),
    )
    base_df = table.entries.select(*lookup.loan_keys, payload, _release(F.lit(None)))
    versioned_lookup = replace(lookup, keys={**lookup.keys, _RELEASE: _RELEASE})
    return LookupTable(
        versioned_lookup, lookup.bind(releases_df).entries.union(base_df), [payload]
    )
