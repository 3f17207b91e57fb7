"""Month-end management views, built from a shared snapshot table.

Sharing the snapshots avoids deduplicating for every view, and keeps the views consistent even if
new records arrive while they are being written.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.history.changes import snapshot_gaps
from loanloom.history.snapshot_table import store_snapshots
from loanloom.portfolio import cohorts, movements
from loanloom.runtime.session import run_together
from loanloom.sinks.files import write_parquet

VIEWS = {
    "balance_roll_forward": movements.roll_forward,
    "status_transitions": movements.roll_rates,
    "arrears_ageing": movements.arrears_by_age,
    "maturity_ladder": cohorts.ladder,
    "missing_snapshots": snapshot_gaps,
}


def write_pack(records: DataFrame, output_dir: str, table_name: str) -> dict[str, int]:
    """Overwrite the snapshot table and views in ``output_dir``; return each view's row count."""
    snapshots_df = store_snapshots(records, table_name, f"{output_dir}/snapshots")

    def write_view(name: str) -> int:
        return write_parquet(VIEWS[name](snapshots_df), f"{output_dir}/{name}")

    counts = run_together(
        records.sparkSession, (partial(write_view, name) for name in VIEWS)
    )
    return dict(zip(VIEWS, counts, strict=True))


def summarise_pack(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each view in ``output_dir`` and return its name and row count."""
    counts = (
        spark.read.parquet(f"{output_dir}/{name}").agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in VIEWS
    )
    return reduce(DataFrame.unionByName, counts)
