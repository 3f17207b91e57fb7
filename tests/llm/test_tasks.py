"""Tests that a task's rows are passed to Python in Arrow batches of bounded size."""

import pyarrow as pa
import pytest

from loanloom.llm.tasks import BATCH_BYTES_SETTING, map_batches
from loanloom.runtime.session import session_settings


@pytest.mark.parametrize(
    ("settings", "most"), [({}, 81), ({BATCH_BYTES_SETTING: "1000000"}, 11)]
)
def test_batches_of_long_texts_respect_byte_limit(spark, settings, most):
    def count_rows_per_batch(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    with session_settings(spark, settings):
        batch_sizes = [
            row.rows
            for row in map_batches(
                texts_df, count_rows_per_batch, "rows bigint"
            ).collect()
        ]
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) <= most
